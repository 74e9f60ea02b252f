"""Structured Streaming jobs whose results match the batch jobs, even across restarts."""

__all__ = []
