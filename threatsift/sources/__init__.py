"""Readers and writers for input tables, raw files, Kafka, exports and stores."""
