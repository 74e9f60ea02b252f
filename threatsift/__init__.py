"""Security log analytics on Spark: parse logs, detect attacks and map them to MITRE ATT&CK."""

from threatsift.rules import Rules
from threatsift.runtime import build_session

__all__ = ["Rules", "build_session"]
__version__ = "0.1.0"
