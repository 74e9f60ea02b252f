"""Regular-expression helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SEPARATOR = "\x1f"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def capture_groups(text: Column, pattern: str) -> Column:
    """Extract all groups of the first match. `F.get(groups, n)` is group n, or null if no match.

    `regexp_extract` reruns the regex for each group. This matches once, rewrites the text as its
    groups delimited by a control character, and splits on that delimiter. The rare input that
    already contains the delimiter falls back to the slower per-group extraction.
    """
    group_indices = range(1, re.compile(pattern.replace(r"\z", "")).groups + 1)
    replacement = "".join(f"{_UNIT_SEPARATOR}${index}" for index in group_indices)
    single_pass = F.split(
        F.regexp_replace(text, f"{pattern}(?s:.*)", replacement), _UNIT_SEPARATOR
    )
    fallback = F.array(
        F.lit(""), *[F.regexp_extract(text, pattern, n) for n in group_indices]
    )
    return F.when(~text.contains(_UNIT_SEPARATOR), single_pass).when(
        text.rlike(pattern), fallback
    )


def keep_if_matches(text: Column, pattern: str) -> Column:
    """Return the text if it is non-empty and fully matches `pattern`, else null."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z"))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove `prefix` from text that is known to start with it."""
    return F.substr(text, F.lit(len(prefix) + 1))


def words(text: Column) -> Column:
    """Split the text into words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def is_ipv4(text: Column) -> Column:
    return text.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def escape_newlines(text: Column) -> Column:
    r"""Escape line feeds and carriage returns as `\n` and `\r` to prevent log injection."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
