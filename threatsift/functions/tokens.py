"""Tokenizers and n-grams. Each tokenizer scans the full value of a text column."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.evaluation import let

# Cross-site scripting (XSS) signatures, in the order they are tried at each position.
XSS_SIGNATURES = (
    r"<script[^>]*?>.*?</script>",
    r"javascript\s*:",
    r"on\w+\s*=",
    r"""<img[^>]*?on\w+\s*=\s*["'].*?["']""",
    r"<iframe[^>]*?>.*?</iframe>",
    r"<svg[^>]*?>.*?</svg>",
    r"""<a[^>]*?href\s*=\s*["']javascript:.*?["']""",
    r"<object.*?>.*?</object>",
    r"<embed.*?>.*?</embed>",
    r"<form.*?>.*?</form>",
    r"&#[xX]?[0-9a-fA-F]+;",
    r"alert\s*\(.*?\)",
    r"<.*?alert\(.+?\);.*?>",
)

# SQL injection signatures, in the order they are tried at each position.
SQL_SIGNATURES = (
    r"1\s*=\s*1\b",
    r"OR\s+1\s*=\s*1\b",
    r"OR\s+'.*?'\s*=\s*'.*?'",
    r"UNION\s+SELECT\b",
    r"/\*.*?\*/",
    r"DROP\s+.*\bTABLE\b",
)

INJECTION_SIGNATURES = SQL_SIGNATURES + XSS_SIGNATURES[:-1]

# Emitted as single-character tokens unless they are part of a signature match.
DELIMITERS = "'\";=<>"

# Java's built-in Unicode \w and \b also treat combining marks and joiners as word characters.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_BOUNDARY = (
    rf"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
)
# Make \s match Unicode whitespace and the dot match everything except a line feed.
_FLAGS = "(?Ud)"
# A lazy wildcard and its terminating literal, when followed by another lazy wildcard.
_LAZY_WILDCARD_SEGMENT = re.compile(r"\.[*+]\?(?:[a-z>;]|\\[()])+(?=\.[*+]\?)")
_HANDLER_SEARCH = r"[^>]*?on\w+"
_REPEATED_CHAR_CLASS = re.compile(r"\\[sw][*+]")
# A signature that starts with a required literal character.
_LITERAL_START = re.compile(r"[A-Za-z0-9<&/](?![*?{])[^|]*")


def word_tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Return lowercased tokens of two or more letters, digits or underscores, minus stop words."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_CHAR}{{2,}}"), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def signature_tokens(text: Column, signatures: Sequence[str]) -> Column:
    """Tokenize into words and delimiters. Each signature match is one token, even inside a word."""
    signature_pattern = _build_signature_pattern(signatures)
    word_pattern = rf"[^{DELIMITERS}\s]+?(?=[{DELIMITERS}\s]|\z|{signature_pattern})"
    return F.regexp_extract_all(
        text, F.lit(f"{_FLAGS}{signature_pattern}|[{DELIMITERS}]|{word_pattern}"), 0
    )


def xss_tokens(text: Column) -> Column:
    return signature_tokens(F.lower(text), XSS_SIGNATURES)


def injection_tokens(text: Column, lowercase: bool = False) -> Column:
    """Tokenize using the injection signatures. With `lowercase`, uppercase ones never match."""
    return signature_tokens(F.lower(text) if lowercase else text, INJECTION_SIGNATURES)


def is_signature(token: Column, signatures: Sequence[str]) -> Column:
    """Check whether a token from `signature_tokens` is a signature match.

    A prefix match is sufficient because no other token can start with a signature.
    """
    return token.rlike(rf"{_FLAGS}\A{_build_signature_pattern(signatures)}")


def count_signatures(text: Column, signatures: Sequence[str]) -> Column:
    """Count non-overlapping signature matches, scanning from left to right."""
    return F.regexp_count(text, F.lit(_FLAGS + _build_signature_pattern(signatures)))


def ngrams(tokens: Column, max_n: int) -> Column:
    """Return all n-grams of one to `max_n` tokens, joined by single spaces."""

    def build_ngrams(items: Column, n: int) -> Column:
        def join_tokens(first: Column, index: Column) -> Column:
            return F.concat_ws(
                " ", first, *[F.get(items, index + i) for i in range(1, n)]
            )

        first_tokens = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
        return F.transform(first_tokens, join_tokens)

    def build_all_ngrams(items: Column) -> Column:
        return F.concat(items, *[build_ngrams(items, n) for n in range(2, max_n + 1)])

    return tokens if max_n == 1 else let(tokens, build_all_ngrams)


def _build_signature_pattern(signatures: Sequence[str]) -> str:
    """Combine the signatures into an equivalent Java regex that scans the text once per attempt.

    The input is attacker-controlled, so signatures must avoid catastrophic backtracking (ReDoS):

    - Lazy wildcard segments become atomic groups. If the rest of the pattern fails after a
      segment's first match, it also fails after every later one.
    - The event handler search tries each word once, because every "on" in a word matches through
      to the end of that word.
    - Quantifiers on whitespace and word characters become possessive, because nothing that follows
      can match the characters they consumed.

    A first-character lookahead skips most positions, where no signature can start.
    """
    pattern = _LAZY_WILDCARD_SEGMENT.sub(r"(?>\g<0>)", "|".join(signatures))
    pattern = _REPEATED_CHAR_CLASS.sub(
        r"\g<0>+", pattern.replace(_HANDLER_SEARCH, f"(?>{_HANDLER_SEARCH})+?")
    )
    if signatures and all(map(_LITERAL_START.fullmatch, signatures)):
        first_chars = "".join(sorted({signature[0] for signature in signatures}))
        pattern = f"(?=[{first_chars}])(?:{pattern})"
    return (
        "(?:" + pattern.replace(r"\w", _WORD_CHAR).replace(r"\b", _WORD_BOUNDARY) + ")"
    )
