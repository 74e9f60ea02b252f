"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    sizes_to_offsets,
    run_starts,
)
from threatsift.llm.tasks import Columns, with_arrow_columns
from threatsift.llm.words import Words, split_words, is_code_point_start

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. Coverage is a fraction of the characters in a text's words.

    Coverage includes an n-gram's first occurrence, so a text in which two of ten sentences are
    identical has a coverage of 0.2. Short n-grams recur in any long text, so their limits are higher.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 4: 0.5, 5: 0.4, 8: 0.35, 10: 0.35}
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Compute repetition metrics and pass/fail flags over each full text, without a shuffle.

    Adds or replaces these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines` and `dup_line_chars`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated window of `rules.window` words;
    - `dup_<n>gram_chars`: characters covered by a repeated n-gram, for each configured n;
    - `base_failed`: too few words, or too many of them in repeated windows;
    - `kept`: not `base_failed`, and within every coverage limit.

    Null or empty text gets zero counts and fails. Rows are evaluated independently, so duplicate
    rows get the same result and nulls in other columns pass through unchanged.
    """
    limits = {"dup_line_chars": rules.max_line_coverage}
    limits |= {
        f"dup_{n}gram_chars": limit for n, limit in rules.max_ngram_coverage.items()
    }
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *limits,
    ]
    schema = ", ".join(f"{name} long" for name in metric_cols)
    metrics = with_arrow_columns(
        docs, F.col(text), partial(_compute_repetition_metrics, rules), schema
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_rules = ~base_failed
    for name, limit in limits.items():
        passes_rules &= F.col(name) <= limit * F.col("word_chars")
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = split_words(texts)
    text_ids = words.owners()
    char_offsets = sizes_to_offsets(_characters_per_word(words))

    def sum_by_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[word_indices], weights, len(texts)).astype(np.int64)

    symbol_offsets = np.flatnonzero(_IS_SYMBOL.take(words.data))
    starts, ends = _find_repeated_lines(words, text_ids)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_offsets)),
        "n_dup_lines": sum_by_text(starts),
        "dup_line_chars": sum_by_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ),
    }
    for n, starts in _find_repeated_ngrams(
        words, text_ids, {rules.window, *rules.max_ngram_coverage}
    ):
        # Truncate each n-gram at the start of the next to avoid double-counting overlapping words.
        ends = starts + n
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        metrics[f"dup_{n}gram_chars"] = sum_by_text(
            starts, char_offsets[ends] - char_offsets[starts]
        )
        if n == rules.window:
            metrics["n_repeat_words"] = sum_by_text(starts, ends - starts)
    return metrics


def _characters_per_word(words: Words) -> np.ndarray:
    continuation_offsets = np.flatnonzero(~is_code_point_start(words.data))
    word_indices = np.searchsorted(words.starts, continuation_offsets, "right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_repeated_lines(
    words: Words, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty word ranges of lines that duplicate an earlier line in the same text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    start_words = np.searchsorted(words.starts, starts)
    end_words = np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(end_words > start_words)
    keys = (
        hash_spans(words.data, starts[lines], ends[lines])
        + mix64(text_ids[start_words[lines]]) * GOLDEN_RATIO_64
    )
    duplicate_lines = np.delete(lines, np.unique(keys, return_index=True)[1])
    return start_words[duplicate_lines], end_words[duplicate_lines]


def _find_repeated_ngrams(
    words: Words, text_ids: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length n with the starting word indices of n-grams repeated within their text.

    The rolling hash at each position is extended by one word per iteration. An n-gram can repeat
    only if its prefix does, so each length checks only the candidates left by the previous one.
    """
    word_hashes = words.hashes()
    text_ends = words.bounds[1:][text_ids]
    starts = np.arange(len(word_hashes))
    rolling_hashes = mix64(text_ids)
    for n in range(1, max(lengths) + 1):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + word_hashes.take(
            starts + (n - 1), mode="clip"
        )
        if n in lengths:
            in_bounds = starts + n <= text_ends[starts]
            starts = starts[in_bounds]
            rolling_hashes = rolling_hashes[in_bounds]
            duplicate_mask = _is_duplicated(rolling_hashes)
            starts = starts[duplicate_mask]
            rolling_hashes = rolling_hashes[duplicate_mask]
            yield n, starts


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~run_starts(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask
