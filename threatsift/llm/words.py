"""The words of a batch of texts, found without a loop over rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.llm.arrays import to_bytes_and_offsets, hash_spans

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Words as byte spans of `data`, in which every text is followed by a line feed."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, and then the number of all words."""
        return np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.text_offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def word_count(text: Column) -> Column:
    """The number of words that `split_words` finds, as a built-in expression. A null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> Words:
    """Runs of anything but ASCII white space. A null text has none."""
    return _find_word_spans(
        texts, lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_letter_runs(texts: pa.Array) -> Words:
    """Lower-cased runs of letters and their marks, in any script. A null text has none."""
    folded = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]", " "
    )
    return _find_word_spans(
        folded, lambda data: (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are the first of a code point."""
    return (data & 0xC0) != 0x80


def _find_word_spans(
    texts: pa.Array, belongs: Callable[[np.ndarray], np.ndarray]
) -> Words:
    closed = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, offsets = to_bytes_and_offsets(closed)
    edges = np.flatnonzero(np.diff(belongs(data), prepend=False))
    return Words(data, offsets, edges[0::2].copy(), edges[1::2].copy())
