"""Byte-level BPE encoding (with offsets) and decoding over Arrow batches, using `tokenizers`."""

from __future__ import annotations

import base64
import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from threatsift.llm.arrays import (
    binary_array,
    slice_by_budget,
    to_bytes_and_offsets,
    list_array,
    sizes_to_offsets,
)
from threatsift.llm.tasks import SLICE_BYTES, Columns, with_arrow_columns
from threatsift.llm.words import is_code_point_start

_ENCODE_BYTES = 4 * 1024 * 1024
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_BYTES_PER_CALL = 16 * 1024
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_table() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, itertools.count(0x100))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the possible last two bytes of text ending in Unicode whitespace."""
    suffixes = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *leading_bytes, last_byte = space.encode()
        suffixes[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return suffixes


BYTE_CHARACTERS = _build_byte_table()
_CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}
_WHITESPACE_SUFFIXES = _build_whitespace_suffix_table()


class _WordCache:
    """Per-worker cache of token ids by word.

    Entries are never evicted, since the first words seen soon include nearly all common ones.
    """

    def __init__(self) -> None:
        self.pieces = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return token ids for distinct `words`. Misses are encoded, and cached if space allows."""
        matches = pc.index_in(self.pieces, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(matches) + np.arange(len(misses))
        ids = pa.concat_arrays([self.ids, encode_fn(words.take(misses))])
        if ids.nbytes + self.pieces.nbytes <= _MAX_CACHE_BYTES:
            self.pieces, self.ids = (
                pa.concat_arrays([self.pieces, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer without special tokens, plus a lookup table from token id to bytes.

    Text is pre-tokenized with the standard byte-level pattern: contractions, then runs of letters,
    digits or other symbols with an optional leading space, then whitespace.
    """

    tokenizer: Tokenizer
    token_bytes: pa.Array
    _memory: _WordCache = field(default_factory=_WordCache, repr=False)

    @staticmethod
    def from_rank_file(path: str) -> BytePairCodec:
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return BytePairCodec.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @staticmethod
    def from_ranks(ranks: Mapping[bytes, int]) -> BytePairCodec:
        """Build a codec from token ranks.

        A rank is both the token's id and the priority of every merge that produces it.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(BYTE_CHARACTERS): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        merges = [
            (token[:split], token[split:])
            for token in vocabulary
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )

        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        token_bytes = [_REPLACEMENT] * (max(ranks.values()) + 2)
        for token, rank in vocabulary.items():
            token_bytes[rank] = token.translate(_CHARACTER_BYTES).encode("latin-1")
        return BytePairCodec(tokenizer, pa.array(token_bytes, pa.binary()))

    def encode(
        self, docs: DataFrame, text_col: str = "text", offsets: bool = True
    ) -> DataFrame:
        """Add `token_ids` for the full text, plus `token_starts` and `token_ends` if `offsets`.

        Offsets are in code points. A token containing part of a character spans the whole
        character. Null or empty text produces no tokens. Existing columns with these names are
        overwritten; other columns and duplicate rows are preserved.
        """
        broadcast_codec = docs.sparkSession.sparkContext.broadcast(self)
        output_cols = (
            ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
        )

        def encode_batch(texts: pa.Array) -> Columns:
            ids = broadcast_codec.value._encode(texts)
            return {
                "token_ids": ids,
                **(broadcast_codec.value._locate(texts, ids) if offsets else {}),
            }

        schema = ", ".join(f"{name} array<int>" for name in output_cols)
        return with_arrow_columns(
            docs, F.col(text_col), encode_batch, schema, _ENCODE_BYTES
        )

    def decode(self, docs: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Add `decoded_bytes` and `decoded_text`, overwriting existing columns with these names.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are
        restored. A character truncated at either end of the list becomes U+FFFD in the text, as
        does a null or unknown id. A null list is treated as empty.
        """
        token_bytes = self.token_bytes
        decoded = with_arrow_columns(
            docs,
            F.col(token_ids_col),
            lambda ids: _decode(token_bytes, ids),
            "decoded_bytes binary",
        )
        text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
        return decoded.withColumn("decoded_text", text)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_bytes_and_offsets(texts)
        splits = _find_safe_split_points(data, text_offsets)
        words = binary_array(data, splits).dictionary_encode()
        ids = self._memory.look_up(words.dictionary, self._merge).take(words.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Tokens cover every byte, so their lengths map them back to words."""
        sizes = pc.binary_length(words).to_numpy()
        id_batches = [np.zeros(0, np.int32)]
        for batch in slice_by_budget(sizes, _BYTES_PER_CALL):
            batch_words = (
                words[batch].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encoding = self.tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return list_array(
            ids, np.searchsorted(self._byte_offsets(ids), sizes_to_offsets(sizes))
        )

    def _locate(self, texts: pa.Array, ids: pa.ListArray) -> Columns:
        data, text_offsets = to_bytes_and_offsets(texts)
        list_offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        starts, ends = np.empty((2, len(flat_ids)), np.int32)
        for batch in slice_by_budget(np.diff(text_offsets), SLICE_BYTES):
            token_slice = slice(list_offsets[batch.start], list_offsets[batch.stop])
            text_starts = text_offsets[batch] - text_offsets[batch.start]
            batch_bytes = data[text_offsets[batch.start] : text_offsets[batch.stop]]
            chars_before = sizes_to_offsets(is_code_point_start(batch_bytes))
            byte_offsets = self._byte_offsets(flat_ids[token_slice])
            base_offsets = np.repeat(
                chars_before[text_starts], np.diff(list_offsets)[batch]
            )
            starts[token_slice] = chars_before[byte_offsets[:-1] + 1] - 1 - base_offsets
            ends[token_slice] = chars_before[byte_offsets[1:]] - base_offsets
        return {
            "token_starts": list_array(starts, list_offsets),
            "token_ends": list_array(ends, list_offsets),
        }

    def _byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(pc.binary_length(self.token_bytes).to_numpy()[ids])


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    These are text boundaries and spaces not preceded by whitespace. The pre-tokenizer pattern
    never matches or looks ahead across such a position.
    """
    spaces = np.flatnonzero(data[2:] == ord(" "))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces + 2] = ~_WHITESPACE_SUFFIXES[data[spaces], data[spaces + 1]]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _decode(token_bytes: pa.Array, id_lists: pa.ListArray) -> Columns:
    unk_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unk_id).to_numpy()
    data, offsets = to_bytes_and_offsets(
        token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    list_offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return {"decoded_bytes": binary_array(data, offsets[list_offsets])}
