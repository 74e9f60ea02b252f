"""Compute term frequencies for an Arrow batch of token lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TermCounts(NamedTuple):
    """Sparse counts of a batch's distinct `terms`, in coordinate (COO) format.

    Term `terms[places[i]]` occurs `repeats[i]` times in row `rows[i]`.
    """

    terms: pa.Array
    rows: np.ndarray
    places: np.ndarray
    repeats: np.ndarray


def count_terms(tokens: pa.ListArray, max_n: int) -> TermCounts:
    """Count the terms `tokens.ngrams` produces, in row order, building each distinct one once."""
    parent_indices = get_parent_indices(tokens)
    vocab, token_ids = _dictionary_encode(tokens.flatten())
    starts = np.arange(len(token_ids))
    ngram_ids = token_ids
    remaining = np.cumsum(np.bincount(parent_indices))[parent_indices] - starts
    ngram_vocabs = [vocab]
    rows = [parent_indices]
    global_ids = [token_ids]
    space = pa.scalar(" ", vocab.type)
    for n in range(2, max_n + 1):
        can_extend = remaining[starts] >= n
        starts = starts[can_extend]
        pairs, ngram_ids = _dictionary_encode(
            pa.array(ngram_ids[can_extend] * len(vocab) + token_ids[starts + n - 1])
        )
        prefix_ids, last_token_ids = np.divmod(pairs.to_numpy(), len(vocab))
        rows.append(parent_indices[starts])
        global_ids.append(ngram_ids + sum(map(len, ngram_vocabs)))
        parts = ngram_vocabs[-1].take(prefix_ids), vocab.take(last_token_ids)
        ngram_vocabs.append(pc.binary_join_element_wise(*parts, space))
    # Tokens may contain spaces, so different n-grams can produce the same term.
    terms, term_ids = _dictionary_encode(pa.concat_arrays(ngram_vocabs))
    packed_keys = np.concatenate(rows) << 32 | term_ids[np.concatenate(global_ids)]
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return TermCounts(terms, packed_keys >> 32, packed_keys & (2**32 - 1), counts)


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the row index of each element of the flattened `lists`."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
