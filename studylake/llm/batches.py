"""Helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BYTES = 2 * 2**20


def iter_chunks(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `n_bytes` to bound task memory at any batch size. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // n_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def map_text(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to the non-null column `text` in chunks. Invalid UTF-8 is first replaced with U+FFFD."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(map_chunks, result_type)(F.make_valid_utf8(text))


class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace and dictionary-encoded.

    `codes` holds all words in order as indices into `vocabulary`, so expensive operations run once per distinct
    word. The words of text `i` are `codes[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.text_of = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.offsets = np.r_[0, np.cumsum(self.counts)]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.text_of, values, len(self.counts)).astype(float)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-word `values` for each text, returning 0 for texts with no words."""
        return self.total(values) / np.maximum(self.counts, 1)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split the per-word `values` into one array per text."""
        return [values[start:end] for start, end in pairwise(self.offsets)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def hash_integers(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ (numbers >> 27)) * 0x94D049BB133111EB
    return numbers ^ (numbers >> 31)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per row."""
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = (
        np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(offsets, values)


def from_list_array(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each Arrow list."""
    return [row.values.to_numpy() for row in lists]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
