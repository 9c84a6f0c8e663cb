"""Arrow batch helpers used within tasks: size-bounded slicing and tokenization to NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_BYTES = 2**20
_ROW_BYTES = 64


class WordBatch(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in order.

    For each word, ``owners`` holds its source row index and ``codes`` its index into ``distinct``.
    """

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def map_slices(
    values: Column,
    func: Callable[[Iterable[pa.Array]], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to a string or array column as an Arrow UDF, in slices of about 1 MB."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(iter_slices(batches))
        release_memory()

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(values)


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the rows of each batch in slices of about 1 MB."""
    for batch in batches:
        for start, stop in _row_ranges(batch, _SLICE_BYTES):
            yield batch[start:stop]


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and both allocators would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _row_ranges(values: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Return ranges of rows whose start offsets are within ``slice_bytes`` of each other."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    offsets = np.cumsum(lengths) - lengths
    return pairwise([*find_run_starts(offsets // slice_bytes).tolist(), len(values)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    return flatten_word_lists(pc.ascii_split_whitespace(texts))


def flatten_word_lists(word_lists: pa.Array) -> WordBatch:
    """Flatten per-text word lists into a :class:`WordBatch`, dropping empty strings."""
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return WordBatch(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(string, seed) for string in encoded)
    return np.fromiter(hashes, np.uint64, len(encoded))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
