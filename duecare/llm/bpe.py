"""Byte-level BPE implemented as a binary tree reduction.

Encoded spans of a text form a monoid: the empty span is the identity, and joining two adjacent
spans gives the encoding of their concatenation. A text is recursively bisected into small leaves,
ignoring character and token boundaries, and the encoded spans are joined bottom-up.

A join re-encodes only a window around the split point, doubling it until both sides are provably
stable. A side is stable if:

- the window reaches a piece boundary of the pre-tokenization pattern, which no merge crosses; or
- its outermost token is unchanged. A token sequence is a BPE encoding if and only if every adjacent
  pair is preserved when encoded in isolation. This holds inside the window because those tokens
  were just encoded together, and it already held from the outermost token outwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession

from duecare.llm.batches import (
    to_list_array,
    to_struct_array,
    map_slices,
    sorted_distinct,
)
from duecare.llm.corpus import sanitize_text
from duecare.llm.pieces import PieceCache, build_character_classes, split_pieces
from duecare.llm.vocabulary import Vocabulary


class BytePairCodec:
    """Encodes and decodes columns of token ids, matching ``tiktoken`` without special tokens.

    Each tree leaf holds at most ``leaf_size`` bytes when encoding, or ids when decoding.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, leaf_size: int = 2048
    ):
        if leaf_size < 1:
            raise ValueError("leaf_size must be positive")
        self._tables = spark.sparkContext.broadcast(vars(vocabulary))
        self._classes = spark.sparkContext.broadcast(build_character_classes())
        self._leaf_size = leaf_size

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null gives an empty array; invalid UTF-8 becomes U+FFFD."""
        return map_slices(sanitize_text(text), self._encode_slices, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        id_lists = ids.try_cast("array<int>")
        return map_slices(
            id_lists, lambda slices: map(self._decoder(), slices), "binary"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of ``ids``, ``packed`` and ``decoded``.

        ``packed`` holds the ids as little-endian 32-bit integers. Unlike :meth:`encode` followed by
        :meth:`decode`, this uses a single Python worker per task.
        """
        schema = "ids array<int>, packed binary, decoded binary"
        return map_slices(sanitize_text(text), self._round_trip_slices, schema)

    def _encode_slices(self, slices: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        vocabulary = Vocabulary(**self._tables.value)
        encoder = TreeEncoder(vocabulary, self._classes.value, self._leaf_size)
        for texts in slices:
            encoded = encoder.encode(texts.to_pylist())
            yield to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])

    def _round_trip_slices(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        decode = self._decoder()
        for id_lists in self._encode_slices(slices):
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            )
            yield to_struct_array(ids=id_lists, packed=packed, decoded=decode(id_lists))

    def _decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        bytes_by_id = {
            token_id: data for data, token_id in self._tables.value["ids"].items()
        }
        unknown_id = max(bytes_by_id) + 1
        token_bytes = pa.array(map(bytes_by_id.get, range(unknown_id + 1)), pa.binary())

        def decode(id_lists: pa.ListArray) -> pa.Array:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            tokens = token_bytes.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
            rows = to_list_array(
                tokens, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            decoded = [_concatenate_tokens(row.values, self._leaf_size) for row in rows]
            return pc.if_else(id_lists.is_valid(), pa.array(decoded, pa.binary()), None)

        return decode


class _EncodedSpan(NamedTuple):
    """Token ids for the byte range ``[start, stop)``."""

    start: int
    stop: int
    ids: np.ndarray


class TreeEncoder:
    """Encodes a batch of texts by encoding all leaves first, then reducing each text's tree."""

    def __init__(
        self, vocabulary: Vocabulary, char_classes: np.ndarray, leaf_size: int
    ):
        self._classes = char_classes
        self._leaf_size = leaf_size
        self._lengths = {
            token_id: len(data) for data, token_id in vocabulary.ids.items()
        }
        piece_encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=vocabulary.ids, special_tokens={}
        )

        def merge(data: bytes) -> list[int]:
            # tiktoken is faster, but only accepts complete UTF-8 characters.
            try:
                return piece_encoder.encode_ordinary(data.decode())
            except UnicodeDecodeError:
                return vocabulary.merge(data)

        self._merge = merge
        self._parts = PieceCache(merge, capacity=2**21)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        pieces = split_pieces(texts, self._classes)
        boundaries = pieces.offsets[pieces.edges]
        roots = list(pairwise(pieces.offsets[pieces.text_edges].tolist()))
        ranges = [leaf for root in roots for leaf in self._leaves(*root)]
        leaves = self._encode_leaves(pieces.data, boundaries, ranges)
        return [
            self._reduce(*root, leaves, pieces.data, boundaries).ids for root in roots
        ]

    def _reduce(
        self,
        start: int,
        stop: int,
        leaves: Iterator[_EncodedSpan],
        data: bytes,
        boundaries: np.ndarray,
    ) -> _EncodedSpan:
        if stop - start <= self._leaf_size:
            return next(leaves)
        mid = (start + stop) // 2
        left = self._reduce(start, mid, leaves, data, boundaries)
        return self._join(
            left, self._reduce(mid, stop, leaves, data, boundaries), data, boundaries
        )

    def _leaves(self, start: int, stop: int) -> list[tuple[int, int]]:
        if stop - start <= self._leaf_size:
            return [(start, stop)]
        mid = (start + stop) // 2
        return self._leaves(start, mid) + self._leaves(mid, stop)

    def _encode_leaves(
        self, data: bytes, boundaries: np.ndarray, ranges: list[tuple[int, int]]
    ) -> Iterator[_EncodedSpan]:
        """Encode each range independently, treating its endpoints as piece boundaries."""
        split_points = sorted_distinct(np.append(boundaries, ranges))
        ids, counts = self._parts.between(data, split_points)
        offsets = np.append(0, np.cumsum(counts))[
            np.searchsorted(split_points, ranges)
        ].tolist()
        return (
            _EncodedSpan(*leaf, ids[start:stop])
            for leaf, (start, stop) in zip(ranges, offsets)
        )

    def _join(
        self,
        left: _EncodedSpan,
        right: _EncodedSpan,
        data: bytes,
        boundaries: np.ndarray,
    ) -> _EncodedSpan:
        start = stop = left.stop
        min_start = max(
            int(boundaries[boundaries.searchsorted(start, "right") - 1]), left.start
        )
        max_stop = min(
            int(boundaries[boundaries.searchsorted(stop, "left")]), right.stop
        )
        left_idx = len(left.ids)
        right_idx = 0
        tokens_per_side = 2
        while True:
            while start > min_start and len(left.ids) - left_idx < tokens_per_side:
                left_idx -= 1
                start -= self._lengths[left.ids[left_idx]]
            while stop < max_stop and right_idx < tokens_per_side:
                stop += self._lengths[right.ids[right_idx]]
                right_idx += 1
            window = np.array(self._merge(data[start:stop]), np.int32)
            left_is_stable = start == min_start or window[0] == left.ids[left_idx]
            right_is_stable = stop == max_stop or window[-1] == right.ids[right_idx - 1]
            if left_is_stable and right_is_stable:
                ids = np.concatenate(
                    [left.ids[:left_idx], window, right.ids[right_idx:]]
                )
                return _EncodedSpan(left.start, right.stop, ids)
            tokens_per_side *= 2


def _concatenate_tokens(tokens: pa.Array, leaf_size: int) -> bytes | None:
    """Concatenate token bytes by tree reduction. A token may end mid-character."""
    if tokens.null_count:
        return None
    if len(tokens) <= leaf_size:
        return pc.binary_join(to_list_array(tokens, [len(tokens)]), b"")[0].as_py()
    halves = tokens[: len(tokens) // 2], tokens[len(tokens) // 2 :]
    return b"".join(_concatenate_tokens(half, leaf_size) for half in halves)
