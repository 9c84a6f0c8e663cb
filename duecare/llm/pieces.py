"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Their boundaries are computed from character
classes, vectorized over a batch of texts, which is much faster than sequential regex matching.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# The split pattern used by the public byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PieceBatch(NamedTuple):
    """A batch of texts concatenated as UTF-8 ``data``. Positions are character indices.

    ``offsets`` maps each character to its byte offset. ``edges`` and ``text_edges`` hold the start
    positions of the pieces and the texts; all three arrays have an extra entry marking the end.
    ``given_away`` holds the positions where the last character of a whitespace run was split off
    because a word follows.
    """

    data: bytes
    offsets: np.ndarray
    edges: np.ndarray
    text_edges: np.ndarray
    given_away: np.ndarray


class PieceCache:
    """A cache of ``compute`` results by byte string, cleared once keys exceed ``capacity`` bytes.

    Entries are stored as Arrow arrays, so only cache misses reach Python, in sorted order.
    """

    def __init__(self, compute: Callable[[bytes], list[int]], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def between(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``data`` at ``offsets`` and return the flattened results and their lengths."""
        if self._known.nbytes > self._capacity:
            self._forget()
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()

        misses = encoded.dictionary[n_cached:]
        order = pc.sort_indices(misses)
        computed = map(self._compute, misses.take(order).to_numpy(zero_copy_only=False))
        new_results = pa.array(computed, self._lists.type, size=len(misses)).take(
            np.argsort(order)
        )
        self._known, self._lists = encoded.dictionary, pa.concat_arrays(
            [self._lists, new_results]
        )

        results = self._lists.take(encoded.indices[n_cached:])
        return results.flatten().to_numpy(), results.value_lengths().to_numpy()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._lists = pa.array([], pa.list_(pa.int32()))


def build_character_classes() -> np.ndarray:
    """Map every code point to its character class, using the tokenizer's own Unicode tables."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            _to_code_points(matcher.decode(matcher.encode_ordinary(characters)))
        ] = char_class
    return classes


def split_pieces(texts: list[str], class_table: np.ndarray) -> PieceBatch:
    """Split each text into pieces, using the table from :func:`build_character_classes`."""
    joined = "".join(texts)
    code_points = _to_code_points(joined + "\0")
    text_edges = np.cumsum([0, *map(len, texts)])
    char_classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_edges] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; attach a plain space to that word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:])
    detached_spaces = last_spaces[~is_piece_start[last_spaces]]
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    for pos in np.flatnonzero(is_piece_start & (code_points == ord("'"))).tolist():
        for suffix in CONTRACTIONS:
            end = pos + 1 + len(suffix)
            if (
                joined.startswith(suffix, pos + 1)
                and not is_text_start[pos + 1 : end].any()
            ):
                is_piece_start[pos + 1], is_piece_start[end] = False, True

    data = joined.encode()
    offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    return PieceBatch(
        data, offsets, np.flatnonzero(is_piece_start), text_edges, detached_spaces
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
