"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes its last tokens, so a prefix's token count can't be derived from the
offsets of the full encoding. This module uses a recurrence instead. Dropping the last token of a
BPE encoding leaves the encoding of the rest, and of all tokens ending at a given byte, exactly one
is compatible with the last token before it (the pair re-encodes to the same two tokens). For that
token, ``count[end] = count[end - len(token)] + 1``.

The counts are stored per character, and the inverse mapping per token. A query by length or token
budget is then a single lookup in the JVM, with no tokenizer and no scan of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.batches import to_list_array, to_struct_array, map_slices
from duecare.llm.corpus import sanitize_text
from duecare.llm.pieces import (
    CONTRACTIONS,
    PieceCache,
    build_character_classes,
    split_pieces,
)
from duecare.llm.vocabulary import Vocabulary

_SEARCH_CACHE_SIZE = 1_000_000
_NO_GUESS = (0, -1, {})
_LONG_CONTRACTIONS = {
    f"'{suffix}".encode() for suffix in CONTRACTIONS if len(suffix) > 1
}


def with_prefix_counts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and two lookup arrays, ``prefix_tokens`` and ``budget_chars``.

    ``prefix_tokens[i]`` is the token count of the first i characters. ``budget_chars[n]`` is the
    length of the longest prefix with at most n tokens, for every n up to ``n_tokens``.

    Counts match the ``tokenizers`` library: a special token in the text counts as one token, and
    none are added. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    tables, char_classes = broadcast(vars(vocabulary)), broadcast(
        build_character_classes()
    )

    def count_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(Vocabulary(**tables.value), char_classes.value)
        for texts in slices:
            counts = counter.counts(texts.to_pylist())
            lengths = [find_longest_prefixes(text_counts) for text_counts in counts]
            yield to_struct_array(
                counts=_arrays_to_list_array(counts),
                lengths=_arrays_to_list_array(lengths),
            )

    tables = map_slices(
        sanitize_text(), count_slices, "counts array<int>, lengths array<int>"
    )
    counts = F.col("prefix_tokens.counts")
    lengths = F.col("prefix_tokens.lengths")
    n_tokens = F.element_at(counts, -1).cast("bigint")
    return docs_df.withColumn("prefix_tokens", tables).withColumns(
        {"prefix_tokens": counts, "budget_chars": lengths, "n_tokens": n_tokens}
    )


def count_prefix_tokens(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    return _get_or_last(prefix_tokens, F.greatest(F.lit(n_chars), F.lit(0)))


def max_chars_within_budget(budget_chars: Column, budget: Column | int) -> Column:
    """Return the longest prefix length within ``budget``, or null for a negative or null budget."""
    return _get_or_last(budget_chars, F.lit(budget))


def truncate_to_token_budget(
    text: Column, budget_chars: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left(
        F.make_valid_utf8(text), max_chars_within_budget(budget_chars, budget)
    )


def find_longest_prefixes(counts: np.ndarray) -> np.ndarray:
    """Return the longest prefix length within each token budget from 0 to ``counts[-1]``.

    Counts can decrease as a word is completed, so a prefix may fit even if a shorter one doesn't.
    """
    suffix_minima = np.minimum.accumulate(counts[::-1])
    return np.cumsum(np.bincount(suffix_minima), dtype=np.int32) - 1


def _get_or_last(array: Column, index: Column) -> Column:
    return F.when(
        index >= 0, F.get(array, F.least(index, F.size(array) - 1).cast("int"))
    )


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(arrays), [len(array) for array in arrays])


class PrefixCounter:
    """Compute prefix token counts for small batches of texts, caching results for recent pieces."""

    def __init__(self, vocabulary: Vocabulary, char_classes: np.ndarray):
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._piece_counts = _PieceRecurrence(vocabulary).counts
        self._pieces = PieceCache(self._piece_counts, capacity=2**23)
        self._classes = char_classes

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's token counts for every prefix, from ``text[:0]`` to the full text."""
        special_spans = [
            [match.span() for match in self._specials.finditer(text)] for text in texts
        ]
        # A special token is tokenized as ordinary text until its last character is included.
        segments = [
            text[start : stop - 1]
            for text, spans in zip(texts, special_spans)
            for start, stop in pairwise([0, *(end for _, end in spans), len(text) + 1])
        ]
        segment_counts = self._ordinary_counts(segments)

        def concat_segment_counts(spans: list[tuple[int, int]]) -> np.ndarray:
            parts, segment_start = [next(segment_counts)], 0
            for start, end in spans:
                parts.append(
                    parts[-1][start - segment_start] + 1 + next(segment_counts)
                )
                segment_start = end
            return np.concatenate(parts)

        return [concat_segment_counts(spans) for spans in special_spans]

    def _ordinary_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        pieces = split_pieces(texts, self._classes)
        boundaries = pieces.offsets[pieces.edges]
        piece_counts, lengths = self._pieces.between(pieces.data, boundaries)
        piece_totals = piece_counts[boundaries[1:] - 1]
        counts_by_byte = np.zeros(len(pieces.data) + 1, np.int32)
        counts_by_byte[1:] = piece_counts + np.repeat(
            np.cumsum(piece_totals, dtype=np.int32) - piece_totals, lengths
        )

        # A prefix's trailing whitespace is one piece, as no word follows to take its last character.
        run_starts = boundaries[pieces.edges.searchsorted(pieces.given_away) - 1]
        for start, stop in zip(
            run_starts.tolist(), pieces.offsets[pieces.given_away + 1].tolist()
        ):
            counts_by_byte[stop] = (
                counts_by_byte[start] + self._piece_counts(pieces.data[start:stop])[-1]
            )

        counts_by_char = counts_by_byte.take(pieces.offsets)
        return (
            counts_by_char[a : b + 1] - counts_by_char[a]
            for a, b in pairwise(pieces.text_edges.tolist())
        )


class _PieceRecurrence:
    """Evaluate the token count recurrence over the bytes of successive pieces.

    State is reused for the prefix shared with the previous piece. Only one token is valid at each
    byte, so the search stops at the first match. The most recent match after the same token is
    cached and tried first.
    """

    _START = -1

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._spellings = {
            token: token_bytes for token_bytes, token in vocabulary.ids.items()
        }
        self._longest = max(map(len, vocabulary.ids))
        self._piece, self._last_tokens, self._counts = b"", [self._START], [0]
        self._forget()

    def counts(self, piece: bytes) -> list[int]:
        """Return the token count of the prefix ending at each byte of ``piece``."""
        if self._n_searches > _SEARCH_CACHE_SIZE:
            self._forget()
        last_tokens = self._last_tokens
        counts = self._counts
        candidates = self._guesses
        common_prefix_len = 0
        for byte, previous_byte in zip(piece, self._piece):
            if byte != previous_byte:
                break
            common_prefix_len += 1
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        self._piece, token = piece, last_tokens[-1]
        for byte in piece[common_prefix_len:]:
            token, back_offset, compatibility = candidates.get(
                token << 8 | byte, _NO_GUESS
            )
            if not compatibility.get(last_tokens[back_offset]):
                token, back_offset = self._search(piece, last_tokens)
            counts.append(counts[back_offset] + 1)
            last_tokens.append(token)
        # A truncated contraction splits into two pieces: an apostrophe and a letter.
        return [1, 2, counts[3]] if piece in _LONG_CONTRACTIONS else counts[1:]

    def _search(self, piece: bytes, last_tokens: list[int]) -> tuple[int, int]:
        """Extend the prefix by one byte and return its last token and that token's negated length."""
        self._n_searches += 1
        end = len(last_tokens)
        for start in range(max(end - self._longest, 0), end):
            token = self._vocabulary.ids.get(piece[start:end])
            if token is not None and self._may_follow(last_tokens[start], token):
                break
        # Only cache a candidate if the cache key (previous token and next byte) covers all its bytes.
        if end - start <= len(self._spellings.get(last_tokens[-1], b"")) + 1:
            candidate = token, start - end, self._verdicts[token]
            self._guesses[last_tokens[-1] << 8 | piece[end - 1]] = candidate
        return token, start - end

    def _may_follow(self, previous_token: int, token: int) -> bool:
        """Return whether the tokens' concatenated bytes re-encode to the same tokens."""
        compatibility = self._verdicts[token]
        if previous_token not in compatibility:
            tokens = (
                [token] if previous_token == self._START else [previous_token, token]
            )
            token_bytes = b"".join(map(self._spellings.get, tokens))
            compatibility[previous_token] = (
                self._vocabulary.merge(token_bytes) == tokens
            )
        return compatibility[previous_token]

    def _forget(self) -> None:
        self._verdicts: dict[int, dict[int, bool]] = defaultdict(dict)
        self._guesses: dict[int, tuple[int, int, dict[int, bool]]] = {}
        self._n_searches = 0
