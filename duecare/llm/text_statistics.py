"""Exact word, line and character counts per text, used by the quality rules and the classifier."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from duecare.llm import batches
from duecare.llm.corpus import sanitize_text

# ASCII whitespace, which delimits words, and symbols used for markup or padding.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

_CHARACTER_COUNTS = (
    "n_spaces",
    "n_symbols",
    "n_capitals",
    "n_small",
    "n_digits",
    "n_marks",
)
COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)


def compute_text_counts() -> Column:
    """Return a struct of ``COUNTS`` for ``text``, all zero if it is null or empty.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. Each character
    is classified as whitespace, one of ``SYMBOLS``, uppercase, any other letter (``n_small``), a
    digit, or anything else (``n_marks``).
    """
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return batches.map_slices(sanitize_text(), _count_slices, schema)


def share(counts: Column, part: str, whole: str) -> Column:
    """Return the variance-stabilizing arcsine square root transform of ``part / whole``."""
    return F.asin(F.sqrt(counts[part] / F.greatest(counts[whole], F.lit(1))))


def log_ratio(counts: Column, numerator: str, denominator: str) -> Column:
    """Return the log ratio of two counts, each clamped to a minimum of one."""
    dividend, divisor = (
        F.greatest(counts[name], F.lit(1)) for name in (numerator, denominator)
    )
    return F.log(dividend / divisor)


def _count_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
    char_classes = np.full(sys.maxunicode + 1, -1, np.int8)
    for texts in slices:
        counts = (
            _character_counts(texts, char_classes)
            | _word_counts(texts)
            | _line_counts(texts)
        )
        yield batches.to_struct_array(**{name: counts[name] for name in COUNTS})


def _character_counts(
    texts: pa.Array, char_classes: np.ndarray
) -> dict[str, np.ndarray]:
    """Count characters by class, caching the class of each new code point in ``char_classes``."""
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    for code_point in batches.sorted_distinct(
        code_points[char_classes.take(code_points) < 0]
    ):
        char_classes[code_point] = _classify_character(chr(code_point))
    n_classes = len(_CHARACTER_COUNTS)
    flat_idx = np.repeat(
        np.arange(len(texts)) * n_classes, lengths
    ) + char_classes.take(code_points)
    counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(_CHARACTER_COUNTS, counts.T), word_chars=lengths - counts[:, 0])


def _classify_character(character: str) -> int:
    is_space = character in WHITE_SPACE
    is_symbol = character in SYMBOLS
    matches = (
        is_space,
        is_symbol,
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        True,
    )
    return matches.index(True)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_idx, codes, dictionary = batches.split_words(texts)
    # Re-factorize the n-grams after each added word to keep their IDs small and collision-free.
    ngram_ids = word_ids = _factorize(text_idx * len(dictionary) + codes)
    for offset in (1, 2):
        ngram_ids = _factorize(ngram_ids[:-1] * len(dictionary) + codes[offset:])
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_repeated = np.zeros(len(text_idx), bool)
    is_repeated[np.add.outer(starts, [0, 1, 2])] = True
    return {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "n_distinct_words": _count_distinct_per_text(word_ids, text_idx, len(texts)),
        "n_repeat_words": np.bincount(text_idx[is_repeated], minlength=len(texts)),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_idx, codes, dictionary = batches.flatten_word_lists(
        pc.split_pattern(texts, "\n")
    )
    has_words = ~pc.ascii_is_space(dictionary).to_numpy(zero_copy_only=False)[codes]
    text_idx = text_idx[has_words]
    codes = codes[has_words]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = _count_distinct_per_text(
        _factorize(text_idx * len(dictionary) + codes), text_idx, len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer IDs starting at zero."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_distinct_per_text(
    ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    text_idx_by_id = np.zeros(ids.max(initial=-1) + 1, np.int64)
    text_idx_by_id[ids] = text_idx
    return np.bincount(text_idx_by_id, minlength=n_texts)
