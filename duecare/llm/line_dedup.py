"""Line-level deduplication using sliding windows of lines. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.arrays import let, map_sliding_windows
from duecare.llm.corpus import document_key, split_documents
from duecare.operators.relational import (
    with_columns_computed_once,
    lookup,
    split_by_keys,
    union_by_name,
)
from duecare.sources.folders import materialize

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines covered by any window that also occurs earlier in the corpus.

    Lines are split on ``\\n``. A window is ``window_size`` consecutive non-blank lines, compared
    after trimming whitespace. Occurrences are ordered by ``doc_id``, then by position in the text.
    Overlapping or adjacent duplicate windows are merged into one span, which is removed along with
    any blank lines inside it.

    Every row is returned, with its remaining ``text``, ``removed_spans`` (zero-based ``first`` and
    ``last`` line) and ``n_removed_lines``. A text that is null or shorter than a window is
    unchanged, and one with every line removed becomes empty. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    stripped = _strip_repeated_spans(docs, window_size)
    spans = F.col("spans")
    n_lines = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return _unpack_rows(
        stripped, text=F.col("rest"), removed_spans=spans, n_removed_lines=n_lines
    )


def apply_line_dedup(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate lines like :func:`remove_repeated_lines`, but keep the input columns.

    ``docs`` must include ``n_chars``, which is recomputed for modified texts. A modified text is
    dropped if only whitespace remains.
    """
    is_unchanged = F.size("spans") == 0
    new_text = F.col("rest")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(new_text))
    retained = _strip_repeated_spans(docs, window_size).filter(
        is_unchanged | new_text.rlike(r"\S")
    )
    return _unpack_rows(retained, text=new_text, n_chars=n_chars)


def _strip_repeated_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each ``row`` with its duplicate ``spans`` and its remaining text as ``rest``.

    Only texts with lines to remove are shuffled.
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    repeated_spans = materialize(_find_repeated_spans(docs, window_size), "line-spans")
    candidates, unaffected = (
        part.select(document_key().alias("key"), F.struct("*").alias("row"))
        for part in split_documents(docs, repeated_spans)
    )
    rows = union_by_name(
        candidates.join(repeated_spans, "key", "left"), unaffected
    ).select("row", F.coalesce("spans", F.array()).alias("spans"))
    return with_columns_computed_once(
        rows, rest=_remove_spans(F.col("row.text"), F.col("spans"))
    )


def _unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the given columns."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def _find_repeated_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return ``key`` and ``spans`` for documents with lines to remove, without shuffling text."""
    windows = docs.select(
        document_key().alias("key"),
        F.inline(_hash_line_windows(F.col("text"), window_size)),
    )
    windows = materialize(windows, "line-windows")
    position = F.struct("key", "first")
    repeated = (
        windows.groupBy("hash0", "hash1")
        .agg(F.min(position).alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    repeated = materialize(repeated, "repeated-windows")
    windows, _ = split_by_keys(windows, F.col("hash0"), repeated.select("hash0"))
    dups = lookup(windows, repeated, ["hash0", "hash1"], "inner").filter(
        position != F.col("original")
    )
    line_ranges = F.sort_array(F.collect_set(F.struct("first", "last")))
    return dups.groupBy("key").agg(let(line_ranges, _merge_windows).alias("spans"))


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each window's line range and 128-bit hash; 64 bits would collide at 10^11 windows."""

    def hash_window(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(0), lines["content"]).alias("hash0"),
            F.xxhash64(F.lit(1), lines["content"]).alias("hash1"),
            lines[0]["number"].alias("first"),
            lines[window_size - 1]["number"].alias("last"),
        )

    numbered = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("number"), F.btrim(line, F.lit(_WHITE_SPACE)).alias("content")
        ),
    )
    return map_sliding_windows(
        F.filter(numbered, lambda line: line["content"] != ""),
        F.lit(window_size),
        hash_window,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows into spans. Windows never nest, so only neighbours need comparing."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["last"] + 1 < right["first"], F.lit(True))

    starts = F.filter(windows, lambda window, i: has_gap(F.get(windows, i - 1), window))
    ends = F.filter(windows, lambda window, i: has_gap(window, F.get(windows, i + 1)))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
        ends = F.array_append(spans["first"], F.size(lines))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    return F.when(F.size(spans) > 0, let(F.split(text, "\n"), rebuild_text)).otherwise(
        text
    )
