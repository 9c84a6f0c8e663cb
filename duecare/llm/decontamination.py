"""Detect benchmark contamination with MinHash containment search. Runs entirely in the JVM.

A short item in a long document has a Jaccard similarity near zero, so fixed-length sketches would
not match. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and the
search is tuned for each pair of partitions using their bounds.

A sketch holds a set's smallest shingle hashes (bottom-k MinHash). If a document of at most ``u``
shingles shares at least ``m`` with an item, its ``k`` smallest hashes miss all of them with
probability at most ``(1 - k/u)^m``. This bound determines how much of the document's sketch is
probed for the item's partition. Pairs that share a min-hash are verified on the actual shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.arrays import map_sliding_windows
from duecare.llm.corpus import document_key, sanitize_text, exclude_by_keys
from duecare.operators.relational import (
    with_columns_computed_once,
    lookup,
    split_by_keys,
)
from duecare.sources.folders import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_PARTITIONS_PER_DOUBLING = 4
_ITEMS_IN_A_TEMPLATE = 8
_MAX_BROADCAST_HASHES = 500_000


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents containing at least a ``threshold`` fraction of a benchmark item's shingles.

    A shingle is ``width`` consecutive words, and words are lowercased runs of letters and digits.
    A shorter item forms a single shingle, so it must appear in full. The false negative probability
    for a pair at the threshold is at most ``miss_rate``. Items and documents with null text or no
    words never match. Ids may be null or duplicated: each distinct (id, text) pair is checked once.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "need width >= 1, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``n_shared`` and ``containment`` for each match."""
        return self._matches(docs, benchmark).drop("key")

    def clean_documents(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item."""
        contaminated_keys = self._matches(docs, benchmark).select("key")
        return exclude_by_keys(docs, materialize(contaminated_keys, "contaminated"))

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = materialize(self._items(benchmark), "items")
        # Safe to collect: there is only one row per shingle width in use.
        width_stats = (
            items.groupBy("width")
            .agg(F.max("depth"), F.sum(F.size("sketch")))
            .collect()
        )
        search_params = F.array(
            *(F.struct(F.lit(width), F.lit(depth)) for width, depth, _ in width_stats)
        )
        search_params = search_params.cast("array<struct<width: int, deepest: double>>")
        texts = docs.select(
            document_key().alias("key"), "doc_id", "text", F.inline(search_params)
        )

        index = items.withColumn("hash", F.explode("sketch")).drop("shingles", "sketch")
        if sum(n_hashes for *_, n_hashes in width_stats) <= _MAX_BROADCAST_HASHES:
            index = F.broadcast(index)
        candidates = materialize(_candidates(texts, index), "candidates")
        scored_pairs = _compute_containment(candidates, texts, items)
        return scored_pairs.filter(F.col("containment") >= self.threshold)

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Compute each item's shingles, sketch, and search parameters for its size partition."""
        items = with_columns_computed_once(
            benchmark.select("item_id", "text").distinct(), words=_tokenize_words()
        )
        items = items.filter(F.size("words") > 0).withColumn(
            "width", F.least(F.size("words"), F.lit(self.width))
        )
        words, width = F.col("words"), F.col("width")
        items = items.select(
            F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
            "width",
            F.array_distinct(_build_shingles(words, width)).alias("shingles"),
            _sorted_shingle_hashes(words, width).alias("hashes"),
        )
        lower_bound, _ = _partition_bounds(F.size("shingles"))
        min_overlap = F.greatest(F.floor(self.threshold * lower_bound), F.lit(1)).cast(
            "int"
        )
        excluded = F.slice(F.coalesce("template", F.array()), 1, min_overlap - 1)
        items = items.join(_find_boilerplate_hashes(items), "item", "left").withColumns(
            {
                "hashes": F.array_except("hashes", excluded),
                "least_shared": min_overlap - F.size(excluded),
            }
        )

        # Either sketch may miss the shared shingles, so split the miss rate evenly between them.
        sketch_miss_rate = self.miss_rate / 2
        min_shared = F.col("least_shared")
        sketch_size = F.ceil(
            math.log(sketch_miss_rate) / F.log1p(-min_shared / F.size("hashes"))
        ).cast("int")
        sketch = F.slice("hashes", 1, F.coalesce(sketch_size, F.lit(1)))
        depth = 1 - F.pow(sketch_miss_rate, 1 / min_shared)
        return items.withColumns({"sketch": sketch, "depth": depth}).drop(
            "hashes", "template"
        )


def _find_boilerplate_hashes(items: DataFrame) -> DataFrame:
    """Return each ``item``'s hashes that are shared by many items, most frequent first.

    These come from boilerplate such as instructions, and are excluded from sketches as long as a
    match still requires another shingle. Otherwise every document that quotes the instruction
    would become a candidate for every item.
    """
    hashes = items.select("item", F.explode("hashes").alias("hash"))
    frequent = (
        hashes.groupBy("hash").count().filter(F.col("count") >= _ITEMS_IN_A_TEMPLATE)
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "hash")), asc=False)["hash"]
    return (
        lookup(hashes, frequent, "hash", "inner")
        .groupBy("item")
        .agg(ranked.alias("template"))
    )


def _candidates(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return (``key``, ``item``) pairs sharing a sketch hash within their partitions' probe depth."""
    doc_hashes = with_columns_computed_once(
        texts, hashes=_sorted_shingle_hashes(_tokenize_words(), F.col("width"))
    )
    _, upper_bound = _partition_bounds(F.size("hashes"))
    doc_hashes = with_columns_computed_once(
        doc_hashes.filter(F.size("hashes") > 0), largest=upper_bound
    )
    sketch = F.slice(
        "hashes", 1, F.ceil(F.col("deepest") * F.col("largest")).cast("int")
    )
    return (
        doc_hashes.select(
            "key", "width", "largest", F.posexplode(sketch).alias("rank", "hash")
        )
        .join(index, ["hash", "width"])
        .filter("largest >= least_shared AND rank < depth * largest")
        .select("key", "item")
        .distinct()
    )


def _compute_containment(
    candidates: DataFrame, texts: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the exact ``n_shared`` and ``containment`` for each candidate pair.

    Each text is shingled once regardless of its number of candidate items, and only shingles that
    may occur in the benchmark are shuffled.
    """
    item_shingles = items.select(
        "item", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    candidate_docs, _ = split_by_keys(texts, F.col("key"), candidates.select("key"))
    shingles = F.explode(_build_shingles(_tokenize_words(), F.col("width"))).alias(
        "shingle"
    )
    doc_shingles, _ = split_by_keys(
        candidate_docs.select("key", "doc_id", shingles),
        F.col("shingle"),
        item_shingles.select("shingle"),
    )
    shared = candidates.join(item_shingles, "item").join(
        doc_shingles.distinct(), ["key", "shingle"]
    )
    counts = shared.groupBy("key", "doc_id", "item", "size").agg(
        F.count("*").alias("n_shared")
    )
    containment = (F.col("n_shared") / F.col("size")).alias("containment")
    return counts.select("key", "doc_id", "item.item_id", "n_shared", containment)


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the geometric partition containing a set size."""
    partition = F.floor(F.log2(size) * _PARTITIONS_PER_DOUBLING)
    return (
        F.pow(2.0, partition / _PARTITIONS_PER_DOUBLING),
        F.pow(2.0, (partition + 1) / _PARTITIONS_PER_DOUBLING),
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD), 0)


def _build_shingles(words: Column, width: Column) -> Column:
    return map_sliding_windows(words, width, lambda window: F.array_join(window, " "))


def _sorted_shingle_hashes(words: Column, width: Column) -> Column:
    return F.sort_array(F.array_distinct(map_sliding_windows(words, width, F.xxhash64)))
