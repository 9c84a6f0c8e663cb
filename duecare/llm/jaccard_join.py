"""An exact Jaccard self-join on word shingles, using prefix filtering (Xiao et al., 2008).

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
distinct sequences of ``width`` words; a shorter text forms a single shingle. A null or blank text
has an empty set and matches nothing. Other texts are linked if the Jaccard similarity of their sets
is at least ``threshold``, compared using integer arithmetic.

Rows with identical sets are first deduplicated into one *node*, identified by its smallest document
key. Candidate pairs come from joining nodes on the rare shingles in their prefixes. They are pruned
by the length, positional and suffix filters, then verified against their texts, once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.corpus import (
    MISSING_ID,
    document_key,
    sanitize_text,
    filter_by_keys,
    exclude_by_keys,
)
from duecare.llm.rare_prefixes import SUFFIX_FIELDS, build_prefix_profiles
from duecare.operators.components import connected_components
from duecare.operators.relational import lookup
from duecare.sources.folders import materialize


class JaccardJoin:
    """A similarity self-join of ``docs``. The constructor eagerly materializes their prefixes.

    Rows are keyed by id and text, so a row with a null or duplicate id is matched on its own text.
    Nodes that share a prefix shingle are compared in tiles of about ``tile_size`` nodes per side.
    Shingles are counted in blocks of ``block_bytes`` of text, using about twenty times that much
    memory. The block size does not affect results; by default it grows with the square root of the
    corpus size.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_size: int = 512,
        block_bytes: int | None = None,
    ):
        if width < 1 or tile_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and tile must be positive, and the threshold in (0, 1]"
            )
        self._docs = docs
        self._width = width
        self._tile = tile_size
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        profiles = build_prefix_profiles(docs, width, self._threshold, block_bytes)
        self._profiles = materialize(profiles, "profiles")
        self._nodes = materialize(_nodes(self._profiles), "nodes")
        self._postings = materialize(self._shared_postings(), "postings")
        candidates = filter_by_keys(
            docs, self._postings.select(F.col("entry.node").alias("key"))
        )
        texts = candidates.select(
            document_key().alias("node"), sanitize_text().alias("text")
        )
        self._texts = materialize(texts.dropDuplicates(["node"]), "texts")

    def links(self) -> DataFrame:
        """Return links between distinct sets as ``doc_a``, ``doc_b``, ``n_shared``, ``jaccard``.

        Each set is represented by its smallest ``doc_id``; see :meth:`members`. The output is
        quadratic in the size of a near-duplicate group, which :meth:`components` avoids.
        """
        singletons = self._postings.withColumn("cluster", F.col("entry.node"))
        linked = self._verified(self._pairs_across(singletons)).filter("linked")
        return linked.select(
            F.col("a.id").alias("doc_a"),
            F.col("b.id").alias("doc_b"),
            "n_shared",
            (F.col("n_shared") / F.col("n_union")).alias("jaccard"),
        ).withColumns(
            {side: F.nullif(side, F.lit(MISSING_ID)) for side in ("doc_a", "doc_b")}
        )

    def members(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``representative_id``, the smallest id with the same set."""
        rows = self._with_leaders(self._nodes.withColumn("leader", F.col("node")))
        return rows.select("doc_id", _leader_id().alias("representative_id"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id) per row."""
        rows = self._with_leaders(self._component_leaders())
        return rows.select("doc_id", "n_shingles", _leader_id().alias("component_id"))

    def one_per_component(self) -> DataFrame:
        """Deduplicate ``docs``, keeping a single row with the smallest id in each component."""
        rows = self._with_leaders(self._component_leaders())
        keys = rows.groupBy(
            "key", (F.col("key") == F.col("leader")).alias("leads")
        ).count()
        dup_keys = materialize(
            keys.filter(~F.col("leads") | (F.col("count") > 1)), "surplus"
        )
        unique_docs = exclude_by_keys(self._docs, dup_keys)
        dup_leaders = dup_keys.filter("leads")
        if dup_leaders.isEmpty():
            return unique_docs
        dups = filter_by_keys(self._docs, dup_leaders).select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        deduped = dups.groupBy("key").agg(
            F.min_by("row", F.col("row").cast("string")).alias("row")
        )
        return unique_docs.union(deduped.select("row.*"))

    def _with_leaders(self, nodes: DataFrame) -> DataFrame:
        rows = lookup(
            self._profiles, nodes.select("fingerprint", "leader"), "fingerprint"
        )
        return rows.withColumn("leader", F.coalesce("leader", "key"))

    def _component_leaders(self) -> DataFrame:
        """Return each node with the smallest node of its connected component as ``leader``.

        Each node is first compared only with the hubs of its shingles, which clusters a group of
        near-duplicates in linear time. The full join can then skip all pairs within a cluster.
        """
        spokes = self._postings.filter(F.col("hub").isNotNull())
        hub_pairs = spokes.select(
            *_canonical_pair(F.col("entry.node"), F.col("hub"))
        ).distinct()
        checked = materialize(self._verified(hub_pairs), "hub-links")
        clusters = connected_components(
            self._nodes.select("node", "fingerprint"), checked.filter("linked")
        ).select("node", "fingerprint", F.col("cluster_id").alias("cluster"))
        clusters = materialize(clusters, "clusters")

        postings = self._postings.withColumn("node", F.col("entry.node"))
        candidates = self._pairs_across(lookup(postings, clusters, "node", "inner"))
        edges = self._verified(
            candidates.join(checked, ["a", "b"], "left_anti")
        ).filter("linked")
        edges = materialize(edges.select("clusters.*"), "bridges")
        if edges.isEmpty():
            return clusters.withColumn("leader", F.col("cluster"))
        vertices = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        merged = connected_components(vertices, edges).withColumnRenamed(
            "node", "cluster"
        )
        return lookup(clusters, merged, "cluster").withColumn(
            "leader", F.coalesce("cluster_id", "cluster")
        )

    def _shared_postings(self) -> DataFrame:
        """Return the postings (``token``, ``entry``) of tokens that occur in multiple prefixes.

        A token's hub is the node with the fewest rarer shingles, which among near-duplicates is the
        one closest to all others. ``hub`` is set only if the entry and the hub pass the filters.
        """
        entries = self._nodes.select("node", "size", F.inline("prefix"))
        postings = entries.select(
            "token", F.struct("position", "node", "size", *SUFFIX_FIELDS).alias("entry")
        )
        hubs = postings.groupBy("token").agg(
            F.min("entry").alias("hub"), F.count("*").alias("n")
        )
        entry, hub = F.col("entry"), F.col("hub")
        is_candidate = (entry["node"] != hub["node"]) & self._may_link(entry, hub)
        return lookup(postings, hubs.filter(F.col("n") > 1), "token", "inner").select(
            "token", "entry", F.when(is_candidate, hub["node"]).alias("hub")
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return the distinct pairs ``a``, ``b`` from different ``clusters`` that pass the filters.

        The smaller set of a pair is *indexed* under a shorter prefix, and the larger *probes* with
        its full prefix. Pairs within a token's largest cluster are never generated.
        """
        num, denom = self._threshold.as_integer_ratio()
        size = F.col("entry.size")
        position = F.col("entry.position")
        is_indexed = (position * (denom + num) <= size * (denom - num)).alias("indexed")
        postings = postings.select("token", "entry", "cluster", is_indexed)
        cross_cluster = lookup(
            postings, _find_cross_cluster_tokens(postings), "token", "inner"
        )
        cross_cluster = materialize(cross_cluster, "contested")

        in_largest = F.col("cluster") == F.col("largest")
        index = cross_cluster.filter("indexed").withColumn("inside", in_largest)
        probe_sides = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
        probes = cross_cluster.withColumn("inside", F.explode(probe_sides))
        pairs = self._tiled(index, "x", "row", "column").join(
            self._tiled(probes, "y", "column", "row"),
            ["token", "inside", "row", "column"],
        )
        x, y = F.col("x"), F.col("y")
        x_is_smaller = F.struct("x.size", "x.node") < F.struct("y.size", "y.node")
        filtered = pairs.filter(
            (x["cluster"] != y["cluster"]) & x_is_smaller & self._may_link(x, y)
        )
        clusters = F.struct(*_canonical_pair(x["cluster"], y["cluster"])).alias(
            "clusters"
        )
        return filtered.select(
            *_canonical_pair(x["node"], y["node"]), clusters
        ).distinct()

    def _tiled(
        self, postings: DataFrame, alias: str, hash_axis: str, other_axis: str
    ) -> DataFrame:
        """Hash each posting to a bucket on ``hash_axis`` and replicate it across ``other_axis``."""
        inside = F.col("inside")
        counts = {
            "row": F.when(inside, F.col("indexed_inside")).otherwise(
                F.col("indexed_outside")
            ),
            "column": F.when(inside, F.col("outside")).otherwise(F.col("total")),
        }
        n_buckets = {axis: F.ceil(count / self._tile) for axis, count in counts.items()}
        return postings.filter(counts["row"] > 0).select(
            "token",
            "inside",
            F.pmod(F.xxhash64("entry.node"), n_buckets[hash_axis]).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), n_buckets[other_axis] - 1)).alias(
                other_axis
            ),
            F.col("entry").withField("cluster", F.col("cluster")).alias(alias),
        )

    def _may_link(self, x: Column, y: Column) -> Column:
        """Build the predicate for the length, positional and suffix filters.

        Sets that meet the threshold always pass at their first shared token.
        """
        num, denom = self._threshold.as_integer_ratio()
        total_size = x["size"] + y["size"]
        length_ok = denom * F.least(x["size"], y["size"]) >= num * F.greatest(
            x["size"], y["size"]
        )
        max_overlap = F.least(x["size"] - x["position"], y["size"] - y["position"])
        position_ok = (denom + num) * max_overlap >= num * total_size
        # Each hash bucket whose parity bits differ holds a token found in only one of the suffixes.
        suffix_distance = sum(
            F.bit_count(x[name].bitwiseXOR(y[name])) for name in SUFFIX_FIELDS
        )
        min_distance = x["position"] + y["position"] + suffix_distance
        suffix_ok = (denom + num) * min_distance <= (denom - num) * total_size
        return length_ok & position_ok & suffix_ok

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_shared``, ``n_union`` and ``linked``, computed exactly from each pair's texts."""
        rows = pairs
        for side in ("a", "b"):
            rows = rows.join(self._texts.toDF(side, f"text_{side}"), side)
        overlap = _count_shingle_overlap(F.col("text_a"), F.col("text_b"), self._width)
        rows = rows.withColumn("overlap", overlap).select(*pairs.columns, "overlap.*")
        num, denom = self._threshold.as_integer_ratio()
        return rows.withColumn(
            "linked", denom * F.col("n_shared") >= num * F.col("n_union")
        )


def _nodes(profiles: DataFrame) -> DataFrame:
    """Return one node per distinct set with a prefix; other rows have no links or duplicates."""
    return (
        profiles.filter(F.size("prefix") > 0)
        .groupBy("fingerprint", F.col("n_shingles").alias("size"))
        .agg(F.min("key").alias("node"), F.first("prefix").alias("prefix"))
    )


def _find_cross_cluster_tokens(postings: DataFrame) -> DataFrame:
    """Find indexed tokens in multiple clusters, with counts inside and outside the ``largest``."""
    cluster_counts = postings.groupBy("token", "cluster").agg(
        F.count("*").alias("n"), F.count_if("indexed").alias("n_indexed")
    )
    largest = F.max(F.struct("n", "cluster", "n_indexed"))
    tokens = cluster_counts.groupBy("token").agg(
        largest["cluster"].alias("largest"),
        F.sum("n").alias("total"),
        (F.sum("n") - largest["n"]).alias("outside"),
        largest["n_indexed"].alias("indexed_inside"),
        (F.sum("n_indexed") - largest["n_indexed"]).alias("indexed_outside"),
    )
    return tokens.filter("outside > 0 AND indexed_inside + indexed_outside > 0")


def _canonical_pair(left: Column, right: Column) -> tuple[Column, Column]:
    return F.least(left, right).alias("a"), F.greatest(left, right).alias("b")


def _leader_id() -> Column:
    return F.coalesce(F.nullif(F.col("leader.id"), F.lit(MISSING_ID)), F.col("doc_id"))


def _count_shingle_overlap(left: Column, right: Column, width: int) -> Column:
    def count_overlap(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_shingles = lru_cache(maxsize=4)(partial(_build_shingles, width=width))
        for left_texts, right_texts in batches:
            sizes = []
            for left_text, right_text in zip(left_texts, right_texts):
                x = get_shingles(left_text.as_py())
                y = get_shingles(right_text.as_py())
                n_shared = len(x & y)
                sizes.append((n_shared, len(x) + len(y) - n_shared))
            yield pa.array(
                sizes, pa.struct({"n_shared": pa.int64(), "n_union": pa.int64()})
            )

    overlap_udf = F.arrow_udf(
        count_overlap, "n_shared bigint, n_union bigint"
    ).asNondeterministic()
    return overlap_udf(left.cast("binary"), right.cast("binary"))


def _build_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
