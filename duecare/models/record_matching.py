"""Probabilistic record linkage for patient records, based on Fellegi and Sunter (1969).

A record is a set of *features*: names, their single-character deletion variants, identifiers, phone
numbers and period dates. Agreement weights are frequency-based, so a shared placeholder or common
name carries little weight by itself. Name disagreement has a negative weight, which prevents
household members who share a phone from being merged.

Blocking avoids all-pairs comparison. A *block* holds the records observed with one combination of
features, at most one of each kind. A pair's score depends only on its shared features and on which
feature kinds each record has, its *shape* (a presence bitmask). So within a block, the most complete
record of a shape scores at least the lower bound that the blocking features give for any record of
that shape. Each member is compared only with these few *anchors*. This connects every likely match,
regardless of the block's other members, at a cost linear in the block size.

A record has dozens of features and blocks, but shares few of them, so they are first counted by hash
alone. Only possible duplicates are shuffled with their record, which has a numeric surrogate key.

The larger the table, the more records share an exact name, and therefore all of its spelling
variants. A variant of only one name is redundant: it forms the same blocks as the name, with a lower
weight. So only variants shared by different names are retained.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import PLACEHOLDER_VALUES, LMP_CODE
from duecare.functions.json_text import extract_member_texts
from duecare.functions.phones import extract_subscriber_numbers
from duecare.operators.components import connected_components
from duecare.operators.readings import extract_typed_readings
from duecare.operators.relational import lookup, split_by_keys
from duecare.settings import DEFAULT_COUNTRY_CODE
from duecare.sources.folders import materialize


class _FieldMatchParams(NamedTuple):
    """Match model parameters for one feature kind.

    Attributes:
        agree: Probability that two records of the same person share a value.
        differ: Probability that both have a value, but the values differ.
        strangers: Expected number of other people who share an apparently unique value.
    """

    agree: float
    differ: float
    strangers: float


_AGREEMENTS = {
    "name": _FieldMatchParams(agree=0.7, differ=0.02, strangers=0.5),
    "identifier": _FieldMatchParams(agree=0.6, differ=0.4, strangers=0.01),
    "phone": _FieldMatchParams(agree=0.7, differ=0.3, strangers=0.2),
    "period_date": _FieldMatchParams(agree=0.6, differ=0.4, strangers=1),
}
_MISSPELT = 0.28
_KINDS = (*_AGREEMENTS, "spelling")
_SHAPES = 2 ** len(_AGREEMENTS)
_SHAPE_BITS = {kind: 2**index for index, kind in enumerate(_AGREEMENTS)}

# Number of records whose spelling variants can be counted in one task's memory.
_RECORDS_PER_TASK = 200_000

# The feature kinds allowed in each slot of a blocking key.
_BLOCK_PLACES = (("name", "spelling"), ("identifier",), ("phone",), ("period_date",))

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüý"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuy"


def score_candidate_pairs(
    observations: DataFrame,
    duplicates_per_record: float = 0.1,
    placeholders: Sequence[str] = PLACEHOLDER_VALUES,
    country_code: str = DEFAULT_COUNTRY_CODE,
    blocking_threshold: float = 0.01,
) -> DataFrame:
    """Return candidate record pairs with their agreement flags and ``match_probability``.

    Each ``same_*`` column is null if either record has no feature of that kind.
    ``duplicates_per_record`` is the prior: the expected number of duplicates of a record. Feature
    combinations that can't raise the match probability to ``blocking_threshold`` form no block.
    """
    versions = materialize(
        _get_record_versions(observations, placeholders, country_code), "sightings"
    )
    records = materialize(_assign_record_numbers(versions), "records")
    total = max(records.count(), 2)

    features = materialize(_get_non_unique_features(versions, records, total), "facts")
    prior = math.log(duplicates_per_record / total)
    blocks = _build_blocks(
        features, total, math.log(blocking_threshold / (1 - blocking_threshold)) - prior
    )
    shared_features = _get_shared_features(
        materialize(_generate_candidate_pairs(blocks), "candidates"), features
    )
    pairs = _with_patient_ids(
        _with_patient_ids(shared_features, records, "record"),
        records,
        "anchor",
        "other_",
    )

    log_odds = prior + sum(_match_weight(kind, total) for kind in _AGREEMENTS)
    return pairs.select(
        "source",
        "patient_id",
        "other_source",
        "other_patient_id",
        _feature_agrees("name", "spelling").alias("similar_name"),
        *(_feature_agrees(kind).alias(f"same_{kind}") for kind in _AGREEMENTS),
        (1 / (1 + F.exp(-log_odds))).alias("match_probability"),
    )


def resolve_persons(
    observations: DataFrame, pairs: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Assign each record to a person by clustering likely matches from :func:`score_candidate_pairs`.

    Patient ids are scoped to a server, so a person is identified by ``person_source`` and
    ``person_id``, taken from the record with the smallest id.
    """

    def record_key(prefix: str = "") -> Column:
        return F.struct(
            *(F.col(prefix + name).alias(name) for name in ("patient_id", "source"))
        )

    nodes = (
        observations.dropna(subset="patient_id")
        .select(record_key().alias("node"))
        .distinct()
    )
    matches = pairs.filter(F.col("match_probability") >= min_probability)
    edges = matches.select(record_key().alias("a"), record_key("other_").alias("b"))
    return connected_components(nodes, edges).select(
        "node.source",
        "node.patient_id",
        F.col("cluster_id.source").alias("person_source"),
        F.col("cluster_id.patient_id").alias("person_id"),
        F.col("cluster_size").alias("records"),
    )


def _get_record_versions(
    observations: DataFrame, placeholders: Sequence[str], country_code: str
) -> DataFrame:
    """Return each distinct record version (``sighting``) with an array of normalized values per kind."""
    patient_rows = observations.filter(F.col("patient_id").isNotNull())
    version_cols = ("source", "patient_id", "identifier", "names", "telecoms")
    # Calling collect_set directly on the readings would sort them all before the shuffle.
    period_dates = (
        extract_typed_readings(patient_rows, [LMP_CODE])
        .select(_digest(*version_cols).alias("state"), "date_value")
        .distinct()
        .groupBy("state")
        .agg(F.collect_list("date_value").cast("array<string>").alias("period_date"))
    )
    distinct_versions = (
        patient_rows.select(*version_cols)
        .distinct()
        .withColumn("state", _digest(*version_cols))
    )
    versions = distinct_versions.join(period_dates, "state", "left")

    def drop_placeholders(texts: Column) -> Column:
        return F.filter(
            F.coalesce(texts, F.array()), lambda text: ~text.isin("", *placeholders)
        )

    phone_texts = drop_placeholders(extract_member_texts("telecoms", "value"))
    return versions.select(
        _digest("source", "patient_id").alias("digest"),
        F.xxhash64(*version_cols).alias("sighting"),
        "source",
        "patient_id",
        drop_placeholders(
            F.transform(extract_member_texts("names", "text"), _normalize_name)
        ).alias("name"),
        drop_placeholders(F.array(F.lower(F.trim("identifier")))).alias("identifier"),
        extract_subscriber_numbers(F.array_join(phone_texts, "|"), country_code).alias(
            "phone"
        ),
        F.coalesce("period_date", F.array()).alias("period_date"),
    )


def _digest(*columns: str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words alphabetically."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(name), r"[\p{M}']", ""), _ACCENTED, _UNACCENTED
    )
    return F.array_join(
        F.sort_array(F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)), " "
    )


def _assign_record_numbers(versions: DataFrame) -> DataFrame:
    """Assign surrogate keys that increase with completeness and encode the shape in the low bits."""
    presence_mask = sum(
        (F.size(kind) > 0).cast("int") * bit for kind, bit in _SHAPE_BITS.items()
    )
    records = versions.groupBy("digest", "source", "patient_id").agg(
        F.sum(sum(F.size(kind) for kind in _AGREEMENTS)).alias("fullness"),
        F.bit_or(presence_mask).alias("shape"),
        (F.count("*") > 1).alias("changed"),
    )
    record_number = F.monotonically_increasing_id() * _SHAPES + F.col("shape")
    sorted_records = records.orderBy("fullness", "digest")
    return sorted_records.withColumn("record", record_number).drop("fullness", "shape")


def _with_patient_ids(
    pairs: DataFrame, records: DataFrame, side: str, prefix: str = ""
) -> DataFrame:
    """Add one side's source and patient id. Renaming after the join lets both sides reuse a shuffle."""
    ids = records.select("record", "source", "patient_id").toDF(
        "number", "server", "id"
    )
    joined = lookup(
        pairs.withColumn("number", F.col(side)), ids, "number", "inner"
    ).drop("number")
    return joined.withColumnsRenamed(
        {"server": f"{prefix}source", "id": f"{prefix}patient_id"}
    )


def _spellings(names: DataFrame) -> DataFrame:
    """Hash each name and its single-character deletions. Names one typo apart share a variant."""
    words = F.split("name", " ")
    # Deleting at the position just past the end leaves the word unchanged.
    positions = F.sequence(F.lit(1), F.length("word") + 1)
    deletions = F.transform(positions, lambda pos: F.overlay("word", F.lit(""), pos, 1))
    variant_hash = F.xxhash64("other_words", "shortened")
    return (
        names.withColumn("word", F.explode(words))
        .withColumn("other_words", F.xxhash64(F.array_remove(words, F.col("word"))))
        .withColumn("shortened", F.explode(F.array_distinct(deletions)))
        .withColumns({"kind": F.lit("spelling"), "fact": variant_hash})
        .drop("name", "word", "other_words", "shortened")
    )


def _filter_possible_duplicates(df: DataFrame, key: str, among: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` repeats in ``among``, allowing false positives. Shuffles only the keys."""
    duplicate_keys = among.groupBy(key).count().filter(F.col("count") > 1).select(key)
    candidates, _ = split_by_keys(df, F.col(key), duplicate_keys)
    return candidates


def _get_non_unique_features(
    versions: DataFrame, records: DataFrame, total: int
) -> DataFrame:
    """Return each version's shared feature hashes (``fact``) with their record counts (``holders``).

    Most features occur in only one record, so they can neither form a block nor count as agreement.
    Spelling variants are counted over distinct names, so identical names alone don't make them repeat.
    """
    by_kind = versions.unpivot(
        ["digest", "sighting"], list(_AGREEMENTS), "kind", "texts"
    )
    exact_features = by_kind.withColumn("text", F.explode("texts")).select(
        "digest", "sighting", "kind", F.xxhash64("kind", "text").alias("fact")
    )
    version_names = versions.select(
        "digest", "sighting", F.explode("name").alias("name")
    )
    num_partitions = max(
        versions.sparkSession.sparkContext.defaultParallelism,
        total // _RECORDS_PER_TASK,
    )
    names = version_names.select("name").distinct().repartition(num_partitions)
    hashes = exact_features.select("fact").union(_spellings(names).select("fact"))
    features = _filter_possible_duplicates(
        exact_features.unionByName(_spellings(version_names)), "fact", among=hashes
    )

    keyed_features = lookup(
        features, records.select("digest", "record", "changed"), "digest", "inner"
    )
    # Most records have only one version, so they don't need a version hash.
    version_hash = F.when(F.col("changed"), F.col("sighting")).alias("sighting")
    candidates = materialize(
        keyed_features.select("record", version_hash, "kind", "fact"), "suspects"
    )
    frequencies = candidates.groupBy("fact").agg(
        F.count_distinct("record").alias("holders")
    )
    return lookup(candidates, frequencies.filter(F.col("holders") > 1), "fact", "inner")


def _build_blocks(features: DataFrame, total: int, min_weight: float) -> DataFrame:
    """Build blocking keys per record version, bounding fan-out by one input row and the possible dates."""
    frequency = F.col("holders")
    weight = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _agreement_weight(kind, frequency, total))
            for kind in _KINDS
        )
    )
    weighted_feature = F.struct("fact", weight.alias("evidence"))
    slots = {
        f"place{n}": F.col("kind").isin(*kinds) for n, kinds in enumerate(_BLOCK_PLACES)
    }
    # Repartition first: a version's few features are smaller to shuffle than partially aggregated sets.
    by_version = features.repartition("record", "sighting").groupBy(
        "record", "sighting"
    )
    combinations = by_version.agg(
        *(
            F.collect_set(F.when(in_slot, weighted_feature)).alias(slot)
            for slot, in_slot in slots.items()
        )
    )
    empty_slot = F.struct(
        F.lit(0).cast("long").alias("fact"), F.lit(0.0).alias("evidence")
    )
    for slot in slots:
        combinations = combinations.withColumn(
            slot, F.explode(F.array_append(slot, empty_slot))
        )
    eligible = combinations.filter(
        sum(F.col(slot)["evidence"] for slot in slots) >= min_weight
    )
    blocking_key = F.xxhash64(*(F.col(slot)["fact"] for slot in slots))
    return eligible.select(blocking_key.alias("block"), "record")


def _generate_candidate_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each member with its block's anchor for each shape; ``anchor`` is the more complete record."""
    members = materialize(
        _filter_possible_duplicates(blocks, "block", among=blocks), "members"
    )
    presence_mask = (F.col("record") % _SHAPES).alias("shape")
    anchors = (
        members.groupBy("block", presence_mask)
        .agg(F.max("record").alias("other"))
        .drop("shape")
    )
    pairs = lookup(members, anchors, "block", "inner").filter(
        F.col("record") != F.col("other")
    )
    return pairs.select(
        F.least("record", "other").alias("record"),
        F.greatest("record", "other").alias("anchor"),
    ).distinct()


def _get_shared_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Return the record count of the rarest shared feature, if any, per pair and kind.

    The less complete record's features are looked up among the anchor's, never the reverse.
    """

    def get_features(side: str) -> DataFrame:
        side_features, _ = split_by_keys(features, F.col("record"), pairs.select(side))
        return side_features

    record_features = get_features("record").drop("sighting").distinct()
    anchor_features = get_features("anchor").select(
        F.col("record").alias("anchor"), "fact"
    )
    shared = pairs.join(record_features, "record").join(
        anchor_features, ["anchor", "fact"], "left_semi"
    )
    return shared.groupBy("record", "anchor").agg(
        *(
            F.min(F.when(F.col("kind") == kind, F.col("holders"))).alias(kind)
            for kind in _KINDS
        )
    )


def _feature_agrees(kind: str, *fallback_kinds: str) -> Column:
    both_present = (
        F.col("record").bitwiseAND(F.col("anchor")).bitwiseAND(_SHAPE_BITS[kind]) != 0
    )
    return F.when(both_present, F.coalesce(kind, *fallback_kinds).isNotNull())


def _agreement_weight(kind: str, frequency: Column, total: int) -> Column:
    """Return the log likelihood ratio of agreeing on a feature found in ``frequency`` records."""
    params = _AGREEMENTS.get(kind) or _AGREEMENTS["name"]._replace(agree=_MISSPELT)
    # Exclude the pair's own two records when estimating the probability of chance agreement.
    u_probability = (frequency - 2 + params.strangers) / (total - 1)
    return F.log(params.agree / u_probability)


def _match_weight(kind: str, total: int) -> Column:
    """Return a pair's log likelihood ratio for one feature kind."""
    match_kinds = (kind, "spelling") if kind == "name" else (kind,)
    agreement_weights = (_agreement_weight(k, F.col(k), total) for k in match_kinds)
    disagreement_weight = F.when(
        _feature_agrees(kind).isNotNull(), math.log(_AGREEMENTS[kind].differ)
    )
    return F.coalesce(*agreement_weights, disagreement_weight, F.lit(0.0))
