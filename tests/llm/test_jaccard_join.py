"""Tests for the Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from duecare.llm.jaccard_join import JaccardJoin
from duecare.llm.queries import near_duplicate_components
from duecare.llm.rare_prefixes import (
    choose_block_bytes,
    split_into_blocks,
    build_prefix_profiles,
)
from tests.comparing import values
from tests.llm import texts as t
from tests.test_query_plans import configured

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_edges(shingle_sets: dict, percent: int) -> list[tuple]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n_shared)
        for a, b, n_shared in pairs
        if n_shared
        and 100 * n_shared
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_edges(shingle_sets, percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(members))
        for doc_id, members in components.items()
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by repeated small edits, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = list(t.EDGE_CASE_TEXTS * 2)
    for cluster_id in range(14):
        length = rng.choice([2, 5, 12, 40, 90])
        variants = [
            [*t.generate_words((seed, cluster_id), length), "the", "same", "end"]
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xXÉé", k=rng.randint(0, 2)
            )
            variants.append(words or ["x"])
        texts += [rng.choice([" ", "\t\n"]).join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(4, 85, 512), (5, 80, 2), (1, 50, 3)]
)
def test_edges_and_components_match_brute_force(spark, width, percent, tile):
    rows = generate_near_duplicates(width)
    join = JaccardJoin(t.documents(spark, rows), width, percent / 100, tile)
    assert values(join.components()) == brute_force_components(rows, width, percent)

    canonical_ids = {shingles(text, width): doc_id for doc_id, text in reversed(rows)}
    canonical_ids.pop(frozenset())
    expected = brute_force_edges(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, percent
    )
    assert (
        values(join.links(), "doc_a", "doc_b", "n_shared") == expected
        and len(expected) > 20
    )
    members = [
        (doc_id, canonical_ids.get(shingles(text, width), doc_id))
        for doc_id, text in rows
    ]
    assert values(join.members()) == members


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(
        near_duplicate_components(spark, sample_dir)
    ) == brute_force_components(rows, 4, 85)


def test_threshold_is_exact_and_inclusive_for_long_documents(spark):
    words = t.generate_words("long", 100_003)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:85_003])),
        (3, " ".join(words[-85_002:])),
    ]
    actual = JaccardJoin(t.documents(spark, rows), 4, 0.85).components()
    assert values(actual) == [(1, 100_000, 1), (2, 85_000, 1), (3, 84_999, 3)]


def test_prefixes_are_independent_of_block_boundaries(spark):
    def collect_profiles(partitions: int) -> list:
        docs = t.documents(spark, generate_near_duplicates(7), partitions)
        return sorted(
            build_prefix_profiles(docs, 4, Fraction(4, 5), block_bytes=2_000).collect()
        )

    expected = collect_profiles(1)
    assert collect_profiles(5) == expected
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_profiles(2) == expected


@pytest.mark.parametrize("batch_rows", [1, 7, 1_000])
def test_block_sizes_are_independent_of_batch_size(batch_rows):
    batches = pa.table({"text": ["x" * 99] * 95}).to_batches(batch_rows)
    assert [len(block) for block in split_into_blocks(batches, 4_000)] == [40, 40, 15]


def test_block_row_count_fits_tag_range_for_empty_texts():
    batches = pa.table({"text": [""] * 100_000}).to_batches(10_000)
    sizes = [
        len(block) for block in split_into_blocks(batches, choose_block_bytes(10**14))
    ]
    assert sum(sizes) == 100_000 and max(sizes) < 2**15


@pytest.mark.parametrize("text_bytes", [10**9, 10**12, 10**14])
def test_block_to_bucket_shuffle_rows_scale_at_most_linearly(text_bytes):
    assert (text_bytes // choose_block_bytes(text_bytes)) ** 2 <= text_bytes // 100


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    words = t.generate_words("base", 150)
    verified_pairs = []
    rows = [
        (n, " ".join([*words[: n % 150], f"x{n}", *words[n % 150 + 1 :]]))
        for n in range(900)
    ]
    verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        verified_pairs.extend(values(pairs, "a.id", "b.id"))
        return verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert (
        values(JaccardJoin(t.documents(spark, rows)).components(), "component_id")
        == [0] * 900
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(rows)


def test_deduplication_handles_null_ids_duplicate_ids_and_colliding_columns(spark):
    text_a, text_b, text_c, text_d = (t.generate_sentence(n, 30) for n in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, text_c),
        (9, None),
        (9, None),
    ]
    docs = t.with_colliding_columns(
        t.documents(spark, [*rows, (None, text_d), (None, text_d)])
    )
    join = JaccardJoin(docs)

    deduplicated = join.one_per_component()
    expected = [(None, text_d), (5, text_a), (7, text_b), (7, text_c), (9, None)]
    assert (
        values(deduplicated, "doc_id", "text") == t.sort_nulls_first(expected)
        and deduplicated.dtypes == docs.dtypes
    )
    t.assert_colliding_columns_preserved(deduplicated)
    assert values(join.components(), "component_id") == [
        None,
        None,
        5,
        5,
        7,
        7,
        7,
        7,
        9,
        9,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    actual = JaccardJoin(t.documents(spark, rows)).components()
    assert values(actual) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
