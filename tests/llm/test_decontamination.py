"""Tests for the containment search against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
import regex

from duecare.llm import decontamination
from duecare.llm.decontamination import ContainmentSearch
from duecare.llm.queries import benchmark_leaks
from tests.comparing import values
from tests.llm import texts as t


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None, width: int) -> set:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    widths = {
        text: max(n for n in range(6) if get_shingles(text, n)) for _, text in items
    }
    item_shingles = [
        (item_id, n, get_shingles(text, n))
        for item_id, text in items
        if (n := widths[text])
    ]
    leaks = []
    for doc_id, text in rows:
        doc_shingles = {
            width: get_shingles(text, width)
            for width in {width for _, width, _ in item_shingles}
        }
        overlaps = (
            (item_id, len(doc_shingles[width] & shingles), len(shingles))
            for item_id, width, shingles in item_shingles
        )
        leaks += [
            (doc_id, item_id, n) for item_id, n, size in overlaps if 5 * n >= 4 * size
        ]
    return t.sort_nulls_first(leaks)


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_matches_brute_force_across_item_and_document_sizes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_HASHES", broadcast_limit)
    rng = random.Random(2)
    items = [
        (n, t.generate_sentence(("item", n), n))
        for n in (2, 4, 5, 6, 9, 14, 24, 54, 104, 1_004)
    ]
    texts = [
        *t.EDGE_CASE_TEXTS,
        f"{t.generate_sentence('huge', 200_000)} {items[4][1].upper()}!",
    ]
    for n in range(200):
        words = rng.choice(items)[1].split()
        excerpt = words[
            : round(4 + (len(words) - 4) * rng.choice([0.5, 0.79, 0.8, 0.9, 1]))
        ]
        padding = t.generate_words(n, rng.choice([0, 10, 300, 3_000]))
        texts.append(", ".join([*padding[:5], *excerpt, *padding[5:]]))
    rows = list(enumerate(texts))
    items = [*items, (0, None), (1, " ... ")]

    actual = ContainmentSearch().matches(
        t.documents(spark, rows), benchmark(spark, items)
    )
    expected = brute_force_leaks(rows, items)
    assert values(actual, "doc_id", "item_id", "n_shared") == expected
    assert 100 < len(expected) < 190


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    items = values(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    actual = values(benchmark_leaks(spark, sample_dir), "doc_id", "item_id", "n_shared")
    assert actual and actual == brute_force_leaks(rows, items)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, t.generate_sentence(n, 40)) for n in range(5_000)]
    docs = t.documents(spark, [(1, "\n".join(text for _, text in items))])
    actual = ContainmentSearch().matches(docs, benchmark(spark, items))
    assert values(actual, "item_id", "containment") == [(n, 1.0) for n, _ in items]


def test_shared_instruction_alone_generates_no_candidate_pairs(spark, monkeypatch):
    instruction = t.generate_sentence("instruction", 30)
    find_candidates = decontamination._candidates
    counts = []
    items = [(n, f"{instruction} {t.generate_sentence(n, 20)}") for n in range(200)]
    rows = [
        (n, f"{instruction} {t.generate_sentence(n, 20)} and more")
        for n in range(195, 400)
    ]

    def candidates_spy(texts, index):
        counts.append(find_candidates(texts, index).count())
        return find_candidates(texts, index)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    actual = ContainmentSearch().matches(
        t.documents(spark, rows), benchmark(spark, items)
    )
    assert values(actual, "doc_id", "item_id") == [
        (n, n) for n in range(195, 200)
    ] and counts == [5]


def test_handles_null_ids_duplicate_ids_and_colliding_columns(spark):
    item_text = t.generate_sentence("item", 20)
    clean_text = t.generate_sentence("clean", 20)
    rows = [
        (None, item_text),
        (None, clean_text),
        (1, item_text),
        (1, item_text),
        (1, clean_text),
        (2, None),
    ]
    docs = t.with_colliding_columns(t.documents(spark, rows))
    items = benchmark(spark, [(None, item_text), (None, item_text)])

    actual = ContainmentSearch().matches(docs, items)
    assert values(actual) == [(None, None, 16, 1.0), (1, None, 16, 1.0)]
    clean_docs = ContainmentSearch().clean_documents(docs, items)
    assert values(clean_docs, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
    ]
    t.assert_colliding_columns_preserved(clean_docs)


def test_empty_benchmark_removes_no_documents(spark):
    docs = t.documents(spark, enumerate(t.EDGE_CASE_TEXTS))
    assert values(
        ContainmentSearch().clean_documents(docs, benchmark(spark, []))
    ) == values(docs)
