"""Test line deduplication against a sequential reference implementation, using synthetic text."""

from __future__ import annotations

import random

from duecare.llm.line_dedup import remove_repeated_lines, apply_line_dedup
from duecare.llm.queries import deduplicated_lines
from tests.comparing import values
from tests.llm import texts as t


def deduplicate_sequentially(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        content_lines = [
            (n, line.strip(" \t\x0b\x0c\r")) for n, line in enumerate(lines)
        ]
        content_lines = [(n, line) for n, line in content_lines if line]
        for start in range(len(content_lines) - window_size + 1):
            indices, contents = zip(*content_lines[start : start + window_size])
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append((doc_id, text and deduped_text, len(removed_indices)))
    return results


def test_matches_reference_on_random_repetitive_texts(spark):
    rng = random.Random(1)
    lines = [*"abcdef", " a\r", "", " ", "ab", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    rows = list(enumerate([*texts, *t.EDGE_CASE_TEXTS, "same\n" * 50_000]))
    rng.shuffle(rows)
    result_df = remove_repeated_lines(t.documents(spark, rows))
    assert values(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == deduplicate_sequentially(rows)


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = values(
        deduplicated_lines(spark, sample_dir), "doc_id", "text", "n_removed_lines"
    )
    assert actual == deduplicate_sequentially(rows) and any(
        removed for *_, removed in actual
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    texts = ["a b c d", "x y z", "new a b c d x y z kept b c d"]
    rows = [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    last_doc = (
        remove_repeated_lines(t.documents(spark, rows)).filter("doc_id = 2").first()
    )
    assert (last_doc.text, last_doc.removed_spans) == ("new\nkept", [(1, 7), (9, 11)])


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    rows = [(None, "a\nb\nc\nrest"), (3, "a\nb\nc"), (3, "a\nb\nc"), (4, "a\nb\nc\n ")]
    docs = t.with_colliding_columns(t.documents(spark, [*rows, (5, ""), (6, None)]))
    deduped_df = apply_line_dedup(docs)
    expected = [
        (None, "rest", 4),
        *[(3, "a\nb\nc", 5)] * 2,
        (5, "", 0),
        (6, None, None),
    ]
    assert (
        values(deduped_df, "doc_id", "text", "n_chars") == expected
        and deduped_df.dtypes == docs.dtypes
    )
    t.assert_colliding_columns_preserved(deduped_df)
