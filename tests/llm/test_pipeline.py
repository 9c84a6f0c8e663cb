"""End-to-end tests for the corpus pipeline and predefined jobs, using a synthetic corpus."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from duecare.llm import queries
from duecare.llm.corpus import SCHEMAS
from duecare.sources.folders import materialize
from tests.comparing import values
from tests.llm import texts as t
from tests.test_query_plans import get_query_plan

JVM_ONLY_QUERIES = [
    queries.benchmark_leaks,
    queries.chat_perspectives,
    queries.secret_spans,
    queries.deduplicated_lines,
]
PYTHON_WORKER_QUERIES = [
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.token_round_trips,
    queries.token_budgets,
    queries.quality_scores,
    queries.quality_verdicts,
]


def write_corpus(spark, corpus_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    passage = "\n".join(t.generate_sentence(("line", n), 20) for n in range(4))
    benchmark_item = t.generate_sentence("item", 25)
    unique_text = t.generate_sentence("own", 40)
    texts = {
        n: t.generate_sentence(n, 60) + " nitwit blockhead" * (n < 20)
        for n in range(80)
    }
    texts |= {
        100: passage,
        101: passage,
        102: f"{unique_text}\n{passage}",
        103: texts[50] + " more",
        104: f"{t.generate_sentence('host', 500)} {benchmark_item}",
        105: None,
        106: "",
        None: t.generate_sentence("no id", 30),
    }
    labels = [(n, None, int(n < 20)) for n in range(80)]
    corpus_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_item)]
    )
    docs = t.with_colliding_columns(t.documents(spark, texts.items()))

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filters, [range(20), [101], [103], [104]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, corpus_dir), name)
        assert set(values(docs, "doc_id")) - set(values(filtered_df, "doc_id")) == set(
            removed_ids
        ), name
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
    assert values(docs.where("doc_id = 102"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]

    encoded_df = encode(spark, docs.withColumn("token_ids", F.lit("stale")), corpus_dir)
    assert values(encoded_df, "round_trip") == [True] * docs.count()
    assert values(encoded_df.where("n_tokens = 0"), "doc_id") == [105, 106]
    t.assert_colliding_columns_preserved(encoded_df)


def test_pipeline_retains_most_of_sample_corpus_without_duplicates(spark, sample_dir):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        700
        < encoded_df.count()
        == encoded_df.select("token_ids").distinct().count()
        < 900
    )
    assert encoded_df.where("NOT round_trip").isEmpty()


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    jobs = [corpus_pipeline.run, *JVM_ONLY_QUERIES, *PYTHON_WORKER_QUERIES]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(lambda job: job(spark, corpus_dir).collect(), jobs)) == [
            []
        ] * len(jobs)


@pytest.mark.parametrize("job", JVM_ONLY_QUERIES)
def test_plans_avoid_python_execution_and_cartesian_joins(
    spark, sample_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_query_plan(job(spark, sample_dir)))
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow|Pandas|ExistingRDD", "".join(plans)
    )


def test_jobs_run_without_package_on_workers_and_tolerate_task_retries(
    data_root, tmp_path
):
    """Run in a separate session where each task reading the join input fails its first attempt."""
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from pyspark import TaskContext
from duecare.llm import jaccard_join, queries
from duecare.session import build_session

def fails_once(batches):
    yield from batches
    assert TaskContext.get().attemptNumber(), "made-up loss of a task"

spark = build_session("local[2,2]", {{"spark.sql.shuffle.partitions": "2"}})
folder = {str(data_root / "sf0.001")!r}
docs = spark.read.parquet(folder + "/documents.parquet")
retried = jaccard_join.JaccardJoin(docs.mapInArrow(fails_once, docs.schema), 4, 0.85).components()
undisturbed = queries.near_duplicate_components(spark, folder)
assert sorted(retried.collect()) == sorted(undisturbed.collect())
for name in {[job.__name__ for job in PYTHON_WORKER_QUERIES]!r}:
    assert len(getattr(queries, name)(spark, folder).collect()) == docs.count()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()[-3_000:]
