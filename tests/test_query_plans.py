"""Test the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import io
import re
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.operators import exclusions
from duecare.plans import cohort, delivery, ingest, messaging, records
from duecare.plans.defaults import EXTRACT_RUN
from duecare.sources import exports
from tests import builders as b
from tests.comparing import values


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def find_table_scans(plan_text: str, table: str) -> list[str]:
    return [block for block in plan_text.split("\n\n") if f"/{table}.parquet]" in block]


def get_scanned_tables(df: DataFrame) -> list[str]:
    """Return the table name of each executed scan. Reused exchanges are leaves, so scans count once."""
    tables = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            path = node.relation().location().rootPaths().head()
            tables.append(path.getName().removesuffix(".parquet"))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return tables


@contextmanager
def configured(spark, conf: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with configured(spark, conf):
        yield


@pytest.mark.parametrize(
    "plan", [cohort.due_cohort, cohort.all_campaigns_cohort, cohort.district_caseload]
)
def test_cohort_queries_scan_once_and_rank_before_shuffle(spark, sample_dir, plan):
    plan_text = get_query_plan(plan(spark, sample_dir))
    assert len(find_table_scans(plan_text, "observations")) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan_text)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan_text = get_query_plan(cohort.due_cohort(spark, sample_dir))
    (observations_scan,) = find_table_scans(plan_text, "observations")
    assert "GreaterThanOrEqual(last_visit_date,2024)" in observations_scan
    assert (
        "last_updated" not in observations_scan
        and "observation_id" not in observations_scan
    )
    assert all(
        "GreaterThanOrEqual(last_updated" in scan
        for scan in find_table_scans(plan_text, "conditions")
    )
    for scan in find_table_scans(plan_text, "send_ledger"):
        assert (
            "EqualTo(template,tpl-anc)" in scan
            and "GreaterThanOrEqual(logged_at" in scan
        )
        assert "status" not in scan


@pytest.mark.parametrize(
    "plan",
    [
        cohort.all_campaigns_cohort,
        cohort.exclusion_audit,
        cohort.late_record_misses,
        cohort.overdue_patients,
        cohort.reminder_calendar,
        cohort.shadowed_patients,
        delivery.message_payloads,
        messaging.gateway_name_check,
        messaging.ledger_daily_trend,
        messaging.missed_run_days,
        messaging.reply_attribution,
        messaging.run_totals,
        messaging.sent_after_exclusion,
        records.pregnancy_episodes,
    ],
)
def test_no_nested_loop_joins_or_python_udfs(spark, sample_dir, plan):
    plan_text = get_query_plan(plan(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan_text)


@pytest.mark.parametrize("plan", [cohort.due_cohort, ingest.observation_readings])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, plan):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(plan(spark, sample_dir), "codegen"),
        )
    assert max(map(int, sizes)) < 8_000


def test_hot_phone_key_triggers_skew_join(spark, like_a_cluster):
    row_id = F.col("id")
    patients = spark.range(0, 90_000, numPartitions=16).select(
        row_id.cast("string").alias("identifier"),
        F.when(row_id % 3 == 0, "filler")
        .otherwise(row_id.cast("string"))
        .alias("telecom"),
    )
    matched = exclusions.with_matches(
        patients, exclusions.union_exclusions(patients.where("identifier LIKE '%0'"))
    )
    per_phone = matched.groupBy("telecom").agg(F.sum("copies").alias("copies"))

    assert sum(row.copies for row in per_phone.collect()) == 54_000
    assert "SortMergeJoin(skew=true) [telecom" in get_query_plan(per_phone, "simple")


def test_identifier_and_telecom_keys_do_not_cross_match(spark):
    schema = "identifier string, telecom string"
    today = F.lit(EXTRACT_RUN.today)
    template = F.lit("t")
    patients = spark.createDataFrame(
        [("0811", "X"), ("X", "0822"), ("Y", "0811")], schema
    )
    patients = patients.withColumns({"run_date": today, "template_id": template})
    exclusions_df = exclusions.union_exclusions(
        spark.createDataFrame([("X", "0811")], schema)
    )
    exclusions_df = exclusions_df.withColumns(
        {"first_day": today, "last_day": today, "template": template}
    )
    for match_fn in (exclusions.with_matches, exclusions.with_matches_per_run):
        actual = values(match_fn(patients, exclusions_df), "identifier", "copies")
        assert actual == [("0811", 1), ("X", 0), ("Y", 0)]


def find_shuffle_exchanges(plan_text: str) -> list[str]:
    return [
        block
        for block in plan_text.split("\n\n")
        if re.match(r"\n?\(\d+\) Exchange", block)
    ]


def test_identifier_counts_are_shuffled_once(spark, sample_dir, like_a_cluster):
    plan_text = get_query_plan(cohort.due_cohort(spark, sample_dir), "simple")
    assert (
        plan_text.count("Exchange hashpartitioning(identifier") == 1
    ), "only the estimates"


@pytest.mark.parametrize("plan", [cohort.due_cohort, cohort.all_campaigns_cohort])
def test_both_join_keys_share_one_scan_of_conditions_and_ledger(
    spark, sample_dir, plan
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = plan(spark, sample_dir)
        df.collect()
    assert sorted(get_scanned_tables(df)) == [
        "conditions",
        "observations",
        "send_ledger",
    ]


def test_campaigns_are_bound_as_literals(spark, sample_dir):
    plan_text = get_query_plan(cohort.all_campaigns_cohort(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(last_visit_date,20"
        in find_table_scans(plan_text, "observations")[0]
    )
    assert not find_table_scans(plan_text, "campaigns")


def test_readings_shuffle_json_only_after_bitmap_filter(
    spark, sample_dir, like_a_cluster
):
    readings = ingest.observation_readings(spark, sample_dir)
    assert (
        sum(
            "components" in shuffle
            for shuffle in find_shuffle_exchanges(get_query_plan(readings))
        )
        == 1
    )
    upstream_plan = re.split(
        "Exchange hash.*components", get_query_plan(readings, "simple")
    )[1]
    assert "LeftSemi" in upstream_plan.split("FileScan")[0]


@pytest.mark.parametrize(
    "plan", [ingest.observation_upsert, ingest.gateway_day_parameters]
)
def test_reads_without_any_shuffle(spark, sample_dir, like_a_cluster, plan):
    assert "Exchange" not in get_query_plan(plan(spark, sample_dir))


def test_cohort_queries_read_only_recent_and_future_month_partitions(spark, tmp_path):
    days = ["2023-05-01", "2023-12-28", "2024-01-12", "2024-3-1", "free text"]
    rows = [b.observation(day, last_visit_date=day) for day in days]
    campaigns = [{"template_id": "t", "channel_id": "c", "lookback_weeks": 4}]
    unpartitioned_dir = b.write_tables(
        tmp_path / "flat", observations=rows, campaigns=campaigns
    )
    export_df = b.table(spark, "observations", rows)
    export_df.withColumnsRenamed(exports.OBSERVATION_EXPORT_NAMES).write.parquet(
        f"{tmp_path}/export"
    )
    table_path = tmp_path / "loaded" / "observations.parquet"
    exports.load_observations(spark, f"{tmp_path}/export", str(table_path))
    data_dirs = f"{table_path.parent},{unpartitioned_dir}"

    with pytest.raises(Exception, match="unreadable visit date 'free text'"):
        cohort.due_cohort(spark, data_dirs, replace(EXTRACT_RUN, strict=True)).collect()

    # Corrupt the files in partitions that should be pruned, so reading them fails the test.
    pruned_files = [
        *table_path.glob("*/*=2023-05-01/part-*"),
        *table_path.glob("*/*=quarantine/part-*"),
    ]
    assert len(pruned_files) == 2
    for file in pruned_files:
        file.write_text("not Parquet")
    expected = {
        cohort.due_cohort: 2,
        cohort.all_campaigns_cohort: 3,
        delivery.reminder_run: 2,
    }
    for plan, patient_count in expected.items():
        actual = values(plan(spark, data_dirs))
        assert (
            actual == values(plan(spark, unpartitioned_dir))
            and len(actual) == patient_count
        )
