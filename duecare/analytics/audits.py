"""Reconciliation checks across the ledger, gateway log, report, scheduler and conditions.

Datasets are compared with a union followed by one aggregation per key. Unlike an outer join, this
partially aggregates a hot key's rows within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.codes import MISSING_TEXT, PREGNANCY_DAYS
from duecare.functions.dates import (
    days_between,
    local_to_instant,
    extract_date_prefix,
    local_date,
    utc_date,
)
from duecare.functions.messages import DELIVERED, NAME_PARAMETER
from duecare.operators.as_of import with_latest_record
from duecare.operators.exclusions import filter_conditions_by_code
from duecare.operators.relational import lookup, union_by_name
from duecare.settings import RunSettings
from duecare.sources.ledger import logged_on, was_sent
from duecare.sources.report import is_live


def compute_control_totals(
    due_patients: DataFrame, gateway_log: DataFrame, report: DataFrame
) -> DataFrame:
    """Return a single row with the row counts of the cohort, gateway log and report.

    The cohort size is the sum of ``copies`` in ``due_patients``, which avoids expanding the cohort.
    """
    row_counts = union_by_name(
        due_patients.select(F.col("copies").alias("cohort_rows")),
        gateway_log.select(F.lit(1).alias("gateway_entries")),
        report.select(F.lit(1).alias("report_rows")),
    )
    return row_counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_counts.columns)
    )


def with_logged_flag(
    patients: DataFrame, gateway_log: DataFrame, name_key: str = NAME_PARAMETER
) -> DataFrame:
    """Add ``already_logged``: whether any log entry's ``name_key`` parameter is the patient's name.

    A null name matches a parameter that is present with a null value, but not an absent one.
    """
    contact_extra = F.col("contact_extra")
    # Wrap the join key in an array for null-safe equality.
    logged_names = (
        gateway_log.filter(F.map_contains_key(contact_extra, name_key))
        .select(
            F.array(contact_extra[name_key]).alias("sought"),
            F.lit(True).alias("already_logged"),
        )
        .distinct()
    )
    flagged = lookup(
        patients.withColumn("sought", F.array("name")), logged_names, "sought"
    )
    return flagged.fillna(False, ["already_logged"]).drop("sought")


def reconcile_ledger_with_gateway(
    ledger: DataFrame, gateway_log: DataFrame
) -> DataFrame:
    """Return send count mismatches between the ledger and gateway by day, template and name."""
    group_cols = ["send_day", "template", "name"]
    ledger_sends = (
        ledger.filter(was_sent())
        .distinct()
        .select(
            logged_on().cast("string").alias("send_day"), "template", "name", "status"
        )
    )
    gateway_sends = (
        gateway_log.withColumnsRenamed(
            {"template_id": "template", "customer_name": "name"}
        )
        .select(*group_cols, "broadcast_id")
        .dropna()
        .distinct()
    )
    counts = (
        union_by_name(ledger_sends, gateway_sends)
        .filter(F.col("name") != MISSING_TEXT)
        .groupBy(group_cols)
        .agg(
            F.count("status").alias("ledger_sent"),
            F.count("broadcast_id").alias("gateway_sent"),
        )
    )
    verdict = (
        F.when(F.col("gateway_sent") == 0, "ledger_only")
        .when(F.col("ledger_sent") == 0, "gateway_only")
        .otherwise("count_differs")
    )
    return counts.filter("ledger_sent != gateway_sent").withColumn("verdict", verdict)


def reconcile_ledger_with_report(
    ledger: DataFrame, report: DataFrame, template_id: str
) -> DataFrame:
    """Return count mismatches between the ledger and a template's report by day and patient."""
    ledger_rows = (
        ledger.filter(F.col("template") == template_id)
        .distinct()
        .withColumns({"run_day": logged_on().cast("string"), "ledger": was_sent()})
    )
    report_rows = report.filter(is_live()).select(
        extract_date_prefix(F.col("reported_at")).alias("run_day"),
        "patient_id",
        F.col("status").eqNullSafe(str(DELIVERED)).alias("report"),
    )
    sides = ("ledger", "report")
    return (
        union_by_name(ledger_rows, report_rows)
        .filter(
            F.col("run_day").isNotNull() & ~F.col("patient_id").isin("", MISSING_TEXT)
        )
        .groupBy("run_day", "patient_id")
        .agg(
            *(F.count(side).alias(f"{side}_rows") for side in sides),
            *(F.count_if(side).alias(f"{side}_sent") for side in sides),
        )
        .filter("ledger_rows != report_rows OR ledger_sent != report_sent")
    )


def reconcile_triggers_with_ledger(
    triggers: DataFrame, ledger: DataFrame, settings: RunSettings
) -> DataFrame:
    """Report, for each calendar day, whether the job was triggered and wrote to the ledger."""
    trigger_rows = triggers.select(
        local_date(F.col("published_at"), settings.time_zone).alias("local_date"),
        "trigger_id",
    )
    ledger_rows = ledger.filter(F.col("template") == settings.template_id).withColumn(
        "local_date", logged_on()
    )
    epoch_day = F.unix_date("local_date")
    date_spine = (
        trigger_rows.select("local_date")
        .union(ledger_rows.select("local_date"))
        .agg(F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(F.date_from_unix_date("day").alias("local_date"))
    )
    counts = (
        union_by_name(
            date_spine,
            trigger_rows,
            ledger_rows.distinct().select("local_date", "status"),
        )
        .groupBy("local_date")
        .agg(
            F.count_distinct("trigger_id").alias("trigger_count"),
            F.count("trigger_id").alias("deliveries"),
            F.count("status").alias("ledger_rows"),
        )
    )
    has_trigger = F.col("trigger_count") > 0
    has_output = F.col("ledger_rows") > 0
    verdict = (
        F.when(has_trigger & has_output, "ran")
        .when(has_trigger, "no_output")
        .when(has_output, "untriggered")
    )
    return counts.withColumn("verdict", verdict.otherwise("missed"))


def find_sends_to_excluded_patients(
    ledger: DataFrame, conditions: DataFrame, settings: RunSettings
) -> DataFrame:
    """Find reminders sent to patients who already had an excluding condition on record."""
    excluding_conditions = filter_conditions_by_code(
        conditions, settings.excluding_codes
    ).select(
        "identifier",
        F.col("last_updated").alias("at"),
        # The maximum struct is the latest record, with ties broken by the smallest id.
        F.struct(
            "last_updated", F.bitwise_not("condition_id").alias("tie"), "condition_id"
        ).alias("record"),
    )
    sends = ledger.filter(was_sent()).select(
        "identifier",
        "template",
        "logged_at",
        local_to_instant(F.col("logged_at"), settings.time_zone).alias("at"),
    )
    # Nearly all sends precede the patient's first exclusion, so filter those out before sorting.
    first_exclusions = excluding_conditions.groupBy("identifier").agg(
        F.min("at").alias("since")
    )
    candidate_sends = lookup(sends, first_exclusions, "identifier", "inner").filter(
        "since <= at"
    )
    updated_on = utc_date(F.col("record.last_updated"))
    return (
        with_latest_record(
            candidate_sends.drop("since").distinct(), excluding_conditions, "identifier"
        )
        .select(
            "identifier",
            "template",
            "logged_at",
            "record.condition_id",
            "record.last_updated",
            days_between(logged_on(), updated_on).alias("days_since"),
        )
        .filter(F.col("days_since") < PREGNANCY_DAYS)
    )
