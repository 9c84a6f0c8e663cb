"""Reminder delivery metrics computed from the ledger and gateway replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecare.codes import MISSING_TEXT
from duecare.functions.dates import local_date
from duecare.functions.messages import DELIVERED, FAILED, NO_NUMBER, SENT, UNDELIVERED
from duecare.functions.text import nullify_placeholders
from duecare.operators.relational import lookup
from duecare.settings import DEFAULT_TIME_ZONE
from duecare.sources.ledger import (
    logged_on,
    has_patient_id,
    explode_suppression_keys,
    was_sent,
)

_OUTCOMES = {"sent": SENT, "failed": FAILED, "no_number": NO_NUMBER}


def compute_daily_trend(ledger: DataFrame) -> DataFrame:
    """Compute outcome counts and the rolling 7-day delivery rate per template and calendar day."""
    count_exprs = {"handled": F.count("*")} | {
        name: F.count_if(F.col("status") == status)
        for name, status in _OUTCOMES.items()
    }
    active_days = (
        ledger.distinct()
        .groupBy("template", logged_on().alias("day"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    # Fill date gaps: each active day generates zero-count rows up to the next active day.
    template_window = Window.partitionBy("template")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(template_window.orderBy("day")), 1), "day"
    )
    is_active = F.col("offset") == 0
    all_days = (
        active_days.withColumn("until", fill_end_date)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
        )
        .select(
            "template",
            F.date_add("day", "offset").alias("local_date"),
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ),
        )
    )
    date_window = template_window.orderBy("local_date")
    rolling_window = date_window.rowsBetween(-6, 0)
    return all_days.withColumns(
        {
            "sent_rate_7d": F.try_divide(
                F.sum("sent").over(rolling_window),
                F.sum("handled").over(rolling_window),
            ),
            "sent_to_date": F.sum("sent").over(date_window),
        }
    )


def find_duplicate_sends(ledger: DataFrame) -> DataFrame:
    """Find identifiers and telecom values sent the same template more than once in a day."""
    sends_by_key = explode_suppression_keys(ledger.filter(was_sent()).distinct())
    return (
        sends_by_key.filter(~F.col("key_value").isin("", MISSING_TEXT))
        .groupBy("template", "local_date", "key_kind", "key_value")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(
                nullify_placeholders(F.col("patient_id"), MISSING_TEXT)
            ).alias("patients"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .filter(F.col("messages") > 1)
    )


def find_unreached_patients(ledger: DataFrame, min_undelivered: int = 3) -> DataFrame:
    """Find patients with at least ``min_undelivered`` undelivered reminders since the last delivery."""
    patient_rows = ledger.filter(has_patient_id())
    last_sent = (
        patient_rows.filter(was_sent())
        .groupBy("patient_id")
        .agg(F.max("logged_at").alias("last_sent_at"))
    )
    undelivered = lookup(
        patient_rows.filter(~was_sent()).distinct(), last_sent, "patient_id"
    ).filter("last_sent_at IS NULL OR logged_at > last_sent_at")
    return (
        undelivered.groupBy("patient_id")
        .agg(
            F.count("*").alias("misses"),
            F.count_if(F.col("status") == NO_NUMBER).alias("no_number"),
            F.min("logged_at").alias("first_miss_at"),
            F.max("logged_at").alias("last_miss_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.max(F.struct("logged_at", "mobile_no"))["mobile_no"].alias("mobile_no"),
        )
        .filter(F.col("misses") >= min_undelivered)
    )


def compute_fallback_rates(
    outcomes: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Compute primary number failures and the fallback number's success rate per local day."""
    first_status = F.col("first_status")
    used_fallback = F.col("final_attempt") == 2
    counts = outcomes.groupBy(
        local_date(F.col("replied_at"), time_zone).alias("local_date")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(first_status == DELIVERED).alias("first_ok"),
        F.count_if(first_status == UNDELIVERED).alias("first_failed"),
        F.count_if(~first_status.isin(DELIVERED, UNDELIVERED)).alias("first_refused"),
        F.count_if(used_fallback).alias("fallbacks"),
        F.count_if(used_fallback & (F.col("final_status") == DELIVERED)).alias(
            "rescued"
        ),
    )
    return counts.withColumns(
        {
            "rescue_rate": F.try_divide("rescued", "fallbacks"),
            "delivery_rate": (F.col("first_ok") + F.col("rescued")) / F.col("messages"),
        }
    )


def estimate_monthly_reach(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct patients and phones per template and month; a null month is the total.

    The monthly HyperLogLog sketches are merged for the total, so the ledger is read once. With
    ``2 ** precision`` registers the standard error is about 0.8% at the default precision.
    """
    sketch_inputs = {
        "patients": nullify_placeholders(F.col("identifier"), "", MISSING_TEXT),
        "phones": nullify_placeholders(F.col("mobile_no"), ""),
    }
    monthly_sketches = (
        ledger.filter(was_sent())
        .groupBy("template", F.trunc(logged_on(), "month").alias("send_month"))
        .agg(
            F.count("*").alias("messages"),
            *(
                F.hll_sketch_agg(value, precision).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    group_cols = ["template", "send_month"]
    return monthly_sketches.groupingSets([group_cols, ["template"]], *group_cols).agg(
        F.sum("messages").alias("messages"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
