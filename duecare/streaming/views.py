"""Streaming transformations whose results are independent of arrival order and batch boundaries.

Records can arrive days or weeks late and none may be dropped, so no watermarks are used. Each
view limits its state to the few columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.analytics.visits import ATTENDANCE_DAYS, visits
from duecare.codes import EXCLUDING_CODES, PREGNANCY_DAYS
from duecare.functions.dates import utc_date
from duecare.functions.messages import request_failed
from duecare.functions.text import fingerprint
from duecare.operators import staging
from duecare.operators.contacts import is_empty, explode_match_keys
from duecare.operators.estimates import ESTIMATE_COLUMNS
from duecare.operators.exclusions import filter_conditions_by_code
from duecare.operators.relational import union_by_name
from duecare.settings import RunSettings
from duecare.sources.gateway_log import parse_log_entries
from duecare.sources.ledger import logged_on, explode_suppression_keys, was_sent


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine and would
    shuffle all copies of a hot row to one task, so each Arrow batch is deduplicated first. This
    adds a round trip through Python and only pays off when many of the rows are duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def aggregate_highest_estimates(
    observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the highest estimate so far for each identifier, with its stage.

    Estimates outside the trimester ranges are retained with a trimester of 0 or -1. They overwrite
    the stored row and prevent a lower, late-arriving estimate from reinstating the patient.
    """
    fields = [name for name in ESTIMATE_COLUMNS if name != "identifier"]
    ranked = staging.get_candidate_estimates(observations, settings).select(
        "identifier",
        F.struct(*fields).alias("estimate"),
        staging.estimate_sort_key().alias("rank"),
    )
    highest = ranked.groupBy("identifier").agg(
        F.min_by("estimate", "rank").alias("winner")
    )
    return staging.with_stage(highest.select("identifier", "winner.*"))


def build_exclusion_register(
    conditions: DataFrame, codes: Sequence[str] = EXCLUDING_CODES
) -> DataFrame:
    """Return the identifiers and phone strings excluded by conditions, with their end dates."""
    excluding_conditions = filter_conditions_by_code(
        conditions.filter(~is_empty("telecoms")), codes
    )
    register = (
        explode_match_keys(excluding_conditions)
        .groupBy("key_kind", "key_value")
        .agg(
            F.min("last_updated").alias("first_updated"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    last_day = F.date_add(utc_date(F.col("last_updated")), PREGNANCY_DAYS - 1)
    return register.withColumn("excluded_through", last_day)


def build_suppression_entries(ledger: DataFrame) -> DataFrame:
    """Return the keys suppressed by the once-a-day rule, per template and day."""
    keys = explode_suppression_keys(ledger)
    return deduplicate_stream(
        keys.select("template", "local_date", "key_kind", "key_value")
    )


def count_daily_broadcasts(responses: DataFrame) -> DataFrame:
    """Count broadcasts per day and template, deduplicating across overlapping log responses."""
    entries = parse_log_entries(responses).select(
        "send_day", "template_id", "broadcast_id"
    )
    broadcasts = entries.dropna(subset=["send_day", "broadcast_id"]).dropDuplicates()
    return broadcasts.groupBy("send_day", "template_id").agg(
        F.count("*").alias("broadcasts")
    )


def compute_windowed_failure_rates(
    replies: DataFrame,
    duration: str,
    slide: str,
    min_replies: int,
    max_failure_rate: float,
) -> DataFrame:
    """Compute the request failure rate over sliding windows and flag outages."""
    # A body can be an entire error page, so deduplicate on a hash of the remaining columns.
    digest = fingerprint("message_key", "attempt", "to_number", "http_status", "detail")
    outcomes = replies.select(
        "replied_at",
        request_failed(F.col("http_status")).alias("failed"),
        F.unhex(digest).alias("digest"),
    )
    counts = (
        outcomes.dropDuplicates()
        .groupBy(F.window("replied_at", duration, slide))
        .agg(F.count("*").alias("replies"), F.count_if("failed").alias("failures"))
    )
    rate = F.col("failures") / F.col("replies")
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "replies",
        "failures",
        rate.alias("failure_rate"),
        ((F.col("replies") >= min_replies) & (rate > max_failure_rate)).alias("outage"),
    )


def match_visits_to_reminders(
    ledger: DataFrame,
    observations: DataFrame,
    within_days: int = ATTENDANCE_DAYS,
    period_days: int = 64,
) -> DataFrame:
    """Match delivered reminders to subsequent visits, regardless of which record arrives first.

    The streams are unioned and aggregated by identifier and send-date period. The state holds only
    distinct days, so it stays small even for a placeholder identifier. A stream-stream join would
    buffer every row in two state stores and has no map-side combine.
    """

    def to_period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / period_days)

    reminders = ledger.filter(was_sent() & F.col("identifier").isNotNull()).select(
        "identifier",
        to_period(logged_on()).alias("period"),
        F.struct("template", logged_on().alias("send_date")).alias("reminder"),
    )
    send_periods = F.sequence(
        *(to_period(F.date_sub("visit_date", n)) for n in (within_days, 1))
    )
    visits_by_period = visits(observations, "identifier").select(
        "identifier", F.explode(send_periods).alias("period"), "visit_date"
    )
    periods = (
        union_by_name(reminders, visits_by_period)
        .groupBy("identifier", "period")
        .agg(
            F.collect_set("reminder").alias("sent"),
            F.collect_set("visit_date").alias("visited"),
        )
    )

    def days_since_send(day: Column) -> Column:
        return F.datediff(day, "send_date")

    matched_visits = F.filter(
        "visited", lambda day: days_since_send(day).between(1, within_days)
    )
    return (
        periods.select("identifier", F.inline("sent"), "visited")
        .select(
            "identifier",
            "template",
            "send_date",
            F.explode(matched_visits).alias("visit_date"),
        )
        .withColumn("days_after", days_since_send(F.col("visit_date")))
    )
