"""Resolve message delivery outcomes and convert them to ledger and report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.delivery.outbox import OUTBOX_SCHEMA
from duecare.functions import messages
from duecare.functions.dates import timestamp_ntz_literal
from duecare.functions.messages import DELIVERED, UNDELIVERED
from duecare.functions.phones import join_phones
from duecare.settings import RunSettings
from duecare.sources.ledger import LEDGER_COLUMNS
from duecare.sources.report import REPORT_CELLS

OUTCOME_SCHEMA = f"""
    {OUTBOX_SCHEMA}, attempts int, last_mobile string, final_status int, ledger_status string
"""


def resolve_message_outcomes(replies: DataFrame) -> DataFrame:
    """Return one outcome per message from raw replies, which may be missing, late or duplicated.

    Keeps the latest reply for each attempt. The fallback determines the outcome only if the first
    attempt was undelivered or has no reply.
    """
    reply = F.struct(
        (-F.unix_micros("replied_at")).alias("age"),
        messages.parse_reply_status(F.col("http_status"), F.col("detail")).alias(
            "status"
        ),
        "to_number",
        "replied_at",
        "attempt",
    )
    latest_replies = (
        replies.filter(F.col("attempt").isin(1, 2))
        .select("message_key", "attempt", reply.alias("reply"))
        .groupBy("message_key")
        .agg(
            F.min(F.when(F.col("attempt") == 1, F.col("reply"))).alias("first"),
            F.min(F.when(F.col("attempt") == 2, F.col("reply"))).alias("second"),
        )
    )
    first_is_final = F.col("first.status") != UNDELIVERED
    final_reply = F.when(first_is_final, F.col("first")).otherwise(
        F.coalesce("second", "first")
    )
    status = F.col("final.status")
    return latest_replies.withColumn("final", final_reply).select(
        "message_key",
        F.col("first.status").alias("first_status"),
        F.col("final.attempt").alias("final_attempt"),
        status.alias("final_status"),
        "final.to_number",
        "final.replied_at",
        messages.ledger_status(status).alias("ledger_status"),
        messages.status_label(status.cast("string")).alias("status_label"),
    )


def build_live_outcomes(outbox: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``attempts``, ``last_mobile``, ``final_status`` and ``ledger_status`` to the outbox."""
    resolved_df = resolve_message_outcomes(replies).select(
        "message_key", "final_attempt", "final_status"
    )
    return _with_outcome_columns(outbox.join(resolved_df, "message_key", "left"))


def build_dry_run_outcomes(outbox: DataFrame, settings: RunSettings) -> DataFrame:
    """Simulate outcomes for test mode: all attempts succeed if a test number is set, else all fail.

    Nothing is sent, so ``attempts`` is 0 and ``ledger_status`` is null.
    """
    status = DELIVERED if settings.test_number else UNDELIVERED
    uses_fallback = F.lit(status == UNDELIVERED) & (F.col("mobile2") != "")
    contactable = F.col("contactable")
    outcome_columns = {
        "final_attempt": F.when(uses_fallback, 2).when(contactable, 1),
        "final_status": F.when(contactable, status),
    }
    dry_run_overrides = {
        "attempts": F.lit(0),
        "ledger_status": F.lit(None).cast("string"),
    }
    return _with_outcome_columns(outbox.withColumns(outcome_columns)).withColumns(
        dry_run_overrides
    )


def ledger_rows(outcomes: DataFrame, settings: RunSettings) -> DataFrame:
    """Build one ledger row per patient, including failed deliveries and unreachable patients."""
    derived_columns = {
        "mobile_no": join_phones(F.col("mobile"), F.col("mobile2")),
        "template": F.lit(settings.template_id),
        "status": F.col("ledger_status"),
        "logged_at": timestamp_ntz_literal(settings.wall_clock),
    }
    return outcomes.withColumns(derived_columns).select(*LEDGER_COLUMNS)


def report_rows(outcomes: DataFrame, settings: RunSettings) -> DataFrame:
    """Build one report row per patient, showing the last phone number attempted."""
    derived_columns = {
        "reported_at": F.lit(
            settings.wall_clock.isoformat(sep=" ", timespec="seconds")
        ),
        "mobile": F.col("last_mobile"),
        "status": F.coalesce(
            F.col("final_status").cast("string"), F.lit(messages.NOT_EXECUTED)
        ),
        "mode": F.lit(messages.TEST_MODE if settings.testing else None),
    }
    string_columns = (F.col(name).cast("string") for name in (*REPORT_CELLS, "mode"))
    return outcomes.withColumns(derived_columns).select(*string_columns)


def _with_outcome_columns(resolved_df: DataFrame) -> DataFrame:
    attempt = F.col("final_attempt")
    last_mobile = F.when(attempt == 2, F.col("mobile2")).when(
        attempt == 1, F.col("mobile")
    )
    outcome_columns = {
        "attempts": F.coalesce(attempt, F.lit(0)),
        "last_mobile": last_mobile.otherwise(""),
        "ledger_status": messages.ledger_status(F.col("final_status")),
    }
    return resolved_df.withColumns(outcome_columns).drop("final_attempt")
