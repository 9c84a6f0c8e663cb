"""Match gateway replies to ledger rows by phone number and time, as the ledger has no message key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.delivery.outcomes import resolve_message_outcomes
from duecare.functions.dates import local_to_instant
from duecare.functions.phones import format_dial_number
from duecare.operators.as_of import with_following_records
from duecare.settings import RunSettings

_LEDGER_COLUMN_MAP = {
    "patient_id": "patient_id",
    "template": "template",
    "ledger_status": "status",
    "logged_at": "logged_at",
}


def attribute_messages(
    replies: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Match each message to its earliest candidate ledger row and add a ``verdict``.

    ``candidates`` counts the distinct ledger rows that list the phone number of the message's first
    reply and were logged at that reply or up to ``tolerance_seconds`` later. With no candidate, the
    verdict is ``unrecorded``. Otherwise it is ``agrees`` if the ledger and gateway statuses match,
    and ``differs`` if they don't.
    """
    first_reply = F.min(F.struct("replied_at", "to_number"))
    messages = (
        replies.filter(F.col("attempt").isin(1, 2))
        .groupBy("message_key")
        .agg(
            first_reply["to_number"].alias("to_number"),
            first_reply["replied_at"].alias("at"),
        )
        .join(
            resolve_message_outcomes(replies).select("message_key", "ledger_status"),
            "message_key",
        )
        .withColumnRenamed("ledger_status", "gateway_status")
    )
    dial_numbers = F.transform(
        F.split("mobile_no", " "),
        lambda number: format_dial_number(number, settings.country_code),
    )
    ledger_by_number = ledger.distinct().select(
        F.explode(F.array_distinct(F.array_compact(dial_numbers))).alias("to_number"),
        local_to_instant(F.col("logged_at"), settings.time_zone).alias("at"),
        F.struct(
            F.isnull("patient_id").alias("anonymous"), *_LEDGER_COLUMN_MAP.values()
        ).alias("record"),
    )
    verdict = (
        F.when(F.col("records") == 0, "unrecorded")
        .when(F.col("record.status") == F.col("gateway_status"), "agrees")
        .otherwise("differs")
    )
    return with_following_records(
        messages, ledger_by_number, "to_number", tolerance_seconds
    ).select(
        "message_key",
        "to_number",
        F.col("at").alias("first_reply_at"),
        "gateway_status",
        F.col("records").alias("candidates"),
        *(
            F.col("record")[field].alias(name)
            for name, field in _LEDGER_COLUMN_MAP.items()
        ),
        verdict.alias("verdict"),
    )
