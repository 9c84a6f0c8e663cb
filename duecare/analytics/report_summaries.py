"""Summaries of the programme report. Rows from test runs are always excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.functions.messages import DELIVERED, NOT_EXECUTED, UNDELIVERED
from duecare.sources.report import is_live, report_month

_PIVOT_STATUSES = {
    "success": str(DELIVERED),
    "failed": str(UNDELIVERED),
    "not_executed": NOT_EXECUTED,
}
_AREA_COLUMNS = ["city", "district", "trimester"]


def summarize_monthly_outcomes(report: DataFrame) -> DataFrame:
    """Summarize delivery outcomes by month and server."""
    status = F.col("status")
    is_pivot_status = status.isin(*_PIVOT_STATUSES.values())
    counts = (
        report.filter(is_live())
        .groupBy(report_month().alias("report_month"), "server_name")
        .agg(
            *(
                F.count_if(status == value).alias(name)
                for name, value in _PIVOT_STATUSES.items()
            ),
            F.count_if(status.isNull() | ~is_pivot_status).alias("other_status"),
            F.count("*").alias("total"),
        )
    )
    return counts.withColumn("success_rate", F.col("success") / F.col("total"))


def summarize_reach_by_area(report: DataFrame) -> DataFrame:
    """Count patients processed and reached per city, district and trimester, with subtotals.

    ``depth`` is the number of grouping columns. Rows are pre-aggregated per patient before being
    expanded to the four grouping sets, and ``patient_id`` stays in the grouping key until the final,
    small aggregation.
    """
    agg_exprs = F.sum("messages").alias("messages"), F.bool_or("reached").alias(
        "reached"
    )
    per_patient = (
        report.filter(is_live())
        .withColumns(
            {"messages": F.lit(1), "reached": F.col("status") == str(DELIVERED)}
        )
        .groupBy("patient_id", *_AREA_COLUMNS)
        .agg(*agg_exprs)
    )
    grouping_sets = [
        ["patient_id", *_AREA_COLUMNS[:depth]]
        for depth in range(len(_AREA_COLUMNS) + 1)
    ]
    depth = len(_AREA_COLUMNS) - F.bit_count(F.grouping_id())
    has_patient_id = F.col("patient_id") != ""
    return (
        per_patient.groupingSets(grouping_sets, "patient_id", *_AREA_COLUMNS)
        .agg(depth.alias("depth"), *agg_exprs)
        .groupBy("depth", *_AREA_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            F.count_if(has_patient_id).alias("patients"),
            F.count_if(has_patient_id & F.col("reached")).alias("reached"),
        )
        .withColumn("reach_rate", F.try_divide("reached", "patients"))
    )
