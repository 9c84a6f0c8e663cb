"""The programme report: one row per handled patient, for staff to read and pivot.

All cells are stored as strings to preserve manually entered values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.functions.dates import extract_date_prefix
from duecare.functions.messages import TEST_MODE, status_label
from duecare.functions.numbers import parse_integer
from duecare.sources.stored import BatchDirectory

# Report columns in sheet order, up to and including the status.
REPORT_CELLS = (
    "reported_at",
    "server_name",
    "patient_id",
    "identifier",
    "mobile",
    "name",
    "district",
    "city",
    "last_mens_date",
    "last_visit_date",
    "next_visit_date",
    "gestational_age",
    "trimester",
    "status",
)

# Spreadsheet-compatible CSV options that preserve cell values exactly.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_live() -> Column:
    """Return whether a report row comes from a live (non-test) run."""
    return ~F.col("mode").eqNullSafe(TEST_MODE)


def report_month() -> Column:
    """Return the month of ``reported_at`` as ``YYYY-MM-01``, or ``''`` if it cannot be parsed."""
    month = F.substring(extract_date_prefix(F.col("reported_at")), 1, 7)
    return F.coalesce(F.concat(month, F.lit("-01")), F.lit(""))


def cast_report_columns(sheet: DataFrame) -> DataFrame:
    """Cast gestational age and trimester to integers and add the three pivot helper columns."""
    integer_columns = {
        name: parse_integer(F.col(name)) for name in ("gestational_age", "trimester")
    }
    return with_pivot_helpers(sheet.withColumns(integer_columns))


def with_pivot_helpers(sheet: DataFrame) -> DataFrame:
    """Add date, month and status label columns, leaving the original values unchanged."""
    return sheet.select(
        "row_no",
        *REPORT_CELLS,
        F.coalesce(extract_date_prefix(F.col("reported_at")), F.lit("")).alias(
            "report_date"
        ),
        report_month().alias("report_month"),
        status_label(F.col("status")).alias("status_label"),
        "mode",
    )


def export_csv(report: DataFrame, path: str) -> None:
    """Write report rows to a new directory as CSV with spreadsheet-compatible quoting."""
    report.write.options(**_CSV_DIALECT, quoteAll=True).csv(path)


def export_sheet(sheet: DataFrame, output_dir: str) -> DataFrame:
    """Write the full report as CSV files sorted by ``row_no``, then read it back and return it.

    Each export creates a new ``batch=N`` under ``output_dir``, which supersedes earlier batches
    once its ``_SUCCESS`` marker exists. Nulls are written as empty cells and read back as ``''``.
    """
    spark = sheet.sparkSession
    report_df = with_pivot_helpers(sheet)
    path = BatchDirectory(spark, output_dir).next_folder()
    export_csv(report_df.orderBy("row_no"), path)
    reader = spark.read.schema(report_df.schema).options(**_CSV_DIALECT, multiLine=True)
    return reader.csv(path).fillna("")
