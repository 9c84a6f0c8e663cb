"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``.

``data_dir`` may be a comma-separated list, such as ``"STORE,DATA"``. The daily job appends to the
ledger, report and send attempts in its own directory, so those tables are unioned across all
directories. Any other table is read from the first directory that contains it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duecare.sources import folders, schemas

_APPENDED_TABLES = ("send_ledger", "report_sheet", "send_attempts")
# These tables don't exist before the first run, and are read as empty if missing.
_OPTIONAL_TABLES = ("send_ledger", "report_sheet")


def table_path(directory: str, name: str) -> str:
    """Return the path of a table within a directory."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Loaded observations also keep ``visit_month``."""
    schema = schemas.BY_TABLE[name]
    paths = [
        table_path(directory, name)
        for directory in _resolve_table_dirs(spark, data_dir, name)
    ]
    if name in _OPTIONAL_TABLES and not folders.exists(spark, paths[0]):
        return folders.create_empty_df(spark, schema)
    allowed_columns = (*schemas.column_names(schema), schemas.VISIT_MONTH)
    dfs = (spark.read.schema(schema).parquet(path) for path in paths)
    return reduce(
        DataFrame.union, (df.drop(*{*df.columns} - {*allowed_columns}) for df in dfs)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_cohort_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the inputs to cohort selection: observations, conditions and the send ledger."""
    return read_tables(spark, data_dir, "observations", "conditions", "send_ledger")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, processing any backlog ``files_per_batch`` files at a time."""
    schema = schemas.BY_TABLE[name]

    def read_stream(directory: str) -> DataFrame:
        path = table_path(directory, name)
        # The file source requires a directory or a glob, so match a single file with a glob.
        source_path = (
            table_path(directory, f"{{{name}}}")
            if folders.is_file(spark, path)
            else path
        )
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(
            schema
        )
        return reader.parquet(source_path).select(*schemas.column_names(schema))

    return reduce(
        DataFrame.union, map(read_stream, _resolve_table_dirs(spark, data_dir, name))
    )


def _resolve_table_dirs(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    candidate_dirs = str(data_dir).split(",")
    matching_dirs = [
        directory
        for directory in candidate_dirs
        if folders.exists(spark, table_path(directory, name))
    ]
    return (
        matching_dirs if name in _APPENDED_TABLES else matching_dirs[:1]
    ) or candidate_dirs[-1:]
