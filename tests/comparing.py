"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duecare.sources.schemas import BY_TABLE


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in BY_TABLE:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of plain values for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted(
        _rows(table).elements(), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _rows(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_to_comparable, column.to_pylist()) for column in table.columns))
    )


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return tuple(value) if isinstance(value, list) else value
