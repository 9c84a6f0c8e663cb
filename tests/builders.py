"""Builders for small test inputs. All patients, names and numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from duecare.sources.schemas import BY_TABLE

LOINC = "http://loinc.org"
TODAY = date(2024, 1, 15)

# Twelve weeks before tomorrow, so a reminder is due today on the four-week cadence.
DUE_LMP = "2023-10-24"

_ids = count(1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def days_ago(days: int) -> str:
    return str(TODAY - timedelta(days=days))


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def named(*texts: object) -> list[str]:
    return [compact({"text": text}) for text in texts]


def phoned(*texts: object) -> list[str]:
    return [compact({"system": "phone", "value": text}) for text in texts]


def component(code: str, system: str | None = LOINC, **value_fields: object) -> str:
    return compact(
        {"code": {"coding": [{"system": system, "code": code}]}, **value_fields}
    )


def lmp(value: object) -> dict:
    """Return the observation fields for a top-level last menstrual period (LMP) date."""
    return {"code": "8665-2", "value_x": compact(value)}


def amount(code: str, value: object) -> dict:
    """Return the observation fields for a top-level quantity."""
    return {"code": code, "value_x": compact({"value": value, "unit": "1"})}


def age(weeks: object) -> dict:
    """Return the observation fields for a top-level recorded gestational age."""
    return amount("11885-1", weeks)


def components(*texts: str | None) -> dict:
    """Return the fields for an observation that has only components."""
    return {"code": None, "value_x": None, "components": list(texts)}


def observation(identifier: str | None = "M1", **fields: object) -> dict:
    """Build an observation row. Defaults to an active patient, seen today and due a reminder."""
    return {
        "observation_id": next(_ids),
        "source": "https://north.example.org/fhir",
        "patient_id": f"p-{identifier}",
        "identifier": identifier,
        "district": "Hill",
        "city": "NORTH_VALE",
        "last_visit_date": str(TODAY),
        "components": [],
        "names": named("Test Patient"),
        "telecoms": phoned("8001"),
        "active": "true",
        "code_system": LOINC,
        "last_updated": utc("2024-01-15 00:30"),
        **lmp(DUE_LMP),
        **fields,
    }


def condition(
    identifier: str | None, telecom: str | None = "9", **fields: object
) -> dict:
    """Build a condition row. Defaults to a recent condition with an exclusion code."""
    return {
        "condition_id": next(_ids),
        "identifier": identifier,
        "codings": [compact({"code": "86569001"})],
        "telecoms": phoned(telecom),
        "last_updated": utc("2024-01-01"),
        **fields,
    }


def ledger_row(
    identifier: str | None,
    mobile_no: str = "9",
    at: str = "2024-01-15 06:30",
    **fields: object,
) -> dict:
    """Build a send ledger row. Defaults to a reminder delivered this morning."""
    return {
        "patient_id": f"p-{identifier}",
        "identifier": identifier,
        "name": "Test Patient",
        "mobile_no": mobile_no,
        "template": "tpl-anc",
        "status": "sent",
        "logged_at": datetime.fromisoformat(at),
        **fields,
    }


def response(body: str | None, http_status: int = 200) -> dict:
    return {
        "response_id": next(_ids),
        "fetched_at": utc("2024-01-15"),
        "http_status": http_status,
        "body": body,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(BY_TABLE[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(BY_TABLE[name])
    )


def make_cohort_inputs(
    spark: SparkSession, observations, conditions=(), ledger=()
) -> list[DataFrame]:
    rows_by_table = {
        "observations": observations,
        "conditions": conditions,
        "send_ledger": ledger,
    }
    return [table(spark, name, rows) for name, rows in rows_by_table.items()]


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in BY_TABLE:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession, expression, inputs: list, data_type: pa.DataType = pa.string()
) -> list:
    """Evaluate ``expression(column)`` over ``inputs`` and return the results in input order."""
    arrow_table = pa.table({"value": pa.array(inputs, data_type)})
    df = spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(expression(df["value"])).toArrow().column(0).to_pylist()
