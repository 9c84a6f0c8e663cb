"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 中文 😀\0",
    "a b c\x1cd",
    "\n\nx\n\n",
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "key row spans rest word bits wanted unwanted hash width item item_id node count label terms "
    "x group origin counts size fingerprint part perspective speaker tie_break distance"
).split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate deterministic random words that are unlikely to overlap across seeds."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=length)) for length in lengths]


def generate_sentence(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        [("doc_id", pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return docs.coalesce(partitions)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    actual = df.select(COLLIDING_COLUMN_NAMES).distinct().collect()
    assert actual == [tuple(f"own {name}" for name in COLLIDING_COLUMN_NAMES)]


def make_invalid_utf8_df(spark: SparkSession) -> DataFrame:
    """Build one document with deliberately invalid UTF-8 text that decodes to "ab� cd"."""
    return documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"ab\xff cd").cast("string")
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of :func:`tests.comparing.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
