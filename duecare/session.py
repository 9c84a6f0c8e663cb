"""Spark session setup and performance tuning. None of these settings affects results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``.

    The library works with any other session too; no result depends on the session's time zone.
    """
    builder = SparkSession.builder.appName("duecare").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _tune_parallelism(spark)
    return spark


def set_if_unset(spark: SparkSession, conf: Mapping[str, str]) -> list[str]:
    """Apply the config entries not already set on the session and return their keys."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    return unset_keys


@contextmanager
def open_files_per_task(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily allow ``most`` concurrent file writers per task, unless a limit is already set.

    With a single writer, a task first sorts all its rows by partition and spills them. With
    concurrent writers, it sorts only the remaining rows if it reaches the limit.
    """
    applied_keys = set_if_unset(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(most)}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _tune_parallelism(spark: SparkSession) -> None:
    """Target several tasks per core for scans and shuffles, unless already configured.

    Records are stored in arrival order, and most jobs mainly process recent ones. Spark's default
    of one split per core for a small table would make the last split a straggler.
    """
    num_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "512k",
    }
    if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        conf["spark.sql.shuffle.partitions"] = str(num_tasks)
    set_if_unset(spark, conf)
