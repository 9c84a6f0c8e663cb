"""Helpers for the cluster's shared file system: listing, atomic writes and scratch directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` directories directly under ``path``, if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a directory, assuming it has no subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return len(fs.listStatus(hadoop_path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it doesn't exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    subfolders: Iterable[str] = (),
    unless_empty: bool = False,
) -> None:
    """Write a Parquet directory atomically, or do nothing if it already exists.

    Rows are staged in a hidden sibling directory that is then renamed, so a restarted job neither
    loses nor duplicates rows. ``subfolders`` are created even if they receive no rows.
    """
    spark = df.sparkSession
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        return
    staging_name = f"_pending-{uuid.uuid4().hex}"
    staging_path = f"{target_path.getParent().toString()}/{staging_name}"
    df.write.partitionBy(*partition_by).parquet(staging_path)
    if (
        unless_empty
        and spark.read.schema(df.schema).parquet(f"{staging_path}/*.parquet").isEmpty()
    ):
        fs.delete(_resolve_hadoop_path(spark, staging_path)[1], True)
        return
    for name in subfolders:
        fs.mkdirs(_resolve_hadoop_path(spark, f"{staging_path}/{name}")[1])
    # Renaming onto an existing directory either fails or nests, depending on the file system.
    if (
        fs.exists(target_path)
        or not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path)
        or exists(spark, f"{path}/{staging_name}")
    ):
        raise FileExistsError(f"another job wrote {path} at the same time")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/duecare-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch space to truncate lineage and survive executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
