"""Generic relational operators that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_PARTITIONS = 2**31 - 1
_BITMAP_WORDS = 2**20


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark keeps only each task's top row per key before the shuffle, so a hot key shuffles just one
    row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows``. AQE won't split a join that shares its partitioning
    with an upstream or downstream operator, so partitioning is cleared before and after the join.
    """
    return _clear_output_partitioning(
        rows.join(_clear_output_partitioning(per_key), on, how)
    )


def split_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against single-column ``keys``.

    An exact join on a wide table then only needs to shuffle the possible matches. The filter is a
    64-million-bit hash bitmap, which bounds the broadcast size. With more keys than that, false
    positives let most rows through.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), F.lit(_BITMAP_WORDS))

    def bit_mask(value: Column) -> Column:
        bit_index = F.xxhash64(value).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    keys_by_word = keys.toDF("key").groupBy(word_index(F.col("key")).alias("word"))
    bitmap = F.broadcast(
        keys_by_word.agg(F.bit_or(bit_mask(F.col("key"))).alias("bits"))
    )
    is_set = (word_index(key) == bitmap["word"]) & (
        bit_mask(key).bitwiseAND(bitmap["bits"]) != 0
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def deduplicate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove duplicate rows, assuming that rows with equal ``keys`` are identical.

    Key hashes are shuffled for all rows, but full rows are shuffled only for possible duplicates.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > 1)
        .select("key")
    )
    possible_duplicates, unique_rows = split_by_keys(rows, key_hash, duplicate_hashes)
    return unique_rows.union(possible_duplicates.distinct())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other``, using null-safe equality."""
    other_keys = other.select(*(F.col(key).alias(f"_taken_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys]
    return rows.join(other_keys, join_condition, "left_anti")


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst pushes a filter through a projection by inlining the projected expressions.
    A generator acts as a barrier to that pushdown.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    computed = rows.withColumn("_computed", fields)
    return computed.select("*", F.inline(F.array("_computed"))).drop("_computed")


def repeat_rows(rows: DataFrame, count_column: str, chunk: int = 65_536) -> DataFrame:
    """Repeat each row ``count_column`` times, generating the copies in chunks across all cores."""
    remaining = F.explode(F.sequence(F.col(count_column), F.lit(1), F.lit(-chunk)))
    copies = F.explode(
        F.array_repeat(F.lit(0), F.least("_remaining", F.lit(chunk)).cast("int"))
    )
    return (
        rows.filter(F.col(count_column) > 0)
        .withColumn("_remaining", remaining)
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", copies)
        .drop(count_column, "_remaining", "_copy")
    )


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the physical partitions."""
    return rows.coalesce(_MAX_PARTITIONS)
