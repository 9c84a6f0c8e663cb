"""Corpus table schemas, document keys, and the train/holdout split for labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.operators.relational import split_by_keys
from duecare.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
MISSING_ID = 2**63 - 1

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids.

    Rows with the same ``doc_id`` and ``text`` are treated as one document. Null ids sort last.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MISSING_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def split_documents(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``keys.key`` and those ruled out with no shuffle."""
    return split_by_keys(docs, document_key(), keys.select("key"))


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys.key``."""
    candidates, _ = split_documents(docs, keys)
    included_keys = keys.select(F.col("key").alias("wanted"))
    return candidates.join(
        included_keys, document_key() == included_keys["wanted"], "left_semi"
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys.key``."""
    candidates, non_candidates = split_documents(docs, keys)
    excluded_keys = keys.select(F.col("key").alias("unwanted"))
    unmatched = candidates.join(
        excluded_keys, document_key() == excluded_keys["unwanted"], "left_anti"
    )
    return non_candidates.union(unmatched)


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout excluded from training. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (as ``label``) for rows outside the holdout set."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring nulls and resolving conflicts to 1."""
    label = F.col("label").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
