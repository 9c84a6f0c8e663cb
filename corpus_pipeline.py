"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All
but the last preserve their input schema. To run it as a job:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.llm.corpus import read_corpus_table, sanitize_text
from duecare.llm.decontamination import ContainmentSearch
from duecare.llm.jaccard_join import JaccardJoin
from duecare.llm.line_dedup import apply_line_dedup
from duecare.llm.queries import load_multilingual_codec, train_toxicity_model
from duecare.session import build_session, set_if_unset
from duecare.sources.folders import materialize

# Each Arrow batch of texts is copied several times, off-heap and in the Python worker. Stages that
# run Python code use small batches to limit memory, unless a batch size is already configured.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null and empty texts score as having no terms."""
    set_if_unset(spark, _SMALL_ARROW_BATCH_CONF)
    return train_toxicity_model(docs, sf_dir).clean_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, and drop documents that contained nothing else."""
    return apply_line_dedup(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words are never clustered."""
    set_if_unset(spark, _SMALL_ARROW_BATCH_CONF)
    return JaccardJoin(docs, width=5, threshold=0.8).one_per_component()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words are always kept."""
    return ContainmentSearch().clean_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; a null text has no tokens.

    ``round_trip`` indicates whether the ids decode back to the text.
    """
    set_if_unset(spark, _SMALL_ARROW_BATCH_CONF)
    encoded = docs.withColumn(
        "token_ids", load_multilingual_codec(spark).round_trip(F.col("text"))
    )
    codec_result = F.col("token_ids")
    columns = {
        "token_ids": codec_result["ids"],
        "n_tokens": F.size(codec_result["ids"]).cast("bigint"),
        "round_trip": codec_result["decoded"] == sanitize_text().cast("binary"),
    }
    return encoded.withColumns(columns).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
