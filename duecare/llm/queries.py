"""Predefined corpus jobs. Each takes a Spark session and the directory of the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.llm import secret_scan
from duecare.llm.bpe import BytePairCodec
from duecare.llm.chat import render_speaker_perspectives
from duecare.llm.corpus import (
    is_held_out,
    read_corpus_table,
    get_training_labels,
    sanitize_text,
)
from duecare.llm.decontamination import ContainmentSearch
from duecare.llm.jaccard_join import JaccardJoin
from duecare.llm.line_dedup import remove_repeated_lines
from duecare.llm.quality_classifier import fit_quality_model, with_statistics
from duecare.llm.quality_rules import evaluate_quality
from duecare.llm.token_counts import max_chars_within_budget, with_prefix_counts
from duecare.llm.toxicity import ToxicityModel, fit_toxicity_model
from duecare.llm.vocabulary import Vocabulary, tokenizer_path
from duecare.sources.folders import materialize


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return ContainmentSearch().matches(_texts(spark, data_dir), benchmark)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = _texts(spark, data_dir)
    return _select_predictions(
        train_toxicity_model(docs, data_dir).with_scores(docs), threshold
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into components at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(_texts(spark, data_dir), width=4, threshold=0.85).components()


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    round_trip = load_multilingual_codec(spark, tokenizer_dir).round_trip(F.col("text"))
    encoded = _texts(spark, data_dir).withColumn("trip", round_trip)
    return encoded.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2("trip.packed", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for known secret formats."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = secret_scan.BASE_KINDS
    return secret_scan.with_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(secret_scan.format_spans(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each text's token count and how many of its characters fit in ``limit`` tokens."""
    vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return with_prefix_counts(_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        max_chars_within_budget(F.col("budget_chars"), limit).alias(
            "chars_within_limit"
        ),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of good quality, fitting on the training split."""
    doc_stats = materialize(
        with_statistics(_texts(spark, data_dir)).drop("text"), "statistics"
    )
    labels = get_training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    score = fit_quality_model(doc_stats, labels).score(F.col("statistics"))
    return _select_predictions(doc_stats.withColumn("score", score), threshold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each text and report the removed spans."""
    return remove_repeated_lines(_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules and outlier test."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, using the training split of ``data_dir``'s labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, get_training_labels(labels, "toxic"))


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the BPE codec for the multilingual vocabulary."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return BytePairCodec(spark, Vocabulary.from_rank_file(path))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
