"""Jobs that run the text operators on the tables of an input directory with default parameters.

Jobs that produce files write them to `out_dir`, or to a new scratch path in the shared directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    chat_layouts,
    chat_template,
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    near_dedup,
    pieces,
    quality,
    secret_scan,
    training_order,
)
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.piece_model import load_model
from tillwatch.session import new_scratch_path

# A document is held out of language model training if crc32(doc_id) % N_FOLDS == HELD_OUT_FOLD.
N_FOLDS, HELD_OUT_FOLD = 7, 2


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token sequences and return each sequence's location."""
    docs = read_corpus(spark, data_dir)
    model = load_model(spark, model_path)
    out_dir = out_dir or new_scratch_path(spark, "shards")
    return training_order.write_training_shards(docs, model, out_dir, key)


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metrics table and return each document's metrics, failed rules and filter result.

    If a document fails exactly one rule, `sole_rule` names that rule and `n_regained` is the number
    of additional documents that would be kept without it.
    """
    metrics = quality.build_metrics_table(read_corpus(spark, data_dir), out_dir)
    policy = quality.CURRENT_POLICY
    failed_bits = F.col("failed_bits")
    rule_ablations = F.broadcast(quality.compute_ablations(metrics, policy))
    return metrics.join(rule_ablations, failed_bits == F.col("mask"), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(failed_bits)).alias("base_failed"),
        policy.keeps(failed_bits).alias("kept"),
        "failed_bits",
        F.lit(policy.version).alias("policy_version"),
        F.col("rule").alias("sole_rule"),
        "n_regained",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses.

    `base_labels` uses exact phrase matches only, while `labels` also includes template matches.
    `score` is 1 if a phrase matches, otherwise the highest containment of a matching template, or 0
    if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return license_scan.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "matches.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment).alias("score"),
        F.size("matches").cast("bigint").alias("n_matches"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the `benchmark` table."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(read_corpus(spark, data_dir), benchmark)


def document_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on the documents that are not `held_out`, then score all documents."""
    docs = read_corpus(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = language_model.train(
        docs.filter(~held_out), out_dir or new_scratch_path(spark, "ngrams")
    )
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per pattern, a digest of those spans, and all spans."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(
            secret_scan.format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(secrets).alias("spans"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    return pieces.encode_and_validate(
        read_corpus(spark, data_dir), load_model(spark, model_path)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in the `conversations` table as training text with a loss mask."""
    turns = chat_layouts.collect_turns(read_corpus(spark, data_dir, "conversations"))
    return chat_template.format_chats(turns).drop("turns")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_dedup.cluster_near_duplicates(read_corpus(spark, data_dir)).drop(
        "doc_key"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report their line numbers."""
    return line_dedup.remove_repeated_lines(
        read_corpus(spark, data_dir), report="removed_lines"
    )
