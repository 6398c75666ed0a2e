"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage reads the output of the previous stage and materializes its result as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. Intermediate results
are deleted and only the final result is retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, line_dedup, near_dedup, pieces, quality
from tillwatch.llm.corpus import (
    read_corpus,
    unique_column_name,
    materialize,
    materialize_with_cleanup,
    apply_batch_defaults,
)
from tillwatch.llm.piece_model import load_model


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    apply_batch_defaults(spark)
    return quality.filter_by_quality(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = line_dedup.remove_repeated_lines(docs, report=removed_col)
    return deduped_df.filter(
        (F.size(removed_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_col)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and validate that its token ids decode to the original text."""
    return pieces.encode_and_validate(docs, load_model(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", repeated_lines),
    ("near_dedup", near_duplicates),
    ("decontamination", benchmark_passages),
    ("sentencepiece", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    The result is empty if the input is empty or every document is filtered out.
    """
    *filter_stages, (_, encode) = STAGES

    def run_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir)
        for _, apply_filter in filter_stages:
            docs = materialize(apply_filter(spark, docs, sf_dir))
        return encode(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
