"""Helpers for reading text tables, keying documents and materializing intermediate results."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyarrow.fs import FileSystem
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import (
    apply_runtime_defaults,
    new_scratch_path,
    temporary_scratch,
)
from tillwatch.sources.files import escape_glob

# Text rows are thousands of times wider than Spark's default batch sizes assume.
BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def apply_batch_defaults(spark: SparkSession) -> None:
    """Apply `BATCH_DEFAULTS` without overriding values the user has configured."""
    apply_runtime_defaults(spark, BATCH_DEFAULTS)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table from the input directory, using small batch sizes."""
    apply_batch_defaults(spark)
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a join key that identifies a document even if IDs are null or duplicated.

    Rows with the same `doc_id` and `text` are treated as duplicates of one document.
    """
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(text_or_empty())))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. Unlike `createDataFrame`, starts no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete each action's shuffle files when it finishes, instead of on garbage collection.

    A multi-step job then only needs enough local disk for its largest step.
    """
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disks and unpersist on exit.

    Also deletes the upstream shuffle files, as `eager_shuffle_cleanup` does not cover cached plans.
    """
    with setting(rows.sparkSession, _COALESCE_CACHED_CONF, "true"):
        cached_df = rows.select("*").persist(StorageLevel.DISK_ONLY)
    try:
        cached_rdd = cached_df.rdd
        yield cached_df
    finally:
        cached_df.unpersist(blocking=True)
    cached_rdd.cleanShuffleDependencies(blocking=True)


def materialize(
    rows: DataFrame, path: str | None = None, plain: bool = False
) -> DataFrame:
    """Write `rows` to a new Parquet directory and read it back.

    `path` defaults to a scratch path in the shared directory. Set `plain` for tables of hashes,
    which gain little from dictionary encoding or a slower compression codec.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    writer = rows.write.option("parquet.block.size", 16 * 2**20)
    if plain:
        writer = writer.option("parquet.enable.dictionary", False)
    with eager_shuffle_cleanup(spark):
        writer.parquet(path, compression="snappy" if plain else "zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate data, even on failure."""
    path = new_scratch_path(spark, "stage")
    with temporary_scratch(spark):
        return materialize(build_df(), path)


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically from a task, so the task can safely run more than once."""
    filesystem, path = FileSystem.from_uri(uri)
    parent_dir, _, name = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
