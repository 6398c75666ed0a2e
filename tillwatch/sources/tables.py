"""Readers for a job's input tables.

The input folder either contains a `<table>.parquet` file or folder per table, or is the output
folder of an upstream load job, such as the database snapshot.
"""

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import apply_runtime_defaults
from tillwatch.sources.files import Files, escape_glob
from tillwatch.sources.schemas import SCHEMAS, validate_schema
from tillwatch.sources.store import TableStore, Table

# Layout used by the snapshot and the ingest stream. Spark cannot use Parquet statistics on
# timezone-naive timestamps, so monthly reports rely on partition pruning to skip other months.
TXNS_BY_MONTH = Table("txns", partition="trunc(to_date(txn_time), 'month')")


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    declared: bool = True,
    period: tuple[date, date] = (date.min, date.max),
    month_numbers: Container[int] = range(1, 13),
) -> list[DataFrame]:
    """Read input tables in the given order, using the `declared` schemas or inferring them.

    `period` and `month_numbers` prune transaction partitions where the layout allows it. They do
    not filter rows, so callers must still apply their own filter.
    """
    apply_runtime_defaults(spark)
    files = Files(spark, data_dir)

    def should_read_partition(partition: str) -> bool:
        if not partition:
            return True
        month = date.fromisoformat(partition)
        return (
            period[0].replace(day=1) <= month <= period[1]
            and month.month in month_numbers
        )

    def read(table: str) -> DataFrame:
        path = f"{data_dir}/{table}.parquet"
        if files.exists(path):
            reader = spark.read.schema(SCHEMAS[table]) if declared else spark.read
            return reader.parquet(escape_glob(path))
        store = TableStore(spark, data_dir)
        if table == TXNS_BY_MONTH.name and TXNS_BY_MONTH in store.tables():
            return store.read(
                TXNS_BY_MONTH,
                filter(should_read_partition, store.partitions(TXNS_BY_MONTH)),
            )
        return store.read(Table(table))

    return [read(table) for table in tables]


def read_table(
    spark: SparkSession, data_dir: str, table: str, declared: bool = True
) -> DataFrame:
    """Read a single input table; see `read_tables`."""
    return read_tables(spark, data_dir, table, declared=declared)[0]


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate a table's schema and read it, so missing columns raise instead of becoming nulls."""
    validate_schema(table, read_table(spark, data_dir, table, declared=False).schema)
    return read_table(spark, data_dir, table)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a stream of the files that arrive in its folder."""
    apply_runtime_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}")
