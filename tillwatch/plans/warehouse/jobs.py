"""Entry points for warehouse maintenance jobs."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.warehouse import quality, search, totals
from tillwatch.sources.database import Database
from tillwatch.sources.schemas import DATABASE_SCHEMAS
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import (
    TXNS_BY_MONTH,
    read_validated_table,
    read_table,
    read_tables,
)

SNAPSHOT_TABLES = tuple(
    TXNS_BY_MONTH if name == "txns" else Table(name) for name in DATABASE_SCHEMAS
)


def database_snapshot_load(
    spark: SparkSession, source: str | Database, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the eight database tables, and count duplicates and null or orphaned foreign keys.

    `source` is a database or a directory of Parquet tables. Nothing is written unless every table
    passes schema validation. Other jobs use the snapshot directory as their input directory.
    """
    if isinstance(source, Database):
        tables = {name: source.read(spark, name) for name in DATABASE_SCHEMAS}
    else:
        tables = {
            name: read_validated_table(spark, source, name) for name in DATABASE_SCHEMAS
        }
    store = TableStore(spark, out_dir)
    store.replace({table: tables[table.name] for table in SNAPSHOT_TABLES})
    return quality.profile_tables(
        {table.name: store.read(table) for table in SNAPSHOT_TABLES}
    )


def update_account_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge the transactions in `data_dir` into the stored lifetime totals per account.

    `delivery` is a batch id that makes the merge idempotent. If it is omitted, each file is treated
    as a batch and identified by its content, regardless of its name or location.
    """
    store = TableStore(spark, out_dir)
    txns = read_table(spark, data_dir, "txns")
    if delivery:
        totals.merge_batch(store, txns, delivery)
    else:
        totals.merge_new_files(store, txns)
    return totals.read_totals(store)


def read_output(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Return a job's current output tables by name, each sorted in its declared order."""
    store = TableStore(spark, out_dir)
    if not store.edition:
        raise FileNotFoundError(f"Nothing has been published in {out_dir}.")
    return {table.name: table.sort(store.read(table)) for table in store.tables()}


def compact_output(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Compact the small directories appended by a streaming query. Stop the query first."""
    store = TableStore(spark, out_dir)
    for table in store.tables():
        store.compact(table)
    return read_output(spark, out_dir)


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions posted under a different id, which inflate every cash report.

    Return one row per duplicate, excluding the original. Removing these rows deduplicates `txns`.
    """
    return quality.find_duplicate_transactions(read_table(spark, data_dir, "txns"))


def bound_parameter_lookup(
    spark: SparkSession,
    data_dir: str,
    surname: str,
    start: datetime,
    end: datetime,
    least_cash: Decimal = Decimal(0),
) -> DataFrame:
    """Find transactions by exact customer surname, time range and minimum cash amount.

    `end` is exclusive. The surname is a bound parameter, so quotes or SQL in it match literally.
    """
    date_range = start.date(), (end - timedelta.resolution).date()
    txns, accounts = read_tables(spark, data_dir, "txns", "accounts", period=date_range)
    params = {"surname": surname, "start": start, "end": end, "least_cash": least_cash}
    return search.run_search(
        spark, search.TRANSACTIONS_BY_SURNAME, params, txns=txns, accounts=accounts
    )
