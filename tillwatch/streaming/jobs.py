"""Entry points for the streaming jobs.

Each job processes the files that have arrived since its last run with the same `out_dir` and
returns its stored table. Set `every` to a trigger interval, such as "5 minutes", to keep it running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_start
from tillwatch.functions.money import cash_sum
from tillwatch.plans.cases.intake import get_case_members
from tillwatch.plans.cash.deposits import get_valid_deposits
from tillwatch.plans.cash.pickups import get_bank_collections
from tillwatch.policy import VOLUME_BANDS, BANK_GROUP_ID, CASH_THRESHOLD
from tillwatch.session import stage_table
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table, read_tables, read_table_stream
from tillwatch.streaming import ingest, patterns, totals
from tillwatch.streaming.runner import run


def stream_txn_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest transactions exactly once and return their totals by month and outcome.

    A transaction is quarantined if its account or machine is unknown, or if its cash is null or
    negative.
    """
    store = TableStore(spark, out_dir)
    lookup_tables = read_tables(spark, data_dir, "accounts", "machines")
    run(
        ingest.ingest_txns(
            read_table_stream(spark, data_dir, "txns"), *lookup_tables, store
        ),
        store,
        every,
    )
    return (
        store.read(ingest.ACCEPTED_TXNS)
        .withColumn("outcome", F.lit(ingest.ACCEPTED))
        .unionByName(store.read(ingest.QUARANTINED_TXNS))
        .groupBy(month_start("txn_time").alias("month"), "outcome")
        .agg(F.count("*").alias("n_txns"), cash_sum("cash").alias("total_cash"))
    )


def stream_case_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert investigators to each transaction that a case's accounts make after their rejection."""
    store = TableStore(spark, out_dir)
    case_members = stage_table(
        get_case_members(*read_tables(spark, data_dir, "case_requests", "accounts"))
    )
    run(
        ingest.write_case_alerts(
            read_table_stream(spark, data_dir, "txns"), case_members, store
        ),
        store,
        every,
    )
    return store.read(ingest.CASE_ALERTS)


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the dashboard's volume per UTC day and coin, including late-arriving transactions."""
    store = TableStore(spark, out_dir)
    run(
        totals.write_daily_volume(read_table_stream(spark, data_dir, "txns"), store),
        store,
        every,
    )
    return store.read(totals.DAILY_VOLUME)


def stream_high_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bands: Sequence[int] = VOLUME_BANDS,
) -> DataFrame:
    """Flag an account as soon as its lifetime cash total enters a volume band.

    Returns the accounts currently in a band. The stored `band_alerts` table records the first time
    each account is seen in each band.
    """
    store = TableStore(spark, out_dir)
    txns = read_table_stream(spark, data_dir, "txns")
    accounts = read_table(spark, data_dir, "accounts")
    run(totals.write_volume_band_alerts(txns, accounts, store, bands), store, every)
    return store.read(totals.BANDED_ACCOUNTS)


def stream_account_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    threshold: int = CASH_THRESHOLD,
) -> DataFrame:
    """Alert on accounts whose cash total exceeds `threshold` within a 24-hour sliding window.

    Returns one row per account and window. Windows slide every six hours. Sells are excluded.
    """
    store = TableStore(spark, out_dir)
    txns = read_table_stream(spark, data_dir, "txns")
    run(patterns.write_velocity_alerts(txns, store, threshold), store, every)
    return store.read(patterns.VELOCITY_ALERTS).drop("month")


def stream_shared_wallets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag a wallet as soon as a second customer uses it within one calendar month.

    Returns one row per month and wallet. A late transaction can move `shared_since` earlier.
    """
    store = TableStore(spark, out_dir)
    txns = read_table_stream(spark, data_dir, "txns")
    accounts = read_table(spark, data_dir, "accounts")
    run(patterns.shared_wallets(txns, accounts, store), store, every)
    return store.read(patterns.SHARED_WALLETS)


def stream_stacking_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect bursts of account sign-ups at a single machine as they arrive.

    Returns one row per burst of three or more accounts, including bursts that may still grow.
    """
    store = TableStore(spark, out_dir)
    run(
        patterns.write_stacking_bursts(
            read_table_stream(spark, data_dir, "accounts"), store
        ),
        store,
        every,
    )
    return store.read(patterns.STACKING_BURSTS)


def stream_deposit_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    group_id: int = BANK_GROUP_ID,
) -> DataFrame:
    """Match bank deposits to cash collections, regardless of which arrives first.

    Returns one row per valid deposit, with its number of matching collections and the latest match.
    """
    store = TableStore(spark, out_dir)
    deposits = get_valid_deposits(read_table_stream(spark, data_dir, "deposit_sheet"))
    machine_tables = read_tables(spark, data_dir, "machines", "machine_groups")
    collections = get_bank_collections(
        read_table_stream(spark, data_dir, "collections"), *machine_tables, group_id
    )
    run(patterns.write_deposit_matches(deposits, collections, store), store, every)
    return store.read(patterns.DEPOSIT_MATCHES).drop("month", "serial")
