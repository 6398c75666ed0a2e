"""Run the three monthly screens with one scan of the full history and one of last month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.monitoring import screens
from tillwatch.session import run_concurrently, stage_table
from tillwatch.sources.store import Table
from tillwatch.sources.tables import read_tables

STACKED = Table("stacked_accounts", order=("machine_no", "created_at"), descending=True)
SHARED = Table("shared_wallets", order=("wallet", "public_id"))
HIGH_VOLUME = Table(
    "high_volume_customers",
    partition="concat('$', band, '+')",
    order=("total_cash", "public_id"),
)
SCREENS = (STACKED, SHARED, HIGH_VOLUME)


def shared_wallets(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date],
    excluded_wallets: Sequence[str],
) -> DataFrame:
    """Run the shared-wallet screen on `data_dir`, reading only the reporting period."""
    period = screens.get_reporting_period(report_dates)
    inputs = read_tables(spark, data_dir, "txns", "accounts", "sites", period=period)
    return screens.shared_wallets(*inputs, report_dates, excluded_wallets)


def run_all_screens(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date],
    excluded_wallets: Sequence[str],
) -> list[DataFrame]:
    """Run all screens on `data_dir` and return the results in the order of `SCREENS`."""
    txns, accounts, machines = read_tables(
        spark, data_dir, "txns", "accounts", "machines"
    )
    txn_totals = stage_table(screens.preaggregate_transactions(txns, report_dates))
    return run_concurrently(
        spark,
        lambda: screens.stacked_accounts(txn_totals, accounts, machines, report_dates),
        lambda: shared_wallets(spark, data_dir, report_dates, excluded_wallets),
        lambda: screens.high_volume_customers(txn_totals, accounts, report_dates),
    )
