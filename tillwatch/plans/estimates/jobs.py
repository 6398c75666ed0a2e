"""Entry points for the approximate aggregation jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.plans.estimates import sketches
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import read_table

DAILY_SKETCHES = Table("daily_account_sketches")


def approx_machine_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and wallets per machine.

    Returns one row per machine ID in the transactions. Estimates are accurate to within 5%.
    """
    return sketches.estimate_machine_reach(read_table(spark, data_dir, "txns"))


def approx_active_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily account sketches and estimate daily, 31-day and cumulative active accounts.

    Returns one row per calendar day. Estimates are accurate to within 5%.
    """
    daily_sketches = sketches.build_daily_account_sketches(
        read_table(spark, data_dir, "txns")
    )
    return sketches.estimate_active_accounts(
        TableStore(spark, out_dir).publish(DAILY_SKETCHES, daily_sketches)
    )


def active_accounts_between(
    spark: SparkSession, sketch_dir: str, first: date, last: date
) -> DataFrame:
    """Estimate active accounts in a date range using only the `approx_active_accounts` sketches."""
    daily_sketches = TableStore(spark, sketch_dir).read(DAILY_SKETCHES)
    return sketches.estimate_accounts_in_period(
        daily_sketches.filter(F.col("day").between(first, last))
    )


def approx_cash_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles for setting review thresholds.

    Returns one row per month, currency and type. Each estimate is an observed amount, with a rank
    error of at most 0.1%.
    """
    return sketches.estimate_cash_quantiles(read_table(spark, data_dir, "txns"))


def approx_heavy_wallets(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter wallets as candidates for the shared-wallet screen's exclusion list.

    Includes every wallet above `share` of all transactions and none below half that threshold.
    """
    return sketches.find_heavy_hitter_wallets(
        read_table(spark, data_dir, "txns"), share
    )


def approx_recipient_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of recipient addresses shared by each pair of competitors.

    Returns one row per pair. The union and intersection errors are within 3% of the union size.
    """
    return sketches.estimate_recipient_overlap(
        read_table(spark, data_dir, "competitor_export")
    )
