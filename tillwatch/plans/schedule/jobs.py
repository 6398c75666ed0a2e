"""Scheduler entry point that exports all recurring reports for a run date as CSV."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import (
    date_or_today,
    previous_month_start,
    format_sheet_name,
    get_weekdays,
)
from tillwatch.plans.cash import deposits, pickups, reconcile
from tillwatch.plans.market import jobs as market
from tillwatch.plans.market import volume
from tillwatch.plans.monitoring import pack
from tillwatch.plans.reviews import board, log
from tillwatch.policy import OWN_RECIPIENTS, OWN_WALLETS
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import read_table, read_tables

RECONCILIATION = Table("reconcile_deposits", order=("row_id", "collection_id"))
COMPARISON = Table("volume_comparison", order=("source", "series", "day"))

# SQL expression summed for each export's control total. The board series default to `value`.
CONTROL_TOTALS = {
    pack.STACKED.name: "NULL",
    pack.SHARED.name: "cash_sent",
    pack.HIGH_VOLUME.name: "total_cash",
    RECONCILIATION.name: "amount",
    COMPARISON.name: "coalesce(own_volume, competitor_volume)",
    board.SUMMARY.name: "total",
}


def scheduled_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
) -> DataFrame:
    """Export the monthly, weekly, board and dashboard reports for `run_date` (default: today).

    The exports are the three monitoring screens, the deposit reconciliation for that week's
    weekdays, the competitor comparison feeds, and the eleven board tables for the previous month.
    Each is written as CSV with a header, under its name in `<out_dir>/<run date>`. A rerun
    atomically publishes a new version of all sixteen.

    Return one row per export, including empty ones, with its row count and control total.
    """
    report_date = date_or_today(run_date)
    screens = pack.run_all_screens(spark, data_dir, [report_date], excluded_wallets)
    case_log, competitor_df, *collection_dfs = read_tables(
        spark, data_dir, "case_log", "competitor_export", *pickups.COLLECTION_TABLES
    )
    deposits_df = deposits.rename_columns_by_position(
        read_table(spark, data_dir, "deposit_sheet", declared=False)
    )
    records_df = pickups.build_collection_records(*collection_dfs)
    last_month_df = case_log.filter(
        F.col("sheet") == format_sheet_name(previous_month_start(report_date))
    )
    reports = {
        **{table: df.drop("report_date") for table, df in zip(pack.SCREENS, screens)},
        RECONCILIATION: reconcile.reconcile_deposits(
            deposits_df, records_df, get_weekdays(report_date)
        ),
        COMPARISON: volume.build_comparison_feeds(
            market.own_daily_volume(spark, data_dir, report_date),
            volume.compute_competitor_daily_volume(competitor_df, excluded_recipients),
            competitor_df.select("source").distinct(),
        ),
        **board.build_board_report(log.get_rejections(last_month_df)),
    }
    exports = {
        replace(table, partition=None, is_csv=True): df for table, df in reports.items()
    }
    store = TableStore(spark, out_dir and f"{out_dir}/{report_date}")
    store.replace(exports)
    return _compute_control_totals(store)


def _compute_control_totals(store: TableStore) -> DataFrame:
    """Read back each export and return its row count and control total."""
    total_dfs = [
        store.read(table).selectExpr(
            f"'{table.name}' AS output_name",
            "count(*) AS n_rows",
            f"double(sum({CONTROL_TOTALS.get(table.name, 'value')})) AS total",
        )
        for table in store.tables()
    ]
    return reduce(DataFrame.union, total_dfs)
