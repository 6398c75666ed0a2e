"""Entry points for transaction monitoring. Report dates default to today."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import monthly_dates, date_or_today
from tillwatch.functions.money import cash_sum_or_null
from tillwatch.plans.monitoring import (
    pack,
    screens,
    stacking,
    volume,
    wallets,
    watchlist,
)
from tillwatch.plans.monitoring.pack import HIGH_VOLUME, SCREENS, SHARED, STACKED
from tillwatch.plans.warehouse.totals import read_totals
from tillwatch.policy import (
    VOLUME_BANDS,
    CASH_THRESHOLD,
    LOOKBACK_DAYS,
    OWN_WALLETS,
    STACKING_GAP,
    STACKING_MIN_ACCOUNTS,
)
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import read_table, read_tables

SCREEN_HISTORY = tuple(
    Table(f"{screen.name}_history", "report_date", screen.order, screen.descending)
    for screen in SCREENS
)


def high_volume_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date | None = None,
    bands: Sequence[int] = VOLUME_BANDS,
    active_since: date | None = None,
) -> DataFrame:
    """Write this month's active high-volume customers, partitioned by lifetime cash band.

    High volume is not an offence, but these customers are monitored more closely. Cash is summed
    across all transaction types, statuses and currencies. Returns one row per account that reaches
    the lowest band.
    """
    txns, accounts = read_tables(spark, data_dir, "txns", "accounts")
    report_dates = [date_or_today(report_date)]
    report = screens.high_volume_customers(
        txns, accounts, report_dates, bands, active_since
    )
    return TableStore(spark, out_dir).publish(HIGH_VOLUME, report.drop("report_date"))


def high_volume_from_totals(
    spark: SparkSession,
    data_dir: str,
    totals_dir: str,
    active_since: date | None = None,
    bands: Sequence[int] = VOLUME_BANDS,
) -> DataFrame:
    """Run the high-volume screen on the current `update_account_totals` output in `totals_dir`."""
    totals = read_totals(TableStore(spark, totals_dir))
    accounts = read_table(spark, data_dir, "accounts")
    since = active_since or date.today().replace(day=1)
    banded = screens.assign_volume_bands(totals, accounts, since, bands)
    return banded.select("band", "public_id", "total_cash")


def shared_wallets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Write the wallets used by multiple customers last month, with the cash that each sent.

    A shared wallet suggests collusion to hide funds. Returns one row per wallet and customer;
    `cash_sent` includes only transactions at known sites.
    """
    report = pack.shared_wallets(
        spark, data_dir, [date_or_today(report_date)], excluded_wallets
    )
    return TableStore(spark, out_dir).publish(SHARED, report.drop("report_date"))


def stacked_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date | None = None,
    gap: timedelta = STACKING_GAP,
    min_accounts: int = STACKING_MIN_ACCOUNTS,
) -> DataFrame:
    """Write last month's accounts that were created in quick succession and used the same machine.

    People open several accounts to stay under the identity verification thresholds. Returns one row
    per machine and account, including false positives from unrelated, coincidental sign-ups.
    """
    report = _load_stacked_accounts(spark, data_dir, report_date, gap, min_accounts)
    return TableStore(spark, out_dir).publish(STACKED, report)


def monthly_pack(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Write all three monthly screens as a single version, and summarize them.

    Returns one row per screen, even if empty, with its stored row count, account count and cash.
    """
    store, report_date = TableStore(spark, out_dir), date_or_today(report_date)
    reports = pack.run_all_screens(spark, data_dir, [report_date], excluded_wallets)
    store.replace(
        {table: report.drop("report_date") for table, report in zip(SCREENS, reports)}
    )
    stored_reports = [
        store.read(table).withColumn("report_date", F.lit(report_date))
        for table in SCREENS
    ]
    return _summarize_screens(stored_reports, [report_date]).drop("report_date")


def monthly_screens_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date,
    last_date: date | None = None,
    out_dir: str | None = None,
    redo: bool = False,
    dates_per_pass: int = 48,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Backfill the three screens for every month of a period, skipping completed report dates.

    `redo` recomputes every date in the period. Each batch of `dates_per_pass` dates makes one pass
    over the transactions: smaller batches lose less work if interrupted, and larger ones read less
    data overall.
    """
    last_date = date_or_today(last_date)
    if first_date > last_date:
        raise ValueError(
            f"The first date, {first_date}, is after the last, {last_date}."
        )
    store = TableStore(spark, out_dir)
    report_dates = monthly_dates(first_date, last_date)
    pending_dates = [
        day
        for day in report_dates
        if redo or not all(store.has_partition(table, day) for table in SCREEN_HISTORY)
    ]
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        reports = pack.run_all_screens(spark, data_dir, batch_dates, excluded_wallets)
        store.replace(dict(zip(SCREEN_HISTORY, reports)), batch_dates)
    stored_reports = [store.read(table, report_dates) for table in SCREEN_HISTORY]
    return _summarize_screens(stored_reports, report_dates).drop("total_cash")


def shared_wallets_print_layout(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Format the shared-wallet screen for printing: sorted, each wallet on its first row only."""
    report = pack.shared_wallets(
        spark, data_dir, [date_or_today(report_date)], excluded_wallets
    )
    return screens.format_print_layout(
        report.drop("report_date"), "wallet", ["wallet", "public_id"]
    )


def stacked_accounts_print_layout(
    spark: SparkSession, data_dir: str, report_date: date | None = None
) -> DataFrame:
    """Format the stacking screen for printing: sorted, each machine on its first row only."""
    report = _load_stacked_accounts(spark, data_dir, report_date)
    order_by = [F.desc("machine_no"), F.desc("created_at"), "public_id"]
    return screens.format_print_layout(report, "machine_no", order_by)


def account_watchlist(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Combine the three screens into a watchlist with each account's flags and review state.

    Returns one row per flagged account. `review_state` is 'rejected', 'cleared', 'open' or 'new'.
    """
    reports = pack.run_all_screens(
        spark, data_dir, [date_or_today(report_date)], excluded_wallets
    )
    flagged = watchlist.combine_flagged_accounts(*reports)
    return watchlist.build_account_watchlist(
        flagged, read_table(spark, data_dir, "case_log")
    )


def screen_yield(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """Compare the rejection rate of each screen's accounts with that of unflagged accounts.

    Returns one row per screen, plus 'none' for unflagged accounts. `hit_rate` counts only decided
    reviews.
    """
    reports = pack.run_all_screens(
        spark, data_dir, [date_or_today(report_date)], excluded_wallets
    )
    flagged = watchlist.combine_flagged_accounts(*reports)
    return watchlist.compute_screen_yield(
        flagged, *read_tables(spark, data_dir, "accounts", "case_log")
    )


def account_creation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between consecutive sign-ups per machine, for tuning the stacking gap.

    Returns one row per machine and unchecked account that used it, newest first. The gap defaults
    to 720 hours where there is no adjacent account.
    """
    inputs = read_tables(spark, data_dir, "txns", "accounts", "machines")
    return stacking.compute_account_creation_gaps(*inputs)


def stacking_bursts(
    spark: SparkSession, data_dir: str, gap: timedelta = STACKING_GAP
) -> DataFrame:
    """Find bursts of sign-ups at one machine, with the cash and wallets that suggest one owner.

    Returns one row per burst of two or more accounts, each created less than `gap` after the
    previous one.
    """
    return stacking.find_stacking_bursts(
        *read_tables(spark, data_dir, "accounts", "txns"), gap
    )


def stacking_gap_yield(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: Sequence[int] = stacking.CANDIDATE_GAP_MINUTES,
) -> DataFrame:
    """Evaluate alternatives to the one-hour stacking gap by accounts flagged and true positives."""
    return stacking.evaluate_gap_thresholds(
        *read_tables(spark, data_dir, "accounts", "case_log"), gap_minutes
    )


def account_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime cash, with a running total that shows its concentration.

    Returns one row per account that has any cash, in ascending order of total.
    """
    return volume.rank_accounts_by_volume(
        *read_tables(spark, data_dir, "txns", "accounts")
    )


def band_crossings(
    spark: SparkSession, data_dir: str, bands: Sequence[int] = VOLUME_BANDS
) -> DataFrame:
    """Find the transaction with which each customer first reached each lifetime cash band.

    Returns one row per account and band. A crossing still counts if negative amounts later take the
    total back below the band.
    """
    return volume.find_band_crossings(
        *read_tables(spark, data_dir, "txns", "accounts"), bands
    )


def peak_lookback_cash(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find each customer's highest cash total in any rolling lookback window.

    Returns one row per account, with the window's end date. Sells are excluded, as in case files.
    """
    return volume.compute_peak_lookback_cash(
        *read_tables(spark, data_dir, "txns", "accounts"), days
    )


def split_cash_days(
    spark: SparkSession, data_dir: str, threshold: int = CASH_THRESHOLD
) -> DataFrame:
    """Find days on which a wallet exceeded the reporting threshold through smaller purchases.

    Keeping each purchase within the threshold to evade reporting is known as structuring. Returns
    one row per wallet and day, based on completed buys in US dollars across all accounts.
    """
    return wallets.find_structuring_days(read_table(spark, data_dir, "txns"), threshold)


def wallet_handoffs(
    spark: SparkSession, data_dir: str, within: timedelta = wallets.HANDOFF_WINDOW
) -> DataFrame:
    """Find consecutive uses of a wallet by different accounts within a short time window.

    Returns one row per transaction that directly follows another account's to the same wallet.
    """
    return wallets.find_wallet_handoffs(read_table(spark, data_dir, "txns"), within)


def _load_stacked_accounts(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None,
    gap: timedelta = STACKING_GAP,
    min_accounts: int = STACKING_MIN_ACCOUNTS,
) -> DataFrame:
    txns, accounts, machines = read_tables(
        spark, data_dir, "txns", "accounts", "machines"
    )
    report_dates = [date_or_today(report_date)]
    txn_totals = screens.preaggregate_transactions(txns, report_dates)
    report = screens.stacked_accounts(
        txn_totals, accounts, machines, report_dates, gap, min_accounts
    )
    return report.drop("report_date")


def _summarize_screens(
    reports: Sequence[DataFrame], report_dates: Sequence[date]
) -> DataFrame:
    """Count rows and accounts and sum cash per screen and report date, including empty reports."""
    spark = reports[0].sparkSession
    labelled_reports = [
        report.selectExpr(
            "report_date",
            f"'{table.name}' AS report",
            "public_id",
            f"{cash_expr} AS cash",
        )
        for table, report, cash_expr in zip(
            SCREENS, reports, ("NULL", "cash_sent", "total_cash")
        )
    ]
    placeholders = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(report_dates))).alias("report_date"))
        .withColumn("report", F.explode(F.lit([table.name for table in SCREENS])))
    )
    return (
        reduce(DataFrame.unionByName, labelled_reports)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("report_date", "report")
        .agg(
            F.count("public_id").alias("n_rows"),
            F.count_distinct("public_id").alias("n_accounts"),
            cash_sum_or_null("cash").alias("total_cash"),
        )
    )
