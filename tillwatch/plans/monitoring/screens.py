"""The three monthly screens.

Each accepts multiple report dates, at most one per month, and labels its rows with `report_date`,
so that years of reports need only one scan of the transactions. A report ignores transactions
after its date, which makes it reproducible.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import (
    month_start,
    is_in_date_range,
    previous_month_start,
    is_on_or_before,
)
from tillwatch.functions.money import band_lower_bound, cash_sum_or_null
from tillwatch.functions.txns import has_wallet_other_than
from tillwatch.operators import ordered
from tillwatch.operators.groups import filter_groups
from tillwatch.operators.runs import sessionize
from tillwatch.policy import (
    VOLUME_BANDS,
    OWN_WALLETS,
    STACKING_GAP,
    STACKING_MIN_ACCOUNTS,
)
from tillwatch.session import checkpoint


def _sort_report_dates(report_dates: Sequence[date]) -> list[date]:
    if not report_dates or len({day.replace(day=1) for day in report_dates}) < len(
        report_dates
    ):
        raise ValueError(
            "Give at least one report date, and at most one for each month."
        )
    return sorted(report_dates)


def get_reporting_period(report_dates: Sequence[date]) -> tuple[date, date]:
    """Return the inclusive date range spanning the month before each report date."""
    return previous_month_start(min(report_dates)), max(report_dates).replace(
        day=1
    ) - timedelta(days=1)


def _filter_to_reporting_months(
    df: DataFrame, time_col: str, report_dates: Sequence[date]
) -> DataFrame:
    """Keep rows whose `time_col` is in the month before a report date, and add `report_date`."""
    sorted_dates = _sort_report_dates(report_dates)
    map_entries = ", ".join(
        f"DATE '{previous_month_start(day)}', DATE '{day}'" for day in sorted_dates
    )
    return (
        df.filter(is_in_date_range(time_col, *get_reporting_period(sorted_dates)))
        .withColumn(
            "report_date",
            F.try_element_at(F.expr(f"map({map_entries})"), month_start(time_col)),
        )
        .filter("report_date IS NOT NULL")
    )


def _get_next_report_date(time_col: str, sorted_dates: Sequence[date]) -> Column:
    """Return the earliest of `sorted_dates` that is on or after the date of `time_col`."""
    branches = " ".join(
        f"WHEN to_date({time_col}) <= DATE '{day}' THEN DATE '{day}'"
        for day in sorted_dates
    )
    return F.expr(f"CASE {branches} END")


def preaggregate_transactions(
    txns: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Aggregate transactions to one row per account, machine and interval between report dates.

    Each row has the total `cash` and latest `txn_time`, which is all that the high-volume and
    stacking screens need. Map-side aggregation avoids shuffling raw transactions.
    """
    sorted_dates = _sort_report_dates(report_dates)
    return (
        txns.filter(is_on_or_before("txn_time", sorted_dates[-1]))
        .groupBy(
            "account_pk",
            "machine_id",
            _get_next_report_date("txn_time", sorted_dates).alias("period"),
        )
        .agg(F.sum("cash").alias("cash"), F.max("txn_time").alias("txn_time"))
        .drop("period")
    )


def high_volume_customers(
    txns: DataFrame,
    accounts: DataFrame,
    report_dates: Sequence[date],
    bands: Sequence[int] = VOLUME_BANDS,
    active_since: date | None = None,
) -> DataFrame:
    """Find customers active in the report date's month whose lifetime cash reaches a band.

    With a single report date, `active_since` overrides the start of the activity window, which
    defaults to the first of the month.
    """
    sorted_dates = _sort_report_dates(report_dates)
    if active_since and len(sorted_dates) > 1:
        raise ValueError("active_since applies to a single report date.")
    totals = (
        txns.filter(is_on_or_before("txn_time", sorted_dates[-1]))
        .groupBy(
            "account_pk",
            _get_next_report_date("txn_time", sorted_dates).alias("report_date"),
        )
        .agg(
            cash_sum_or_null("cash").alias("total_cash"),
            F.max("txn_time").alias("last_txn_time"),
        )
    )
    if len(sorted_dates) > 1:
        cumulative_window = Window.partitionBy("account_pk").orderBy("report_date")
        totals = totals.withColumn(
            "total_cash", F.sum("total_cash").over(cumulative_window)
        )
    banded = assign_volume_bands(
        totals, accounts, active_since or month_start("report_date"), bands
    )
    return banded.select("report_date", "band", "public_id", "total_cash")


def assign_volume_bands(
    totals: DataFrame,
    accounts: DataFrame,
    since: date | Column,
    bands: Sequence[int] = VOLUME_BANDS,
) -> DataFrame:
    """Add `public_id` and `band` to lifetime `totals`.

    Keeps only accounts that reach the lowest band and were active on or after `since`.
    """
    return (
        totals.filter(
            (F.col("total_cash") >= min(bands)) & (F.to_date("last_txn_time") >= since)
        )
        .join(accounts.select("account_pk", "public_id"), "account_pk")
        .withColumn("band", band_lower_bound("total_cash", bands))
    )


def shared_wallets(
    txns: DataFrame,
    accounts: DataFrame,
    sites: DataFrame,
    report_dates: Sequence[date],
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataFrame:
    """List the customers of each wallet used by multiple customers in the month before the report.

    Any transaction counts as wallet usage, but only those at a known site add to `cash_sent`.
    """
    known_sites = sites.select("site_id", F.lit(True).alias("at_known_site"))
    wallet_usage = (
        _filter_to_reporting_months(txns, "txn_time", report_dates)
        .filter(has_wallet_other_than(excluded_wallets))
        .join(known_sites, "site_id", "left")
        .groupBy("report_date", "wallet", "account_pk")
        .agg(
            cash_sum_or_null(F.expr("if(at_known_site, cash, NULL)")).alias("cash_sent")
        )
        .join(accounts, "account_pk")
        .select("report_date", "wallet", "public_id", "city", "state", "cash_sent")
    )
    return filter_groups(
        checkpoint(wallet_usage), ["wallet", "report_date"], F.count("*") > 1
    )


def stacked_accounts(
    txn_totals: DataFrame,
    accounts: DataFrame,
    machines: DataFrame,
    report_dates: Sequence[date],
    gap: timedelta = STACKING_GAP,
    min_accounts: int = STACKING_MIN_ACCOUNTS,
) -> DataFrame:
    """Find last month's unchecked accounts created within `gap` of another at the same machine.

    An account is associated with every machine it transacted at, regardless of where it was
    created. Machines with fewer than `min_accounts` new accounts are excluded. `txn_totals` is the
    output of `preaggregate_transactions`.
    """
    new_accounts = _filter_to_reporting_months(
        accounts.filter("enhanced IS NULL"), "created_at", report_dates
    )
    machine_accounts = (
        txn_totals.join(new_accounts, "account_pk")
        .filter("to_date(txn_time) <= report_date")
        .join(machines, "machine_id")
        .select("report_date", "machine_no", "public_id", "created_at")
        .distinct()
    )
    return (
        sessionize(
            checkpoint(machine_accounts),
            ["machine_no", "report_date"],
            "created_at",
            gap,
        )
        .filter((F.col("run_size") > 1) & (F.col("key_size") >= min_accounts))
        .select(*machine_accounts.columns)
    )


def format_print_layout(
    report: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number a report's rows and show `group_col`, the first sort key, only where it changes."""
    numbered = ordered.with_window_columns(
        report,
        [],
        order_by,
        position=ordered.row_number(),
        above=ordered.lag(group_col),
    )
    detail_cols = [name for name in report.columns if name != group_col]
    group_label = F.nullif(group_col, "above").alias(f"shown_{group_col}")
    return numbered.select("position", group_label, *detail_cols)
