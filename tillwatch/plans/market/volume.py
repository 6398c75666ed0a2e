"""Daily coin volume and the comparison metrics derived from it for the dashboards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_start, is_in_date_range, to_utc_date
from tillwatch.functions.money import COIN_TOTAL_TYPE, coalesce_zero, safe_divide
from tillwatch.functions.txns import is_coin_payout
from tillwatch.operators.series import (
    fill_missing_days,
    replicate_series,
    trailing_days_window,
)
from tillwatch.plans.market.transfers import get_dated_lines
from tillwatch.policy import (
    DATABASE_TIMEZONE,
    MARKET_COIN,
    MARKET_START,
    OWN_RECIPIENTS,
)
from tillwatch.sources.store import TableStore, Table

OWN_OPERATOR = "own"
VOLUME_FEEDS = Table("volume_feeds", partition="source", order=("day",))


def _sum_by_day(df: DataFrame, amount_col: str, *keys: str) -> DataFrame:
    daily = df.groupBy(*keys, "day").agg(F.sum(amount_col).alias("volume"))
    return fill_missing_days(daily, keys).withColumn(
        "volume", coalesce_zero("volume", COIN_TOTAL_TYPE)
    )


def compute_own_daily_volume(
    txns: DataFrame,
    report_date: date,
    timezone: str = DATABASE_TIMEZONE,
    start_date: date = MARKET_START,
    coin: str = MARKET_COIN,
) -> DataFrame:
    """Sum our coin payouts per UTC day, with missing days zero-filled.

    The range from `start_date` to `report_date` is in local time for `timezone`, so its last
    evening can fall on the next UTC day.
    """
    payouts = txns.filter(
        is_coin_payout()
        & (F.col("coin") == coin)
        & is_in_date_range("txn_time", start_date, report_date)
    )
    return _sum_by_day(
        payouts.withColumn("day", to_utc_date("txn_time", timezone)), "crypto"
    )


def compute_competitor_daily_volume(
    export: DataFrame,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
    drop_blank: bool = False,
) -> DataFrame:
    """Sum each source's coin payouts per day, with missing days zero-filled.

    Ignores lines sent to `excluded_recipients` and, if `drop_blank` is set, lines with no recipient.
    """
    lines = get_dated_lines(export, excluded_recipients)
    return _sum_by_day(
        lines.filter("sent_to <> ''") if drop_blank else lines, "amount", "source"
    )


def publish_feeds(
    store: TableStore, daily_volume: DataFrame, sources: Sequence[str]
) -> None:
    """Overwrite the `sources` partitions with `daily_volume`, tagged with the store's next `edition`.

    A source with no rows in `daily_volume` gets an empty feed. Other partitions are left unchanged.
    """
    store.replace(
        {VOLUME_FEEDS: daily_volume.withColumn("edition", F.lit(store.edition + 1))},
        sources,
    )


def union_operator_volumes(
    own_daily: DataFrame, competitor_daily: DataFrame
) -> DataFrame:
    """Union our daily volume with competitors' as `operator`, `is_own`, `day` and `volume`."""
    own_series = own_daily.selectExpr(
        f"'{OWN_OPERATOR}' AS operator", "true AS is_own", "day", "volume"
    )
    return own_series.union(
        competitor_daily.selectExpr("source", "false", "day", "volume")
    )


def build_comparison_feeds(
    own_daily: DataFrame, competitor_daily: DataFrame, sources: DataFrame
) -> DataFrame:
    """Union our series with that of each source in `sources`. Each row populates one volume column."""
    own_series = own_daily.selectExpr(
        f"'{OWN_OPERATOR}' AS series", "day", "volume AS own_volume"
    )
    competitor_series = competitor_daily.selectExpr(
        "source", "'competitor' AS series", "day", "volume AS competitor_volume"
    )
    return replicate_series(own_series, sources).unionByName(
        competitor_series, allowMissingColumns=True
    )


def compute_monthly_market_share(operator_volumes: DataFrame) -> DataFrame:
    """Compute each operator's monthly volume, share and rank from `union_operator_volumes`."""
    month_window = Window.partitionBy("month")
    return (
        operator_volumes.groupBy(
            month_start("day").alias("month"), "operator", "is_own"
        )
        .agg(F.sum("volume").alias("volume"))
        .withColumn("share", safe_divide("volume", F.sum("volume").over(month_window)))
        .withColumn(
            "volume_rank", F.rank().over(month_window.orderBy(F.desc("volume")))
        )
    )


def compute_weekly_volume_ratio(
    own_daily: DataFrame, competitor_daily: DataFrame
) -> DataFrame:
    """Compare our trailing seven-day volume with each competitor's for every day in either series."""
    own_series = replicate_series(
        own_daily.withColumnRenamed("volume", "own_volume"),
        competitor_daily.select("source").distinct(),
    )
    competitor_series = competitor_daily.withColumnRenamed(
        "volume", "competitor_volume"
    )
    week_window = trailing_days_window(7, "source")
    weekly_sums = {
        f"{side}_week": coalesce_zero(
            F.sum(f"{side}_volume").over(week_window), COIN_TOTAL_TYPE
        )
        for side in ("own", "competitor")
    }
    return (
        own_series.join(competitor_series, ["source", "day"], "full")
        .withColumns(weekly_sums)
        .withColumn("ratio", safe_divide("own_week", "competitor_week"))
    )
