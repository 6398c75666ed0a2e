"""Entry points for the market dashboards. `report_date` defaults to today."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import date_or_today
from tillwatch.plans.market import transfers, volume
from tillwatch.policy import (
    DATABASE_TIMEZONE,
    MARKET_COIN,
    MARKET_START,
    OWN_RECIPIENTS,
)
from tillwatch.session import checkpoint, run_concurrently
from tillwatch.sources.exports import read_exports
from tillwatch.sources.store import TableStore, Table, get_partitions
from tillwatch.sources.tables import read_table, read_tables

EXPORT_LINES = Table("competitor_export", partition="source")
COMPARISON_FEEDS = Table(
    "comparison_feeds", partition="source", order=("series", "day")
)


def load_competitor_files(
    spark: SparkSession, files: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Load competitor CSV exports, keyed by source, overwriting each source's partition."""
    store = TableStore(spark, out_dir)
    store.replace({EXPORT_LINES: read_exports(spark, files)}, partitions=list(files))
    return store.read(EXPORT_LINES)


def refresh_volume_feeds(
    spark: SparkSession,
    files: Mapping[str, str],
    out_dir: str | None = None,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
) -> DataFrame:
    """Overwrite the daily volume feeds of the competitors in `files` (CSV exports keyed by source)."""
    store = TableStore(spark, out_dir)
    export = checkpoint(read_exports(spark, files))
    daily_volume = volume.compute_competitor_daily_volume(export, excluded_recipients)
    volume.publish_feeds(store, daily_volume, list(files))
    return store.read(volume.VOLUME_FEEDS)


def volume_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Mapping[str, str] | None = None,
    report_date: date | None = None,
    zone: str = DATABASE_TIMEZONE,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
) -> DataFrame:
    """Publish one dashboard feed per competitor, containing our daily volume and theirs.

    If given, `files` (CSV exports keyed by source) are read instead of the `competitor_export` table.
    """
    if files:
        export = checkpoint(read_exports(spark, files))
    else:
        export = read_table(spark, data_dir, "competitor_export")
    sources, own_daily, competitor_daily = run_concurrently(
        spark,
        lambda: checkpoint(export.select("source").distinct()),
        lambda: own_daily_volume(spark, data_dir, report_date, zone),
        lambda: volume.compute_competitor_daily_volume(export, excluded_recipients),
    )
    feeds = volume.build_comparison_feeds(own_daily, competitor_daily, sources)
    store = TableStore(spark, out_dir)
    store.replace({COMPARISON_FEEDS: feeds}, get_partitions(COMPARISON_FEEDS, sources))
    return store.read(COMPARISON_FEEDS)


def own_daily_volume(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    zone: str = DATABASE_TIMEZONE,
    start: date = MARKET_START,
    coin: str = MARKET_COIN,
) -> DataFrame:
    """Return our Bitcoin volume per UTC day, with missing days zero-filled.

    Includes completed buys and withdrawals. Days are in UTC to match the blockchain data.
    """
    report_date = date_or_today(report_date)
    (txns,) = read_tables(spark, data_dir, "txns", period=(start, report_date))
    return volume.compute_own_daily_volume(txns, report_date, zone, start, coin)


def competitor_daily_volume(
    spark: SparkSession,
    data_dir: str,
    excluded: Sequence[str] = OWN_RECIPIENTS,
    drop_blank: bool = False,
) -> DataFrame:
    """Return each competitor's Bitcoin volume per day, with missing days zero-filled.

    Dates are forward-filled from each transfer's first line. Lines with no parseable date are dropped.
    """
    export = read_table(spark, data_dir, "competitor_export")
    return volume.compute_competitor_daily_volume(export, excluded, drop_blank)


def monthly_market_share(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
) -> DataFrame:
    """Compute monthly Bitcoin market share and rank for us and all other tracked operators.

    Returns one row per month and operator. Operators with equal volume share a rank.
    """
    own_daily = own_daily_volume(spark, data_dir, report_date)
    competitor_daily = competitor_daily_volume(spark, data_dir, excluded_recipients)
    return volume.compute_monthly_market_share(
        volume.union_operator_volumes(own_daily, competitor_daily)
    )


def weekly_volume_ratio(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    excluded_recipients: Sequence[str] = OWN_RECIPIENTS,
) -> DataFrame:
    """Compute the daily ratio of our trailing seven-day Bitcoin volume to each competitor's."""
    own_daily = own_daily_volume(spark, data_dir, report_date)
    competitor_daily = competitor_daily_volume(spark, data_dir, excluded_recipients)
    return volume.compute_weekly_volume_ratio(own_daily, competitor_daily)


def mutual_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer wallets that competitors also paid, with the volume from each side.

    Returns one row per wallet and competitor. Our metrics are repeated for each competitor.
    """
    return transfers.find_mutual_wallets(
        *read_tables(spark, data_dir, "txns", "competitor_export")
    )


def competitor_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate export lines into transfers, reconcile their totals and flag duplicates.

    Returns one row per transfer. `unexplained` is the stated total minus the sum of its lines.
    """
    return transfers.aggregate_competitor_transfers(
        read_table(spark, data_dir, "competitor_export")
    )


def competitor_top_recipients(
    spark: SparkSession, data_dir: str, count: int = transfers.TOP_RECIPIENTS_LIMIT
) -> DataFrame:
    """Return each competitor's top recipients by month, to spot self-transfers that inflate volume."""
    return transfers.get_top_recipients(
        read_table(spark, data_dir, "competitor_export"), count
    )
