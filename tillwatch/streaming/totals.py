"""Single-aggregation streams. Spark holds the totals in state, and changed rows are upserted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.dates import start_of_day, to_utc_date
from tillwatch.functions.money import band_lower_bound, cash_sum, coin_sum
from tillwatch.functions.txns import is_coin_payout
from tillwatch.policy import VOLUME_BANDS, DATABASE_TIMEZONE, MARKET_START
from tillwatch.sources.store import TableStore, Table
from tillwatch.streaming.runner import for_each_batch

DAILY_VOLUME = Table("daily_volume")
BANDED_ACCOUNTS = Table("banded_accounts")
BAND_ALERTS = Table("band_alerts")


def write_daily_volume(
    txns: DataFrame, store: TableStore, timezone: str = DATABASE_TIMEZONE
) -> DataStreamWriter:
    """Maintain `DAILY_VOLUME`: the payout volume per UTC day and coin."""
    daily_totals = (
        txns.filter(is_coin_payout() & F.isnotnull("coin"))
        .filter(F.col("txn_time") >= start_of_day(MARKET_START))
        .groupBy(to_utc_date("txn_time", timezone).alias("day"), "coin")
        .agg(F.count("*").alias("n_txns"), coin_sum("crypto").alias("volume"))
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        store.upsert(DAILY_VOLUME, batch_df, ["day", "coin"])

    return for_each_batch(daily_totals, store, process_batch)


def write_volume_band_alerts(
    txns: DataFrame,
    accounts: DataFrame,
    store: TableStore,
    bands: Sequence[int] = VOLUME_BANDS,
) -> DataStreamWriter:
    """Maintain `BANDED_ACCOUNTS` and append to `BAND_ALERTS` when an account first enters a band."""
    account_totals = (
        txns.filter("account_pk IS NOT NULL")
        .groupBy("account_pk")
        .agg(
            cash_sum("cash").alias("total_cash"),
            F.count("*").alias("n_txns"),
            F.max("txn_time").alias("last_txn_time"),
        )
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        account_bands = (
            batch_df.join(accounts, "account_pk")
            .withColumn("band", band_lower_bound("total_cash", bands))
            .select("public_id", "band", "total_cash", "n_txns", "last_txn_time")
        )
        in_band = F.isnotnull("band")
        existing_alerts = store.read(BAND_ALERTS, like=account_bands)
        new_alerts = account_bands.filter(in_band).join(
            existing_alerts, ["public_id", "band"], "left_anti"
        )
        store.append({BAND_ALERTS: new_alerts})
        store.upsert(BANDED_ACCOUNTS, account_bands, ["public_id"], keep=in_band)

    return for_each_batch(account_totals, store, process_batch)
