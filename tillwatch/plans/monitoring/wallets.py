"""Detect wallet payment patterns that suggest structuring or collusion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import seconds_between
from tillwatch.functions.money import cash_sum
from tillwatch.functions.txns import has_customer_wallet, is_completed_buy
from tillwatch.operators import ordered
from tillwatch.operators.groups import filter_groups, has_multiple_values
from tillwatch.policy import CASH_THRESHOLD

HANDOFF_WINDOW = timedelta(hours=24)


def find_structuring_days(
    txns: DataFrame, threshold: int = CASH_THRESHOLD, currency: str = "USD"
) -> DataFrame:
    """Find days when a wallet's buys exceeded `threshold` in total but no single buy did."""
    buys = txns.filter(
        is_completed_buy() & has_customer_wallet() & (F.col("currency") == currency)
    ).filter("cash > 0")
    # Filter first so the expensive distinct counts only run on the few qualifying days.
    is_structuring = (F.sum("cash") > threshold) & (F.max("cash") <= threshold)
    return (
        filter_groups(
            buys.withColumn("day", F.to_date("txn_time")),
            ["wallet", "day"],
            is_structuring,
        )
        .groupBy("wallet", "day")
        .agg(
            cash_sum("cash").alias("total_cash"),
            F.max("cash").alias("largest_cash"),
            F.count("*").alias("n_txns"),
            F.count_distinct("account_pk").alias("n_accounts"),
            F.count_distinct("machine_id").alias("n_machines"),
        )
    )


def find_wallet_handoffs(
    txns: DataFrame, max_gap: timedelta = HANDOFF_WINDOW
) -> DataFrame:
    """Find transactions whose wallet was last used by another account less than `max_gap` earlier."""
    wallet_txns = txns.filter(has_customer_wallet() & F.isnotnull("account_pk")).select(
        "wallet", "txn_time", "txn_id", "account_pk", "machine_id"
    )
    txns_with_previous = ordered.with_window_columns(
        filter_groups(wallet_txns, ["wallet"], has_multiple_values("account_pk")),
        ["wallet"],
        ["txn_time", "txn_id"],
        before=ordered.lag(F.struct("txn_time", "txn_id", "account_pk", "machine_id")),
    )
    return (
        txns_with_previous.filter("account_pk <> before.account_pk")
        .withColumn("gap_seconds", seconds_between("before.txn_time", "txn_time"))
        .filter(F.col("gap_seconds") < max_gap.total_seconds())
        .selectExpr(
            "txn_id",
            "wallet",
            "account_pk",
            "before.txn_id AS previous_txn_id",
            "before.account_pk AS previous_account_pk",
            "gap_seconds",
            "(machine_id = before.machine_id) IS TRUE AS same_machine",
        )
    )
