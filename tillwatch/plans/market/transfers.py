"""Competitor export transformations. Only a transfer's first line has its date, sender and total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.dates import month_start, parse_export_day
from tillwatch.functions.money import coin_sum, safe_divide
from tillwatch.functions.txns import has_customer_wallet, is_coin_payout
from tillwatch.operators import ordered
from tillwatch.operators.groups import join_summary, top_k_per_group
from tillwatch.policy import MARKET_COIN, OWN_RECIPIENTS
from tillwatch.session import checkpoint

TOP_RECIPIENTS_LIMIT = 10


def _is_transfer_start() -> Column:
    return F.isnotnull("date_time")


def forward_fill_from_first_line(
    export: DataFrame, output_col: str, value: ColumnOrName
) -> DataFrame:
    """Forward-fill `value` from each transfer's first line into `output_col` on all its lines.

    Nulls are propagated too, so a transfer never inherits the previous transfer's value.
    """
    value_struct = F.when(
        _is_transfer_start(), F.struct(as_column(value).alias("value"))
    )
    filled = ordered.with_window_columns_by_index(
        export, ["source"], "line_no", _box=ordered.forward_fill(value_struct)
    )
    return filled.withColumn(output_col, F.col("_box.value")).drop("_box")


def get_dated_lines(
    export: DataFrame, excluded_recipients: Sequence[str] = OWN_RECIPIENTS
) -> DataFrame:
    """Return lines with a parseable `day`, except those sent to `excluded_recipients`.

    An excluded line's date is still forward-filled, and lines without a recipient are kept.
    """
    is_kept = F.isnull("sent_to") | ~F.col("sent_to").isin(list(excluded_recipients))
    # Compute the flag first so the long addresses are not shuffled unless the caller needs them.
    lines = export.withColumn("is_kept", is_kept).filter(
        F.col("is_kept") | _is_transfer_start()
    )
    dated_lines = forward_fill_from_first_line(
        lines, "day", parse_export_day("date_time")
    )
    return dated_lines.filter("is_kept AND day IS NOT NULL").drop("is_kept")


def aggregate_competitor_transfers(export: DataFrame) -> DataFrame:
    """Return one row per transfer, comparing its line sum to its stated total and flagging duplicates."""
    line_totals = (
        forward_fill_from_first_line(export, "first_line", "line_no")
        .filter("first_line IS NOT NULL")
        .groupBy("source", F.col("first_line").alias("line_no"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("sent_to").alias("n_recipients"),
            coin_sum("amount").alias("line_amount"),
        )
    )
    first_lines = export.filter(_is_transfer_start()).select(
        "source", "line_no", "transaction_id", "received_from", "total_amount"
    )
    duplicates = (
        first_lines.filter("transaction_id IS NOT NULL")
        .groupBy("source", "transaction_id")
        .agg(F.min("line_no").alias("first_listed"), F.count("*").alias("n_listings"))
        .filter("n_listings > 1")
    )
    return (
        join_summary(first_lines, duplicates, ["source", "transaction_id"], "left")
        .join(line_totals, ["source", "line_no"])
        .selectExpr(
            *first_lines.columns,
            "n_lines",
            "n_recipients",
            "line_amount",
            # At precision 38, Spark would reduce the scale by one to make room for the carry.
            "total_amount - CAST(line_amount AS decimal(37,8)) AS unexplained",
            "(line_no > first_listed) IS TRUE AS is_repeat",
        )
    )


def get_top_recipients(
    export: DataFrame, limit: int = TOP_RECIPIENTS_LIMIT
) -> DataFrame:
    """Return the top `limit` recipients by volume per source and month, with their share."""
    recipient_volumes = checkpoint(
        get_dated_lines(export)
        .dropna(subset=["sent_to", "amount"])
        .groupBy("source", month_start("day").alias("month"), "sent_to")
        .agg(coin_sum("amount").alias("volume"), F.count("*").alias("n_lines"))
    )
    group_keys = ["source", "month"]
    totals = recipient_volumes.groupBy(*group_keys).agg(F.sum("volume").alias("total"))
    return (
        top_k_per_group(
            recipient_volumes, group_keys, [F.desc("volume"), "sent_to"], limit
        )
        .join(totals, group_keys)
        .withColumn("share", safe_divide("volume", "total"))
        .select(*group_keys, "position", "sent_to", "volume", "n_lines", "share")
    )


def find_mutual_wallets(txns: DataFrame, export: DataFrame) -> DataFrame:
    """Find customer wallets that a competitor also paid, with the coin volume from each side."""
    own_wallets = (
        txns.filter(
            is_coin_payout() & (F.col("coin") == MARKET_COIN) & has_customer_wallet()
        )
        .groupBy("wallet")
        .agg(
            F.count_distinct("account_pk").alias("n_accounts"),
            coin_sum("crypto").alias("own_volume"),
        )
    )
    competitor_wallets = export.groupBy(F.col("sent_to").alias("wallet"), "source").agg(
        F.count("*").alias("n_lines"), coin_sum("amount").alias("competitor_volume")
    )
    return own_wallets.join(competitor_wallets, "wallet").select(
        "wallet", "source", "n_accounts", "own_volume", "n_lines", "competitor_volume"
    )
