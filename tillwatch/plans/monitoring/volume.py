"""Customer cash volume: rankings, volume band crossings and peak rolling totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import CASH_TOTAL_TYPE, cash_sum, safe_divide
from tillwatch.functions.txns import is_not_sell
from tillwatch.operators import ordered
from tillwatch.operators.groups import join_summary, top_k_per_group
from tillwatch.operators.series import trailing_days_window
from tillwatch.policy import VOLUME_BANDS, LOOKBACK_DAYS
from tillwatch.session import stage_table


def rank_accounts_by_volume(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank accounts by ascending lifetime cash, with a running total and cumulative share."""
    totals = (
        txns.filter("cash IS NOT NULL")
        .groupBy("account_pk")
        .agg(cash_sum("cash").alias("total_cash"))
        .join(accounts, "account_pk")
        .select("public_id", "total_cash")
    )
    ranked = ordered.with_window_columns(
        totals,
        [],
        ["total_cash", "public_id"],
        position=ordered.row_number(),
        running_cash=ordered.running_sum("total_cash"),
        all_cash=ordered.group_sum("total_cash"),
    )
    running_share = safe_divide("running_cash", "all_cash").alias("running_share")
    return ranked.select(
        "position", "public_id", "total_cash", "running_cash", running_share
    )


def find_band_crossings(
    txns: DataFrame, accounts: DataFrame, bands: Sequence[int] = VOLUME_BANDS
) -> DataFrame:
    """Find the first transaction at which an account's running cash total reached each band.

    All `bands` must be positive.
    """
    # Limit the sort to accounts whose positive amounts add up to at least the lowest band.
    candidate_accounts = (
        txns.groupBy("account_pk")
        .agg(
            F.expr("sum(cash) FILTER (WHERE cash > 0) AS paid_in"),
            F.min(F.to_date("txn_time")).alias("first_day"),
        )
        .filter(F.col("paid_in") >= min(bands))
        .join(accounts, "account_pk")
        .select("account_pk", "public_id", "first_day")
    )
    candidate_txns = join_summary(
        txns.filter("cash <> 0"), stage_table(candidate_accounts), ["account_pk"]
    ).select("account_pk", "public_id", "first_day", "txn_time", "txn_id", "cash")
    crossings = (
        ordered.with_window_columns(
            candidate_txns,
            ["account_pk"],
            ["txn_time", "txn_id"],
            reached=ordered.running_sum("cash"),
        )
        .filter(F.col("reached") >= min(bands))
        .withColumn("band", F.explode(F.lit(list(bands)).cast("array<bigint>")))
        .filter("reached - cash < band AND band <= reached")
    )
    return (
        top_k_per_group(crossings, ["account_pk", "band"], ["txn_time", "txn_id"], 1)
        .withColumn("running_cash", F.col("reached").cast(CASH_TOTAL_TYPE))
        .withColumn("days_since_first", F.datediff(F.to_date("txn_time"), "first_day"))
        .select(
            "public_id",
            "band",
            "txn_id",
            "txn_time",
            "running_cash",
            "days_since_first",
        )
    )


def compute_peak_lookback_cash(
    txns: DataFrame, accounts: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each account's highest cash total over a rolling window of `days` days.

    Sells are excluded. Ties resolve to the earliest window.
    """
    non_sell_txns = txns.filter(is_not_sell() & F.isnotnull("cash")).select(
        "account_pk", F.to_date("txn_time").alias("day"), "machine_id", "cash"
    )
    lookback_window = trailing_days_window(days, "account_pk")
    rolling_totals = (
        non_sell_txns.groupBy("account_pk", "day")
        .agg(cash_sum("cash").alias("cash"), F.count("*").alias("n_txns"))
        .select(
            "account_pk",
            F.col("day").alias("peak_date"),
            F.sum("cash").over(lookback_window).alias("peak_cash"),
            F.sum("n_txns").over(lookback_window).alias("n_txns"),
        )
    )
    peaks = stage_table(
        top_k_per_group(
            rolling_totals, ["account_pk"], [F.desc("peak_cash"), "peak_date"], 1
        )
        .join(accounts, "account_pk")
        .select("account_pk", "public_id", "peak_date", "peak_cash", "n_txns")
    )
    return (
        join_summary(non_sell_txns, peaks, ["account_pk"])
        .filter(F.datediff("peak_date", "day").between(0, days - 1))
        .groupBy("public_id", "peak_date", "peak_cash", "n_txns")
        .agg(F.count_distinct("machine_id").alias("n_machines"))
    )
