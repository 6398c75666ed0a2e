"""Sketch-based estimates, sized so that each stated error bound is at least five standard errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName
from tillwatch.functions.dates import month_start
from tillwatch.functions.money import coalesce_zero
from tillwatch.functions.txns import customer_wallet, is_completed
from tillwatch.operators.series import fill_missing_days, trailing_days_window
from tillwatch.policy import BUY, HOUSE_WALLET, LOOKBACK_DAYS, SELL, WITHDRAW
from tillwatch.session import checkpoint

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and counts small sets exactly.
HLL_LG_CONFIG_K = 14
# 16 theta sketches of 2^12 entries, over disjoint addresses, have a standard error of 0.4%.
THETA_SHARDS = 16
THETA_SHARD_LOG_SIZE = 12
THETA_LOG_SIZE = 16
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.001
# Number of tasks in the first merge stage of a table-wide sketch.
MERGE_TASKS = 256


def _build_hll_sketch(column: ColumnOrName) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_machine_reach(txns: DataFrame) -> DataFrame:
    """Return each machine's exact transaction count, and distinct accounts and wallets within 5%."""
    return (
        txns.filter("machine_id IS NOT NULL")
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("n_txns"),
            F.hll_sketch_estimate(_build_hll_sketch("account_pk")).alias("n_accounts"),
            F.hll_sketch_estimate(_build_hll_sketch(customer_wallet())).alias(
                "n_wallets"
            ),
        )
    )


def build_daily_account_sketches(txns: DataFrame) -> DataFrame:
    """Return `n_txns` and an HLL sketch of active `accounts` for each `day` with transactions."""
    return (
        txns.filter("account_pk IS NOT NULL")
        .groupBy(F.to_date("txn_time").alias("day"))
        .agg(
            F.count("*").alias("n_txns"),
            _build_hll_sketch("account_pk").alias("accounts"),
        )
    )


def estimate_active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling and cumulative active accounts from `build_daily_account_sketches`.

    The windows are unpartitioned, but only process one sketch of a few kilobytes per calendar day.
    """
    period_sketches = {
        "accounts_day": F.col("accounts"),
        "accounts_31_days": F.hll_union_agg("accounts").over(
            trailing_days_window(LOOKBACK_DAYS)
        ),
        "accounts_to_date": F.hll_union_agg("accounts").over(
            Window.orderBy(F.unix_date("day"))
        ),
    }
    return fill_missing_days(daily_sketches).select(
        "day",
        coalesce_zero("n_txns").alias("n_txns"),
        *(
            coalesce_zero(F.hll_sketch_estimate(sketch)).alias(name)
            for name, sketch in period_sketches.items()
        ),
    )


def estimate_accounts_in_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily account sketches into one row of total transactions and distinct accounts."""
    return daily_sketches.agg(
        coalesce_zero(F.sum("n_txns")).alias("n_txns"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n_accounts"),
    )


def estimate_cash_quantiles(txns: DataFrame) -> DataFrame:
    """Estimate the cash `QUANTILES` of completed transactions by month, currency and type."""
    quantiles = F.percentile_approx("cash", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        txns.filter(is_completed() & F.col("txn_type").isin(BUY, SELL, WITHDRAW))
        .filter("cash IS NOT NULL AND currency IS NOT NULL")
        .groupBy(month_start("txn_time").alias("month"), "currency", "txn_type")
        .agg(
            F.count("*").alias("n_txns"),
            quantiles.alias("at"),
            F.max("cash").alias("max_cash"),
        )
        .selectExpr(
            "month",
            "currency",
            "txn_type",
            "n_txns",
            *(f"at[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
            "max_cash",
        )
    )


def find_heavy_hitter_wallets(
    txns: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every wallet above `share` of all transactions and none below half that threshold.

    A frequent-items sketch that tracks k wallets overcounts by less than 3 / k of all rows.
    """
    max_items_tracked = int(12 / share)
    accumulate = F.expr(f"approx_top_k_accumulate(wallet, {max_items_tracked})")
    combine = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {int(2 / share)})) AS (wallet, n_txns)"
    )
    return (
        txns.filter("wallet IS NOT NULL")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS)).alias("merger"))
        .agg(accumulate.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: on empty input, a global aggregate would fail to combine zero sketches.
        .groupBy(F.lit(True))
        .agg(combine.alias("sketch"), F.sum("n").alias("n_all"))
        .selectExpr(top_k_expr, "n_all")
        .filter(F.col("n_txns") > 0.9 * share * F.col("n_all"))
    )


def estimate_recipient_overlap(export: DataFrame) -> DataFrame:
    """Estimate recipient union and intersection sizes per source pair, within 3% of the union size.

    Export lines are aggregated into a few theta sketches per source, and only those are compared.
    """
    sketches = checkpoint(
        export.filter(~F.col("sent_to").isin("", HOUSE_WALLET))
        .groupBy(
            "source", F.pmod(F.xxhash64("sent_to"), F.lit(THETA_SHARDS)).alias("shard")
        )
        .agg(F.theta_sketch_agg("sent_to", THETA_SHARD_LOG_SIZE).alias("sketch"))
        .groupBy("source")
        .agg(F.theta_union_agg("sketch", THETA_LOG_SIZE).alias("sketch"))
    )
    sources = sketches.agg(F.collect_list("source")).scalar()
    union_size = F.theta_sketch_estimate(
        F.theta_union("first", "second", THETA_LOG_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return (
        sketches.toDF("first_source", "first")
        .withColumn("sources", sources)
        .withColumn("second_source", F.explode("sources"))
        .filter("first_source < second_source")
        .join(sketches.toDF("second_source", "second"), "second_source")
        .withColumn("n_either", union_size)
        .withColumn("n_both", F.least(intersection_size, "n_either"))
        .select("first_source", "second_source", "n_either", "n_both")
    )
