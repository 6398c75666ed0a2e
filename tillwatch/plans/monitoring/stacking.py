"""Full-history analysis of stacking: one person opening several accounts to stay under limits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import hours_between, seconds_between
from tillwatch.functions.money import cash_sum, safe_divide
from tillwatch.functions.txns import customer_wallet
from tillwatch.operators import ordered
from tillwatch.operators.groups import has_multiple_values
from tillwatch.operators.runs import sessionize
from tillwatch.plans.reviews.log import is_decided, is_stacking
from tillwatch.policy import STACKING_GAP
from tillwatch.session import stage_table

# Default gap (30 days) when there is no adjacent account at the same machine.
NO_NEIGHBOUR_HOURS = 720
CANDIDATE_GAP_MINUTES = (5, 15, 30, 60, 120, 360, 1440)


def get_account_creations(accounts: DataFrame) -> DataFrame:
    """Return accounts with a known creation time and creation machine, aliased as `machine_id`."""
    return accounts.filter(
        "created_at IS NOT NULL AND created_machine_id IS NOT NULL"
    ).selectExpr(
        "account_pk", "public_id", "created_machine_id AS machine_id", "created_at"
    )


def get_unchecked_signups(accounts: DataFrame) -> DataFrame:
    """Return `get_account_creations` for accounts that have not had the enhanced check."""
    return get_account_creations(accounts.filter("enhanced IS NULL"))


def compute_account_creation_gaps(
    txns: DataFrame, accounts: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compute whole hours between consecutively created unchecked accounts that used a machine."""
    machine_accounts = (
        txns.select("account_pk", "machine_id")
        .distinct()
        .join(
            accounts.filter("enhanced IS NULL AND created_at IS NOT NULL"), "account_pk"
        )
        .join(machines, "machine_id")
        .select("machine_no", "public_id", "created_at")
        .distinct()
    )
    creation = F.struct("machine_no", "created_at")
    with_neighbours = ordered.with_window_columns(
        machine_accounts,
        [],
        [F.desc("machine_no"), F.desc("created_at"), "public_id"],
        position=ordered.row_number(),
        newer=ordered.lag(creation),
        older=ordered.lead(creation),
    )
    gaps = {
        "newer": hours_between("created_at", "newer.created_at"),
        "older": hours_between("older.created_at", "created_at"),
    }
    gap_cols = [
        F.when(F.col(f"{neighbour}.machine_no") == F.col("machine_no"), gap)
        .otherwise(NO_NEIGHBOUR_HOURS)
        .alias(f"hours_to_{neighbour}")
        for neighbour, gap in gaps.items()
    ]
    return with_neighbours.select("position", *machine_accounts.columns, *gap_cols)


def find_stacking_bursts(
    accounts: DataFrame, txns: DataFrame, gap: timedelta = STACKING_GAP
) -> DataFrame:
    """Find bursts of two or more sign-ups at a machine, with total cash and shared wallet count."""
    burst_keys = ["machine_id", "started_at", "ended_at", "n_accounts"]
    burst_accounts = stage_table(
        sessionize(get_unchecked_signups(accounts), ["machine_id"], "created_at", gap)
        .filter("run_size > 1")
        .select("account_pk", "machine_id", "run_start", "run_end", "run_size")
        .toDF("account_pk", *burst_keys)
    )
    payments = txns.select("account_pk", "cash", customer_wallet().alias("wallet"))
    return (
        burst_accounts.join(payments, "account_pk")
        # An outer join cannot be split on a skewed account key, so use an inner join and union
        # the accounts back in to keep bursts with no transactions.
        .unionByName(burst_accounts, allowMissingColumns=True)
        .groupBy(*burst_keys, "wallet")
        .agg(
            F.sum("cash").alias("cash"),
            has_multiple_values("account_pk").alias("is_common"),
        )
        .groupBy(*burst_keys)
        .agg(
            cash_sum("cash").alias("total_cash"),
            F.expr("count_if(is_common AND wallet IS NOT NULL) AS n_common_wallets"),
        )
    )


def evaluate_gap_thresholds(
    accounts: DataFrame,
    case_log: DataFrame,
    gap_minutes: Sequence[int] = CANDIDATE_GAP_MINUTES,
) -> DataFrame:
    """For each candidate gap, count sign-ups less than that gap from another at the same machine.

    `hit_rate` (precision) is the fraction of flagged, reviewed sign-ups that were rejected for
    stacking. `coverage` (recall) is the fraction of all sign-ups rejected for stacking that the gap
    flags.
    """
    with_neighbours = ordered.with_window_columns(
        get_unchecked_signups(accounts),
        ["machine_id"],
        ["created_at", "account_pk"],
        before=ordered.lag("created_at"),
        after=ordered.lead("created_at"),
    )
    min_gap_seconds = F.least(
        seconds_between("before", "created_at"), seconds_between("created_at", "after")
    )
    review_outcomes = (
        case_log.filter(is_decided())
        .groupBy("public_id")
        .agg(F.bool_or(is_stacking()).alias("is_stacker"))
    )
    threshold_metrics = [
        F.expr(f"""struct(
                {minutes} AS gap_minutes,
                count_if(nearest < {60 * minutes}) AS n_flagged,
                count_if(nearest < {60 * minutes} AND is_stacker IS NOT NULL) AS n_reviewed,
                count_if(nearest < {60 * minutes} AND is_stacker) AS n_stackers)""")
        for minutes in gap_minutes
    ]
    return (
        with_neighbours.select("public_id", min_gap_seconds.alias("nearest"))
        .join(review_outcomes, "public_id", "left")
        .agg(
            F.array(*threshold_metrics).alias("trials"),
            F.count_if("is_stacker").alias("all_stackers"),
        )
        .select(F.inline("trials"), "all_stackers")
        .withColumn("hit_rate", safe_divide("n_stackers", "n_reviewed"))
        .withColumn("coverage", safe_divide("n_stackers", "all_stackers"))
        .drop("all_stackers")
    )
