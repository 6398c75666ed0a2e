"""Build the review watchlist from the monthly screens and measure each screen's yield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import safe_divide
from tillwatch.plans.reviews.log import get_review_states

# SQL predicate that selects the accounts counted in each row of the yield table.
_SCREEN_PREDICATES = {
    "stacked_accounts": "n_stacked_machines > 0",
    "shared_wallets": "n_shared_wallets > 0",
    "high_volume_customers": "band IS NOT NULL",
    "none": "n_reports IS NULL",
}


def combine_flagged_accounts(
    stacked: DataFrame, shared: DataFrame, high_volume: DataFrame
) -> DataFrame:
    """Combine the three screens for a single report date into one row per flagged account."""
    flags = (
        stacked.select("public_id", "machine_no")
        .unionByName(shared.select("public_id", "wallet"), allowMissingColumns=True)
        .unionByName(high_volume.select("public_id", "band"), allowMissingColumns=True)
    )
    n_reports_expr = "int(n_stacked_machines > 0) + int(n_shared_wallets > 0) + int(band IS NOT NULL)"
    return (
        flags.groupBy("public_id")
        .agg(
            F.count("machine_no").alias("n_stacked_machines"),
            F.count("wallet").alias("n_shared_wallets"),
            F.max("band").alias("band"),
        )
        .withColumn("n_reports", F.expr(n_reports_expr))
    )


def build_account_watchlist(flagged: DataFrame, case_log: DataFrame) -> DataFrame:
    """Add the review state to the output of `combine_flagged_accounts`.

    Accounts missing from the log default to 'new'.
    """
    return flagged.join(get_review_states(case_log), "public_id", "left").fillna(
        "new", ["review_state"]
    )


def compute_screen_yield(
    flagged: DataFrame, accounts: DataFrame, case_log: DataFrame
) -> DataFrame:
    """Count accounts, decided reviews and rejections per screen and for unflagged accounts."""
    all_accounts = (
        accounts.select("public_id")
        .join(flagged, "public_id", "left")
        .join(get_review_states(case_log), "public_id", "left")
    )
    screen_aggs = [
        F.expr(f"""struct(
                '{screen}' AS screen,
                count_if({predicate}) AS n_accounts,
                count_if({predicate} AND review_state IN ('rejected', 'cleared')) AS n_reviewed,
                count_if({predicate} AND review_state = 'rejected') AS n_rejected)""")
        for screen, predicate in _SCREEN_PREDICATES.items()
    ]
    return (
        all_accounts.agg(F.array(*screen_aggs).alias("screens"))
        .select(F.inline("screens"))
        .withColumn("hit_rate", safe_divide("n_rejected", "n_reviewed"))
    )
