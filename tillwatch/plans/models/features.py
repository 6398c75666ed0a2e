"""Account-level features, one row per `account_pk`.

No feature uses the review log or `updated_at`, which changes on rejection: both would leak the
label that the classifiers predict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.txns import customer_wallet, is_completed, is_not_sell
from tillwatch.operators.groups import attach_totals, join_summary
from tillwatch.operators.runs import sessionize
from tillwatch.plans.monitoring.stacking import get_account_creations
from tillwatch.policy import STACKING_GAP
from tillwatch.session import checkpoint

USAGE_FEATURES = ("log_txns", "log_cash", "log_wallets", "log_machines")


def _safe_log1p(amount: ColumnOrName) -> Column:
    """Return ln(1 + amount), treating a null or negative amount as 0."""
    return F.log1p(F.greatest(as_column(amount).cast("double"), F.lit(0.0)))


def usage_points(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute `USAGE_FEATURES` for each known account that has transactions."""
    metrics = (
        F.sum("n_txns"),
        F.sum("cash"),
        F.count_distinct("wallet"),
        F.count_distinct("machine_id"),
    )
    # Pre-aggregate first, because two distinct counts expand each input row into three.
    return (
        txns.groupBy("account_pk", customer_wallet().alias("wallet"), "machine_id")
        .agg(F.count("*").alias("n_txns"), F.sum("cash").alias("cash"))
        .groupBy("account_pk")
        .agg(
            *(
                _safe_log1p(metric).alias(name)
                for name, metric in zip(USAGE_FEATURES, metrics)
            )
        )
        .join(accounts, "account_pk", "left_semi")
    )


def _build_spending_features(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute transaction volume and wallet-sharing features for each account."""
    wallet_usage = checkpoint(
        txns.groupBy("account_pk", customer_wallet().alias("wallet"))
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if(is_not_sell()).alias("n_spent"),
            F.count_if(is_completed()).alias("n_completed"),
            F.sum("cash").alias("cash"),
            F.max("cash").alias("largest"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
        )
        .join(accounts, "account_pk", "left_semi")
    )
    shared_wallets = (
        wallet_usage.filter("wallet IS NOT NULL")
        .groupBy("wallet")
        .agg(F.expr("count(*) - 1 AS n_others"))
        .filter("n_others > 0")
    )
    active_days = F.expr("datediff(to_date(max(last_time)), to_date(min(first_time)))")
    return (
        join_summary(wallet_usage, shared_wallets, ["wallet"], "left")
        .groupBy("account_pk")
        .agg(
            _safe_log1p(F.sum("n_txns")).alias("log_txns"),
            _safe_log1p(F.sum("cash")).alias("log_cash"),
            _safe_log1p(F.max("largest")).alias("log_largest_cash"),
            _safe_log1p(F.count("wallet")).alias("log_wallets"),
            _safe_log1p(active_days).alias("log_active_days"),
            F.expr("sum(n_spent) / sum(n_txns) AS spending_share"),
            F.expr("sum(n_completed) / sum(n_txns) AS completed_share"),
            F.expr("double(count(n_others) > 0) AS shares_a_wallet"),
            # A wallet shared by two accounts is a stronger signal than an exchange deposit address.
            F.expr("1 / min(n_others) AS closest_sharing"),
        )
    )


def _build_signup_features(accounts: DataFrame) -> DataFrame:
    """Compute features for accounts created in a burst of sign-ups at one machine."""
    return (
        sessionize(
            get_account_creations(accounts), ["machine_id"], "created_at", STACKING_GAP
        )
        .filter("run_size > 1")
        .selectExpr(
            "account_pk",
            "1D AS opened_in_burst",
            "ln(run_size) AS log_burst_size",
            # At a busy machine, unrelated customers sign up within an hour of each other by chance.
            "ln(key_size) AS log_burst_machine_size",
        )
    )


def _build_shared_identifier_features(identifiers: DataFrame) -> DataFrame:
    """Flag which kinds of identifier from `extract_account_identifiers` an account shares."""
    return (
        attach_totals(identifiers, ["identifier", "kind"], n_holders=F.count("*"))
        .filter("n_holders > 1")
        .groupBy("account_pk")
        .agg(
            *(
                F.expr(f"double(any(kind = '{kind}')) AS shares_{kind}")
                for kind in ("phone", "tax_id", "document")
            )
        )
    )


def build_account_features(
    accounts: DataFrame, txns: DataFrame, identifiers: DataFrame | None = None
) -> DataFrame:
    """Build the classifier features for every account, as non-null doubles."""
    features = accounts.selectExpr(
        "account_pk",
        "double(enhanced IS NULL) AS unchecked",
        "double(enhanced <=> 1) AS passed_check",
    )
    feature_groups = [
        _build_spending_features(txns, accounts),
        _build_signup_features(accounts),
    ]
    if identifiers is not None:
        feature_groups.append(_build_shared_identifier_features(identifiers))
    for feature_group in feature_groups:
        features = features.join(feature_group, "account_pk", "left")
    return features.fillna(0.0, features.columns[1:])
