"""Predicates on the `txns` table that are shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.policy import BUY, COMPLETED, OWN_WALLETS, SELL, WITHDRAW


def is_completed() -> Column:
    """Match completed transactions."""
    return F.col("status") == COMPLETED


def is_completed_buy() -> Column:
    """Match completed buys, where the customer inserted cash into the machine."""
    return is_completed() & (F.col("txn_type") == BUY)


def is_coin_payout() -> Column:
    """Match completed buys and withdrawals, where coins were sent to a customer."""
    return is_completed() & F.col("txn_type").isin(BUY, WITHDRAW)


def is_not_sell() -> Column:
    """Match all non-sell transactions, including those with an unknown or null type."""
    return ~F.col("txn_type").eqNullSafe(SELL)


def has_wallet_other_than(excluded: Sequence[str]) -> Column:
    """Match non-null wallets that are not in `excluded` (case- and whitespace-sensitive)."""
    return F.isnotnull("wallet") & ~F.col("wallet").isin(list(excluded))


def has_customer_wallet() -> Column:
    """Match non-null, non-empty wallets that do not belong to the operator."""
    return has_wallet_other_than(["", *OWN_WALLETS])


def customer_wallet() -> Column:
    """Return the wallet if `has_customer_wallet` is true, otherwise null."""
    return F.when(has_customer_wallet(), F.col("wallet"))
