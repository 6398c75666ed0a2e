"""Transaction ledgers and summary metrics for the accounts in each case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import US_DATE_FORMAT, subtract_days
from tillwatch.functions.money import format_cash, cash_sum
from tillwatch.functions.text import decode
from tillwatch.functions.txns import has_customer_wallet, is_not_sell
from tillwatch.operators import ordered
from tillwatch.operators.groups import nullify_duplicates, join_summary
from tillwatch.policy import BUY, LOOKBACK_DAYS, SELL, TOTAL_LABEL, WITHDRAW
from tillwatch.session import checkpoint

# Display labels for txns.txn_type.
TXN_TYPES = {BUY: "Buy", SELL: "Sell", WITHDRAW: "Withdraw"}
CASE_METRICS = (
    "total_bought",
    "total_withdrawn",
    "grand_total",
    "recent_cash",
    "n_wallets",
)


def get_case_transactions(
    members: DataFrame, txns: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return one row per case and transaction made by one of its members at a known machine."""
    return (
        members.select("case_id", "seq", "account_pk", "public_id", "updated_at")
        .join(txns.drop("site_id", "status", "crypto"), "account_pk")
        .join(machines.select("machine_id", "machine_no"), "machine_id")
        .drop("account_pk", "machine_id")
    )


def compute_case_metrics(
    transactions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute `CASE_METRICS` for each case from the output of `get_case_transactions`.

    The lookback window ends at the rejection time: the `updated_at` of the first account, in input
    order, that has transactions. A day is recent if it begins at or after the start of the window.
    """
    cash = F.col("cash")
    daily_totals = transactions.groupBy(
        "case_id", F.to_date("txn_time").alias("day")
    ).agg(
        F.sum(F.when(F.col("txn_type") == BUY, cash)).alias("bought"),
        F.sum(F.when(F.col("txn_type") == WITHDRAW, cash)).alias("withdrawn"),
        F.sum(F.when(is_not_sell(), cash)).alias("spent"),
        F.min("seq").alias("seq"),
        F.min_by("updated_at", "seq").alias("updated_at"),
    )
    rejected_at = F.min_by("updated_at", "seq").over(Window.partitionBy("case_id"))
    is_recent = F.col("day").cast("timestamp_ntz") >= subtract_days(
        rejected_at, lookback_days
    )
    # A null wallet counts as one additional distinct wallet.
    wallets = transactions.selectExpr(
        "case_id", "wallet", "true AS is_wallet"
    ).distinct()
    return (
        daily_totals.withColumn("recent", F.when(is_recent, F.col("spent")))
        .unionByName(wallets, allowMissingColumns=True)
        .groupBy("case_id")
        .agg(
            cash_sum("bought").alias("total_bought"),
            cash_sum("withdrawn").alias("total_withdrawn"),
            cash_sum("spent").alias("grand_total"),
            cash_sum("recent").alias("recent_cash"),
            F.count("is_wallet").alias("n_wallets"),
        )
    )


def _format_ledger_rows(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "case_id",
        "txn_id",
        "machine_no",
        F.to_date("txn_time").alias("txn_date"),
        decode("txn_type", TXN_TYPES).alias("txn_type"),
        format_cash("cash", "currency").alias("cash_label"),
        "wallet",
        "public_id",
        "coin",
    )


def case_ledger(
    transactions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Format case transactions for the case file and join each row to its case's metrics."""
    return join_summary(
        _format_ledger_rows(transactions),
        compute_case_metrics(transactions, lookback_days),
        ["case_id"],
    )


def build_filed_ledger(
    transactions: DataFrame, lookback_days: int, details: Sequence[str]
) -> DataFrame:
    """Build each case's ledger, numbered newest first, showing each coin and metric only once.

    `details` lists additional `case_ledger` columns to include.
    """
    sort_columns = ["txn_date", "txn_id"]
    ledger_rows = _format_ledger_rows(transactions).select(
        "case_id", *sort_columns, "coin", *details
    )
    ledger_rows = nullify_duplicates(
        ledger_rows,
        "coin",
        "shown_coin",
        sort_columns,
        keys=["case_id"],
        descending=True,
    )
    order_by = [F.desc(name) for name in sort_columns]
    numbered_rows = ordered.with_window_columns(
        ledger_rows, ["case_id"], order_by, position=ordered.row_number()
    )
    return join_summary(
        numbered_rows, compute_case_metrics(transactions, lookback_days), ["case_id"]
    ).select(
        "case_id",
        "position",
        "txn_id",
        F.date_format("txn_date", US_DATE_FORMAT).alias("date_text"),
        *details,
        "shown_coin",
        *(
            F.expr(f"if(position = 1, {metric}, NULL) AS {metric}")
            for metric in CASE_METRICS
        ),
    )


def compute_wallet_totals(transactions: DataFrame) -> DataFrame:
    """Sum cash by case and wallet, including sells, and add a total row for each case."""
    is_total = F.grouping("wallet") == 1
    return (
        transactions.filter("wallet IS NOT NULL")
        .groupingSets([["case_id", "wallet"], ["case_id"]], "case_id", "wallet")
        .agg(cash_sum("cash").alias("cash"), is_total.alias("is_total"))
        .fillna(TOTAL_LABEL, ["wallet"])
    )


def assign_accounts_round_robin(
    members: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Assign a case's accounts round-robin, in input order, to its transactions, newest first."""
    numbered_accounts = ordered.with_window_columns(
        members.selectExpr("case_id", "seq", "public_id AS paired_public_id"),
        ["case_id"],
        ["seq"],
        seat=ordered.row_number(),
    )
    account_counts = members.groupBy("case_id").agg(F.count("*").alias("n_accounts"))
    numbered_txns = ordered.with_window_columns(
        transactions.select("case_id", "txn_time", "txn_id", "machine_no", "public_id"),
        ["case_id"],
        [F.desc("txn_time"), F.desc("txn_id")],
        position=ordered.row_number(),
    )
    return (
        join_summary(numbered_txns, account_counts, ["case_id"])
        .withColumn("seat", F.expr("pmod(position - 1, n_accounts) + 1"))
        .join(numbered_accounts, ["case_id", "seat"])
        .withColumn("is_owner", F.expr("paired_public_id = public_id"))
        .select(
            "case_id",
            "position",
            "txn_id",
            "machine_no",
            "paired_public_id",
            "is_owner",
        )
    )


def find_wallet_leads(
    members: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    """Find each case's wallets that were also paid by accounts outside the case.

    Non-member totals are the wallet's totals minus the members' totals, which avoids joining each
    case to every account that used the wallet.
    """
    wallet_account_totals = checkpoint(
        txns.filter(has_customer_wallet())
        .groupBy("wallet", "account_pk")
        .agg(F.sum("cash").alias("cash"))
        .join(accounts, "account_pk", "left_semi")
    )
    wallet_totals = wallet_account_totals.groupBy("wallet").agg(
        F.count("*").alias("n_accounts"), cash_sum("cash").alias("all_cash")
    )
    member_totals = (
        wallet_account_totals.join(
            members.select("case_id", "account_pk"), "account_pk"
        )
        .groupBy("case_id", "wallet")
        .agg(F.count("*").alias("n_members"), cash_sum("cash").alias("member_cash"))
    )
    return (
        join_summary(member_totals, wallet_totals.filter("n_accounts > 1"), ["wallet"])
        .filter("n_accounts > n_members")
        .selectExpr(
            *member_totals.columns,
            "n_accounts - n_members AS n_outsiders",
            "all_cash - member_cash AS outsider_cash",
        )
    )
