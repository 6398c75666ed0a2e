"""Append-only streams that deduplicate redelivered rows so each is stored exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators.groups import deduplicate_by_key
from tillwatch.session import checkpoint
from tillwatch.sources.store import TableStore, Table, get_partitions
from tillwatch.sources.tables import TXNS_BY_MONTH
from tillwatch.streaming.runner import for_each_batch

ACCEPTED_TXNS = TXNS_BY_MONTH
QUARANTINED_TXNS = Table("quarantined_txns", partition=TXNS_BY_MONTH.partition)
CASE_ALERTS = Table("case_alerts", partition=TXNS_BY_MONTH.partition)

ACCEPTED = "accepted"


def classify_txns(
    txns: DataFrame, accounts: DataFrame, machines: DataFrame
) -> DataFrame:
    """Add an `outcome` column with each transaction's first validation failure, or `ACCEPTED`."""
    outcome = (
        F.when(F.isnull("has_account"), "no_account")
        .when(F.isnull("has_machine"), "no_machine")
        .when(F.expr("cash IS NULL OR cash < 0"), "bad_cash")
        .otherwise(ACCEPTED)
    )
    return (
        txns.join(
            accounts.selectExpr("account_pk", "true AS has_account"),
            "account_pk",
            "left",
        )
        .join(
            machines.selectExpr("machine_id", "true AS has_machine"),
            "machine_id",
            "left",
        )
        .select(*txns.columns, outcome.alias("outcome"))
    )


def ingest_txns(
    txns: DataFrame, accounts: DataFrame, machines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append each new `txn_id` to `ACCEPTED_TXNS` or, with its outcome, to `QUARANTINED_TXNS`.

    Each batch is deduplicated against the IDs already stored in its month partitions, which avoids
    unbounded streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        months = get_partitions(ACCEPTED_TXNS, batch_df)
        new_txns = deduplicate_by_key(batch_df, ["txn_id"])
        for table in (ACCEPTED_TXNS, QUARANTINED_TXNS):
            new_txns = new_txns.join(
                store.read(table, months, like=batch_df), "txn_id", "left_anti"
            )
        classified_txns = checkpoint(classify_txns(new_txns, accounts, machines))
        is_accepted = F.col("outcome") == ACCEPTED
        table_dfs = {
            ACCEPTED_TXNS: classified_txns.filter(is_accepted).drop("outcome"),
            QUARANTINED_TXNS: classified_txns.filter(~is_accepted),
        }
        store.append(table_dfs, delivery=batch_name)

    return for_each_batch(txns, store, process_batch, cache=False)


def write_case_alerts(
    txns: DataFrame, case_members: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append to `CASE_ALERTS` each transaction made after the account's rejection time.

    `case_members` is the output of `get_case_members`.
    """
    alerts = (
        txns.join(case_members, "account_pk")
        .filter("txn_time > updated_at")
        .select("case_id", "txn_id", "public_id", "txn_time", "cash", "wallet")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        existing_alerts = store.read(
            CASE_ALERTS, get_partitions(CASE_ALERTS, batch_df), like=batch_df
        )
        new_alerts = batch_df.distinct().join(
            existing_alerts, ["case_id", "txn_id"], "left_anti"
        )
        store.append({CASE_ALERTS: new_alerts}, delivery=batch_name)

    return for_each_batch(alerts, store, process_batch)
