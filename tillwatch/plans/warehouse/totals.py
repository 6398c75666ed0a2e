"""Lifetime totals per account, updated incrementally without rescanning history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import cash_sum
from tillwatch.session import stage_table
from tillwatch.sources.store import TableStore, Table

ACCOUNT_TOTALS = Table("account_totals")
MERGED_FILES = Table("merged_files")


def merge_batch(store: TableStore, txns: DataFrame, batch_id: str) -> None:
    """Merge a batch of transactions into the totals, unless `batch_id` was already applied.

    The totals and the batch id are committed atomically, so retries are idempotent.
    Batches may arrive in any order.
    """
    if not store.has_applied(batch_id):
        store.replace(
            {ACCOUNT_TOTALS: _compute_merged_totals(store, txns)}, delivery=batch_id
        )


def merge_new_files(store: TableStore, txns: DataFrame) -> None:
    """Merge the source files of `txns` that this function has not already processed.

    `txns` must be a file scan. Each file is fingerprinted by its row count and the sum of its row
    hashes. The list of merged files is committed atomically with the totals.
    """
    fingerprint_cols = ["n_rows", "checksum"]
    txns_with_file = txns.withColumn("file", F.input_file_name())
    files_df = txns_with_file.groupBy("file").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.xxhash64(*txns.columns).cast("decimal(28)")).alias("checksum"),
    )
    merged_files_df = store.read(MERGED_FILES, like=files_df)
    new_files_df = stage_table(
        files_df.join(merged_files_df, fingerprint_cols, "left_anti").dropDuplicates(
            fingerprint_cols
        )
    )
    if not new_files_df.isEmpty() or ACCOUNT_TOTALS not in store.tables():
        totals_df = _compute_merged_totals(
            store, txns_with_file.join(new_files_df, "file", "left_semi")
        )
        store.replace(
            {
                ACCOUNT_TOTALS: totals_df,
                MERGED_FILES: merged_files_df.unionByName(new_files_df),
            }
        )


def _compute_merged_totals(store: TableStore, txns: DataFrame) -> DataFrame:
    increments_df = txns.filter("account_pk IS NOT NULL").selectExpr(
        "account_pk",
        "1 AS n_txns",
        "cash AS total_cash",
        "txn_time AS first_txn_time",
        "struct(txn_time, txn_id, machine_id) AS last_txn",
    )
    return (
        increments_df.unionByName(store.read(ACCOUNT_TOTALS, like=increments_df))
        .groupBy("account_pk")
        .agg(
            F.sum("n_txns").alias("n_txns"),
            cash_sum("total_cash").alias("total_cash"),
            F.min("first_txn_time").alias("first_txn_time"),
            F.max("last_txn").alias("last_txn"),
        )
    )


def read_totals(store: TableStore) -> DataFrame:
    """Return the stored totals, with the time and machine of each account's latest transaction."""
    return (
        store.read(ACCOUNT_TOTALS)
        .withColumn("last_txn_time", F.col("last_txn.txn_time"))
        .withColumn("last_machine_id", F.col("last_txn.machine_id"))
        .drop("last_txn")
    )
