"""Data quality checks on the database tables: duplicate rows and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.groups import find_duplicates, find_duplicate_candidates

# Maps table -> foreign key column -> parent table, whose first column is the referenced key.
FOREIGN_KEYS = {
    "txns": {"account_pk": "accounts", "machine_id": "machines", "site_id": "sites"},
    "accounts": {"created_machine_id": "machines"},
    "account_documents": {"account_pk": "accounts"},
    "account_phones": {"account_pk": "accounts"},
    "collections": {"machine_id": "machines"},
    "machine_groups": {"machine_id": "machines"},
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, duplicate rows, and rows with null or orphaned foreign keys."""
    count_dfs = [_count_by_foreign_keys(table_name, tables) for table_name in tables]
    table_names_df = (
        count_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(tables))).alias("table_name"))
    )
    metrics = ("n_rows", "n_repeats", "n_null_refs", "n_unknown_refs")
    return (
        reduce(DataFrame.union, count_dfs)
        .unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*(F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics))
    )


def _count_by_foreign_keys(
    table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a table's partial counts per foreign key combination and per duplicate group."""
    foreign_keys = FOREIGN_KEYS.get(table_name, {})
    counts_df = (
        tables[table_name].groupBy(*foreign_keys).agg(F.count("*").alias("n_rows"))
    )
    for column, parent in foreign_keys.items():
        primary_key = tables[parent].columns[0]
        parent_keys_df = tables[parent].selectExpr(
            f"{primary_key} AS {column}", f"true AS has_{column}"
        )
        counts_df = counts_df.join(parent_keys_df, column, "left")
    has_null_key = (
        " OR ".join(f"{column} IS NULL" for column in foreign_keys) or "false"
    )
    has_orphaned_key = (
        " OR ".join(
            f"({column} IS NOT NULL AND has_{column} IS NULL)"
            for column in foreign_keys
        )
        or "false"
    )
    columns = tables[table_name].columns
    duplicate_counts_df = (
        find_duplicate_candidates(tables[table_name], columns).groupBy(*columns).count()
    )
    return counts_df.selectExpr(
        f"'{table_name}' AS table_name",
        "n_rows",
        "0 AS n_repeats",
        f"if({has_null_key}, n_rows, 0) AS n_null_refs",
        f"if({has_orphaned_key}, n_rows, 0) AS n_unknown_refs",
    ).union(
        duplicate_counts_df.selectExpr(f"'{table_name}'", "0", "count - 1", "0", "0")
    )


def find_duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Return transactions that match one with a lower `txn_id` on all other columns."""
    return find_duplicates(txns, "txn_id", txns.drop("txn_id").columns).selectExpr(
        "txn_id",
        "original_txn_id",
        "n_copies AS n_postings",
        "account_pk",
        "txn_time",
        "cash",
    )
