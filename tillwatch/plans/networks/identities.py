"""Link accounts by shared identifiers and fuzzy name matching."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import cash_sum
from tillwatch.functions.text import (
    PHONE_DIGITS,
    extract_digits,
    normalize_phone,
    full_match_or_null,
)
from tillwatch.operators.graph import build_star_edges, with_components
from tillwatch.operators.groups import attach_totals, skew_join
from tillwatch.operators.similarity import find_similar_pairs
from tillwatch.session import checkpoint

TAX_ID_DIGITS = 9


def extract_account_identifiers(
    accounts: DataFrame, documents: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return each known account's distinct, normalized phones, tax IDs and document numbers.

    The columns are `kind`, `identifier`, `account_pk` and `public_id`. Values that are too short
    or all zeros are dropped as invalid.
    """
    phone = full_match_or_null(normalize_phone("phone"), f".{{{PHONE_DIGITS}}}")
    tax_id = full_match_or_null(extract_digits("tax_id"), f".{{{TAX_ID_DIGITS}}}")
    doc_number = F.upper(F.regexp_replace("doc_number", "[^A-Za-z0-9]", ""))
    return (
        documents.select(
            "account_pk", tax_id.alias("tax_id"), doc_number.alias("document")
        )
        .unpivot("account_pk", ["tax_id", "document"], "kind", "identifier")
        .union(phones.select("account_pk", F.lit("phone"), phone))
        .filter("identifier RLIKE '[^0]'")
        .distinct()
        .join(accounts, "account_pk")
        .select("kind", "identifier", "account_pk", "public_id")
    )


def hash_identifiers(identifiers: DataFrame) -> DataFrame:
    """Hash each `identifier` with a one-time salt to keep raw values out of intermediate data."""
    salt = F.lit(secrets.token_hex(16))
    return identifiers.withColumn("identifier", F.xxhash64(salt, "kind", "identifier"))


def find_shared_identifiers(identifiers: DataFrame) -> DataFrame:
    """Return the identifiers used by multiple accounts, with the number of accounts.

    Expects the output of `extract_account_identifiers`.
    """
    with_counts = attach_totals(
        identifiers, ["identifier", "kind"], n_accounts=F.count("*")
    )
    return with_counts.filter("n_accounts > 1").drop("account_pk")


def build_identity_clusters(
    identifiers: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    """Cluster all accounts transitively by shared identifiers, adding cluster size and cash."""
    identifiers = checkpoint(hash_identifiers(identifiers))
    cash_by_account = txns.groupBy("account_pk").agg(F.sum("cash").alias("cash"))
    members = with_components(
        accounts.select("account_pk").join(cash_by_account, "account_pk", "left"),
        "account_pk",
        build_star_edges(identifiers, ["identifier", "kind"], "account_pk"),
    )
    return attach_totals(
        members,
        ["component"],
        cluster_id=F.min("account_pk"),
        n_accounts=F.count("*"),
        cluster_cash=cash_sum("cash"),
    ).drop("component", "cash")


def normalize_account_names(accounts: DataFrame) -> DataFrame:
    """Return `account_pk` and lowercase full `name` for accounts with a first and last name."""
    return accounts.filter(
        "trim(first_name) <> '' AND trim(last_name) <> ''"
    ).selectExpr(
        "account_pk",
        "concat(lower(trim(first_name)), ' ', lower(trim(last_name))) AS name",
    )


def find_similar_name_pairs(holders: DataFrame) -> DataFrame:
    """Find pairs of holders with the same blocking key and identical or similar names.

    `holders` should be materialized and have the columns `block`, `name` and `holder`. The result
    has `block`, `distance`, the lower holder as `one` and the higher as `other`. Only distinct
    names are compared. Matches are then joined back to their holders, using a skew join to spread
    the pairs for very common names across all tasks.
    """
    name_counts = holders.groupBy("block", "name").count()
    name_matches = find_similar_pairs(name_counts, ["block"], "name").union(
        name_counts.filter("count > 1").selectExpr("block", "name", "name", "0")
    )
    left_holders = holders.selectExpr("block", "name AS shorter", "holder AS a")
    right_holders = holders.selectExpr("block", "name AS longer", "holder AS b")
    left_matches = checkpoint(
        name_matches.join(left_holders, ["block", "shorter"]).drop("shorter")
    )
    return (
        skew_join(left_matches, right_holders, ["block", "longer"])
        .filter("distance > 0 OR a < b")
        .selectExpr(
            "block", "distance", "least(a, b) AS one", "greatest(a, b) AS other"
        )
    )


def find_lookalike_accounts(accounts: DataFrame, documents: DataFrame) -> DataFrame:
    """Find account pairs that share a birth date and have names within an edit distance of two.

    Each pair is kept only for its earliest shared birth date, which deduplicates the pairs without
    a shuffle.
    """
    birth_dates = documents.groupBy("account_pk").agg(
        F.collect_set("birth_date").alias("dates")
    )
    holders = (
        normalize_account_names(accounts)
        .join(birth_dates, "account_pk")
        .selectExpr(
            "explode(dates) AS block", "name", "struct(account_pk, dates) AS holder"
        )
    )
    return (
        find_similar_name_pairs(checkpoint(holders))
        .filter("block = array_min(array_intersect(one.dates, other.dates))")
        .select("one.account_pk", "other.account_pk", "block", "distance")
        .toDF("first_account_pk", "second_account_pk", "birth_date", "distance")
    )
