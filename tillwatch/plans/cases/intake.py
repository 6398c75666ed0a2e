"""Validate analyst-entered account ids and resolve them to the member accounts of each case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.graph import build_star_edges, with_components
from tillwatch.operators.groups import attach_totals, join_summary


def get_case_members(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per case and known account, with its lowest `seq` and all account columns."""
    first_requests = requests.groupBy("case_id", "public_id").agg(
        F.min("seq").alias("seq")
    )
    return first_requests.join(accounts, "public_id")


def validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mark every request 'accepted', 'repeat' or 'unknown', and count the account's other cases."""
    known_accounts = (
        requests.groupBy("public_id")
        .agg(F.count_distinct("case_id").alias("n_cases"))
        .join(accounts.select("public_id", "account_pk"), "public_id")
    )
    with_first_seq = attach_totals(
        requests, ["case_id", "public_id"], first_seq=F.min("seq")
    )
    outcome = (
        F.when(F.isnull("account_pk"), "unknown")
        .when(F.col("seq") > F.col("first_seq"), "repeat")
        .otherwise("accepted")
    )
    return join_summary(with_first_seq, known_accounts, ["public_id"], "left").select(
        "case_id",
        "seq",
        "public_id",
        "account_pk",
        outcome.alias("outcome"),
        F.expr("coalesce(n_cases - 1, 0) AS n_other_cases"),
    )


def find_linked_cases(members: DataFrame) -> DataFrame:
    """Return cases that are linked to other cases by shared accounts, directly or transitively.

    `group_id` is the lowest case id in each connected component.
    """
    members = members.select("case_id", "account_pk")
    labelled = with_components(
        members, "case_id", build_star_edges(members, ["account_pk"], "case_id")
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("case_id").alias("group_id"),
        F.count_distinct("case_id").alias("n_cases"),
        F.count_distinct("account_pk").alias("n_accounts"),
    )
    cases = labelled.select("case_id", "component").distinct()
    return join_summary(
        cases, component_stats.filter("n_cases > 1"), ["component"]
    ).drop("component")
