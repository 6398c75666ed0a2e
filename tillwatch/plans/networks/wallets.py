"""Graph analysis of customer accounts and the wallets they paid.

The graph is bipartite: accounts link to wallets, never to each other, so a wallet with a million
customers produces only a million edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import cash_sum
from tillwatch.functions.txns import has_customer_wallet
from tillwatch.operators.graph import (
    connected_components,
    find_nearest_origins,
    build_star_edges,
)
from tillwatch.operators.groups import join_summary, filter_groups, keep_matching
from tillwatch.plans.market.transfers import forward_fill_from_first_line
from tillwatch.plans.reviews.log import is_rejection
from tillwatch.policy import HOUSE_WALLET
from tillwatch.session import checkpoint, stage_table

# Values of competitor_export.entity_type that mark an address as risky.
RISKY_ENTITIES = ("mixer", "darknet market", "scam")

PROPAGATION_STEPS = 10
# Fraction of an account's score that comes from its wallets; the rest comes from its base score.
DAMPING_FACTOR = 0.85
_STEPS_PER_STAGE = 5


def build_shared_wallet_edges(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `wallet`, `account_pk` and `cash` for wallets paid by multiple known accounts."""
    edges = checkpoint(
        txns.filter(has_customer_wallet())
        .groupBy("wallet", "account_pk")
        .agg(F.sum("cash").alias("cash"))
        .join(accounts, "account_pk", "left_semi")
    )
    return stage_table(filter_groups(edges, ["wallet"], F.count("*") > 1))


def find_wallet_rings(edges: DataFrame) -> DataFrame:
    """Assign each account to a ring (connected component) and add the ring's totals.

    Expects the output of `build_shared_wallet_edges`.
    """
    members = checkpoint(
        connected_components(build_star_edges(edges, ["wallet"], "account_pk")).toDF(
            "account_pk", "ring"
        )
    )
    ring_totals = (
        edges.join(members, "account_pk")
        .groupBy("ring")
        .agg(
            F.min("account_pk").alias("ring_id"),
            F.count_distinct("account_pk").alias("n_accounts"),
            F.count_distinct("wallet").alias("n_wallets"),
            cash_sum("cash").alias("ring_cash"),
        )
    )
    return join_summary(members, ring_totals, ["ring"]).drop("ring")


def compute_hops_from_cases(edges: DataFrame, case_members: DataFrame) -> DataFrame:
    """Return each reachable account's nearest case and its distance in shared-wallet hops.

    `case_members` is the output of `get_case_members`.
    """
    account = F.col("account_pk").cast("string")
    wallet = F.concat(F.lit("@"), "wallet")
    origins = case_members.groupBy(account.alias("node")).agg(
        F.min("case_id").alias("label")
    )
    bidirectional_edges = (
        edges.select(account, wallet)
        .union(edges.select(wallet, account))
        .toDF("src", "dst")
    )
    return (
        find_nearest_origins(bidirectional_edges, origins)
        .filter("steps % 2 = 0")
        .selectExpr("try_cast(node AS bigint)", "int(steps div 2)", "label")
        .toDF("account_pk", "hops", "nearest_case_id")
    )


def propagate_risk(
    edges: DataFrame,
    accounts: DataFrame,
    case_log: DataFrame,
    steps: int = PROPAGATION_STEPS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Propagate risk scores from 0 to 1 through shared wallets, seeding rejected accounts with 1.

    In each step, a wallet's score is the mean of its accounts' scores. An account's new score is
    a weighted average of its wallets' mean score and its own base score.
    """
    rejected_accounts = keep_matching(
        accounts, case_log.filter(is_rejection()), ["public_id"]
    )
    seeded_edges = stage_table(
        edges.join(
            rejected_accounts.selectExpr("account_pk", "1D AS base"),
            "account_pk",
            "left",
        )
        .select("wallet", "account_pk", "base")
        .fillna(0, ["base"])
    )
    account_scores = seeded_edges.selectExpr(
        "account_pk", "base", "base AS score"
    ).distinct()
    damped_score = (1 - damping) * F.col("base") + damping * F.avg("value")
    for step in range(steps):
        if step and step % _STEPS_PER_STAGE == 0:
            account_scores = stage_table(account_scores)
        wallet_scores = (
            join_summary(seeded_edges, account_scores.drop("base"), ["account_pk"])
            .groupBy("wallet")
            .agg(F.avg("score").alias("value"))
        )
        account_scores = (
            join_summary(seeded_edges, wallet_scores, ["wallet"])
            .groupBy("account_pk", "base")
            .agg(damped_score.alias("score"))
        )
    return account_scores.selectExpr("account_pk", "base > 0 AS is_rejected", "score")


def trace_to_risky_addresses(export: DataFrame, txns: DataFrame) -> DataFrame:
    """Find customer wallets with a path to a risky address in the exported transfers.

    The search follows reversed edges from the risky addresses, so it visits each address once
    instead of once per wallet.
    """
    reversed_edges = (
        forward_fill_from_first_line(export, "sender", "received_from")
        .filter(
            ~F.col("sender").isin("", HOUSE_WALLET)
            & ~F.col("sent_to").isin("", HOUSE_WALLET)
        )
        .selectExpr("sent_to AS src", "sender AS dst")
        .distinct()
    )
    risky_addresses = (
        export.filter(
            F.col("entity_type").isin(*RISKY_ENTITIES) & F.isnotnull("sent_to")
        )
        .selectExpr("sent_to AS node", "sent_to AS label")
        .distinct()
    )
    reachable_nodes = find_nearest_origins(stage_table(reversed_edges), risky_addresses)
    customer_wallets = txns.filter(has_customer_wallet()).select("wallet").distinct()
    return reachable_nodes.toDF("wallet", "hops", "risky_address").join(
        customer_wallets, "wallet"
    )
