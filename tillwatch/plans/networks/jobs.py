"""Entry points for customer network analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.cases.intake import get_case_members
from tillwatch.plans.networks import identities, people, wallets
from tillwatch.sources.tables import read_table, read_tables

_IDENTITY_TABLES = ("accounts", "account_documents", "account_phones")


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a phone, tax ID or identity document after normalization.

    Returns one row per kind, identifier and account, for identifiers used by multiple accounts.
    """
    identifiers = identities.extract_account_identifiers(
        *read_tables(spark, data_dir, *_IDENTITY_TABLES)
    )
    return identities.find_shared_identifiers(identifiers)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared identifiers to reveal volume split across accounts.

    Returns one row per account, with its cluster's size and cash total. `cluster_id` is the lowest
    `account_pk`. One shared identifier links two accounts; `person_resolution` needs more evidence.
    """
    identifiers = identities.extract_account_identifiers(
        *read_tables(spark, data_dir, *_IDENTITY_TABLES)
    )
    accounts, txns = read_tables(spark, data_dir, "accounts", "txns")
    return identities.build_identity_clusters(identifiers, accounts, txns)


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with the same birth date and similar names.

    Detects account stacking spread over time or across machines. The maximum edit distance between
    names is two.
    """
    inputs = read_tables(spark, data_dir, "accounts", "account_documents")
    return identities.find_lookalike_accounts(*inputs)


def person_resolution(
    spark: SparkSession, data_dir: str, threshold: float = people.MATCH_THRESHOLD
) -> DataFrame:
    """Resolve accounts to people using names, identifiers, addresses, wallets and sign-ups.

    Returns one row per account. `people.EVIDENCE_TYPES` defines the weight that each evidence type
    contributes towards `threshold`.
    """
    accounts, documents, phones, txns = read_tables(
        spark, data_dir, *_IDENTITY_TABLES, "txns"
    )
    evidence = people.build_match_evidence(accounts, documents, phones, txns)
    return people.resolve_people(accounts, documents, evidence, threshold)


def identity_review_check(
    spark: SparkSession, data_dir: str, threshold: float = people.MATCH_THRESHOLD
) -> DataFrame:
    """Evaluate `person_resolution` against analysts' verdicts on account pairs.

    Returns one row per pair of known accounts with a majority verdict of 'same' or 'different'.
    `outcome` is 'found', 'missed', 'wrongly_joined' or 'kept_apart'. The outcome counts give
    precision and recall, and pairs where the two disagree should be reviewed again.
    """
    reviews = read_table(spark, data_dir, "identity_reviews")
    return people.compare_with_reviews(
        person_resolution(spark, data_dir, threshold), reviews
    )


def wallet_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers connected directly or transitively by shared wallets.

    Returns one row per account in a ring, with the ring's size, shared wallet count and total cash
    sent to those wallets. `ring_id` is the lowest `account_pk`.
    """
    return wallets.find_wallet_rings(_load_shared_wallet_edges(spark, data_dir))


def hops_from_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-wallet hops from each customer to the nearest account in a case.

    Returns one row per reachable account; accounts in a case have 0 hops. Ties resolve to the
    lowest case ID.
    """
    case_members = get_case_members(
        *read_tables(spark, data_dir, "case_requests", "accounts")
    )
    return wallets.compute_hops_from_cases(
        _load_shared_wallet_edges(spark, data_dir), case_members
    )


def rejection_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = wallets.PROPAGATION_STEPS
) -> DataFrame:
    """Propagate risk from rejected customers through shared wallets to prioritize reviews.

    Returns one row per account that shares a wallet, with a `score` from 0 to 1.
    """
    accounts, case_log = read_tables(spark, data_dir, "accounts", "case_log")
    return wallets.propagate_risk(
        _load_shared_wallet_edges(spark, data_dir), accounts, case_log, steps
    )


def fund_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' wallets from which transfers lead on to mixers, darknet markets or scams.

    One row per such wallet, with the fewest hops and the address reached. Dates and amounts are not
    considered, so a path is a lead and not proof that the customer's coins took it.
    """
    inputs = read_tables(spark, data_dir, "competitor_export", "txns")
    return wallets.trace_to_risky_addresses(*inputs)


def _load_shared_wallet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return wallets.build_shared_wallet_edges(
        *read_tables(spark, data_dir, "txns", "accounts")
    )
