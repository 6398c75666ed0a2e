"""Resolve the addresses of the machines involved in each case.

Machines have no fixed address: they can be moved, and only their transactions reference a site. For
each account and machine, the address comes from the latest transaction in this order of precedence:

1. the account's own transactions at a site with a valid contact address;
2. any account's transactions at such a site;
3. the account's own transactions at any site, or with no site.

Transactions are pre-aggregated by machine and site before they are joined to cases, so that
high-volume machines do not inflate the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.groups import join_summary, keep_matching

# Placeholder values that staff enter when a site's contact address is unknown.
PLACEHOLDER_ADDRESSES = ("", "N/A", "123 Main St.")

_LOCATION_COLUMNS = ("case_id", "machine_no", "street", "city", "state", "zip")


def _get_latest_visits(txns: DataFrame, *keys: str) -> DataFrame:
    """Return the latest transaction per `keys`, machine and site as the `latest` struct."""
    return txns.groupBy(*keys, "machine_id", "site_id").agg(
        F.max(F.struct("txn_time", "txn_id")).alias("latest")
    )


def _get_valid_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(~F.col("contact_address").isin(*PLACEHOLDER_ADDRESSES)).select(
        "site_id", F.lit(True).alias("is_valid")
    )


def get_valid_machine_sites(
    txns: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the latest transaction of each known machine at each site with a valid address."""
    return (
        _get_latest_visits(txns)
        .join(_get_valid_sites(sites), "site_id")
        .join(machines, "machine_id")
        .select("machine_id", "machine_no", "site_id", "latest")
    )


def get_member_visits(
    members: DataFrame, txns: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each case member's latest transaction per known machine and site, valid or not."""
    return (
        _get_latest_visits(keep_matching(txns, members, ["account_pk"]), "account_pk")
        .join(_get_valid_sites(sites), "site_id", "left")
        .join(machines, "machine_id")
        .select(
            "account_pk", "machine_id", "machine_no", "site_id", "is_valid", "latest"
        )
    )


def _get_best_account_visit(visits: DataFrame, machine_key: str) -> DataFrame:
    best_visit = F.max(F.struct("is_valid", "latest", "site_id"))
    return visits.groupBy("account_pk", machine_key).agg(best_visit.alias("own"))


def _with_best_site(
    df: DataFrame, machine_sites: DataFrame, machine_key: str
) -> DataFrame:
    """Set `site_id` from the account's `own` visit or the machine's latest valid site."""
    latest_sites = machine_sites.groupBy(machine_key).agg(
        F.max_by("site_id", "latest").alias("any_site")
    )
    best_site_sql = "if(own.is_valid, own.site_id, coalesce(any_site, own.site_id))"
    return (
        join_summary(df, latest_sites, [machine_key], "left")
        .filter("own IS NOT NULL OR any_site IS NOT NULL")
        .withColumn("site_id", F.expr(best_site_sql))
    )


def _get_creation_machines(members: DataFrame, machines: DataFrame) -> DataFrame:
    member_machines = members.selectExpr(
        "case_id", "account_pk", "created_machine_id AS machine_id"
    )
    return member_machines.join(
        machines.select("machine_id", "machine_no"), "machine_id"
    )


def _join_site_addresses(locations: DataFrame, sites: DataFrame) -> DataFrame:
    return (
        locations.join(sites, "site_id", "left").select(*_LOCATION_COLUMNS).distinct()
    )


def resolve_creation_locations(
    members: DataFrame,
    visits: DataFrame,
    machine_sites: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Return the best known address of the machine where each account in a case was created."""
    best_visits = _get_best_account_visit(visits, "machine_id")
    creation_machines = join_summary(
        _get_creation_machines(members, machines),
        best_visits,
        ["account_pk", "machine_id"],
        "left",
    )
    return _join_site_addresses(
        _with_best_site(creation_machines, machine_sites, "machine_id"), sites
    )


def resolve_transaction_locations(
    members: DataFrame, visits: DataFrame, machine_sites: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the best known address of each machine, by serial, used by a case's accounts."""
    used_machines = _with_best_site(
        _get_best_account_visit(visits, "machine_no"), machine_sites, "machine_no"
    )
    return _join_site_addresses(
        members.select("case_id", "account_pk").join(used_machines, "account_pk"), sites
    )


def get_address_candidates(
    members: DataFrame,
    visits: DataFrame,
    machine_sites: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Return all candidate addresses considered by `resolve_creation_locations`."""
    creation_machines = _get_creation_machines(members, machines)
    account_sites = creation_machines.join(
        visits.drop("machine_no"), ["account_pk", "machine_id"]
    )
    fallback_sites = (
        creation_machines.select("case_id", "machine_id")
        .distinct()
        .join(machine_sites, "machine_id")
    )
    key_columns = ("case_id", "machine_no", "site_id")
    return _join_site_addresses(
        account_sites.select(*key_columns).union(fallback_sites.select(*key_columns)),
        sites,
    )
