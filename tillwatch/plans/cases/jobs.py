"""Entry points for case files. Rows contain personal data (PII) and are never logged or printed."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.groups import count_by_table, keep_matching
from tillwatch.plans.cases import filing, identity, intake, ledger, locations
from tillwatch.policy import LOOKBACK_DAYS
from tillwatch.session import checkpoint, run_concurrently, stage_table
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import read_table, read_tables

IDENTITY = Table("case_identity", order=("case_id", "public_id"))
CREATION_LOCATIONS = Table("case_creation_locations", order=("case_id", "machine_no"))
LEDGER = Table("case_ledger", order=("case_id", "txn_date", "txn_id"), descending=True)
TRANSACTION_LOCATIONS = Table(
    "case_transaction_locations", order=("case_id", "machine_no")
)
WALLET_TOTALS = Table("case_wallet_totals", order=("case_id", "is_total", "wallet"))
FILED_LEDGER = Table("case_filed_ledger", order=("case_id", "position"))

ACCEPTED_REQUESTS = Table("accepted_requests", order=("case_id", "seq"))
UNKNOWN_REQUESTS = Table("unknown_requests", order=("case_id", "seq"))


def case_request_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the requested account ids and write accepted and unknown ones to separate tables.

    One row per request. Ids must match exactly, so a padded or lower-case id is 'unknown'.
    """
    requests, accounts = read_tables(spark, data_dir, "case_requests", "accounts")
    validated = checkpoint(intake.validate_requests(requests, accounts))
    TableStore(spark, out_dir).replace(
        {
            ACCEPTED_REQUESTS: validated.filter("outcome = 'accepted'"),
            UNKNOWN_REQUESTS: validated.filter("outcome = 'unknown'"),
        }
    )
    return validated


def case_file_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
    n_shelves: int | None = None,
) -> DataFrame:
    """Write the five sections of each case file and return row counts per case and section.

    `requests` overrides the `case_requests` table, and `n_shelves` is the number of buckets.
    Requested cases are upserted, rewriting only their buckets. `read_case_file` reads one case.
    """
    if requests is None:
        requests = read_table(spark, data_dir, "case_requests")
    sections = _build_case_sections(spark, data_dir, requests)
    stored_sections = filing.upsert_cases(
        TableStore(spark, out_dir), sections, requests, n_shelves
    )
    return count_by_table(stored_sections, requests.select("case_id"), "section")


def case_filed_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    n_shelves: int | None = None,
) -> DataFrame:
    """Write and return each case's full transaction ledger, formatted for filing.

    One row per ledger row, newest first, with each coin and case-level metric shown once. Ledgers
    are upserted and read like the output of `case_file_bundle`, and may share its directory.
    """
    if requests is None:
        requests = read_table(spark, data_dir, "case_requests")
    accounts, txns, machines = read_tables(
        spark, data_dir, "accounts", "txns", "machines"
    )
    members = stage_table(intake.get_case_members(requests, accounts))
    transactions = checkpoint(ledger.get_case_transactions(members, txns, machines))
    detail_cols = ["txn_type", "cash_label", "wallet", "public_id"]
    filed_ledger = ledger.build_filed_ledger(
        transactions, lookback_days, ["machine_no", *detail_cols]
    ).selectExpr(
        "case_id",
        "position",
        "machine_no AS terminal",
        "date_text",
        *detail_cols,
        "shown_coin",
        *ledger.CASE_METRICS,
    )
    stored_sections = filing.upsert_cases(
        TableStore(spark, out_dir), {FILED_LEDGER: filed_ledger}, requests, n_shelves
    )
    return stored_sections[FILED_LEDGER.name]


def read_case_file(
    spark: SparkSession, out_dir: str, case_id: int
) -> dict[str, DataFrame]:
    """Read one case's sections, keyed by name, from `case_file_bundle` or `case_filed_ledger`."""
    return filing.fetch_case(TableStore(spark, out_dir), case_id)


def case_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, phone, identity document and home address of the accounts in each case.

    One row per case and known account. Missing details are null.
    """
    documents, phones = read_tables(
        spark, data_dir, "account_documents", "account_phones"
    )
    return identity.case_identity(
        _load_case_members(spark, data_dir), documents, phones
    )


def case_creation_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best known address of the machines at which each case's accounts were opened.

    One row per case and distinct address. See the `locations` module for the selection rules.
    """
    machines, sites = read_tables(spark, data_dir, "machines", "sites")
    return locations.resolve_creation_locations(
        *_load_location_inputs(spark, data_dir), machines, sites
    )


def case_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate addresses for the machines at which a case's accounts were opened.

    Machines can be relocated, so this lets an analyst verify `case_creation_locations`.
    """
    machines, sites = read_tables(spark, data_dir, "machines", "sites")
    return locations.get_address_candidates(
        *_load_location_inputs(spark, data_dir), machines, sites
    )


def case_transaction_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best known address of every machine that a case's accounts used.

    One row per case and distinct address. Machines that share a serial number count as one.
    """
    sites = read_table(spark, data_dir, "sites")
    return locations.resolve_transaction_locations(
        *_load_location_inputs(spark, data_dir), sites
    )


def case_ledger(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each case's transactions with the case's totals, recent cash and wallet count.

    One row per case and transaction at a known machine. Case-level metrics repeat on every row,
    exclude sells and sum across currencies without conversion.
    """
    return ledger.case_ledger(
        checkpoint(_load_case_transactions(spark, data_dir)), lookback_days
    )


def case_ledger_print_layout(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Format each case's ledger for display: newest first, each coin and metric shown once."""
    return ledger.build_filed_ledger(
        checkpoint(_load_case_transactions(spark, data_dir)), lookback_days, details=[]
    )


def case_wallet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash per case and wallet, and add a total row for each case.

    Includes sells and excludes transactions without a wallet, so the total may differ from the
    ledger's. `is_total` distinguishes the total row from a wallet that is actually named 'All'.
    """
    return ledger.compute_wallet_totals(_load_case_transactions(spark, data_dir))


def case_round_robin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ledger row with an account by position, regardless of actual ownership.

    Accounts are assigned round-robin in request order. `is_owner` shows where this pairing
    attributes a transaction to the wrong customer.
    """
    members = _load_case_members(spark, data_dir)
    txns, machines = read_tables(spark, data_dir, "txns", "machines")
    return ledger.assign_accounts_round_robin(
        members, ledger.get_case_transactions(members, txns, machines)
    )


def case_wallet_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case wallets that accounts outside the case also paid, as leads for expanding it.

    One row per case and wallet, with account counts and cash totals for members and non-members.
    """
    accounts, txns = read_tables(spark, data_dir, "accounts", "txns")
    return ledger.find_wallet_leads(_load_case_members(spark, data_dir), accounts, txns)


def linked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that share accounts, directly or transitively, and should be filed together."""
    return intake.find_linked_cases(_load_case_members(spark, data_dir))


def _load_case_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize case members so Spark knows their size and avoids shuffling `txns` if small."""
    requests, accounts = read_tables(spark, data_dir, "case_requests", "accounts")
    return stage_table(intake.get_case_members(requests, accounts))


def _load_case_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, machines = read_tables(spark, data_dir, "txns", "machines")
    return ledger.get_case_transactions(
        _load_case_members(spark, data_dir), txns, machines
    )


def _load_location_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the case members, their visits and the machines' valid sites."""
    members = _load_case_members(spark, data_dir)
    source_dfs = read_tables(spark, data_dir, "txns", "machines", "sites")
    return (
        members,
        locations.get_member_visits(members, *source_dfs),
        locations.get_valid_machine_sites(*source_dfs),
    )


def _build_case_sections(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> dict[Table, DataFrame]:
    """Build all sections, computing shared inputs once so that `txns` is read only twice."""
    documents, phones = read_tables(
        spark, data_dir, "account_documents", "account_phones"
    )
    accounts, txns, machines, sites = read_tables(
        spark, data_dir, "accounts", "txns", "machines", "sites"
    )
    members = stage_table(intake.get_case_members(requests, accounts))
    member_txns = checkpoint(
        keep_matching(txns.drop("status", "crypto"), members, ["account_pk"])
    )
    visits, machine_sites, transactions = run_concurrently(
        spark,
        lambda: stage_table(
            locations.get_member_visits(members, member_txns, machines, sites)
        ),
        lambda: stage_table(locations.get_valid_machine_sites(txns, machines, sites)),
        lambda: checkpoint(
            ledger.get_case_transactions(members, member_txns, machines)
        ),
    )
    location_inputs = members, visits, machine_sites
    return {
        IDENTITY: identity.case_identity(members, documents, phones),
        CREATION_LOCATIONS: locations.resolve_creation_locations(
            *location_inputs, machines, sites
        ),
        LEDGER: ledger.case_ledger(transactions),
        TRANSACTION_LOCATIONS: locations.resolve_transaction_locations(
            *location_inputs, sites
        ),
        WALLET_TOTALS: ledger.compute_wallet_totals(transactions),
    }
