"""Entry points for cash operations."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import date_or_today, get_weekdays
from tillwatch.plans.cash import deposits, discrepancies, machines, pickups, reconcile
from tillwatch.policy import BANK_GROUP_ID
from tillwatch.session import checkpoint
from tillwatch.sources.schemas import DEPOSIT_COLUMNS
from tillwatch.sources.sheets import read_sheets_by_position
from tillwatch.sources.store import TableStore, Table, get_partitions
from tillwatch.sources.tables import read_table, read_tables

DEPOSITS = Table("deposits", partition="sheet")
UNREADABLE_DEPOSITS = Table("unreadable_deposits", partition="sheet")
RECONCILIATION = Table(
    "reconciliation",
    partition="replace(settle_date, '/', '.')",
    order=("row_id", "collection_id"),
)


def deposit_sheet_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the bank's worksheets, write the valid rows and quarantine malformed rows for repair.

    Each sheet overwrites its own partition. If given, `files` maps sheet names to CSV exports that
    are read instead of the `deposit_sheet` table. Returns every row with its outcome.
    """
    classified_rows = checkpoint(
        deposits.classify_rows(_load_deposit_sheet(spark, data_dir, files))
    )
    parsed_rows = classified_rows.select("row_id", "sheet", "typed.*", "outcome")
    TableStore(spark, out_dir).replace(
        {
            DEPOSITS: parsed_rows.filter("outcome = 'ok'").drop("outcome"),
            UNREADABLE_DEPOSITS: classified_rows.filter(
                "outcome IN ('bad_date', 'bad_amount')"
            ).drop("typed"),
        },
        get_partitions(DEPOSITS, classified_rows),
    )
    return parsed_rows


def reconcile_deposits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settle_dates: Sequence[date] | None = None,
    group_id: int = BANK_GROUP_ID,
    by_terminal: bool = False,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Match a week's deposits to collections and write one report per settle date.

    The dates default to Monday through Friday of the current week. If given, `files` maps sheet
    names to CSV exports that are read instead of the `deposit_sheet` table.
    """
    if settle_dates is None:
        settle_dates = get_weekdays(date.today())
    inputs = read_tables(spark, data_dir, *pickups.COLLECTION_TABLES)
    records = pickups.build_collection_records(*inputs, group_id)
    sheet = _load_deposit_sheet(spark, data_dir, files)
    report = reconcile.reconcile_deposits(sheet, records, settle_dates, by_terminal)
    return TableStore(spark, out_dir).publish(RECONCILIATION, report)


def recent_collections(
    spark: SparkSession,
    data_dir: str,
    group_id: int = BANK_GROUP_ID,
    count: int = pickups.RECENT_COLLECTIONS_LIMIT,
) -> DataFrame:
    """Return the latest collections from the partner bank's machines, with boilerplate removed.

    Only collections that removed cash are included, once per matching group membership row.
    """
    inputs = read_tables(spark, data_dir, *pickups.COLLECTION_TABLES)
    return pickups.get_latest_records(
        pickups.build_collection_records(*inputs, group_id), count
    )


def deposit_collection_pairing(
    spark: SparkSession, data_dir: str, group_id: int = BANK_GROUP_ID
) -> DataFrame:
    """Match all historical deposits and collections one to one, keeping unmatched rows from both.

    Every valid deposit and every collection in the group appears exactly once. `outcome` is
    'paired', 'no_collection' or 'no_deposit'; the last indicates cash that may never have reached
    the bank.
    """
    inputs = read_tables(spark, data_dir, *pickups.COLLECTION_TABLES)
    collections = pickups.get_bank_collections(*inputs, group_id)
    return reconcile.match_deposits_in_order(
        _load_valid_deposits(spark, data_dir), collections
    )


def deposit_latest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deposit with its terminal's latest collection to measure overages and shortages.

    Returns one row per valid deposit. Multiple deposits may match the same collection.
    """
    collections = pickups.get_cash_collections(
        *read_tables(spark, data_dir, "collections", "machines")
    )
    return reconcile.match_latest_collection(
        _load_valid_deposits(spark, data_dir), collections
    )


def deposit_discrepancy_resolution(
    spark: SparkSession,
    data_dir: str,
    group_id: int = BANK_GROUP_ID,
    tolerance: int = discrepancies.MISCOUNT_TOLERANCE,
) -> DataFrame:
    """Find the collections that best explain each deposit without a plain one-to-one match.

    Returns one row per deposit and collection. A collection belongs to at most one match.
    See `discrepancies.explain_deposits` for the explanations and output columns.
    """
    inputs = read_tables(spark, data_dir, *pickups.COLLECTION_TABLES)
    collections = pickups.get_fleet_collections(*inputs, group_id)
    return discrepancies.explain_deposits(
        _load_valid_deposits(spark, data_dir), collections, tolerance
    )


def courier_discrepancy_resolution(
    spark: SparkSession, data_dir: str, tolerance: int = discrepancies.COURIER_TOLERANCE
) -> DataFrame:
    """Apply the `deposit_discrepancy_resolution` logic to the courier's cash room sheets.

    Any collection not matched in the bank's sheets may have gone to the cash room, which often
    merges several collections or splits one into multiple credits without noting it.
    """
    fleet_collections = pickups.get_fleet_collections(
        *read_tables(spark, data_dir, *pickups.COLLECTION_TABLES)
    )
    unmatched_collections = discrepancies.find_unmatched_collections(
        _load_valid_deposits(spark, data_dir), fleet_collections
    )
    courier_deposits = deposits.get_valid_deposits(
        read_table(spark, data_dir, "courier_sheet")
    )
    expected_collections = unmatched_collections.withColumn("in_group", F.lit(True))
    return discrepancies.explain_deposits(
        courier_deposits, expected_collections, tolerance
    )


def deposit_note_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposits whose banknote counts do not add up to the credited amount.

    `problem` is 'over' (the bank credited more than it counted), 'under' or 'unreadable'. Deposits
    without any counts are skipped.
    """
    return deposits.find_banknote_mismatches(_load_valid_deposits(spark, data_dir))


def repeated_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the bank's sheets, which make a bag appear to be deposited twice."""
    return deposits.find_duplicate_deposits(
        read_table(spark, data_dir, "deposit_sheet")
    )


def collection_denominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the machines' free-text collection records into banknote counts.

    Returns one row per collection, compartment and denomination. Truncated or malformed parts are
    ignored.
    """
    return pickups.parse_collection_denominations(
        read_table(spark, data_dir, "collections")
    )


def collection_cash_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cash collected from each machine with purchases since it was last emptied.

    Returns one row per emptying. A negative `difference` means less cash was collected than paid in.
    """
    return machines.collection_cash_variance(
        *read_tables(spark, data_dir, "collections", "txns")
    )


def uncollected_cash(
    spark: SparkSession, data_dir: str, report_date: date | None = None
) -> DataFrame:
    """Compute the expected cash in each machine on the report date, for planning courier visits.

    Returns one row per registered machine, with its completed buys since it was last emptied.
    """
    inputs = read_tables(spark, data_dir, "machines", "collections", "txns")
    return machines.compute_uncollected_cash(*inputs, date_or_today(report_date))


def month_number_activity(
    spark: SparkSession, data_dir: str, first_month: int = 11, last_month: int = 12
) -> DataFrame:
    """Aggregate each machine's activity over a range of months for year-over-year comparison.

    Returns one row per serial and year. Both `first_month` and `last_month` are inclusive.
    """
    months = range(first_month, last_month + 1)
    inputs = read_tables(spark, data_dir, "txns", "machines", month_numbers=months)
    return machines.compute_seasonal_activity(*inputs, first_month, last_month)


def machine_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each machine's site history from its transactions.

    Returns one row per continuous period at a site; returning to an earlier site starts a new
    period. `valid_until` is null for the latest period.
    """
    return machines.build_machine_site_history(
        *read_tables(spark, data_dir, "txns", "sites")
    )


def _load_deposit_sheet(
    spark: SparkSession, data_dir: str, files: Mapping[str, str] | None
) -> DataFrame:
    if files:
        return read_sheets_by_position(spark, files, DEPOSIT_COLUMNS)
    return deposits.rename_columns_by_position(
        read_table(spark, data_dir, "deposit_sheet", declared=False)
    )


def _load_valid_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits.get_valid_deposits(read_table(spark, data_dir, "deposit_sheet"))
