"""Tests for deposit, collection and machine jobs. The malformed values are synthetic."""

from tests.support import SAMPLE_DATE, make_rows, collect_formatted_rows
from tillwatch.plans.cash import jobs

SERIAL = "BT000001"
MACHINE_TABLES = dict(
    machines=[dict(machine_no=SERIAL)] * 2,
    machine_groups=[dict(machine_id=1, group_id=15)] * 2,
)


def test_deposit_pairing_and_latest_collection(spark, make_tables):
    data_dir = make_tables(
        collections=make_rows(
            "machine_id collected_at total",
            (1, "2024-01-09", 100),
            (1, "2023-01-01", 70),
            (2, "2024-01-08 23:59", 90),
            (1, "2024-01-10", 0),
        ),
        deposit_sheet=make_rows(
            "settle_date terminal",
            ("1/10/2024", "?"),
            ("1/8/2024", SERIAL),
            amount="100",
            notes=SERIAL,
        ),
        **MACHINE_TABLES,
    )
    assert collect_formatted_rows(
        jobs.deposit_collection_pairing(spark, data_dir).drop("serial")
    ) == [
        (70, None, 2, "no_deposit", None),
        (100, 1, None, "no_collection", None),
        (100, 2, 1, "paired", -1),
    ]
    assert collect_formatted_rows(jobs.deposit_latest_collection(spark, data_dir)) == [
        (1, None, "2024-01-10", 100, None, None, None),
        (2, SERIAL, "2024-01-08", 100, 3, 10, 0),
    ]


def test_note_counts_and_duplicate_deposits(spark, make_tables):
    note_counts = [
        (" 1 ", "1"),
        ("1", ""),
        ("1", "2"),
        ("one", "1"),
        ("", " "),
        ("1", ""),
    ]
    deposit_rows = make_rows(
        "hundreds fives", *note_counts, settle_date="1/8/2024", amount="$105"
    )
    data_dir = make_tables(deposit_sheet=deposit_rows + [dict(notes="JE 1")] * 2)
    assert collect_formatted_rows(
        jobs.deposit_note_count_check(spark, data_dir).drop("settle_date", "amount")
    ) == [
        (2, 100, 5, "over"),
        (3, 110, -5, "under"),
        (4, None, None, "unreadable"),
        (6, 100, 5, "over"),
    ]
    duplicates_df = jobs.repeated_deposits(spark, data_dir)
    assert collect_formatted_rows(
        duplicates_df, "row_id", "original_row_id", "n_copies"
    ) == [(6, 2, 2)]


def test_collection_denominations(spark, make_tables):
    summary = (
        "cashbox = {20=1, x=2,  020=2 }, reject = {}, cashbox = {5=1}, cut = {100=1"
    )
    data_dir = make_tables(
        collections=[dict(collected_at="2024-01-01", summary=summary)]
    )
    denominations = collect_formatted_rows(
        jobs.collection_denominations(spark, data_dir)
    )
    assert denominations == [(1, "cashbox", 5, 1, 5), (1, "cashbox", 20, 3, 60)]


def test_cash_variance_and_uncollected_cash(spark, make_tables):
    collection_rows = [("2024-01-02", 3), ("2024-01-02", 3), ("2024-01-05 12:00", None)]
    buy_rows = [("2024-01-01 09:00", 1), ("2024-01-02", 2), ("2024-01-02 00:00:01", 4)]
    buy_rows += [("2024-01-05 12:00", 8), ("2024-01-05 12:01", 16), ("2024-01-11", 32)]
    data_dir = make_tables(
        collections=make_rows("collected_at total", *collection_rows, machine_id=1),
        txns=make_rows("txn_time cash", *buy_rows, machine_id=1, txn_type=0, status=1),
        **MACHINE_TABLES,
    )
    assert collect_formatted_rows(jobs.collection_cash_variance(spark, data_dir)) == [
        (1, "2024-01-02", None, 3, 2, 3, 0),
        (1, "2024-01-05 12:00", "2024-01-02", None, 2, 12, None),
    ]
    assert collect_formatted_rows(
        jobs.uncollected_cash(spark, data_dir, SAMPLE_DATE)
    ) == [
        (1, SERIAL, "2024-01-05 12:00", 1, 16, "2024-01-05 12:01"),
        (2, SERIAL, None, 0, 0, None),
    ]


def test_site_history_and_seasonal_activity(spark, make_tables):
    txns = make_rows(
        "machine_id site_id account_pk txn_time",
        (1, 1, 7, "2022-10-31"),
        (1, 9, 7, "2022-11-01"),
        (1, 1, None, "2022-12-31 23:59"),
        (2, None, 7, "2022-12-01"),
        (1, 2, 8, "2023-11-01"),
        (1, 1, 8, "2023-11-01"),
    )
    data_dir = make_tables(txns=txns, sites=[{}, {}], **MACHINE_TABLES)
    assert collect_formatted_rows(
        jobs.machine_site_history(spark, data_dir).drop("city", "state")
    ) == [
        (1, 1, 1, "2022-10-31", "2022-12-31 23:59", "2023-11-01", 2),
        (1, 2, 2, "2023-11-01", "2023-11-01", "2023-11-01", 1),
        (1, 3, 1, "2023-11-01", "2023-11-01", None, 1),
    ]
    seasonal_activity = collect_formatted_rows(
        jobs.month_number_activity(spark, data_dir)
    )
    assert seasonal_activity == [(SERIAL, 2022, 3, 1, None), (SERIAL, 2023, 2, 1, None)]
