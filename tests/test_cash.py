"""Tests for deposits and cash collections. The malformed cell values here are synthetic."""

import csv
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    make_rows,
    query,
    collect_rows,
    get_sample_dir,
    list_data_files,
)
from tests.test_sources import write_csv
from tillwatch.crosscheck import load_sql
from tillwatch.functions.dates import get_weekdays
from tillwatch.plans.cash import deposits, jobs, machines
from tillwatch.plans.cash.discrepancies import MISCOUNT_TOLERANCE
from tillwatch.sources.schemas import DEPOSIT_COLUMNS, SchemaError
from tillwatch.sources.store import TableStore

MACHINE_TABLES = dict(
    machines=[dict(machine_no=f"BT00000{n}") for n in range(1, 10)],
    machine_groups=[dict(group_id=15)] * 8,
)


def test_reconciles_week_from_csv_export(spark, make_tables, tmp_path):
    rows = [
        ("01/08/2024", "$ 1,200.00", "BT000001"),
        ("01/08/2024", "-$1,200.00", "mislabeled BT000001"),
        ("01/09/2024", "$500.00", "BT000002"),
        ("01/09/2024", "$ -", ""),
        ("01/09/2024", "$80.00", "?"),
        ("01/09/2024", "$80.00", "over 20"),
        ("01/09/2024", "$80.00", "Over 20"),
        ("01/09/2024", "$80.00", "JE 1"),
        ("01/10/2024", "$80.00", "BT000001"),
    ]
    with (path := tmp_path / "january.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, DEPOSIT_COLUMNS)
        writer.writerow(dict.fromkeys(DEPOSIT_COLUMNS, "any header"))
        writer.writerows(
            dict(zip(("settle_date", "amount", "notes"), row)) for row in rows
        )
    collections = [
        dict(
            machine_id=machine_id, total=total, collected_at="2020-01-01", summary="bag"
        )
        for machine_id, total in [(1, 1200), (2, 500), (2, 500)]
    ]
    settle_dates = [date(2024, 1, 8), date(2024, 1, 9)]
    data_dir = make_tables(collections=collections, **MACHINE_TABLES)
    report_df = jobs.reconcile_deposits(
        spark, data_dir, tmp_path, settle_dates, files={"January": str(path)}
    )
    assert collect_rows(
        report_df, "row_id", "collection_id", "record", "matching_notes"
    ) == [
        (1, 1, "bag", ""),
        (2, 1, "bag", ""),
        (3, 2, "bag", ""),
        (3, 3, "bag", ""),
        (4, None, None, ""),
        (5, None, "Part of a Later Week's Report", ""),
        (6, None, None, "Double Check"),
        (7, None, None, ""),
    ]
    partition_dirs = {
        path.parent.name for path in list_data_files(tmp_path, "reconciliation")
    }
    assert partition_dirs == {"part=01.08.2024", "part=01.09.2024"}


def test_by_terminal_matches_on_terminal_instead_of_notes(spark, make_tables):
    data_dir = make_tables(
        collections=[dict(machine_id=1, total=80, collected_at="2024-01-05")],
        deposit_sheet=[
            dict(terminal="ATM-BT000001", settle_date="01/08/2024", amount="80")
        ],
        **MACHINE_TABLES,
    )
    report_df = jobs.reconcile_deposits(
        spark, data_dir, None, [date(2024, 1, 8)], by_terminal=True
    )
    assert report_df.first().collection_id == 1


def test_reloading_sheet_overwrites_only_its_rows(spark, make_tables, tmp_path):
    def load_deposits(*sheet_amounts: tuple[str, str]) -> TableStore:
        rows = [
            dict(sheet=sheet, settle_date="1/8/2024", amount=amount)
            for sheet, amount in sheet_amounts
        ]
        jobs.deposit_sheet_load(spark, make_tables(deposit_sheet=rows), tmp_path)
        return TableStore(spark, tmp_path)

    store = load_deposits(("May", "$5"), ("June", "$6"), ("June", "#REF!"))
    assert collect_rows(store.read(jobs.UNREADABLE_DEPOSITS), "amount") == [("#REF!",)]
    store = load_deposits(("June", "$7"))
    assert collect_rows(store.read(jobs.DEPOSITS), "sheet", "amount") == [
        ("June", 7),
        ("May", 5),
    ]
    assert store.read(jobs.UNREADABLE_DEPOSITS).isEmpty()


@pytest.mark.parametrize("count", [1, 12, 150])
def test_recent_collections_returns_top_n_rows(spark, awkward_dir, count):
    all_rows = query(awkward_dir, "FROM {{recent_collections}} ORDER BY 1")
    assert (
        collect_rows(jobs.recent_collections(spark, awkward_dir, count=count))
        == all_rows[:count]
    )


def test_renames_columns_by_position(spark):
    def make_raw_sheet(n_columns):
        cell_exprs = [f"'{n}' AS cell_{n}" for n in range(n_columns)]
        return spark.range(1).selectExpr("id AS row_id", "'May' AS sheet", *cell_exprs)

    assert deposits.rename_columns_by_position(make_raw_sheet(16)).first().amount == "4"
    with pytest.raises(SchemaError, match="16 text cells"):
        deposits.rename_columns_by_position(make_raw_sheet(15))


def make_cash_collection(
    machine_id: int, day: str, total: int | None, hundreds: int | None = None
) -> dict:
    summary = hundreds and f"cashbox = {{100={hundreds}}}"
    return dict(
        machine_id=machine_id, collected_at=f"2024-{day}", total=total, summary=summary
    )


def make_deposit(machine_id: int, day: str, amount: int, **overrides: str) -> dict:
    serial_fields = dict.fromkeys(["terminal", "notes"], f"BT00000{machine_id}")
    return (
        serial_fields | dict(settle_date=f"{day}/2024", amount=f"${amount}") | overrides
    )


def test_reconciles_week_spanning_two_csv_sheets(spark, make_tables, tmp_path):
    sheets = {
        "January": make_deposit(1, "01/31", 80),
        "February": make_deposit(1, "02/01", 999),
    }
    files = {
        name: write_csv(
            tmp_path / f"{name}.csv", [DEPOSIT_COLUMNS, map(row.get, DEPOSIT_COLUMNS)]
        )
        for name, row in sheets.items()
    }
    data_dir = make_tables(
        collections=[make_cash_collection(1, "01-30", 80)], **MACHINE_TABLES
    )
    settle_dates = get_weekdays(date(2024, 2, 1))
    report_df = jobs.reconcile_deposits(
        spark, data_dir, None, settle_dates, files=files
    )
    assert collect_rows(report_df, "amount", "collection_id") == [(80, 1), (999, None)]
    assert (
        len(
            set(
                collect_rows(
                    jobs.deposit_sheet_load(spark, data_dir, files=files), "row_id"
                )
            )
        )
        == 2
    )


def test_classifies_each_discrepancy_type(spark, make_tables):
    data_dir = make_tables(
        collections=[
            make_cash_collection(1, "01-05", 100),
            make_cash_collection(2, "01-05", 200),
            make_cash_collection(3, "01-01", 300),
            make_cash_collection(4, "01-05", 400),
            make_cash_collection(5, "01-04", 200),
            make_cash_collection(5, "01-05", 310),
            make_cash_collection(6, "01-05", 2000),
            make_cash_collection(7, "01-05", 700, hundreds=7),
            make_cash_collection(8, "01-05", 800),
            make_cash_collection(9, "01-05", 900),
            make_cash_collection(2, "01-04", None, hundreds=7),
        ],
        deposit_sheet=[
            make_deposit(1, "1/8", 100),
            make_deposit(2, "1/8", 200, notes="?"),
            make_deposit(3, "1/28", 300),
            make_deposit(4, "1/8", 380, notes="under 20"),
            make_deposit(5, "1/8", 510),
            make_deposit(6, "1/8", 1500),
            make_deposit(6, "1/9", 500),
            make_deposit(9, "1/8", 700, hundreds="7"),
            make_deposit(8, "1/8", 805),
            make_deposit(1, "1/8", 105),
            make_deposit(9, "1/8", 900),
            make_deposit(2, "1/4", 700),
        ],
        **MACHINE_TABLES,
    )
    resolved_df = jobs.deposit_discrepancy_resolution(spark, data_dir)
    assert collect_rows(
        resolved_df, "row_id", "explanation", "collection_id", "match_id", "difference"
    ) == [
        (2, "mislabeled", 2, 2, 0),
        (3, "settled_late", 3, 3, 0),
        (4, "noted_miscount", 4, 4, -20),
        (5, "merged", 5, 5, 0),
        (5, "merged", 6, 5, 0),
        (6, "split", 7, 6, 0),
        (7, "split", 7, 6, 0),
        (8, "other_machine", 8, 8, 0),
        (9, "miscounted", 9, 9, 5),
        (10, "unexplained", None, None, None),
        (11, "outside_group", 10, 11, 0),
        (12, "faulty_total", 11, 12, None),
    ]


def test_match_search_is_unbounded_and_never_reuses_a_collection(spark, make_tables):
    data_dir = make_tables(
        collections=[
            make_cash_collection(1, "01-01", 300),
            *(
                make_cash_collection(2, f"01-0{n}", total)
                for n, total in enumerate([1000, 2000, 4000, 9000], 1)
            ),
            make_cash_collection(3, "01-01", 7000),
            make_cash_collection(4, "01-01", 800),
            make_cash_collection(4, "01-02", 5000),
            make_cash_collection(5, "01-01", 600),
            make_cash_collection(5, "01-02", 600),
            make_cash_collection(6, "01-01", 450),
            make_cash_collection(7, "01-01", 12_345),
        ],
        deposit_sheet=[
            make_deposit(1, "3/21", 300),
            make_deposit(2, "1/8", 7000),
            *(make_deposit(3, "1/8", amount) for amount in [1000, 2000, 4000]),
            make_deposit(4, "1/8", 805),
            *[make_deposit(5, "1/8", 600, notes="?")] * 2,
            *[make_deposit(6, "1/8", 450)] * 2,
            make_deposit(8, "1/8", 12_345),
        ],
        **MACHINE_TABLES,
    )
    resolved_df = jobs.deposit_discrepancy_resolution(spark, data_dir)
    assert collect_rows(
        resolved_df, "row_id", "explanation", "collection_id", "days_to_settle"
    ) == [
        (1, "settled_late", 1, 80),
        *[(2, "merged", 2, 7), (2, "merged", 3, 6), (2, "merged", 4, 5)],
        *[(3, "split", 6, 7), (4, "split", 6, 7), (5, "split", 6, 7)],
        (6, "miscounted", 7, 7),
        *[(7, "mislabeled", 10, 6), (8, "mislabeled", 9, 7)],
        *[(10, "unexplained", None, None), (11, "unexplained", None, None)],
    ]


def test_resolves_combined_courier_discrepancies(spark, make_tables):
    bag_fields = dict(location="Deli", revenue_date="1/3/2024", bag="77")
    data_dir = make_tables(
        machines=[
            dict(machine_no="BT000001", label="Deli"),
            dict(machine_no="BT000002"),
        ],
        collections=[
            make_cash_collection(1, "01-01", 3000),
            make_cash_collection(1, "01-02", 1000),
            make_cash_collection(1, "01-03", 2000),
        ],
        deposit_sheet=[make_deposit(1, "1/4", 1000)],
        courier_sheet=[
            make_deposit(2, "5/1", amount, **bag_fields)
            for amount in (4000, 1400, 1400)
        ],
    )
    resolved_df = jobs.courier_discrepancy_resolution(spark, data_dir)
    assert collect_rows(
        resolved_df, "row_id", "explanation", "collection_id", "difference"
    ) == [
        *(
            (row_id, "merged_and_split", collection_id, 400)
            for row_id in (1, 2)
            for collection_id in (1, 3)
        ),
        (3, "repeated_row", None, None),
    ]


def test_resolution_covers_all_unmatched_deposits_with_disjoint_matches(spark, any_dir):
    resolved_pdf = jobs.deposit_discrepancy_resolution(spark, any_dir).toPandas()
    unmatched_rows = query(
        any_dir, "SELECT row_id FROM {{stream_deposit_matches}} WHERE n_matches = 0"
    )
    assert set(resolved_pdf.row_id) >= {row_id for (row_id,) in unmatched_rows}
    assert not resolved_pdf.duplicated(["row_id", "collection_id"]).any()
    for key_column in ("row_id", "collection_id"):
        assert (resolved_pdf.groupby(key_column).match_id.nunique() <= 1).all()
    exact_matches = resolved_pdf[
        resolved_pdf.explanation.isin(["mislabeled", "settled_late", "other_machine"])
    ]
    assert (exact_matches.difference == 0).all() and not (
        resolved_pdf.days_to_settle < 0
    ).any()
    approx_matches = resolved_pdf[
        resolved_pdf.explanation.isin(["merged", "split", "miscounted"])
    ]
    assert (approx_matches.difference.abs() <= MISCOUNT_TOLERANCE).all()
    if any_dir == get_sample_dir("sf0.01"):
        assert (resolved_pdf.explanation == "unexplained").sum() < len(
            unmatched_rows
        ) / 4


def test_buys_are_aggregated_by_collection_before_asof_join(
    spark, make_tables, monkeypatch
):
    txn_times = [(datetime(2023, 1, 1, 9) + timedelta(days=n),) for n in range(120)]
    collection_dates = [
        ("2023-01-10",),
        ("2023-01-20",),
        ("2023-02-10",),
        ("2023-04-10",),
    ]
    data_dir = make_tables(
        collections=make_rows("collected_at", *collection_dates, machine_id=1),
        txns=make_rows("txn_time", *txn_times, machine_id=1, txn_type=0, status=1),
    )
    join_input_counts = []
    original_asof_join = machines.asof_join

    def spy_asof_join(buys_df, *args, **kwargs):
        join_input_counts.append(buys_df.count())
        return original_asof_join(buys_df, *args, **kwargs)

    monkeypatch.setattr(machines, "asof_join", spy_asof_join)
    variance_df = jobs.collection_cash_variance(spark, data_dir)
    assert [n for _, n in collect_rows(variance_df, "collected_at", "n_buys")] == [
        9,
        10,
        21,
        59,
    ]
    assert join_input_counts == [1], "only March has no emptying"


def test_cash_variance_handles_time_boundaries_nulls_and_duplicates(
    spark, make_tables, spread_out
):
    times = [
        "2023-02-01",
        "2023-02-01 08:00",
        "2023-02-01 09:00",
        "2023-02-28 23:59:59.999999",
    ]
    times += [
        "2023-03-01",
        "2023-06-15 10:00",
        "2023-06-15 11:00",
        "2023-07-02",
        "2023-09-01",
    ]
    times = [datetime.fromisoformat(time) for time in times]
    collection_rows = [
        (machine_id, time, 5) for machine_id in (1, 1, None) for time in times
    ]
    collection_rows += [
        (2, "1900-01-01", None),
        (2, "9999-12-31", 1),
        (3, times[5], 1),
        (3, times[5], 2),
    ]
    txn_times = [
        time + timedelta(microseconds=n) for time in times for n in (-1, 0, 0, 1)
    ]
    txn_times += [
        None,
        *(datetime(2023, month, day) for month in range(1, 13) for day in (1, 20)),
    ]
    buys = [
        (machine_id, txn_time, n if n % 7 else None)
        for machine_id in (1, 2, 3, 4, None)
        for n, txn_time in enumerate(txn_times)
    ]
    txns = make_rows("machine_id txn_time cash", *buys, txn_id=1, txn_type=0, status=1)
    collections = make_rows("machine_id collected_at total", *collection_rows)
    data_dir = make_tables(collections=collections, txns=txns)
    null_timestamp_dir = make_tables(
        collections=[*collections, dict(machine_id=1, total=3)], txns=txns
    )
    variance_df = jobs.collection_cash_variance(spark, null_timestamp_dir)
    assert collect_rows(variance_df.where("collected_at IS NULL")) == [
        (1, None, None, 3, 0, 0, 3)
    ]
    timestamped_df = variance_df.where("collected_at IS NOT NULL")
    assert_matches_sql(timestamped_df, load_sql("collection_cash_variance"), data_dir)
