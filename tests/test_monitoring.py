"""Tests for the monthly screens: boundary conditions and output storage."""

from datetime import date, timedelta

import pytest

from tests.support import (
    SAMPLE_DATE,
    collect_rows,
    get_sample_dir,
    list_data_files,
    read_parquet_rows,
)
from tillwatch.plans.monitoring import jobs, screens
from tillwatch.sources.store import TableStore

MARCH_10 = date(2024, 3, 10)


def make_accounts(public_ids: str, **columns) -> list[dict]:
    return [dict(public_id=public_id, **columns) for public_id in public_ids]


def test_high_volume_customers_are_partitioned_by_band(spark, make_tables, tmp_path):
    txn_rows = [
        ("99999.99", "2024-03-05"),
        ("150000", "2024-03-05"),
        ("100000", "2024-03-01"),
        ("650000", "2024-03-10 23:59:59"),
        ("1100000", "2024-03-05"),
        ("150000", "2023-03-05"),
        ("150000", "2024-02-29 23:59:59"),
        ("150000", "2024-03-11"),
    ]
    data_dir = make_tables(
        accounts=make_accounts("abcdefgh"),
        txns=[
            dict(account_pk=n, cash=c, txn_time=t)
            for n, (c, t) in enumerate(txn_rows, 1)
        ],
    )
    report_df = jobs.high_volume_customers(spark, data_dir, tmp_path, MARCH_10)
    bands = {"b": 100_000, "c": 100_000, "d": 600_000, "e": 1_000_000}
    assert dict(collect_rows(report_df, "public_id", "band")) == bands
    files = list_data_files(tmp_path, "high_volume_customers")
    assert {path.parent.name for path in files} == {
        f"part=${band}+" for band in bands.values()
    }
    assert [row["public_id"] for row in read_parquet_rows(files)][:2] == ["c", "b"]

    options = dict(bands=[150_000], active_since=date(2024, 2, 29))
    rerun_df = jobs.high_volume_customers(
        spark, data_dir, tmp_path, MARCH_10, **options
    )
    assert collect_rows(rerun_df, "public_id", "band") == [
        (name, 150_000) for name in "bdeg"
    ]


def test_shared_wallets_cover_exactly_previous_month(spark, make_tables, tmp_path):
    txn_rows = [
        ("w1", 1, "2024-01-15", 7, 1),
        ("w1", 1, "2024-02-01", 100, 1),
        ("w1", 2, "2024-02-29 23:59:59", 50, None),
        ("twice", 1, "2024-02-10", 5, 1),
        ("twice", 1, "2024-02-11", 5, 1),
        ("twice", 2, "2024-03-01", 5, 1),
        ("HOUSE", 1, "2024-02-10", 5, 1),
        ("HOUSE", 2, "2024-02-10", 5, 1),
    ]
    columns = ("wallet", "account_pk", "txn_time", "cash", "site_id")
    data_dir = make_tables(
        accounts=make_accounts("ab"),
        sites=[{}],
        txns=[dict(zip(columns, row)) for row in txn_rows],
    )
    report_df = jobs.shared_wallets(spark, data_dir, tmp_path, MARCH_10)
    assert collect_rows(report_df.drop("city", "state")) == [
        ("w1", "a", 100),
        ("w1", "b", None),
    ]
    jobs.shared_wallets(
        spark, data_dir, tmp_path, MARCH_10, excluded_wallets=["w1", "HOUSE"]
    )
    assert TableStore(spark, tmp_path).read(jobs.SHARED).isEmpty()
    assert jobs.shared_wallets(spark, data_dir, tmp_path, MARCH_10, []).count() == 4


def test_stacking_requires_three_accounts_and_gap_under_one_hour(
    spark, make_tables, tmp_path
):
    signup_times = {
        "a": "10:00",
        "b": "10:59:59",
        "c": "11:59:59",
        "d": "10:30",
        "e": "10:31",
    }
    data_dir = make_tables(
        machines=[dict(machine_no="M1"), dict(machine_no="M2")],
        accounts=[
            dict(public_id=n, created_at=f"2024-02-05 {t}")
            for n, t in signup_times.items()
        ],
        txns=[
            dict(account_pk=key, machine_id=machine, txn_time="2024-02-06")
            for key, machine in enumerate([1, 1, 1, 2, 2], 1)
        ],
    )

    def run_and_read_ids(**options) -> str:
        jobs.stacked_accounts(spark, data_dir, tmp_path, MARCH_10, **options)
        rows = read_parquet_rows(list_data_files(tmp_path, "stacked_accounts"))
        return "".join(row["public_id"] for row in rows)

    assert run_and_read_ids() == "ba"
    assert run_and_read_ids(gap=timedelta(minutes=61), min_accounts=2) == "edcba"


def test_rejects_multiple_report_dates_in_same_month():
    with pytest.raises(ValueError, match="one for each month"):
        screens.high_volume_customers(None, None, [MARCH_10, date(2024, 3, 20)])


def test_interrupted_monthly_pack_preserves_previous_output(
    spark, empty_dir, awkward_dir, tmp_path, stop_at_publication
):
    jobs.monthly_pack(spark, empty_dir, tmp_path)
    stop_at_publication()
    with pytest.raises(OSError, match="stopped by the test"):
        jobs.monthly_pack(spark, awkward_dir, tmp_path, SAMPLE_DATE)
    assert all(
        TableStore(spark, tmp_path).read(screen).isEmpty() for screen in jobs.SCREENS
    )
    rerun_df = jobs.monthly_pack(spark, awkward_dir, tmp_path, SAMPLE_DATE)
    assert collect_rows(rerun_df) == collect_rows(
        jobs.monthly_pack(spark, awkward_dir, None, SAMPLE_DATE)
    )


def test_backfill_resumes_and_can_reprocess_single_date(
    spark, tmp_path, empty_dir, stop_at_publication
):
    data_dir = get_sample_dir("sf0.01")
    days = [date(2023, 11, 10), date(2023, 12, 10), date(2024, 1, 10)]
    stop_at_publication(2)
    with pytest.raises(OSError, match="stopped by the test"):
        jobs.monthly_screens_backfill(
            spark, data_dir, days[0], days[2], tmp_path, dates_per_pass=2
        )
    summary_rows = collect_rows(
        jobs.monthly_screens_backfill(spark, data_dir, days[0], days[2], tmp_path)
    )
    resumed_rows = read_parquet_rows(
        list_data_files(tmp_path, "shared_wallets_history")
    )
    assert {row["report_date"] for row in resumed_rows} == {days[2]}
    assert all(n_rows for _, _, n_rows, _ in summary_rows)

    jobs.monthly_screens_backfill(
        spark, empty_dir, days[1], days[1], tmp_path, redo=True
    )
    updated_df = jobs.monthly_screens_backfill(
        spark, empty_dir, days[0], days[2], tmp_path
    )
    assert collect_rows(updated_df) == [
        (*row[:2], 0, 0) if row[0] == days[1] else row for row in summary_rows
    ]


def test_monthly_pack_defaults_to_today_and_accepts_excluded_wallets(
    spark, make_tables
):
    last_month = str(date.today().replace(day=1) - timedelta(days=1))
    data_dir = make_tables(
        accounts=make_accounts("ab"),
        txns=[
            dict(account_pk=key, txn_time=last_month, wallet="HOUSE") for key in (1, 2)
        ]
        + [dict(account_pk=1, txn_time=str(date.today()), cash=100_000)],
    )
    for excluded, n_shared in [(["HOUSE"], 0), ([], 2)]:
        summary_df = jobs.monthly_pack(spark, data_dir, excluded_wallets=excluded)
        assert [
            n_rows for _, n_rows in collect_rows(summary_df, "report", "n_rows")
        ] == [1, n_shared, 0]
