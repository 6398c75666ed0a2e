"""Tests for the scheduled report export."""

import csv
from datetime import date, timedelta

import pytest

from tests.support import SAMPLE_DATE, assert_same_rows, make_rows, query, collect_rows
from tillwatch.functions.dates import format_sheet_name, get_weekdays
from tillwatch.plans.schedule.jobs import scheduled_report_export
from tillwatch.plans.warehouse.jobs import read_output


@pytest.mark.parametrize(
    "day", [date(2023, 10, 30), date(2023, 11, 3), date(2023, 11, 5)]
)
def test_weekdays_start_on_monday_across_month_boundary(day):
    assert get_weekdays(day) == [
        date(2023, 10, 30) + timedelta(days=n) for n in range(5)
    ]


def test_export_totals_match_individual_reports(spark, awkward_dir):
    expected = query(
        awkward_dir,
        """SELECT name, count(*), sum(x)::DOUBLE FROM (
            SELECT 'stacked_accounts' AS name, NULL AS x FROM {{stacked_accounts}}
            UNION ALL SELECT 'shared_wallets', cash_sent FROM {{shared_wallets}}
            UNION ALL SELECT 'high_volume_customers', total_cash FROM {{high_volume_customers}}
            UNION ALL SELECT 'reconcile_deposits', amount FROM {{reconcile_deposits}}
            UNION ALL SELECT 'volume_comparison', coalesce(own_volume, competitor_volume)
                FROM {{volume_comparison}}
            UNION ALL SELECT 'summary', total
                FROM {{rejection_summary}} WHERE sheet = 'December ''23'
            UNION ALL SELECT dimension || '_' || metric, value
                FROM {{rejection_kpis}} WHERE sheet = 'December ''23'
        ) GROUP BY name""",
    )
    totals_df = scheduled_report_export(spark, awkward_dir, run_date=SAMPLE_DATE)
    assert_same_rows(collect_rows(totals_df), expected)


def test_rerun_for_today_overwrites_only_todays_exports(
    spark, make_tables, empty_dir, tmp_path
):
    today = date.today()
    previous_month_end = today.replace(day=1) - timedelta(days=1)
    data_dir = make_tables(
        accounts=[dict(public_id="A", city='a "b",\r\nc'), dict(public_id="B")],
        txns=make_rows(
            "account_pk", (1,), (2,), txn_time=str(previous_month_end), wallet="HOUSE"
        ),
        deposit_sheet=[
            dict(settle_date=f"{get_weekdays(today)[0]:%m/%d/%Y}", amount="$80")
        ],
        case_log=[dict(sheet=format_sheet_name(today), rejected="Yes")],
        competitor_export=[
            dict(
                source="s",
                line_no=1,
                date_time="Mar 8, 2021, 9:05 AM",
                sent_to="HOUSE",
                amount=2,
            )
        ],
    )
    scheduled_report_export(spark, empty_dir, tmp_path)
    totals = collect_rows(
        scheduled_report_export(spark, data_dir, tmp_path, None, [], [])
    )
    assert len(totals) == 16
    assert [row for row in totals if row[1:] != (0, None)] == [
        ("reconcile_deposits", 1, 80.0),
        ("shared_wallets", 2, None),
        ("volume_comparison", 1, 2.0),
    ]
    assert [path.name for path in tmp_path.iterdir()] == [str(today)]
    assert len(read_output(spark, tmp_path / str(today))) == 16

    def read_exported_csv(name: str) -> list[list[str]]:
        (path,) = tmp_path.glob(f"{today}/{name}/edition=2-*/*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    assert read_exported_csv("reason_count") == [
        ["sheet", "dimension", "label", "metric", "value"]
    ]
    assert read_exported_csv("shared_wallets")[1] == [
        "HOUSE",
        "A",
        'a "b",\r\nc',
        "",
        "",
    ]
