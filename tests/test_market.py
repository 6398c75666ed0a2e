"""Tests for daily volumes and the dashboard feeds."""

from datetime import date
from decimal import Decimal

from tests.support import collect_rows, list_data_files
from tests.test_sources import write_export
from tillwatch.plans.market import jobs

EXPORT_ROWS = [
    dict(date_time="Mar 8, 2021, 9:05 AM", sent_to="HOUSE", amount=9),
    dict(sent_to="w1", amount="0.5"),
    dict(amount="0.25"),
    dict(date_time="Mar 10, 2021, 1:00 PM", sent_to="w2", amount=1),
]


def test_dates_are_forward_filled_from_excluded_rows(spark, tmp_path):
    jobs.load_competitor_files(
        spark, {"rival": write_export(tmp_path / "a.csv", EXPORT_ROWS)}, tmp_path
    )
    assert collect_rows(
        jobs.competitor_daily_volume(spark, tmp_path), "day", "volume"
    ) == [
        (date(2021, 3, 8), Decimal("0.75")),
        (date(2021, 3, 9), 0),
        (date(2021, 3, 10), 1),
    ]
    filtered_df = jobs.competitor_daily_volume(
        spark, tmp_path, excluded=["w2"], drop_blank=True
    )
    assert collect_rows(filtered_df, "day", "volume") == [
        (date(2021, 3, 8), Decimal("9.5"))
    ]


def test_refresh_overwrites_only_refreshed_feed_partitions(spark, tmp_path):
    def refresh(**rows_by_source: list[dict]):
        files = {
            source: write_export(tmp_path / f"{source}{len(rows)}.csv", rows)
            for source, rows in rows_by_source.items()
        }
        return jobs.refresh_volume_feeds(spark, files, tmp_path)

    refresh(kept=EXPORT_ROWS, shortened=EXPORT_ROWS, emptied=EXPORT_ROWS)
    feeds_df = refresh(shortened=EXPORT_ROWS[3:], emptied=[])
    assert collect_rows(feeds_df, "source", "edition") == [("kept", 1)] * 3 + [
        ("shortened", 2)
    ]
    (written_file,) = list_data_files(tmp_path, "volume_feeds")
    assert written_file.parent.name == "part=shortened"


def test_volume_comparison_applies_time_zone_and_overwrites_previous_feeds(
    spark, make_tables, tmp_path
):
    buy = dict(txn_time="2021-03-01 20:00", txn_type=0, status=1, coin="BTC", crypto=2)
    data_dir = make_tables(txns=[buy])
    files = {"rival": write_export(tmp_path / "a.csv", EXPORT_ROWS[3:])}
    for zone, day in {"America/Chicago": 2, "UTC": 1}.items():
        assert collect_rows(
            jobs.volume_comparison(spark, data_dir, tmp_path, files, zone=zone)
        ) == [
            ("rival", "competitor", date(2021, 3, 10), None, 1),
            ("rival", "own", date(2021, 3, day), 2, None),
        ]
