"""Tests for coin volume reports, competitor transfers and the final output of streaming jobs."""

import pytest

from tests.support import SAMPLE_DATE, make_rows, collect_formatted_rows
from tillwatch.plans.market import jobs
from tillwatch.streaming import jobs as streams


def test_own_daily_volume(spark, make_tables):
    txns = make_rows(
        "txn_time crypto txn_type coin",
        ("2020-12-31 23:00", 1, 0, "BTC"),
        ("2024-01-08 17:59", 2, 0, "BTC"),
        ("2024-01-08 18:00", 4, 2, "BTC"),
        ("2024-01-10 23:00", 8, 0, "BTC"),
        ("2024-01-11 00:00", 16, 0, "BTC"),
        ("2024-01-10 12:00", 32, 1, "BTC"),
        ("2024-01-10 12:00", None, 0, "btc"),
        status=1,
    )
    data_dir = make_tables(txns=txns)
    daily_volume = collect_formatted_rows(
        jobs.own_daily_volume(spark, data_dir, SAMPLE_DATE)
    )
    assert daily_volume == [
        ("2024-01-08", 2),
        ("2024-01-09", 4),
        ("2024-01-10", 0),
        ("2024-01-11", 8),
    ]
    assert collect_formatted_rows(streams.stream_daily_volume(spark, data_dir)) == [
        ("2024-01-08", "BTC", 1, 2),
        ("2024-01-09", "BTC", 1, 4),
        ("2024-01-10", "btc", 1, 0),
        ("2024-01-11", "BTC", 2, 24),
    ]


@pytest.fixture
def market(make_tables) -> str:
    payouts = [("2023-03-01 12:00", 1), ("2023-03-01 13:00", 2)]
    buy_defaults = dict(status=1, txn_type=0, coin="BTC", wallet="w", account_pk=1)
    return make_tables(
        txns=make_rows("txn_time crypto", *payouts, **buy_defaults),
        competitor_export=make_rows(
            "line_no date_time transaction_id total_amount sent_to amount",
            (1, None, None, None, "w", 9),
            (2, "Mar 7, 2023, 9:05 AM", "t", 10, "HOUSE", 5),
            (3, None, None, None, "w", "1.5"),
            (4, "Mar 8, 2023, 9:05 AM", "t", None, "W", "1.5"),
            source="rival",
        ),
    )


def test_market_share_and_weekly_volume_ratio(spark, market):
    assert collect_formatted_rows(jobs.monthly_market_share(spark, market)) == [
        ("2023-03-01", "own", True, 3, 0.5, 1),
        ("2023-03-01", "rival", False, 3, 0.5, 1),
    ]
    assert collect_formatted_rows(
        jobs.weekly_volume_ratio(spark, market).drop("source")
    ) == [
        ("2023-03-01", 3, None, 3, 0, None),
        ("2023-03-07", None, 1.5, 3, 1.5, 2.0),
        ("2023-03-08", None, 1.5, 0, 3, 0.0),
    ]


def test_competitor_transfers_and_recipients(spark, market):
    assert collect_formatted_rows(jobs.mutual_wallets(spark, market)) == [
        ("w", "rival", 1, 3, 2, 10.5)
    ]
    assert collect_formatted_rows(jobs.competitor_transfers(spark, market)) == [
        ("rival", 2, "t", None, 10, 2, 2, 6.5, 3.5, False),
        ("rival", 4, "t", None, None, 1, 1, 1.5, None, True),
    ]
    assert collect_formatted_rows(
        jobs.competitor_top_recipients(spark, market, count=1)
    ) == [("rival", "2023-03-01", 1, "W", 1.5, 1, 0.5)]


def test_alert_streams(spark, make_tables):
    data_dir = make_tables(
        accounts=[
            dict(public_id="A", updated_at="2023-03-01 06:00"),
            dict(public_id="B"),
        ],
        case_requests=make_rows(
            "seq public_id", (1, "A"), (2, "A"), (3, "B"), case_id=1
        ),
        txns=make_rows(
            "account_pk txn_time cash",
            (1, "2023-03-01 06:00", 10_000),
            (1, "2023-03-02 05:59", 1),
            (2, "2023-03-31 06:00", 10_000),
            (2, "2023-04-01 06:00", 1),
            status=1,
            wallet="",
        ),
    )
    velocity_alerts = collect_formatted_rows(
        streams.stream_account_velocity(spark, data_dir)
    )
    assert velocity_alerts == [(1, "2023-03-01 06:00", 10_001, 2, 10_000)]
    wallet_alerts = collect_formatted_rows(
        streams.stream_shared_wallets(spark, data_dir)
    )
    assert wallet_alerts == [("2023-03-01", "", 2, 20_001, "2023-03-31 06:00")]
    case_activity = collect_formatted_rows(
        streams.stream_case_activity(spark, data_dir)
    )
    assert case_activity == [(1, 2, "A", "2023-03-02 05:59", 1, "")]
