"""Tests for monitoring and network reports. All names and identifiers are synthetic."""

import pytest

from tests.support import SAMPLE_DATE, make_rows, collect_formatted_rows
from tillwatch.plans.monitoring import jobs
from tillwatch.plans.networks import jobs as networks
from tillwatch.plans.warehouse import jobs as warehouse

ABCD = [dict(public_id=name) for name in "ABCD"]


@pytest.fixture
def december(make_tables) -> str:
    """Create input tables in which A and B are stacked accounts that share two wallets.

    A also falls in a high-volume band. C was created exactly one hour after B.
    """
    creation_times = ["10:00", "10:59:59", "11:59:59"]
    account_rows = [
        (name, f"2023-12-05 {time}") for name, time in zip("ABC", creation_times)
    ]
    return make_tables(
        machines=[dict(machine_no="M"), dict(machine_no="M")],
        sites=[{}],
        accounts=make_rows(
            "public_id created_at", *account_rows, ("D", None), created_machine_id=1
        ),
        txns=make_rows(
            "account_pk machine_id wallet cash txn_time",
            (1, 1, "w", 10, "2023-12-06"),
            (2, 2, "w", 20, "2023-12-06"),
            (1, 2, "", 1, "2023-12-06"),
            (2, 2, "", 2, "2023-12-06"),
            (3, 1, "W", 5, "2023-12-06"),
            (1, 1, None, 100_000, "2024-01-10 23:59"),
            site_id=1,
        ),
        case_log=make_rows(
            "public_id rejected",
            ("A", "No"),
            ("A", "Yes"),
            ("B", "yes"),
            ("C", "No"),
            reason="Stacking",
        ),
    )


def test_print_layouts(spark, december):
    wallets_df = jobs.shared_wallets_print_layout(spark, december, SAMPLE_DATE).drop(
        "city", "state"
    )
    assert collect_formatted_rows(wallets_df) == [
        (1, "", "A", 1),
        (2, None, "B", 2),
        (3, "w", "A", 10),
        (4, None, "B", 20),
    ]
    assert collect_formatted_rows(
        jobs.stacked_accounts_print_layout(spark, december, SAMPLE_DATE)
    ) == [
        (1, "M", "B", "2023-12-05 10:59:59"),
        (2, None, "A", "2023-12-05 10:00"),
    ]


def test_account_watchlist(spark, december):
    assert collect_formatted_rows(
        jobs.account_watchlist(spark, december, SAMPLE_DATE)
    ) == [
        ("A", 1, 2, 100_000, 3, "rejected"),
        ("B", 1, 2, None, 2, "open"),
    ]


def test_screen_yield(spark, december):
    assert collect_formatted_rows(jobs.screen_yield(spark, december, SAMPLE_DATE)) == [
        ("high_volume_customers", 1, 1, 1, 1.0),
        ("none", 2, 1, 0, 0.0),
        ("shared_wallets", 2, 1, 1, 1.0),
        ("stacked_accounts", 2, 1, 1, 1.0),
    ]


def test_account_creation_gaps(spark, december):
    gaps_df = jobs.account_creation_gaps(spark, december).drop("created_at")
    assert collect_formatted_rows(gaps_df) == [
        (1, "M", "C", 720, 1),
        (2, "M", "B", 1, 0),
        (3, "M", "A", 0, 720),
    ]


def test_stacking_bursts_and_gap_yield(spark, december):
    assert collect_formatted_rows(jobs.stacking_bursts(spark, december)) == [
        (1, "2023-12-05 10:00", "2023-12-05 10:59:59", 2, 100_033, 1)
    ]
    assert collect_formatted_rows(
        jobs.stacking_gap_yield(spark, december, [59, 60, 61])
    ) == [
        (59, 0, 0, 0, None, 0.0),
        (60, 2, 1, 1, 1.0, 1.0),
        (61, 3, 2, 1, 0.5, 1.0),
    ]


def test_account_volume_ranking(spark, make_tables):
    cash_rows = [(1, 30), (1, -5), (2, 25), (3, 50), (4, None), (9, 7)]
    txns = make_rows("account_pk cash", *cash_rows, txn_time="2023-01-01")
    assert collect_formatted_rows(
        jobs.account_volume_ranking(spark, make_tables(accounts=ABCD, txns=txns))
    ) == [
        (1, "A", 25, 25, 0.25),
        (2, "B", 25, 50, 0.5),
        (3, "C", 50, 100, 1.0),
    ]


def test_band_crossings(spark, make_tables):
    history = [("2023-01-01 23:00", None), ("2023-01-03", 200_000)]
    history += [("2023-01-04", -150_000), ("2023-01-05", "249999.99")]
    data_dir = make_tables(
        accounts=ABCD, txns=make_rows("txn_time cash", *history, account_pk=1)
    )
    assert collect_formatted_rows(jobs.band_crossings(spark, data_dir)) == [
        ("A", band, 2, "2023-01-03", 200_000, 2) for band in (100_000, 200_000)
    ]


def test_peak_lookback_cash(spark, make_tables):
    txns = make_rows(
        "txn_time cash txn_type machine_id",
        ("2023-01-01", 10, None, 1),
        ("2023-01-31 23:00", 20, 0, None),
        ("2023-02-01", 10, 0, 2),
        ("2023-02-01", 999, 1, 3),
        account_pk=1,
    )
    peaks_df = jobs.peak_lookback_cash(spark, make_tables(accounts=ABCD, txns=txns))
    assert collect_formatted_rows(peaks_df) == [("A", "2023-01-31", 30, 2, 1)]


def test_split_cash_days_detects_structuring(spark, make_tables):
    buys = [
        ("over", 10_000, 1),
        ("over", 1, None),
        ("exact", 5000, 1),
        ("exact", 5000, 2),
    ]
    buys += [
        ("open", 10_001, 1),
        ("open", 5, 1),
        ("HOUSE", 9000, 1),
        ("HOUSE", 9000, 1),
    ]
    buy_defaults = dict(txn_time="2023-01-01", txn_type=0, status=1, currency="USD")
    data_dir = make_tables(
        txns=make_rows("wallet cash account_pk", *buys, **buy_defaults)
    )
    structuring_days = collect_formatted_rows(jobs.split_cash_days(spark, data_dir))
    assert structuring_days == [("over", "2023-01-01", 10_001, 10_000, 2, 1, 0)]


def test_wallet_handoffs(spark, make_tables):
    txns = make_rows(
        "account_pk machine_id txn_time",
        (1, None, "2023-01-01"),
        (2, None, "2023-01-01"),
        (1, 5, "2023-01-02"),
        (3, 5, "2023-01-02 23:59:59.9"),
        (3, 5, "2023-01-03"),
        wallet="w",
    )
    assert collect_formatted_rows(
        jobs.wallet_handoffs(spark, make_tables(txns=txns))
    ) == [
        (2, "w", 2, 1, 1, 0, False),
        (4, "w", 3, 3, 1, 86_399, True),
    ]


def test_shared_identifiers_and_identity_clusters(spark, make_tables):
    data_dir = make_tables(
        accounts=ABCD,
        account_phones=make_rows(
            "account_pk phone",
            (1, "+1 201-555-0100"),
            (2, "2015550100"),
            (9, "2015550100"),
        ),
        account_documents=make_rows(
            "account_pk doc_number",
            (2, "a-1"),
            (3, "A1"),
            (4, "B2"),
            (4, "B2"),
            tax_id="000000000",
        ),
        txns=make_rows("account_pk cash", (1, 5), (3, 7), txn_time="2023-01-01"),
    )
    assert collect_formatted_rows(networks.shared_identifiers(spark, data_dir)) == [
        *(("document", "A1", name, 2) for name in "BC"),
        *(("phone", "2015550100", name, 2) for name in "AB"),
    ]
    clusters = collect_formatted_rows(networks.identity_clusters(spark, data_dir))
    assert clusters == [(1, 1, 3, 12), (2, 1, 3, 12), (3, 1, 3, 12), (4, 4, 1, 0)]


def test_wallet_rings(spark, make_tables):
    txn_rows = [(1, "x", 1), (2, "x", 2), (2, "y", 4), (3, "y", None), (3, "alone", 8)]
    txn_rows += [(9, "alone", 16), (1, "", 32), (4, "", 64)]
    txns = make_rows("account_pk wallet cash", *txn_rows, txn_time="2023-01-01")
    rings_df = networks.wallet_rings(spark, make_tables(accounts=ABCD, txns=txns))
    assert collect_formatted_rows(rings_df) == [
        (account_pk, 1, 3, 2, 7) for account_pk in (1, 2, 3)
    ]


def test_duplicate_transactions_and_snapshot_counts(spark, make_tables):
    data_dir = make_tables(
        accounts=ABCD[:1],
        txns=make_rows(
            "wallet", ("w",), ("w",), ("W",), ("w",), txn_time="2023-01-01", site_id=9
        ),
        account_phones=make_rows(
            "account_pk phone", (1, None), (1, None), (1, ""), (2, "")
        ),
    )
    duplicates = collect_formatted_rows(warehouse.double_postings(spark, data_dir))
    assert duplicates == [(txn_id, 1, 3, None, "2023-01-01", None) for txn_id in (2, 4)]
    assert collect_formatted_rows(
        warehouse.database_snapshot_load(spark, data_dir).filter("n_rows > 0")
    ) == [
        ("account_phones", 4, 1, 0, 1),
        ("accounts", 1, 0, 1, 0),
        ("txns", 4, 0, 4, 4),
    ]
