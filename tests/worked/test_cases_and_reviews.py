"""Tests for case file jobs and board report metrics. All cases and reviews are synthetic."""

from tests.support import make_rows, collect_formatted_rows
from tillwatch.plans.cases import jobs as cases
from tillwatch.plans.reviews import jobs as reviews

ABC = [dict(public_id=name, created_machine_id=1) for name in "ABC"]


def make_case_requests(*ids_per_case: str) -> list[dict]:
    """Build one case per string, with one request row per character, used as the public ID."""
    return [
        dict(case_id=case_id, seq=seq, public_id=public_id)
        for case_id, public_ids in enumerate(ids_per_case, 1)
        for seq, public_id in enumerate(public_ids)
    ]


def test_transaction_locations_and_address_candidates(spark, make_tables):
    data_dir = make_tables(
        accounts=ABC,
        case_requests=make_case_requests("A"),
        machines=[dict(machine_no=serial) for serial in ("M", "M", "N")],
        sites=[
            dict(street=address, contact_address=address)
            for address in ("N/A", "old", "n/a")
        ],
        txns=make_rows(
            "account_pk machine_id site_id txn_time",
            (1, 1, 1, "2023-09-01"),
            (None, 1, 2, "2023-01-01"),
            (2, 2, 3, "2023-01-01"),
            (1, 3, 99, "2023-01-01"),
            (1, 99, 2, "2023-01-01"),
        ),
    )
    locations_df = cases.case_transaction_locations(spark, data_dir)
    assert collect_formatted_rows(locations_df, "machine_no", "street") == [
        ("M", "n/a"),
        ("N", None),
    ]
    candidates_df = cases.case_address_candidates(spark, data_dir)
    assert collect_formatted_rows(candidates_df, "machine_no", "street") == [
        ("M", "N/A"),
        ("M", "old"),
    ]


def test_case_round_robin_pairs(spark, make_tables):
    txn_rows = [
        (1, "2023-01-02"),
        (1, "2023-01-01"),
        (1, "2023-01-02"),
        (9, "2023-01-03"),
    ]
    data_dir = make_tables(
        accounts=ABC,
        case_requests=make_case_requests("BxAB", "C"),
        machines=[dict(machine_no="M")],
        txns=make_rows("machine_id txn_time", *txn_rows, account_pk=1),
    )
    assert collect_formatted_rows(cases.case_round_robin_pairs(spark, data_dir)) == [
        (1, 1, 3, "M", "B", False),
        (1, 2, 1, "M", "A", True),
        (1, 3, 2, "M", "B", False),
    ]


def test_wallet_leads_and_linked_cases(spark, make_tables):
    txn_rows = [(1, "w", 1), (2, "w", 2), (3, "w", None), (1, "own", 4), (9, "own", 8)]
    data_dir = make_tables(
        accounts=ABC,
        case_requests=make_case_requests("AA", "AB", "Bx", "Cx"),
        txns=make_rows("account_pk wallet cash", *txn_rows, txn_time="2023-01-01"),
    )
    assert collect_formatted_rows(cases.case_wallet_leads(spark, data_dir)) == [
        (1, "w", 1, 1, 2, 2),
        (2, "w", 2, 3, 1, 0),
        (3, "w", 1, 2, 2, 1),
        (4, "w", 1, 0, 2, 3),
    ]
    assert collect_formatted_rows(cases.linked_cases(spark, data_dir)) == [
        (n, 1, 3, 2) for n in (1, 2, 3)
    ]


def test_rejection_kpis_cash_share_and_reasons(spark, make_tables):
    data_dir = make_tables(
        case_log=make_rows(
            "rejected reason month_amount life_amount",
            ("Yes", "scam", "$1,000", "n/a"),
            ("Yes", "scam", " 500.00 ", ""),
            ("Yes", "Theft", "-$500", "7"),
            ("yes", "Theft", "9", "9"),
        )
    )
    kpis = collect_formatted_rows(
        reviews.rejection_kpis(spark, data_dir), "label", "metric", "value"
    )
    expected = {
        "": dict(count=3, month_sum=1000, life_sum=7),
        "Theft": dict(count=1, month_sum=-500, month_mean=-500, month_max=-500)
        | dict(life_sum=7, life_mean=7, life_max=7),
        "scam": dict(count=2, month_sum=1500, month_mean=750, month_max=1000)
        | dict(life_sum=0, life_mean=None, life_max=None),
    }
    assert kpis == [
        (label, *item)
        for label, metrics in expected.items()
        for item in sorted(metrics.items())
    ]
    shares = collect_formatted_rows(reviews.rejection_cash_share(spark, data_dir))
    assert shares == [("", "Theft", -500, -0.5), ("", "scam", 1500, 1.5)]
    assert collect_formatted_rows(
        reviews.rejection_reasons_after_first(spark, data_dir)
    ) == [("", 1, "scam", 2)]


def test_trend_and_activity_after_rejection(spark, make_tables):
    decisions = [("November '23", "Yes"), ("January '24", "Yes"), ("January '24", "No")]
    decisions += [("Oct '23", "Yes"), ("October '23", "Pending")]
    data_dir = make_tables(
        accounts=ABC,
        case_log=make_rows("sheet rejected", *decisions, public_id="A"),
        txns=make_rows(
            "txn_time status",
            ("2023-11-30 23:59", 1),
            ("2023-12-01", 1),
            ("2023-12-02", 0),
            account_pk=1,
        ),
    )
    assert collect_formatted_rows(reviews.rejection_trend(spark, data_dir)) == [
        ("2023-11-01", "", 1, 1, 1.0, None, 1),
        ("2023-12-01", "", 0, 0, None, -1, 1),
        ("2024-01-01", "", 2, 1, 0.5, 1, 1),
    ]
    assert collect_formatted_rows(
        reviews.activity_after_rejection(spark, data_dir)
    ) == [("A", "2023-11-01", 1, 0, "2023-12-01", "2023-12-01")]
