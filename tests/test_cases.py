"""Tests for the case file jobs. All personal data here is synthetic."""

from tests.support import collect_rows, list_data_files, read_parquet_rows
from tillwatch.plans.cases import jobs
from tillwatch.plans.cases.ledger import CASE_METRICS
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import TableStore


def test_case_file_bundle_end_to_end(spark, make_tables, tmp_path, capfd):
    txn_rows = [
        ("2024-02-20 09:00", 9, 5, "w2"),
        ("2024-03-12 09:00", 0, 10, "w1"),
        ("2024-03-01 09:00", 1, 20, "w1"),
        ("2024-02-09 00:05", 2, 40, None),
        ("2024-02-08 18:00", 0, 80, "w2"),
    ]
    columns = ("txn_time", "txn_type", "cash", "wallet")
    document = dict(
        doc_type=4, doc_number="Z9", birth_date="1980-03-25", tax_id="900-77"
    )
    phones = ("+1 (201) 555-0142", "9", None)
    data_dir = make_tables(
        accounts=[
            dict(public_id="A", updated_at="2024-03-10 12:00", created_machine_id=1)
        ],
        account_documents=[
            dict(account_pk=1, doc_type=1, doc_number=""),
            dict(account_pk=1, **document),
        ],
        account_phones=[dict(account_pk=1, phone=phone) for phone in phones],
        machines=[dict(machine_no="BT000001")],
        txns=[dict(zip(columns, row), account_pk=1, machine_id=1) for row in txn_rows],
    )
    request_rows = [(-3, 1, "A"), (-3, 2, "A"), (5, 1, "A"), (6, 1, "a")]
    requests_df = spark.createDataFrame(request_rows, SCHEMAS["case_requests"])
    counts_df = jobs.case_file_bundle(spark, data_dir, tmp_path, requests_df)
    assert dict(counts_df.groupBy("case_id").sum("n_rows").collect()) == {
        -3: 11,
        5: 11,
        6: 0,
    }

    case_file = jobs.read_case_file(spark, tmp_path, -3)
    assert collect_rows(
        case_file["case_identity"], "phone", "id_type", "doc_number", "birth_date"
    ) == [("2015550142", "4", "Z9", "03/25/1980")]
    assert set(collect_rows(case_file["case_ledger"], *CASE_METRICS)) == {
        (90, 40, 135, 55, 3)
    }
    wallet_totals = collect_rows(case_file["case_wallet_totals"], "wallet", "cash")
    assert wallet_totals == [("All", 115), ("w1", 30), ("w2", 85)]
    written_rows = read_parquet_rows(list_data_files(tmp_path, "case_ledger"))
    assert [row["txn_id"] for row in written_rows] == [2, 3, 1, 4, 5] * 2
    assert "900-77" not in "".join(capfd.readouterr())

    corrected_requests_df = spark.createDataFrame(
        [(5, 1, "B")], SCHEMAS["case_requests"]
    )
    assert (
        jobs.case_file_bundle(spark, data_dir, tmp_path, corrected_requests_df).count()
        == 5
    )
    assert (
        collect_rows(TableStore(spark, tmp_path).read(jobs.LEDGER), "case_id")
        == [(-3,)] * 5
    )


def test_reprocessing_case_rewrites_only_its_partition(spark, make_tables, tmp_path):
    data_dir = make_tables(
        accounts=[dict(public_id="A")],
        machines=[dict(machine_no="M")],
        txns=[dict(account_pk=1, machine_id=1, txn_time="2023-01-01", wallet="w")],
        case_requests=[dict(seq=1, public_id="A")] * 6,
    )
    jobs.case_file_bundle(spark, data_dir, tmp_path, n_shelves=3)
    rerun_requests_df = spark.createDataFrame([(5, 1, "A")], SCHEMAS["case_requests"])
    counts_df = jobs.case_file_bundle(spark, data_dir, tmp_path, rerun_requests_df)
    assert all("part=2" in path for path in counts_df.inputFiles())
    for section in ("case_identity", "case_ledger", "case_wallet_totals"):
        assert {
            row["case_id"]
            for row in read_parquet_rows(list_data_files(tmp_path, section))
        } == {2, 5}
    assert TableStore(spark, tmp_path).read(jobs.LEDGER).count() == 6


def test_case_filed_ledger_end_to_end(spark, make_tables, tmp_path):
    txn_rows = [
        ("05 23:00", 0, 10, "BTC"),
        ("05 01:00", 1, 20, "ETH"),
        ("25", 2, 40, "BTC"),
    ]
    data_dir = make_tables(
        accounts=[dict(public_id="A", updated_at="2023-04-20")],
        machines=[dict(machine_no="M")],
        txns=[
            dict(
                account_pk=1,
                machine_id=1,
                currency="USD",
                wallet="w",
                txn_time=f"2023-03-{time}",
            )
            | dict(txn_type=txn_type, cash=cash, coin=coin)
            for time, txn_type, cash, coin in txn_rows
        ],
        case_requests=[dict(seq=1, public_id="A")] * 2,
    )
    jobs.case_filed_ledger(spark, data_dir, tmp_path, n_shelves=1)
    written_rows = read_parquet_rows(list_data_files(tmp_path, "case_filed_ledger"))
    assert [row["position"] for row in written_rows] == [1, 2, 3] * 2

    unmatched_requests_df = spark.createDataFrame(
        [(1, 1, "nobody")], SCHEMAS["case_requests"]
    )
    assert jobs.case_filed_ledger(
        spark, data_dir, tmp_path, unmatched_requests_df, n_shelves=4
    ).isEmpty()
    case1_df, case2_df = (
        jobs.read_case_file(spark, tmp_path, n)["case_filed_ledger"] for n in (1, 2)
    )
    assert case1_df.isEmpty()
    assert [tuple(row) for row in case2_df.collect()] == [
        (
            2,
            1,
            "M",
            "03/25/2023",
            "Withdraw",
            "40.00 USD",
            "w",
            "A",
            "BTC",
            10,
            40,
            50,
            40,
            1,
        ),
        (2, 2, "M", "03/05/2023", "Sell", "20.00 USD", "w", "A", "ETH", *[None] * 5),
        (2, 3, "M", "03/05/2023", "Buy", "10.00 USD", "w", "A", None, *[None] * 5),
    ]


def test_address_lookup_falls_back_in_priority_order(spark, make_tables):
    txn_rows = [
        # Machine 1: the account's own valid site takes priority over a newer third-party one.
        (1, 1, 1, "2023-01-01"),
        (None, 1, 2, "2023-06-01"),
        # Machine 2: a valid third-party site takes priority over the account's own placeholder.
        (2, 2, 3, "2023-06-01"),
        (None, 2, 2, "2023-01-01"),
        # Machine 3 has only the account's own placeholder, and machine 4 only a third-party one.
        (3, 3, 3, "2023-01-01"),
        (None, 4, 3, "2023-01-01"),
    ]
    data_dir = make_tables(
        case_requests=[dict(seq=1, public_id=public_id) for public_id in "ABCD"],
        accounts=[
            dict(public_id=public_id, created_machine_id=n)
            for n, public_id in enumerate("ABCD", 1)
        ],
        machines=[dict(machine_no=f"M{n}") for n in range(4)],
        sites=[
            dict(street=address, contact_address=address)
            for address in ("own", "stranger's", "N/A")
        ],
        txns=[
            dict(zip(("account_pk", "machine_id", "site_id", "txn_time"), row))
            for row in txn_rows
        ],
    )
    locations_df = jobs.case_creation_locations(spark, data_dir)
    assert collect_rows(locations_df, "case_id", "street") == [
        (1, "own"),
        (2, "stranger's"),
        (3, "N/A"),
    ]


def test_intake_quarantines_unknown_ids(spark, make_tables, tmp_path):
    data_dir = make_tables(
        accounts=[dict(public_id="A")],
        case_requests=[
            dict(case_id=1, seq=n, public_id=public_id)
            for n, public_id in enumerate("AaAa")
        ],
    )
    jobs.case_request_intake(spark, data_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    assert collect_rows(store.read(jobs.ACCEPTED_REQUESTS), "seq") == [(0,)]
    assert collect_rows(store.read(jobs.UNKNOWN_REQUESTS), "seq") == [(1,), (3,)]
