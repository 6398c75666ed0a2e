"""Tests for the board report and stored review decisions."""

from decimal import Decimal

from tests.support import collect_rows, list_data_files
from tillwatch.plans.reviews import board, decisions, jobs, log
from tillwatch.plans.warehouse.jobs import read_output
from tillwatch.sources.store import TableStore


def make_rejection(reason: str, amount: str, sheet: str = "May '23") -> dict:
    return dict(sheet=sheet, rejected="Yes", reason=reason, month_amount=amount)


def test_blank_reason_counts_only_toward_total(spark, make_tables):
    rows = [
        make_rejection("", "$10.00"),
        make_rejection("Fraud", "$1,000.00"),
        make_rejection("Fraud", "$0.00"),
    ]
    rows += [
        make_rejection("All", "$200.00"),
        make_rejection("Scam", "$999.00") | dict(rejected="No"),
    ]
    summary_df = jobs.rejection_summary(spark, make_tables(case_log=rows)).drop("sheet")
    assert collect_rows(summary_df) == [
        ("All", 1, 200, 200.0, 200, False),
        ("All", 3, 1210, 302.5, 1000, True),
        ("Fraud", 1, 1000, 500.0, 1000, False),
    ]


def test_rerun_overwrites_only_selected_sheets(spark, make_tables, tmp_path):
    initial_dir = make_tables(
        case_log=[make_rejection("Scam", "$1", sheet) for sheet in "ABC"]
    )
    rerun_dir = make_tables(
        case_log=[make_rejection("Scam", "$2", sheet) for sheet in "AB"]
    )
    jobs.board_report_bundle(spark, initial_dir, tmp_path)
    counts_df = jobs.board_report_bundle(spark, rerun_dir, tmp_path, sheets=["B", "C"])
    assert set(collect_rows(counts_df, "sheet")) == {("B",)}
    totals_df = TableStore(spark, tmp_path).read(board.SUMMARY).filter("is_total")
    assert collect_rows(totals_df, "sheet", "total") == [("A", 1), ("B", 2)]


def test_single_sheet_log_does_not_drop_or_rewrite_other_partitions(
    spark, make_tables, tmp_path
):
    two_sheet_dir = make_tables(
        case_log=[make_rejection("Scam", "$1", sheet) for sheet in ("May", "June")]
    )
    jobs.board_report_bundle(spark, two_sheet_dir, tmp_path)
    jobs.board_report_bundle(
        spark, make_tables(case_log=[make_rejection("", "$2", "June")]), tmp_path
    )
    tables = read_output(spark, tmp_path)
    assert len(tables) == 11 and {"summary", "reason_life_mean"} < tables.keys()
    assert collect_rows(tables["reason_month_sum"], "sheet", "value") == [
        ("June", 2),
        ("May", 1),
    ]
    rewritten_partitions = {
        path.parent.name for name in tables for path in list_data_files(tmp_path, name)
    }
    assert rewritten_partitions == {"part=June"}


def test_loading_review_sheet_casts_types_and_replaces_its_rows(spark, tmp_path):
    def load_sheet(sheet: str, amount: str):
        path = tmp_path / f"{sheet}{amount}.csv"
        path.write_text(
            ",".join(log.HEADERS.values()) + f'\n7,A,Yes,Scam,,"{amount}",,\n'
        )
        return jobs.load_review_sheets(spark, {sheet: str(path)}, tmp_path / "out")

    load_sheet("May", "$1,137.58")
    load_sheet("June", "5")
    assert collect_rows(
        load_sheet("June", "n.a."), "sheet", "row_id", "month_amount", "has_bad_amount"
    ) == [
        ("June", 7, None, True),
        ("May", 7, Decimal("1137.58"), False),
    ]
    shares_df = jobs.rejection_cash_share(spark, tmp_path / "out")
    assert collect_rows(shares_df, "sheet", "total") == [
        ("June", 0),
        ("May", Decimal("1137.58")),
    ]


def test_older_review_does_not_overwrite_newer_review(spark, make_tables, tmp_path):
    def upsert_reviews(*rows: tuple):
        records = [
            dict(zip(("row_id", "sheet", "public_id", "rejected"), row)) for row in rows
        ]
        data_dir = make_tables(
            accounts=[dict(public_id="A"), dict(public_id="B")], case_log=records
        )
        return jobs.update_latest_reviews(spark, data_dir, tmp_path)

    june_rows = [
        (1, "June '23", "A", "No"),
        (2, "June '23", "a", "No"),
        (3, "June '23", "B", "Pending"),
    ]
    upsert_reviews(*june_rows)
    upsert_reviews((8, "May '23", "A", "Yes"), (9, "Mai '23", "B", "No"))
    latest_df = upsert_reviews(*june_rows[:2], (3, "June '23", "B", "Yes"))
    assert collect_rows(latest_df, "public_id", "is_rejected") == [
        ("A", False),
        ("B", True),
    ]
    invalid_df = TableStore(spark, tmp_path).read(decisions.INVALID_REVIEWS)
    assert collect_rows(invalid_df, "row_id", "problem") == [
        (2, "unknown_account"),
        (9, "unreadable_sheet"),
    ]
