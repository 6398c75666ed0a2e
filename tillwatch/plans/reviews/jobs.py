"""Entry points for the review log and the board report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.groups import count_by_table
from tillwatch.plans.reviews import board, decisions, log
from tillwatch.sources.sheets import read_sheets_by_header
from tillwatch.sources.store import TableStore, Table, get_partitions
from tillwatch.sources.tables import read_table, read_tables

CASE_LOG = Table("case_log", partition="sheet")


def load_review_sheets(
    spark: SparkSession, files: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Load review sheet CSV exports, keyed by sheet name, overwriting each sheet's partition."""
    store = TableStore(spark, out_dir)
    case_log = log.parse_case_log(read_sheets_by_header(spark, files, log.HEADERS))
    store.replace({CASE_LOG: case_log}, partitions=list(files))
    return store.read(CASE_LOG)


def board_report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[str] | None = None,
) -> DataFrame:
    """Write the eleven board report tables for `sheets` and return their row counts.

    `sheets` defaults to all sheets in the log. Other sheets' partitions are not read or written.
    """
    case_log = read_table(spark, data_dir, "case_log")
    if sheets is None:
        sheets = get_partitions(board.SUMMARY, case_log)
    else:
        case_log = case_log.filter(F.col("sheet").isin(list(sheets)))
    store = TableStore(spark, out_dir)
    report = board.build_board_report(log.get_rejections(case_log))
    store.replace(report, sheets)
    stored_tables = {table.name: store.read(table, sheets) for table in report}
    return count_by_table(stored_tables, case_log.select("sheet"), "table_name")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean and maximum of rejected cases' monthly cash by sheet and reason.

    Each sheet also has a total row, marked `is_total`, which includes cases without a reason.
    """
    return board.summarize_rejections(_load_rejections(spark, data_dir))


def rejection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the board's ten rejection KPI series for each sheet, by reason and by department.

    Returns one row per sheet, dimension, label and metric, ready for charting. The series are
    defined in `board.METRICS_BY_DIMENSION`.
    """
    return board.compute_rejection_kpis(_load_rejections(spark, data_dir))


def rejection_cash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reason's share of a sheet's rejected cash, for the pie chart."""
    return board.compute_rejection_cash_share(_load_rejections(spark, data_dir))


def rejection_reasons_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's sorted rejection reasons, skipping the first, which is usually blank."""
    return board.count_reasons_after_first(_load_rejections(spark, data_dir))


def rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's monthly reviews, rejection rate and month-over-month change.

    Returns one row per department and month, with zero counts for months without decisions.
    """
    return board.compute_rejection_trend(read_table(spark, data_dir, "case_log"))


def update_latest_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the review log in `data_dir` into the table of each account's latest decision."""
    store = TableStore(spark, out_dir)
    decisions.upsert_reviews(
        store, *read_tables(spark, data_dir, "case_log", "accounts")
    )
    return store.read(decisions.LATEST_REVIEWS)


def activity_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected customers who completed transactions in a later month.

    Returns one row per account, each indicating a block that either failed or was lifted.
    """
    inputs = read_tables(spark, data_dir, "case_log", "accounts", "txns")
    return decisions.find_activity_after_rejection(*inputs)


def _load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return log.get_rejections(read_table(spark, data_dir, "case_log"))
