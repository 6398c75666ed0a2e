"""Parsing and filtering of the review log, whose cells are raw strings entered by analysts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import parse_sheet_month
from tillwatch.functions.money import parse_amount

REJECTED, CLEARED = "Yes", "No"
STACKING_REASON = "Stacking"

# Maps each column name to its header in a monthly review sheet.
HEADERS = {
    "row_id": "Row",
    "public_id": "Customer ID",
    "rejected": "Rejected?",
    "reason": "Primary Reason",
    "department": "Rejected By?",
    "month_amount": "Tx amount (current month)",
    "life_amount": "Tx Life",
    "notes": "Notes",
}

_AMOUNT_COLUMNS = ("month_amount", "life_amount")


def is_rejection() -> Column:
    """Return a predicate matching rejected reviews."""
    return F.col("rejected") == REJECTED


def is_stacking() -> Column:
    """Return a predicate matching reviews rejected for account stacking."""
    return is_rejection() & (F.col("reason") == STACKING_REASON)


def is_decided() -> Column:
    """Return a predicate matching reviews that were either rejected or cleared."""
    return F.col("rejected").isin(REJECTED, CLEARED)


def parse_case_log(raw_df: DataFrame) -> DataFrame:
    """Cast row ids and amounts to numeric types, and flag rows with unparseable amounts."""
    month_amount, life_amount = (parse_amount(name) for name in _AMOUNT_COLUMNS)
    has_bad_amount = (F.isnull(month_amount) & (F.col("month_amount") != "")) | (
        F.isnull(life_amount) & (F.col("life_amount") != "")
    )
    return raw_df.select(
        F.col("row_id").try_cast("bigint"),
        "sheet",
        "public_id",
        "rejected",
        "reason",
        "department",
        month_amount.alias("month_amount"),
        life_amount.alias("life_amount"),
        "notes",
        has_bad_amount.alias("has_bad_amount"),
    )


def get_rejections(case_log: DataFrame) -> DataFrame:
    """Return rejected cases with numeric amounts. Unparseable amounts become null."""
    amount_cols = [parse_amount(name).alias(name) for name in _AMOUNT_COLUMNS]
    return case_log.filter(is_rejection()).select(
        "sheet", "reason", "department", *amount_cols
    )


def get_dated_decisions(case_log: DataFrame) -> DataFrame:
    """Return decided reviews whose sheet name parses as a month, adding a `month` column."""
    decided_df = case_log.filter(is_decided()).withColumn(
        "month", parse_sheet_month("sheet")
    )
    return decided_df.filter("month IS NOT NULL")


def get_review_states(case_log: DataFrame) -> DataFrame:
    """Label each `public_id` 'rejected', 'cleared' or 'open'. Any rejection takes precedence."""
    state = (
        F.when(F.bool_or(is_rejection()), "rejected")
        .when(F.bool_or(is_decided()), "cleared")
        .otherwise("open")
    )
    return case_log.groupBy("public_id").agg(state.alias("review_state"))
