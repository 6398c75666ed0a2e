"""Reconciliation of bank deposits against cash collections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import CASH_TOTAL_TYPE
from tillwatch.functions.text import starts_with_any
from tillwatch.operators import ordered
from tillwatch.operators.asof import asof_join
from tillwatch.operators.groups import anti_join
from tillwatch.plans.cash.deposits import (
    BANKNOTE_DENOMINATIONS,
    get_cleaned_columns,
    has_excluded_note,
    is_provisional,
)
from tillwatch.session import checkpoint, stage_table

# Notes the bank uses to flag a deposit bag, and the corresponding remarks in the report.
UNIDENTIFIED_NOTE = "?"
LATER_WEEK_REMARK = "Part of a Later Week's Report"
MISCOUNT_NOTES = ("over", "under")
MISCOUNT_REMARK = "Double Check"


def reconcile_deposits(
    deposit_sheet: DataFrame,
    records: DataFrame,
    settle_dates: Sequence[date],
    by_terminal: bool = False,
) -> DataFrame:
    """Join deposits on `settle_dates` to all candidate matches from `build_collection_records`.

    The join keys are the amount and the machine serial, read from the deposit's `notes` (or from
    `terminal` if `by_terminal` is set). Collection dates are ignored. Unmatched deposits keep one row.
    """
    is_requested_date = F.col("settle_date").isin(
        [f"{day:%m/%d/%Y}" for day in settle_dates]
    )
    deposits = stage_table(
        deposit_sheet.filter(
            is_requested_date & ~is_provisional() & ~has_excluded_note()
        )
        .withColumns(get_cleaned_columns())
        .select(
            "row_id",
            "terminal",
            "settle_date",
            "amount",
            "notes",
            *BANKNOTE_DENOMINATIONS,
        )
    )
    serial_col = "terminal" if by_terminal else "notes"
    candidates = records.selectExpr(
        f"machine_no AS {serial_col}", "total AS amount", "collection_id", "record"
    )
    # Unlike an outer join, an inner join can be split when records are skewed on serial and amount.
    matched = checkpoint(deposits.join(candidates, [serial_col, "amount"]))
    record_override = F.when(F.col("notes") == UNIDENTIFIED_NOTE, LATER_WEEK_REMARK)
    remark = F.when(starts_with_any("notes", MISCOUNT_NOTES), MISCOUNT_REMARK)
    return (
        anti_join(deposits, matched, [serial_col, "amount"])
        .unionByName(matched, allowMissingColumns=True)
        .withColumn("record", F.coalesce(record_override, "record"))
        .withColumn("matching_notes", remark.otherwise(""))
    )


def match_deposits_in_order(deposits: DataFrame, collections: DataFrame) -> DataFrame:
    """Match `get_valid_deposits` rows to `get_bank_collections` rows one to one.

    Rows are paired in FIFO order within each serial and amount. Unmatched rows on both sides are kept.
    """
    deposit_events = deposits.selectExpr(
        "notes AS serial",
        "amount",
        "true AS is_deposit",
        "CAST(settle_date AS timestamp_ntz) AS time",
        "row_id AS id",
    )
    collection_events = collections.selectExpr(
        "serial", "amount", "false", "collected_at", "collection_id"
    )
    ranked = ordered.with_window_columns(
        deposit_events.union(collection_events),
        ["serial", "amount", "is_deposit"],
        ["time", "id"],
        turn=ordered.row_number(),
    )
    outcome = (
        F.when(F.isnull("collection_id"), "no_collection")
        .when(F.isnull("row_id"), "no_deposit")
        .otherwise("paired")
    )
    return (
        ranked.groupBy("serial", "amount", "turn")
        .agg(
            F.expr("max(id) FILTER (WHERE is_deposit) AS row_id"),
            F.expr("max(id) FILTER (WHERE NOT is_deposit) AS collection_id"),
            F.expr("max(to_date(time)) FILTER (WHERE is_deposit) AS settled"),
            F.expr("max(to_date(time)) FILTER (WHERE NOT is_deposit) AS collected"),
        )
        .withColumns(
            {"outcome": outcome, "days_to_settle": F.datediff("settled", "collected")}
        )
        .drop("turn", "settled", "collected")
    )


def match_latest_collection(deposits: DataFrame, collections: DataFrame) -> DataFrame:
    """Match each valid deposit to its terminal's latest cash collection as of the settlement date."""
    latest_per_day = collections.groupBy(
        F.col("machine_no").alias("terminal"),
        F.to_date("collected_at").alias("settle_date"),
    ).agg(F.max(F.struct("collected_at", "collection_id", "total")).alias("latest"))
    deposits = deposits.select("row_id", "terminal", "settle_date", "amount")
    return asof_join(
        deposits, latest_per_day, ["terminal"], "settle_date", "row_id"
    ).select(
        *deposits.columns,
        "latest.collection_id",
        F.expr("amount - latest.total").cast(CASH_TOTAL_TYPE).alias("difference"),
        F.datediff("settle_date", F.to_date("latest.collected_at")).alias(
            "days_waited"
        ),
    )
