"""Parse and validate the bank's deposit sheet, whose columns are all manually entered strings."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import parse_us_date
from tillwatch.functions.money import CASH_TOTAL_TYPE, parse_deposit_amount
from tillwatch.functions.text import extract_serial, remove_substring, starts_with_any
from tillwatch.operators.groups import find_duplicates
from tillwatch.sources.schemas import DEPOSIT_COLUMNS, SchemaError

# Note prefixes that identify the bank's internal entries, such as journal entries and fees.
EXCLUDED_NOTE_PREFIXES = ("J", "j", "BD", "-")
PROVISIONAL_PREFIX = "P"
# Prefix that the bank adds to the serial when a bag had the wrong label.
MISLABELED_PREFIX = "mislabeled "
SETTLE_DATE_HEADER = "Settle Date"

# Maps each banknote count column to its denomination.
BANKNOTE_DENOMINATIONS = {
    "hundreds": 100,
    "fifties": 50,
    "twenties": 20,
    "tens": 10,
    "fives": 5,
}


def rename_columns_by_position(raw_sheet: DataFrame) -> DataFrame:
    """Rename all columns except `row_id` and `sheet` by position, ignoring the bank's headers."""
    data_df = raw_sheet.drop("row_id", "sheet")
    if [dtype for _, dtype in data_df.dtypes] != ["string"] * len(DEPOSIT_COLUMNS):
        raise SchemaError(
            f"A deposit sheet has {len(DEPOSIT_COLUMNS)} text cells: {data_df.dtypes}"
        )
    new_names = iter(DEPOSIT_COLUMNS)
    return raw_sheet.toDF(
        *(
            next(new_names) if name in data_df.columns else name
            for name in raw_sheet.columns
        )
    )


def is_provisional() -> Column:
    """Return whether the row is still awaiting confirmation by the bank."""
    return F.col("provisional").startswith(PROVISIONAL_PREFIX)


def has_excluded_note() -> Column:
    """Return whether the notes mark the row as an internal bank entry, not a cash deposit."""
    return starts_with_any("notes", EXCLUDED_NOTE_PREFIXES)


def get_cleaned_columns() -> dict[str, Column]:
    """Return expressions for the terminal serial, numeric amount and notes cleaned for matching."""
    return {
        "terminal": extract_serial("terminal"),
        "amount": parse_deposit_amount("amount"),
        "notes": remove_substring("notes", MISLABELED_PREFIX),
    }


def _prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Return the same value but block predicate pushdown, which would recompute it per filter."""
    return F.explode(F.array(expensive_expr))


def _build_typed_struct() -> Column:
    typed_columns = get_cleaned_columns() | {
        "settle_date": parse_us_date("settle_date")
    }
    return F.struct(
        *(
            typed_columns[name].alias(name)
            for name in DEPOSIT_COLUMNS
            if name in typed_columns
        )
    )


def classify_rows(sheet: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values and a validation `outcome` to each raw row."""
    outcome = (
        F.when(F.col("settle_date") == SETTLE_DATE_HEADER, "header")
        .when(F.concat(*DEPOSIT_COLUMNS) == "", "blank")
        .when(F.isnull("typed.settle_date"), "bad_date")
        .when(F.isnull("typed.amount"), "bad_amount")
        .when(is_provisional(), "provisional")
        .when(has_excluded_note(), "excluded_note")
        .otherwise("ok")
    )
    return sheet.withColumn("typed", _build_typed_struct()).withColumn(
        "outcome", outcome
    )


def get_valid_deposits(sheet: DataFrame) -> DataFrame:
    """Parse and return the rows that `classify_rows` marks 'ok'. Unparsed cells remain strings."""
    return (
        sheet.filter(~is_provisional() & ~has_excluded_note())
        .withColumn("typed", _prevent_filter_pushdown(_build_typed_struct()))
        .select(
            "row_id",
            "sheet",
            "typed.*",
            "location",
            "revenue_date",
            "bag",
            *BANKNOTE_DENOMINATIONS,
        )
        .dropna(subset=["settle_date", "amount"])
    )


def find_duplicate_deposits(sheet: DataFrame) -> DataFrame:
    """Find valid rows that duplicate a row with a lower ID in all 16 columns, across all sheets."""
    duplicates = find_duplicates(sheet, "row_id", DEPOSIT_COLUMNS)
    return (
        classify_rows(duplicates)
        .filter("outcome = 'ok'")
        .select("row_id", "sheet", "original_row_id", "n_copies", "typed.*")
    )


def banknote_count(cell: str) -> Column:
    """Parse a banknote count column, returning 0 if it is empty and null if it is malformed."""
    text = F.trim(cell)
    return F.when(text == "", 0).when(
        text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint")
    )


def find_banknote_mismatches(deposits: DataFrame) -> DataFrame:
    """Find valid deposits whose banknote counts are malformed or do not add up to the amount."""
    banknote_total = reduce(
        add,
        (
            banknote_count(cell) * denomination
            for cell, denomination in BANKNOTE_DENOMINATIONS.items()
        ),
    )
    problem_sql = (
        "if(counted IS NULL, 'unreadable', if(amount > counted, 'over', 'under'))"
    )
    return (
        deposits.filter(F.trim(F.concat(*BANKNOTE_DENOMINATIONS)) != "")
        .select(
            "row_id",
            "settle_date",
            "amount",
            _prevent_filter_pushdown(banknote_total.cast(CASH_TOTAL_TYPE)).alias(
                "counted"
            ),
        )
        .filter("NOT amount <=> counted")
        .selectExpr("*", "amount - counted AS difference", f"{problem_sql} AS problem")
    )
