"""Parse, aggregate and bucket amounts. Money is used as a join key, so it is always a decimal."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.text import remove_substring, full_match_or_null

CASH_TYPE = "decimal(18,2)"
CASH_TOTAL_TYPE = "decimal(38,2)"
COIN_TOTAL_TYPE = "decimal(38,8)"

_UNSIGNED_AMOUNT_PATTERN = r"[0-9]{1,16}(?:\.[0-9]{1,2})?"
# Characters that prefix an amount in the bank's accounting format.
_DEPOSIT_PREFIX_CHARS = "$ -"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a signed amount like '-$1,137.58'. Malformed input returns null."""
    cleaned = F.trim(F.translate(text, "$,", ""))
    return full_match_or_null(cleaned, f"-?{_UNSIGNED_AMOUNT_PATTERN}").try_cast(
        CASH_TYPE
    )


def parse_deposit_amount(text: ColumnOrName) -> Column:
    """Parse a bank deposit amount like '$ 1,200.00'. A leading dash is padding, not a sign."""
    cleaned = F.rtrim(
        remove_substring(F.ltrim(text, F.lit(_DEPOSIT_PREFIX_CHARS)), ",")
    )
    return full_match_or_null(cleaned, _UNSIGNED_AMOUNT_PATTERN).try_cast(CASH_TYPE)


def format_cash(cash: ColumnOrName, currency: ColumnOrName) -> Column:
    """Format an amount and currency like '1200.50 USD', or return null if either is null."""
    return F.concat(
        as_column(cash).cast(CASH_TYPE).cast("string"), F.lit(" "), currency
    )


def coalesce_zero(amount: ColumnOrName, data_type: str = "bigint") -> Column:
    """Cast the amount to `data_type`, replacing null with 0."""
    return F.coalesce(as_column(amount).cast(data_type), F.lit(0).cast(data_type))


def cash_sum(cash: ColumnOrName) -> Column:
    """Sum cash amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(cash), CASH_TOTAL_TYPE)


def cash_sum_or_null(cash: ColumnOrName) -> Column:
    """Sum cash amounts, returning null if there are no non-null values."""
    return F.sum(cash).cast(CASH_TOTAL_TYPE)


def coin_sum(amount: ColumnOrName) -> Column:
    """Sum coin amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount), COIN_TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def band_lower_bound(amount: ColumnOrName, bands: Sequence[int]) -> Column:
    """Return the largest lower bound in `bands` that is <= `amount`, or null if there is none."""
    amount = as_column(amount)
    branches = [F.when(amount >= bound, bound) for bound in sorted(bands, reverse=True)]
    return F.coalesce(*branches, F.lit(None)).cast("bigint")
