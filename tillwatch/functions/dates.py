"""Date and local timestamp (TIMESTAMP_NTZ) helpers, all independent of the session time zone."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.text import (
    regexp_extract_or_null,
    remove_substring,
    full_match_or_null,
)

US_DATE_FORMAT = "MM/dd/yyyy"
# Length of the date prefix in an export timestamp such as "Mar 18, 2021, 9:05 AM".
EXPORT_DATE_WIDTH = 13

_SECONDS_PER_DAY = 86_400
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"


def date_or_today(day: date | None) -> date:
    """Return `day`, or the current date if it is None."""
    return day or date.today()


def get_weekdays(day: date) -> list[date]:
    """Return Monday through Friday of the week containing `day`. Weeks start on Monday."""
    return [day + timedelta(days=n - day.weekday()) for n in range(5)]


def format_sheet_name(day: date) -> str:
    """Return the locale-independent worksheet name for the month of `day`, e.g. "March '23"."""
    return f"{_MONTH_NAMES.split('|')[day.month - 1]} '{day:%y}"


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def previous_month_start(day: date) -> date:
    """Return the first day of the previous month, relative to `day`."""
    return add_months(day.replace(day=1), -1)


def monthly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at monthly intervals from `start_date` to `end_date`, inclusive."""
    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [
        day
        for offset in range(n_months)
        if (day := add_months(start_date, offset)) <= end_date
    ]


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def is_on_or_before(timestamp: ColumnOrName, end_date: date) -> Column:
    """Check whether a local timestamp is on or before `end_date`. Supports predicate pushdown."""
    return as_column(timestamp) < start_of_day(end_date + timedelta(days=1))


def is_in_date_range(
    timestamp: ColumnOrName, start_date: date, end_date: date
) -> Column:
    """Check whether a local timestamp falls between `start_date` and `end_date`, inclusive."""
    return (as_column(timestamp) >= start_of_day(start_date)) & is_on_or_before(
        timestamp, end_date
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def to_utc_date(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a local timestamp in `time_zone` to a UTC date."""
    # Three times as fast as `convert_timezone`, which resolves the time zone for every row.
    since_epoch = as_column(timestamp) - start_of_day(date(1970, 1, 1))
    micros = F.call_function("div", since_epoch, F.expr("INTERVAL 1 MICROSECOND"))
    utc_timestamp = F.to_utc_timestamp(F.timestamp_micros(micros), time_zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(utc_timestamp) / _SECONDS_PER_DAY)
    )


def subtract_days(timestamp: ColumnOrName, days: int) -> Column:
    """Subtract `days` from a timestamp, preserving the time of day."""
    return as_column(timestamp) - F.make_dt_interval(F.lit(days))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock hours from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse month/day/year with optional zero padding. Malformed or invalid dates return null."""
    return F.try_to_date(
        full_match_or_null(text, f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}"),
        "M/d/yyyy",
    )


def parse_export_day(text: ColumnOrName) -> Column:
    """Read the day of a time stamp like 'Mar 8, 2021, 9:05 AM', or give null."""
    date_part = remove_substring(F.left(text, F.lit(EXPORT_DATE_WIDTH)), ",")
    cleaned = regexp_extract_or_null(
        date_part, rf"(?U)\A([A-Za-z]{{3}} [0-9]{{1,2}} {_YEAR_PATTERN})\s*\z"
    )
    return F.try_to_date(cleaned, "MMM d yyyy")


def parse_sheet_month(name: ColumnOrName) -> Column:
    """Parse a sheet name like "March '23" to the first of that month, or return null if invalid."""
    return F.try_to_date(
        full_match_or_null(name, f"(?:{_MONTH_NAMES}) '[0-9]{{2}}"), "MMMM ''yy"
    )
