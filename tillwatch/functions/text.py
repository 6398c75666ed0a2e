"""String cleaning helpers for manually entered and machine-generated text."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column

# Machine serial number: "BT" followed by six characters.
SERIAL_PATTERN = r"BT[^\n]{6}"
PHONE_DIGITS = 10


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of `pattern`, or return null if it is empty or unmatched.

    Spark returns '' on no match, which makes a downstream cast throw and catch an exception.
    """
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches `pattern`, otherwise null."""
    return regexp_extract_or_null(text, rf"\A({pattern})\z")


def extract_serial(text: ColumnOrName) -> Column:
    """Extract the first machine serial number from free text, or return null if there is none."""
    return F.regexp_substr(text, F.lit(SERIAL_PATTERN))


def remove_substring(text: ColumnOrName, substring: str) -> Column:
    """Remove all occurrences of `substring`."""
    return F.replace(text, F.lit(substring))


def strip_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove all trailing repetitions of `suffix`.

    Spark's `rtrim` treats the suffix as a character set and could strip preceding text as well.
    """
    return F.regexp_replace(text, rf"(?:{re.escape(suffix)})++\z", "")


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of `prefixes` (case-sensitive)."""
    text = as_column(text)
    condition = F.lit(False)
    for prefix in prefixes:
        condition |= text.startswith(prefix)
    return condition


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def normalize_phone(phone: ColumnOrName) -> Column:
    """Return the last ten digits of a phone number, dropping formatting and the country code."""
    return F.right(extract_digits(phone), F.lit(PHONE_DIGITS))


def decode(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map a code to its label. Unmapped codes are cast to string, and nulls are preserved."""
    code = as_column(code)
    branches = [F.when(code == value, label) for value, label in labels.items()]
    return F.coalesce(*branches, code.cast("string"))
