"""Parsers for the string cells of an export. Each returns null for unparseable input."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

from tallyhouse.functions.money import AMOUNT_TYPE

# Cell values that are treated as null.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "None", "NaN", "nan")

_QUANTITY_PATTERN = r"\A *-?[0-9]{1,18} *\z"
_WHOLE_AMOUNT_PATTERN = r"\A *-?[0-9]{1,16} *\z"
_DECIMAL_AMOUNT_PATTERN = r"\A *-?[0-9]{1,16}(\.[0-9]{1,2})? *\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"
)


def parse_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def parse_quantity(cell: Column) -> Column:
    return when(cell.rlike(_QUANTITY_PATTERN), cell.try_cast("bigint"))


def parse_grouped_amount(cell: Column) -> Column:
    """Parse an amount with dots as thousands separators: '1.234.567' is 1234567, '1500.5' is 15005."""
    digits = replace(cell, lit("."))
    return when(digits.rlike(_WHOLE_AMOUNT_PATTERN), digits.try_cast(AMOUNT_TYPE))


def parse_decimal_amount(cell: Column) -> Column:
    """Parse an amount with a dot as the decimal separator: '1500.5' is 1500.50."""
    return when(cell.rlike(_DECIMAL_AMOUNT_PATTERN), cell.try_cast(AMOUNT_TYPE))


def parse_time(cell: Column) -> Column:
    """Parse yyyy-MM-dd, optionally followed by HH:mm or HH:mm:ss, as a timestamp_ntz."""
    return when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))
