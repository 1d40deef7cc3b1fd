"""Conversions between Unix epoch values and UTC strings, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    try_to_timestamp,
    unix_micros,
    when,
)

from tallyhouse.functions.cells import parse_time
from tallyhouse.functions.columns import ColumnOrName, as_column

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_UNITS_PER_SECOND = {"seconds": 1, "milliseconds": 1000}


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, both timestamp_ntz values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp_ntz, interpreted as UTC, to Unix epoch seconds."""
    return seconds_between(expr(_UNIX_EPOCH), timestamp)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a timestamp_ntz in UTC."""
    return expr(_UNIX_EPOCH) + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse text as a timestamp_ntz using a Spark datetime pattern; null if it does not match."""
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return to_utc_ntz(utc_timestamp)


def infer_epoch_unit(epoch: ColumnOrName) -> Column:
    """Return 'seconds' for a 10-character epoch value, 'milliseconds' for 13, otherwise null."""
    length = F.length(as_column(epoch).cast("string"))
    return when(length == 10, "seconds").when(length == 13, "milliseconds")


def epoch_to_text(epoch: ColumnOrName) -> Column:
    """Format an epoch value as yyyy-MM-dd HH:mm:ss in UTC; null if `infer_epoch_unit` is null."""
    epoch, unit = as_column(epoch), infer_epoch_unit(epoch)
    seconds = when(unit == "seconds", epoch).when(
        unit == "milliseconds", floor(epoch / 1000)
    )
    return (expr(_UNIX_EPOCH) + seconds * expr("INTERVAL 1 SECOND")).cast("string")


def text_to_epoch(text: ColumnOrName, unit: str = "milliseconds") -> Column:
    """Convert a UTC yyyy-MM-dd HH:mm:ss string to an epoch value; null for any other format."""
    if unit not in _UNITS_PER_SECOND:
        raise ValueError(
            f"unit must be one of {sorted(_UNITS_PER_SECOND)}, not {unit!r}"
        )
    text = as_column(text)
    timestamp = when(F.length(text) == len("yyyy-MM-dd HH:mm:ss"), parse_time(text))
    return epoch_seconds(timestamp) * _UNITS_PER_SECOND[unit]
