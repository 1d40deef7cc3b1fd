"""Helpers for accounting months as yyyyMM strings, independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def month_of(timestamp: str) -> Column:
    """Return the yyyyMM month of a date or timestamp_ntz, or null for null input."""
    return expr(month_sql(timestamp))


def month_sql(timestamp: str) -> str:
    return f"lpad(cast(year({timestamp}) * 100 + month({timestamp}) AS string), 6, '0')"


def shift_month(month: str, offset: int) -> Column:
    return month_of(f"add_months({_first_day_sql(month)}, {offset:d})")


def month_diff(start_month: str, end_month: str) -> Column:
    """Return the number of calendar months from start to end; negative if the end is earlier."""
    return expr(_month_diff_sql(start_month, end_month))


def month_range(
    start_month: str, end_month: str, pattern: str = "%Y%m"
) -> tuple[str, ...]:
    """Return the months from start to end, inclusive; empty if the end is earlier."""
    start, end = (
        datetime.strptime(month, pattern) for month in (start_month, end_month)
    )
    indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return tuple(
        date(index // 12, index % 12 + 1, 1).strftime(pattern) for index in indexes
    )


def month_date_bounds(months: Sequence[str]) -> tuple[date, date]:
    """Return the first day of the earliest month and the last day of the latest."""
    if not months:
        raise ValueError("at least one month is needed")
    first, last = (
        datetime.strptime(month, "%Y%m").date() for month in (min(months), max(months))
    )
    return first, last.replace(day=monthrange(last.year, last.month)[1])


def in_date_range(timestamp: str, start_date: date | None, end_date: date) -> Column:
    """Return an inclusive date range predicate that can be pushed down to the Parquet scan."""
    upper_bound = f"{timestamp} < TIMESTAMP_NTZ '{end_date + timedelta(days=1)}'"
    return expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{start_date}' AND {upper_bound}"
        if start_date
        else upper_bound
    )


@dataclass(frozen=True)
class Lookback:
    """The lookback window in which a report month searches for open items.

    Defaults to the previous twelve calendar months. With `step_days`, it contains the months
    reached by stepping back that many days at a time from the first of the report month. Use
    30-day steps to reproduce books that were kept that way; such steps can skip February.
    """

    steps: int = 12
    step_days: int | None = None

    def __post_init__(self):
        if self.steps < 1 or (
            self.step_days is not None and not 1 <= self.step_days <= 31
        ):
            raise ValueError(
                "a lookback takes at least one step, of 1 to 31 days or a month"
            )

    def covers(self, month: str) -> str:
        """Return a SQL predicate for whether `month` is in the lookback window of report_month."""
        if self.step_days is None:
            return f"({_month_diff_sql(month, 'report_month')} BETWEEN 1 AND {self.steps:d})"
        report_start = _first_day_sql("report_month")
        month_start = _first_day_sql(month)
        min_steps = f"ceil(datediff({report_start}, last_day({month_start})) / {self.step_days:d})"
        step_in_month = f"{min_steps} * {self.step_days:d} <= datediff({report_start}, {month_start})"
        return f"({min_steps} BETWEEN 1 AND {self.steps:d} AND {step_in_month})"

    def covers_or_is(self, month: str) -> str:
        """Return a SQL predicate like `covers` that also matches the report month itself."""
        return f"({month} = report_month OR {self.covers(month)})"


def _first_day_sql(month: str) -> str:
    return f"make_date(int(left({month}, 4)), int(right({month}, 2)), 1)"


def _month_diff_sql(start_month: str, end_month: str) -> str:
    year_diff = f"int(left({end_month}, 4)) - int(left({start_month}, 4))"
    return f"({year_diff}) * 12 + int(substr({end_month}, 5)) - int(substr({start_month}, 5))"
