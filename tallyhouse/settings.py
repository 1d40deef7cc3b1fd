"""Run settings: the reporting calendar and file limits."""

from dataclasses import dataclass
from datetime import date, timedelta

from tallyhouse.functions.periods import Lookback, month_date_bounds, month_range

# The built-in loads read at most this many of the latest exports per folder. Jobs have no limit.
MAX_FILES_PER_FOLDER = 1000


@dataclass(frozen=True)
class Calendar:
    """The order journals span `start_date` to `run_date`; `report_months` get a monthly journal.

    Open items are carried forward only from months that have a journal: the report months and, in
    a warehouse, any previously closed months. The run date is configured rather than taken from
    the clock so that runs are reproducible.
    """

    start_date: date
    run_date: date
    report_months: tuple[str, ...]
    lookback: Lookback = Lookback()

    def __post_init__(self):
        if not self.report_months or len(set(self.report_months)) < len(
            self.report_months
        ):
            raise ValueError(
                "a calendar needs at least one report month, and each only once"
            )
        if self.start_date > self.run_date:
            raise ValueError(f"the start date {self.start_date} is after the run date")

    @property
    def months_in_reach(self) -> tuple[str, str]:
        """The first and last month that can affect the report months, including the lookback."""
        first_day, _ = month_date_bounds(self.report_months)
        earliest = first_day - timedelta(days=31 * (self.lookback.steps + 1))
        return earliest.strftime("%Y%m"), max(self.report_months)


# Default reporting period for the built-in queries.
DEFAULT_CALENDAR = Calendar(
    date(2024, 1, 1), date(2025, 4, 30), month_range("202312", "202504")
)
