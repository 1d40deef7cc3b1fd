"""Composes the operators into a pipeline from the three sources to the posted journal."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.concurrency import locked_cached_property, run_concurrently
from tallyhouse.functions.periods import month_date_bounds, in_date_range
from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators import carry, monthly, reconcile
from tallyhouse.operators.accounts import classify_lines
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.postings import (
    PostingRule,
    apply_posting_rules,
    build_postable_rows,
)
from tallyhouse.operators.reconcile import HotOrders, OrderScope
from tallyhouse.operators.report import HAS_ALL_DATES_SQL, fill_dates, has_small_periods
from tallyhouse.operators.withdrawals import stage_duplicate_candidates
from tallyhouse.settings import Calendar
from tallyhouse.sources.books import PERIOD_KEY, Books
from tallyhouse.sources.layouts import STORE_ATTRIBUTES
from tallyhouse.sources.scratch import scratch_path, stage
from tallyhouse.sources.tables import Table

# Journal columns that the carry-forward and posting steps do not read, unless a rule posts them.
_OPTIONAL_COLUMNS = {
    *STORE_ATTRIBUTES,
    "o_order_creation_time",
    "o_total_product_price",
    *reconcile.INCOME_COLUMNS,
    *reconcile.WALLET_COLUMNS,
    "merge_helper",
    "merge_status",
} - {"i_total_income", "w_description"}


def get_prunable_columns(
    rules: Sequence[PostingRule], keep: Iterable[str] = ()
) -> set[str]:
    """Return the journal columns not needed to post these rules, to be passed as `without`."""
    return (
        _OPTIONAL_COLUMNS
        - {name for rule in rules for name in rule.amounts}
        - set(keep)
    )


@dataclass(frozen=True)
class BookkeepingPipeline:
    """The pipeline steps for a calendar's report months, each computed lazily and at most once.

    Columns listed in `without` are pruned from `history` and all downstream steps.
    If `books` covers only a subset of stores, `part_of` must be the full dataset, so that a store
    with no payouts yet is not mistaken for a failed payout load.
    """

    books: Books
    stores: DataFrame
    calendar: Calendar
    without: Collection[str] = ()
    part_of: Books | None = None

    @locked_cached_property
    def order_scope(self) -> OrderScope:
        dates = self.calendar.start_date, self.calendar.run_date
        return OrderScope.of(self.books, *dates, lambda: self.hot_orders, self.part_of)

    @locked_cached_property
    def month_scope(self) -> Books:
        return monthly.month_scope(self.books, self.calendar.report_months)

    @locked_cached_property
    def hot_orders(self) -> HotOrders:
        """Skewed order keys across all dates, including placeholders, which journal rows retain."""
        return HotOrders.of(self.books.income, self.books.wallet)

    @locked_cached_property
    def order_journal(self) -> DataFrame:
        return reconcile.order_journal(self.order_scope, self.stores)

    @locked_cached_property
    def order_dates(self) -> DataFrame:
        return self.order_scope.dates

    @locked_cached_property
    def monthly_journal(self) -> monthly.MonthlyJournal:
        periods = monthly.build_store_months(self.stores, self.calendar.report_months)
        return monthly.monthly_journal(
            self.month_scope, periods, lambda: self.hot_orders
        )

    @locked_cached_property
    def history(self) -> DataFrame:
        """The monthly journal for the lookback window, staged because carry-forward rereads it."""
        return stage(self.monthly_journal.rows.drop(*self.without), "monthly-journal")

    @locked_cached_property
    def reported(self) -> DataFrame:
        """The monthly journal for the report months."""
        return self.history

    @locked_cached_property
    def reported_periods(self) -> DataFrame:
        return self.monthly_journal.periods.filter("complete").select(PERIOD_KEY)

    @locked_cached_property
    def small_periods(self) -> bool:
        return has_small_periods(self.reported) and not self.hot_orders.either

    @locked_cached_property
    def carry_months(self) -> DataFrame:
        in_window = col("month_wallet").between(*self.calendar.months_in_reach)
        wallet = self.books.wallet.filter(in_window)
        lookback = self.calendar.lookback
        return stage(
            carry.carry_months(wallet, self.reported_periods, lookback), "carry-months"
        )

    @locked_cached_property
    def collected(self) -> DataFrame:
        inputs = self._together(
            "history", "order_journal", "carry_months", "hot_orders"
        )
        return carry.find_collected_receivables(*inputs, self.calendar.lookback)

    @locked_cached_property
    def released(self) -> DataFrame:
        history, months, hot_orders = self._together(
            "history", "carry_months", "hot_orders"
        )
        return carry.find_released_movements(
            history, self.books.income, months, hot_orders
        )

    @locked_cached_property
    def postable(self) -> DataFrame:
        return build_postable_rows(*self._together("reported", "collected", "released"))

    @locked_cached_property
    def dated(self) -> DataFrame:
        """The postable rows with their missing dates filled in.

        Journal rows matched in all three sources are the widest. They already have every date, so
        they bypass the join and its shuffle.
        """
        steps = "reported", "collected", "released", "order_dates", "hot_orders"
        reported, collected, released, dates, hot_orders = self._together(*steps)
        incomplete = build_postable_rows(
            reported.filter(f"NOT ({HAS_ALL_DATES_SQL})"), collected, released
        )
        filled = fill_dates(incomplete, dates, hot_orders, self.calendar.lookback)
        return filled.unionByName(
            build_postable_rows(reported.filter(HAS_ALL_DATES_SQL))
        )

    def lines(self, label_rules: RuleBook) -> DataFrame:
        """Return the posting lines for all rules, dated and mapped to the chart of accounts."""
        return classify_lines(apply_posting_rules(self.dated, labels=label_rules))

    def _together(self, *steps: str) -> list[DataFrame]:
        spark = self.stores.sparkSession
        return run_concurrently(spark, [partial(getattr, self, step) for step in steps])


@dataclass(frozen=True)
class FullBookkeeping(BookkeepingPipeline):
    """A pipeline variant for runs that execute every step and benefit from staging shared data."""

    @classmethod
    def of(cls, base: BookkeepingPipeline) -> "FullBookkeeping":
        return cls(base.books, base.stores, base.calendar, base.without, base.part_of)

    @locked_cached_property
    def rivals(self) -> DataFrame:
        """Candidates for withdrawal deduplication, shared by both journals and the order dates."""
        dates = self.calendar.start_date, self.calendar.run_date
        dates += month_date_bounds(self.calendar.report_months)
        in_combined_range = in_date_range("transaction_date", min(dates), max(dates))
        return stage_duplicate_candidates(self.books.wallet.filter(in_combined_range))

    @locked_cached_property
    def order_scope(self) -> OrderScope:
        dates = self.calendar.start_date, self.calendar.run_date
        return OrderScope.of(
            self.books, *dates, lambda: self.hot_orders, self.part_of, self.rivals
        )

    @locked_cached_property
    def monthly_journal(self) -> monthly.MonthlyJournal:
        months = self.calendar.report_months
        periods = monthly.build_store_months(self.stores, months)
        candidates = monthly.month_scope(
            self.books._replace(wallet=self.rivals), months
        ).wallet
        return monthly.monthly_journal(
            self.month_scope, periods, lambda: self.hot_orders, candidates
        )

    @locked_cached_property
    def history(self) -> DataFrame:
        """Partitioned into withdrawn, pending and unpaid rows, since few steps need all three."""
        spark = self.stores.sparkSession
        table = Table(
            spark, scratch_path(spark, "monthly-journal"), "wp_has_been_withdrawn"
        )
        table.overwrite(self.monthly_journal.rows.drop(*self.without), arranged=True)
        return table.read()

    @locked_cached_property
    def collected(self) -> DataFrame:
        """Collected receivables, pre-filtered to rows with an order number, as only those match.

        Applying the same filter lets both uses of the receivables share one scan.
        """
        history, *others = self._together(
            "history", "order_journal", "carry_months", "hot_orders"
        )
        order_rows = history.filter(has_order_number())
        return carry.find_collected_receivables(
            order_rows, *others, self.calendar.lookback
        )
