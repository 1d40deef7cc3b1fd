"""The line-level journal report and the dashboard aggregated from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, expr

from tallyhouse.functions.columns import with_pushdown_barrier
from tallyhouse.functions.money import total
from tallyhouse.functions.periods import Lookback, month_sql
from tallyhouse.operators.accounts import (
    ACCOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    classify_lines,
    pivot_accounts,
)
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.copies import weighted_amount_sql, with_default_copies
from tallyhouse.operators.monthly import MONTHLY_JOURNAL_COLUMNS
from tallyhouse.operators.postings import VALUE_COLUMNS, apply_posting_rules
from tallyhouse.operators.reconcile import (
    INCOME_AMOUNT_COLUMNS,
    MONTH_SOURCE_COLUMNS,
    MONTH_COLUMNS,
    HotOrders,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.books import ORDER_NUMBER_FIRST_KEY, PERIOD_KEY
from tallyhouse.sources.layouts import STORE_ATTRIBUTES

POSTED_COLUMNS = [
    *VALUE_COLUMNS,
    "category_1",
    "sort_index",
    *CATEGORY_COLUMNS[1:],
    *ACCOUNT_COLUMNS,
]
DASHBOARD_KEYS = [
    *MONTH_COLUMNS,
    "report_month",
    *STORE_ATTRIBUTES,
    "folder_id",
    *CATEGORY_COLUMNS,
]
# SQL predicate: true if none of a line's month columns or store attributes is null.
HAS_DASHBOARD_KEYS_SQL = " AND ".join(
    f"{name} IS NOT NULL" for name in [*MONTH_COLUMNS, *STORE_ATTRIBUTES]
)
# SQL predicate: true if a row has no null months or timestamps for `fill_dates` to fill.
HAS_ALL_DATES_SQL = " AND ".join(
    f"{name} IS NOT NULL" for name in [*MONTH_COLUMNS, *MONTH_SOURCE_COLUMNS.values()]
)
# A store-month with at most this many journal rows gains little from map-side partial aggregation.
_SMALL_PERIOD_ROWS = 500


def journal_report(df: DataFrame, labels: RuleBook) -> DataFrame:
    """Post date-filled rows and return each line with its source columns and one column per account.

    The report lists every line, so the input must already be expanded with `explode_copies`.
    """
    return to_report_schema(apply_posting_rules(df, labels=labels))


def to_report_schema(lines: DataFrame) -> DataFrame:
    """Assign posted lines to accounts based on category_1 and select the report columns."""
    pivoted = pivot_accounts(classify_lines(lines.drop(*ACCOUNT_COLUMNS)))
    return pivoted.selectExpr(*MONTHLY_JOURNAL_COLUMNS, *POSTED_COLUMNS)


def fill_dates(
    df: DataFrame, order_dates: DataFrame, hot_orders: HotOrders, lookback: Lookback
) -> DataFrame:
    """Fill null timestamps and months from the order's dates across all months.

    The fill values are the earliest order date within the report month's lookback window, the
    earliest payout date and the earliest wallet transaction date. `order_dates` can be either
    order journal, or just `OrderScope.dates`. This runs before posting, so the lookup happens
    once per row rather than once per line.
    """
    dates_by_order = order_dates.groupBy(ORDER_NUMBER_FIRST_KEY).agg(
        collect_set("o_order_creation_time").alias("_order_days"),
        F.min("i_fund_release_date").alias("_released"),
        F.min("w_transaction_date").alias("_moved"),
    )
    days_in_window_sql = (
        f"filter(_order_days, day -> {lookback.covers_or_is(month_sql('day'))})"
    )
    fill_exprs = {}
    for (month_col, time_col), fallback_col in zip(
        MONTH_SOURCE_COLUMNS.items(), ("_ordered", "_released", "_moved")
    ):
        fallback_sql = f"if(_ordered IS NULL, NULL, {fallback_col})"
        fill_exprs[time_col] = expr(f"coalesce({time_col}, {fallback_sql})")
        fill_exprs[month_col] = expr(
            f"coalesce({month_col}, {month_sql(fallback_sql)})"
        )
    return (
        salted_join(
            df, dates_by_order, ORDER_NUMBER_FIRST_KEY, "left", hot_orders.either
        )
        .withColumn(
            "_ordered", with_pushdown_barrier(f"array_min({days_in_window_sql})")
        )
        .withColumns(fill_exprs)
        .drop("_order_days", "_ordered", "_released", "_moved")
    )


def has_small_periods(journal: DataFrame) -> bool:
    """Return whether store-months are small on average and none exceeds one core's share of the rows."""
    period_counts = journal.groupBy(PERIOD_KEY).count()
    avg_rows, max_rows, total_rows = period_counts.agg(
        avg("count"), F.max("count"), F.sum("count")
    ).first()
    num_cores = journal.sparkSession.sparkContext.defaultParallelism
    return (
        bool(total_rows)
        and avg_rows <= _SMALL_PERIOD_ROWS
        and max_rows * num_cores <= total_rows
    )


def build_dashboard(
    lines: DataFrame, keep_null_keys: bool = False, small_periods: bool = False
) -> DataFrame:
    """Aggregate the report, or its date-filled and classified lines, by months, store and categories.

    Lines with a null grouping key, such as withdrawals and unpaid orders, are dropped unless
    `keep_null_keys` is set; only then do the totals reconcile with the report. The o_, i_ and w_
    amounts repeat on every line of a source row, so only the value and account columns are additive.

    A partial aggregate is several times larger than a line. With `small_periods`, where each task
    holds only a few lines per period, the lines are therefore repartitioned by period first and
    then aggregated without another shuffle.
    """
    lines = lines if keep_null_keys else lines.filter(HAS_DASHBOARD_KEYS_SQL)
    lines = lines.repartition(*PERIOD_KEY) if small_periods else lines
    amount_columns = [
        "o_total_product_price",
        *INCOME_AMOUNT_COLUMNS,
        "w_amount",
        *VALUE_COLUMNS,
    ]
    # Skip zeros: decimal addition is slow, and most payout amounts are 0.
    sums = (
        total(weighted_amount_sql(name), f"{name} != 0").alias(name)
        for name in amount_columns
    )
    return pivot_accounts(with_default_copies(lines).groupBy(DASHBOARD_KEYS).agg(*sums))
