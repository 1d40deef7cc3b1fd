"""Reconciles the journal against its sources to detect missing or double-posted amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from tallyhouse.functions.money import total
from tallyhouse.functions.periods import month_of
from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators.copies import COPIES_COLUMN, count_copies, with_default_copies
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.monthly import month_scope
from tallyhouse.operators.postings import POSTS_PAYOUT_SQL
from tallyhouse.sources.books import ORDER_KEY, PERIOD_KEY, Books
from tallyhouse.sources.layouts import KINDS, LAYOUTS, CellFormat


def find_misposted_payouts(
    postable: DataFrame, income: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return orders with a payout in the given months that is not posted exactly once.

    A payout is posted more than once when it is both collected and released, or carried forward by
    several months. It is unposted while pending in the wallet, and may stay so if its order's month
    has no journal or is outside the lookback window. Payouts are identified by release time and
    amount, so a double-posted payout does not mask a missing one.
    """
    payout_key = ["fund_release_date", "total_income"]
    columns = [*ORDER_KEY, "month_income"]
    released = income.selectExpr(*columns, *payout_key, "false AS posted")
    posted = with_default_copies(postable.filter(POSTS_PAYOUT_SQL)).selectExpr(
        *columns,
        *(f"i_{name} AS {name}" for name in payout_key),
        COPIES_COLUMN,
        "true AS posted",
    )
    problem = (
        when(F.sum("postings") == 0, "not_posted")
        .when(expr("bool_and(postings <= payouts)"), "partly_posted")
        .when(expr("bool_and(postings >= payouts)"), "posted_again")
        .otherwise("partly_posted_and_again")
    )
    return (
        union_by_name([released, posted])
        .filter(has_order_number() & col("month_income").isin(*months))
        .groupBy(*ORDER_KEY, *payout_key)
        .agg(
            expr("count_if(NOT posted) AS payouts"),
            count_copies("posted").alias("postings"),
        )
        .groupBy(ORDER_KEY)
        .agg(
            F.sum("payouts").alias("payouts"),
            F.sum("postings").alias("postings"),
            total("total_income * payouts").alias("released_total"),
            total("total_income * postings").alias("posted_total"),
            when(expr("bool_or(postings != payouts)"), problem).alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def skipped_money(books: Books, stores: DataFrame, months: Sequence[str]) -> DataFrame:
    """Sum the turnover, payouts and wallet movements of store-months with no monthly journal.

    The reason is 'unknown_store' or 'empty_source'. All payouts released in the month are summed,
    but only payouts for that month's orders determine whether the income source is empty.
    """
    scope = month_scope(books, months)
    released = books.income.filter(
        has_order_number() & col("month_income").isin(*months)
    )
    amount_dfs = [
        scope.order_lines.selectExpr(
            *PERIOD_KEY, "'order' AS kind", "total_product_price"
        ),
        scope.income.selectExpr(*PERIOD_KEY, "'income' AS kind"),
        scope.wallet.selectExpr(*PERIOD_KEY, "'wallet' AS kind", "amount"),
        released.selectExpr(
            "folder_id", "month_income AS report_month", "total_income"
        ),
    ]
    has_all_sources = " AND ".join(f"bool_or(kind <=> '{kind}')" for kind in KINDS)
    sums = {f"{layout.kind}_total": total(layout.control_amount) for layout in LAYOUTS}
    reason = when(isnull("known"), "unknown_store").when(
        ~col("complete"), "empty_source"
    )
    return (
        union_by_name(amount_dfs)
        .groupBy(PERIOD_KEY)
        .agg(
            expr(has_all_sources).alias("complete"),
            *(sums[name].alias(name) for name in sums),
        )
        .join(stores.selectExpr("folder_id", "true AS known"), "folder_id", "left")
        .select(*PERIOD_KEY, reason.alias("reason"), *sums)
        .filter("reason IS NOT NULL")
    )


def compute_totals_by_time_column(books: Books) -> DataFrame:
    """Return the row count, time range and total per source, time column, store and month."""
    unpivoted_dfs = []
    for df, layout in zip(books, LAYOUTS):
        map_entries = ", ".join(
            f"'{name}', {name}" for name in layout.names(CellFormat.TIME)
        )
        kind = f"'{layout.kind}' AS kind"
        amount = f"{layout.control_amount} AS amount"
        unpivot_sql = f"explode(map({map_entries})) AS (time_column, moment)"
        unpivoted_dfs.append(df.selectExpr(kind, unpivot_sql, "folder_id", amount))
    month = coalesce(month_of("moment"), lit("none")).alias("month")
    return (
        union_by_name(unpivoted_dfs)
        .groupBy("kind", "time_column", "folder_id", month)
        .agg(
            count("*").alias("row_count"),
            F.min("moment").alias("first_time"),
            F.max("moment").alias("last_time"),
            total("amount").alias("amount_total"),
        )
    )
