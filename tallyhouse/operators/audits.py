"""Exception reports that reconcile the sources at the order level.

Most union a narrow projection of each source and aggregate once. This takes one shuffle where
joins would take several, and partial aggregation combines an order's duplicates before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    greatest,
    lit,
    sort_array,
    trim,
    upper,
    when,
)

from tallyhouse.functions.money import row_sum_sql, total
from tallyhouse.functions.periods import in_date_range
from tallyhouse.functions.wording import is_order_credit, has_order_number
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import (
    is_valid_line,
    order_day,
    order_totals,
    filter_valid_lines,
)
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.sources.books import ORDER_KEY, Books

# Inclusive upper bound of each bucket, in days. Anything older goes in OLDEST_AGING_BUCKET.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-365": 365}
OLDEST_AGING_BUCKET = "366+"


def duplicate_keys(books: Books) -> DataFrame:
    """Return orders duplicated in any source, with the number of journal rows they fan out to."""
    versions = books.order_lines.select(
        *ORDER_KEY, "order_status", order_day()
    ).distinct()
    sources = {
        "order_versions": versions,
        "income_rows": books.income,
        "credit_rows": books.wallet.filter(is_order_credit()),
    }
    counts = _aggregate_by_order(
        [df.selectExpr(*ORDER_KEY, f"1 AS {name}") for name, df in sources.items()],
        *(count(name).alias(name) for name in sources),
    )
    combinations = " * ".join(f"greatest({name}, 1)" for name in sources)
    return counts.filter(greatest(*sources) > 1).withColumn(
        "combinations", expr(combinations)
    )


def find_duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return every row with a duplicate key, along with the row count for that key."""
    duplicate_keys = (
        df.groupBy(keys).agg(count("*").alias("key_rows")).filter("key_rows > 1")
    )
    return salted_join(df, duplicate_keys, keys, "inner", find_hot_keys(df, keys))


def payout_mismatches(income: DataFrame, wallet: DataFrame) -> DataFrame:
    """Return orders whose released income differs from the sum of their wallet credits."""
    payouts = income.selectExpr(*ORDER_KEY, "total_income", "true AS is_payout")
    credits = wallet.filter(is_order_credit()).selectExpr(
        *ORDER_KEY, "amount", "false is_payout"
    )
    mismatch_type = (
        when(bool_and("is_payout"), "no_credit")
        .when(~bool_or("is_payout"), "no_payout")
        .otherwise("amount")
    )
    return _aggregate_by_order(
        [payouts, credits],
        total("total_income").alias("income_total"),
        total("amount").alias("wallet_total"),
        (total("amount") - total("total_income")).alias("difference"),
        mismatch_type.alias("problem"),
    ).filter("difference != 0")


def order_price_mismatches(order_lines: DataFrame, income: DataFrame) -> DataFrame:
    """Return paid orders whose turnover differs from the price recorded in their payouts."""
    price = row_sum_sql(["original_product_price", "total_product_discount"])
    lines = filter_valid_lines(order_lines).selectExpr(
        *ORDER_KEY, "coalesce(total_product_price, 0) line"
    )
    return (
        _aggregate_by_order(
            [lines, income.selectExpr(*ORDER_KEY, f"{price} AS price")],
            count("line").alias("line_count"),
            count("price").alias("income_rows"),
            total("line").alias("ordered"),
            total("price").alias("paid_price"),
        )
        .withColumn("difference", expr("paid_price - ordered"))
        .filter("line_count > 0 AND income_rows > 0 AND difference != 0")
    )


def orphan_payouts(order_lines: DataFrame, income: DataFrame) -> DataFrame:
    """Return paid orders with no valid order line in their store, and the most likely reason."""
    normalised_number = trim(upper("order_number")).alias("spelling")
    orphans = _aggregate_by_order(
        [
            income.selectExpr(*ORDER_KEY, "total_income", "1 AS payout"),
            order_lines.select(*ORDER_KEY, is_valid_line().alias("valid")),
        ],
        count("payout").alias("payouts"),
        total("total_income").alias("income_total"),
        bool_or("valid").alias("valid"),
    ).filter("payouts > 0 AND valid IS NOT TRUE")
    normalised_keys = order_lines.select(
        "folder_id", normalised_number, lit(True).alias("respelt")
    ).distinct()
    all_order_numbers = order_lines.selectExpr(
        "order_number", "true AS elsewhere"
    ).distinct()
    reason = (
        when(col("valid").isNotNull(), "invalid_order")
        .when(col("respelt"), "spelling")
        .when(col("elsewhere"), "other_store")
        .otherwise("unknown")
    )
    return (
        orphans.select("*", normalised_number)
        .join(normalised_keys, ["folder_id", "spelling"], "left")
        .join(all_order_numbers, "order_number", "left")
        .select(*ORDER_KEY, reason.alias("reason"), "payouts", "income_total")
    )


def misfiled_orders(books: Books) -> DataFrame:
    """Return uppercased order numbers that appear in more than one store."""
    return (
        union_by_name([df.select(ORDER_KEY) for df in books])
        .filter(has_order_number())
        .groupBy(upper("order_number").alias("order_number"))
        .agg(
            sort_array(collect_set("folder_id")).alias("folder_ids"),
            count("*").alias("source_rows"),
        )
        .selectExpr(
            "order_number",
            "size(folder_ids) AS store_count",
            "folder_ids",
            "source_rows",
        )
        .filter("store_count > 1")
    )


def receivables_aging(books: Books, as_of: date) -> DataFrame:
    """Sum turnover neither credited to the wallet nor fully refunded by `as_of`, by store and age."""

    def filter_as_of(df: DataFrame, time_column: str) -> DataFrame:
        return df.filter(in_date_range(time_column, None, as_of))

    credited = filter_as_of(books.wallet, "transaction_date").filter(is_order_credit())
    refunded = filter_as_of(books.income, "fund_release_date").filter(
        "total_income = 0"
    )
    closed = union_by_name(
        [credited.select(ORDER_KEY), refunded.select(ORDER_KEY)]
    ).distinct()
    age = datediff(lit(as_of), "order_day")
    buckets = [
        when(age <= max_age, bucket) for bucket, max_age in AGING_BUCKETS.items()
    ]
    return (
        order_totals(filter_as_of(books.order_lines, "order_creation_time"))
        .join(closed, ORDER_KEY, "left_anti")
        .groupBy(
            "folder_id", coalesce(*buckets, lit(OLDEST_AGING_BUCKET)).alias("age_band")
        )
        .agg(
            count("*").alias("open_orders"),
            total("total_product_price").alias("open_amount"),
            F.min("order_day").alias("oldest_day"),
        )
    )


def _aggregate_by_order(sources: list[DataFrame], *aggregates: Column) -> DataFrame:
    return (
        union_by_name(sources)
        .filter(has_order_number())
        .groupBy(ORDER_KEY)
        .agg(*aggregates)
    )
