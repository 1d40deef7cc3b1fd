"""Net proceeds per product, with order-level fees and payouts allocated to order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tallyhouse.functions.money import total
from tallyhouse.functions.periods import month_of
from tallyhouse.operators.orders import filter_valid_lines
from tallyhouse.operators.payouts import fee_ratios
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.sources.books import ORDER_KEY


def product_proceeds(order_lines: DataFrame, income: DataFrame) -> DataFrame:
    """Aggregate sales per store, month and SKU.

    An order's fees and payout are allocated pro rata by line price, or equally if no line has a
    positive price.
    """
    lines = filter_valid_lines(order_lines).selectExpr(
        "*", "greatest(total_product_price, 0) AS weight"
    )
    payouts = fee_ratios(income).select(*ORDER_KEY, "fees", "payout")
    order_aggs = F.sum("weight").alias("order_weight"), count("*").alias("order_lines")
    orders = lines.groupBy(ORDER_KEY).agg(*order_aggs).join(payouts, ORDER_KEY)
    share_sql = "coalesce(try_divide(double(weight), order_weight), 1D / order_lines)"
    quantity_sums = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("quantity", "returned_quantity")
    )
    allocated_sums = (
        f"coalesce(sum({name} * {share_sql}), 0) AS {name}"
        for name in ("fees", "payout")
    )
    return (
        salted_join(lines, orders, ORDER_KEY, "left", find_hot_keys(lines, ORDER_KEY))
        .fillna("", "sku_reference_number")
        .withColumn("month_order", month_of("order_creation_time"))
        .groupBy("folder_id", "month_order", "sku_reference_number")
        .agg(
            count_distinct("order_number").alias("order_count"),
            *map(expr, quantity_sums),
            total("total_product_price").alias("turnover"),
            total("total_product_price", "order_lines IS NULL").alias(
                "unpaid_turnover"
            ),
            *map(expr, allocated_sums),
        )
    )
