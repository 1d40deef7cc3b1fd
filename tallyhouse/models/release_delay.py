"""Predicts how many days a new order stays receivable before its payout is released."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.operators.orders import filter_valid_lines
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.books import ORDER_KEY
from tallyhouse.sources.scratch import stage

# Features known at order creation, besides the store. Status, later timestamps and payouts are
# excluded to avoid data leakage.
FEATURE_EXPRESSIONS = {
    "shipping": "shipping_option",
    "payment": "payment_method",
    "province": "province",
    "time_of_day": "hour(order_creation_time) div 3",
}
_INTERCEPT_KEY = 2**31 - 1
_RIDGE_PENALTY = 0.02
# Pseudo-count of zero-residual orders that shrinks each store's effect towards zero.
_STORE_SMOOTHING = 3
# Disputes delay a few payouts by months. A residual of this many days halves an order's weight.
_RESIDUAL_SCALE = 4
_IRLS_ITERATIONS = 2


def predict_release_delay(
    order_lines: DataFrame, income: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders placed and paid before `cutoff`, and predict for those placed on or after it.

    The delay is the sum of per-feature effects, fitted by ridge regression, and a store effect.
    The store effect is a smoothed mean residual, so it scales to any number of stores. The two are
    fitted alternately, and each iteration downweights orders with large residuals.
    """
    orders = stage(_build_orders_with_delay(order_lines, income), "order-delays")
    new_orders = orders.filter(col("order_day") >= cutoff)
    training = orders.filter(
        (col("order_day") < cutoff) & (col("release_day") < cutoff)
    )
    median, has_variance = training.selectExpr(
        "median(actual_days)", "std(actual_days) > 0"
    ).first()
    predicted = (
        _fit(training, median)(new_orders)
        if has_variance
        else new_orders.withColumn("delay", lit(median))
    )
    predicted_days = greatest(F.round("delay"), lit(0.0)).alias("predicted_days")
    return predicted.select(*ORDER_KEY, "order_day", "actual_days", predicted_days)


def _fit(training: DataFrame, median: float) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds a predicted `delay` column to orders."""
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_INTERCEPT_KEY
    )
    encode = encoder.fit(training).transform

    def predict(orders: DataFrame) -> DataFrame:
        joined = lookup_join(orders, store_effects, ["folder_id"], "left").fillna(
            0, "store_effect"
        )
        delay = F.expr("prediction + store_effect")
        return (
            ridge_model.transform(encode(joined))
            .withColumn("delay", delay)
            .drop("prediction")
        )

    fitted = encode(training).withColumns(
        {"delay": lit(median), "store_effect": lit(0.0)}
    )
    weight = F.expr(f"1 / (1 + pow((actual_days - delay) / {_RESIDUAL_SCALE}, 2))")
    effect = F.expr("sum(weight * (actual_days - prediction))")
    effect /= F.sum("weight") + _STORE_SMOOTHING
    for _ in range(_IRLS_ITERATIONS):
        label = F.expr("actual_days - store_effect")
        examples = fitted.withColumns({"weight": weight, "label": label})
        ridge_model = LinearRegression(regParam=_RIDGE_PENALTY, weightCol="weight").fit(
            examples
        )
        by_store = ridge_model.transform(examples).groupBy("folder_id")
        store_effects = stage(
            by_store.agg(effect.alias("store_effect")), "store-effects"
        )
        fitted = predict(training)
    return predict


def _build_orders_with_delay(order_lines: DataFrame, income: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in FEATURE_EXPRESSIONS.items()
    )
    first_line = F.expr(
        f"min(struct(order_creation_time, array({features_sql}) AS traits)) AS first"
    )
    orders = filter_valid_lines(order_lines).groupBy(ORDER_KEY).agg(first_line)
    releases = income.groupBy(ORDER_KEY).agg(
        F.expr("date(min(fund_release_date)) AS release_day")
    )
    return orders.join(releases, ORDER_KEY, "left").selectExpr(
        *ORDER_KEY,
        "first.traits",
        "date(first.order_creation_time) AS order_day",
        "release_day",
        "datediff(release_day, date(first.order_creation_time)) AS actual_days",
    )
