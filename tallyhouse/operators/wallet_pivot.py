"""Pivot the wallet ledger to one row per order, with one amount column per category."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tallyhouse.functions.columns import string_array
from tallyhouse.functions.money import TOTAL_TYPE, row_sum_sql, total
from tallyhouse.functions.wording import has_order_number, wording_of
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.tallies import Tally
from tallyhouse.sources.books import ORDER_KEY
from tallyhouse.sources.scratch import stage

log = logging.getLogger(__name__)

# Database labels that get a column in the wide journal. The list is fixed so that rule changes
# do not alter the schema that dashboards depend on.
CATEGORY_COLUMNS = (
    "parcel_lost_full",
    "parcel_dented_full",
    "parcel_lost_half",
    "parcel_dented_half",
    "ads_balance_refill",
    "loss_compensation",
    "withdrawal",
    "order_income",
    "affiliate_commission",
    "withdrawal_bounced",
    "late_release",
    "double_release",
    "seasonal_bonus",
    "return_postage",
    "video_incentive",
    "order_adjustment",
    "weight_difference",
    "dropoff_incentive",
    "dispute_won",
    "goodwill_credit",
    "wrapping_allowance",
    "subsidy_revoked",
)
OTHER_AMOUNT = "other_amount"
UNMATCHED_AMOUNTS = "unmatched_amounts"

_KEYS = [*ORDER_KEY, "transaction_date"]


def wallet_by_order(
    wallet: DataFrame, rules: RuleBook, categories: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each order's earliest transaction date and its total per database label.

    Amounts with a label outside `categories` are summed into `other_amount`.
    """
    movements = rules.categorize(wallet.filter(_is_order_movement()))
    return _pivot_movements(movements, {name: name for name in categories})


def pivot_wallet_dynamic(wallet: DataFrame, rules: RuleBook) -> DataFrame:
    """Pivot like `wallet_by_order`, with a column for every label the rules assign in this data.

    A description that matches no rule becomes its own category, with numbers stripped. Free text
    could produce an unbounded number of columns, so these categories go into the
    `unmatched_amounts` map, from normalized description to its share of the order's `other_amount`.
    """
    movements = rules.categorize(wallet.filter(_is_order_movement()))
    labelled = movements.filter("rule_no IS NOT NULL AND database_label != ''")
    label_rows = labelled.groupBy("database_label").min("rule_no").collect()
    columns = _build_column_names(
        [label for label, _ in sorted(label_rows, key=lambda row: row[1])]
    )
    is_unmatched = col("rule_no").isNull()
    movements = movements.withColumn(
        "database_label", when(~is_unmatched, col("database_label"))
    )
    return _pivot_movements(
        movements, columns, when(is_unmatched, wording_of("description"))
    )


def compute_control_totals(wallet: DataFrame, pivot: DataFrame) -> DataFrame:
    """Compare each store's total before and after the pivot, and count the rows it drops."""
    ledger_amounts = wallet.select(
        "folder_id", "amount", (~_is_order_movement()).alias("dropped")
    )
    pivot_amounts = pivot.selectExpr(
        "folder_id", f"{_pivot_total_sql(pivot)} AS spread"
    )
    return (
        union_by_name([ledger_amounts, pivot_amounts])
        .groupBy("folder_id")
        .agg(
            total("amount").alias("ledger_total"),
            total("spread").alias("pivot_total"),
            count_if("dropped").alias("dropped_rows"),
        )
        .withColumn("difference", expr("ledger_total - pivot_total"))
        .withColumn("alert", expr("difference != 0"))
    )


def pivot_wallet_with_total_check(wallet: DataFrame, rules: RuleBook) -> DataFrame:
    """Run `wallet_by_order` and log a warning if it changes any store's total.

    Input and output totals are collected while the pivot is written. The wallet is rescanned only
    on a mismatch, to compute the difference.
    """
    movements = wallet.filter(_is_order_movement()).select(
        *_KEYS, "description", "amount"
    )
    input_totals = Tally(movements, "amount")
    unstaged_pivot = wallet_by_order(input_totals.rows, rules)
    output_totals = Tally(unstaged_pivot, _pivot_total_sql(unstaged_pivot))
    pivot = stage(output_totals.rows, "wallet-by-order")
    if not input_totals.agrees_with(output_totals):
        warn_if_total_changed(movements, pivot)
    return pivot


def warn_if_total_changed(wallet: DataFrame, pivot: DataFrame) -> None:
    alerts = compute_control_totals(wallet, pivot).filter("alert")
    store_count, difference = alerts.agg(count("*"), F.sum("difference")).first()
    if store_count:
        log.warning(
            "the wallet pivot is off by %s in %d stores", difference, store_count
        )


def _is_order_movement() -> Column:
    return col("transaction_date").isNotNull() & has_order_number()


def _pivot_total_sql(pivot: DataFrame) -> str:
    return row_sum_sql(
        name for name in pivot.columns if name not in (*_KEYS, UNMATCHED_AMOUNTS)
    )


def _pivot_movements(
    movements: DataFrame,
    columns: dict[str, str],
    unmatched_description: Column | None = None,
) -> DataFrame:
    """Pivot via a sparse map, which keeps the shuffle small as each order has few categories."""
    category_index = coalesce(
        array_position(string_array(columns), col("database_label")), lit(0)
    )
    names_by_index = {**dict(enumerate(columns.values(), start=1)), 0: OTHER_AMOUNT}
    amount_exprs = [
        f"cast(coalesce(try_element_at(amounts, {index}L), 0) AS {TOTAL_TYPE}) AS `{name}`"
        for index, name in names_by_index.items()
    ]
    earliest_date = F.min("transaction_date").alias("transaction_date")
    category_aggs = [earliest_date, F.sum("amount").alias("amount")]
    order_aggs = [
        earliest_date,
        expr("map_from_entries(collect_list((slot, amount))) AS amounts"),
    ]
    movements = movements.withColumn("slot", category_index)
    if unmatched_description is not None:
        movements = movements.groupBy(
            *ORDER_KEY, "slot", unmatched_description.alias("wording")
        ).agg(*category_aggs)
        entry_sql = f"struct(wording, cast(coalesce(amount, 0) AS {TOTAL_TYPE}))"
        category_aggs.append(
            expr(f"collect_list(if(wording != '', {entry_sql}, NULL)) AS wordings")
        )
        order_aggs.append(
            expr("sort_array(flatten(collect_list(wordings))) AS wordings")
        )
        amount_exprs.append(f"map_from_entries(wordings) AS {UNMATCHED_AMOUNTS}")
    return (
        movements.groupBy(*ORDER_KEY, "slot")
        .agg(*category_aggs)
        .groupBy(ORDER_KEY)
        .agg(*order_aggs)
        .selectExpr(*_KEYS, *amount_exprs)
    )


def _build_column_names(categories: Sequence[str]) -> dict[str, str]:
    """Map each category to a unique snake_case column name."""
    names = {}
    used_names = {*_KEYS, OTHER_AMOUNT, UNMATCHED_AMOUNTS}
    for category in categories:
        words = re.findall("[a-z0-9]+", category.lower())
        name = base_name = "_".join(words) or "category"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[category] = name
        used_names.add(name)
    return names
