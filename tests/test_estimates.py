"""Check approximate aggregates against exact results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.payout_forecast import forecast_payouts
from tallyhouse.models.release_delay import predict_release_delay
from tallyhouse.models.wallet_category import suggest_categories
from tallyhouse.plans import estimates, portable_sql
from tallyhouse.plans.context import Context
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    make_input_df,
    pick,
    read_inputs,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(params=["large", "tangled"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_lag_quantiles_are_within_one_percent_rank_error(strained, folder):
    lag_expr = "datediff('second', order_creation_time, fund_release_date)"
    exact_sql = f"SELECT folder_id, list({lag_expr} ORDER BY {lag_expr}) AS lags FROM income_released"
    stores = run_sql(f"{exact_sql} WHERE {lag_expr} IS NOT NULL GROUP BY ALL", folder)
    rows = estimates.approx_settlement_lag(strained, folder).collect()
    estimated = {row[0]: row[1:] for row in rows}
    assert len(estimated) == len(stores)
    for store in stores:
        n, *quantiles = estimated[store["folder_id"]]
        assert n == len(store["lags"])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.01) * n), 1)
            max_rank = math.ceil((probability + 0.01) * n)
            assert value in store["lags"][min_rank - 1 : max_rank]


def test_distinct_buyers_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT coalesce(folder_id, 'ALL') AS store, coalesce(month, 'ALL') AS period,
            count(*) AS lines, count(DISTINCT buyer_username) AS buyers,
            ['store_month', 'store', 'month', 'all'][grouping(folder_id, month) + 1] AS scope
        FROM (SELECT *, strftime(order_creation_time, '%Y%m') AS month FROM order_lines)
        WHERE upper(order_status) <> 'BATAL' AND length(order_number) > 1
            AND month IS NOT NULL AND buyer_username IS NOT NULL
        GROUP BY CUBE (folder_id, month)
    """
    groups = run_sql(exact_sql, folder)
    rows = estimates.approx_distinct_buyers(spark, folder).collect()
    estimated = {row[:3]: row[3:] for row in rows}
    assert len(estimated) == len(groups)
    for group in groups:
        line_count, buyer_count = estimated[
            group["scope"], group["store"], group["period"]
        ]
        assert line_count == group["lines"] and buyer_count == pytest.approx(
            group["buyers"], rel=0.05, abs=2
        )


def test_category_recall_on_held_out_transactions(spark, large):
    labels = {
        row["txn_seq"]: row["rule_no"]
        for row in run_sql_definition("wallet_taxonomy", large)
    }
    train_counts, held_out = Counter(), {}
    for row in read_inputs(large)["wallet_ledger"]:
        label, txn_time = labels[row["txn_seq"]], row["transaction_date"]
        if (
            label is not None
            and txn_time is not None
            and txn_time < datetime(2025, 1, 1)
        ):
            train_counts[label] += 1
        elif row["description"] is not None:
            held_out[row["txn_seq"]] = label
    suggestions = collect_rows(estimates.learned_wallet_category(spark, large))
    assert {row["txn_seq"]: row["rule_no"] for row in suggestions} == held_out
    hits = defaultdict(list)
    for row in suggestions:
        assert row["predicted_rule_no"] in train_counts and 0 <= row["confidence"] <= 1
        hits[row["rule_no"]].append(row["predicted_rule_no"] == row["rule_no"])
    recalls = [
        mean(hits[label])
        for label in train_counts
        if train_counts[label] >= 20 and hits[label]
    ]
    assert len(recalls) > 15 and mean(recalls) > 0.95


def test_predicts_correct_rule_for_misspelled_descriptions(spark, large):
    # The typos are synthetic.
    expected_phrases = {
        "Penarikn Dana": "penarikan dana",
        "isi ulang sldo ikaln": "isi ulang saldo iklan",
        "Gnati rugi separuh paket penyok 77": "ganti rugi separuh paket penyok",
    }
    ctx = Context(spark, large)
    typo_rows = [
        {"txn_seq": -1 - n, "description": text}
        for n, text in enumerate(expected_phrases)
    ]
    wallet_df = ctx.read("wallet_ledger").union(
        make_input_df(spark, "wallet_ledger", typo_rows)
    )
    suggestions_df = suggest_categories(wallet_df, ctx.labels, date(2025, 1, 1)).filter(
        "txn_seq < 0"
    )
    phrases = {rule.rule_no: rule.phrase for rule in ctx.labels.rules}
    predicted = [
        phrases[row.predicted_rule_no]
        for row in sorted(suggestions_df.collect(), reverse=True)
    ]
    assert predicted == list(expected_phrases.values())


def test_release_delay_beats_training_median_baseline(spark, samples):
    folder = str(samples / "sf0.01")
    delays_sql = f"""
        SELECT folder_id, order_number, min(order_day) AS order_day,
            min(fund_release_date)::DATE - min(order_day) AS actual_days,
            min(fund_release_date) < '2025-01-01' AS paid_before
        FROM ({portable_sql.build_statement("order_totals")})
        LEFT JOIN income_released USING (folder_id, order_number)
        GROUP BY folder_id, order_number
    """
    orders = run_sql(delays_sql, folder)
    held_out_orders = [
        order for order in orders if order["order_day"] >= date(2025, 1, 1)
    ]
    train_orders = [order for order in orders if order["order_day"] < date(2025, 1, 1)]
    train_delays = sorted(
        order["actual_days"] for order in train_orders if order["paid_before"]
    )
    predictions = collect_rows(estimates.learned_release_delay(spark, folder))
    observed_cols = ["folder_id", "order_number", "order_day", "actual_days"]
    assert_same_rows(
        pick(predictions, observed_cols), pick(held_out_orders, observed_cols)
    )
    paid_orders = [row for row in predictions if row["actual_days"] is not None]
    abs_error = sum(
        abs(row["predicted_days"] - row["actual_days"]) for row in paid_orders
    )
    assert abs_error < 0.7 * sum(
        abs(train_delays[len(train_delays) // 2] - row["actual_days"])
        for row in paid_orders
    )


def test_payout_forecast_beats_previous_month_baseline(spark, large):
    totals_sql = """
        SELECT folder_id,
            coalesce(sum(total_income) FILTER (month = '202502'), 0) AS previous_total,
            coalesce(sum(total_income) FILTER (month = '202503'), 0) AS actual_total
        FROM (SELECT *, strftime(fund_release_date, '%Y%m') AS month FROM income_released)
        GROUP BY folder_id
        HAVING min(month) < '202503'
    """
    expected = run_sql(totals_sql, large)
    forecasts = collect_rows(estimates.learned_payout_forecast(spark, large))
    assert_same_rows(pick(forecasts, list(expected[0])), expected)

    def sum_abs_error(column: str) -> float:
        return sum(
            abs(float(row[column]) - float(row["actual_total"])) for row in forecasts
        )

    assert sum_abs_error("forecast_total") < 0.9 * sum_abs_error("previous_total")


def test_predictions_do_not_leak_future_data(spark, samples):
    lines_df, income_df, _ = Context(spark, str(samples / "sf0.01")).books()

    def predict_delays(payouts_df):
        return predict_release_delay(lines_df, payouts_df, date(2025, 1, 1)).drop(
            "actual_days"
        )

    def forecast_totals(orders_df, payouts_df):
        forecast_df = forecast_payouts(orders_df, payouts_df, "202501")
        return forecast_df.select("folder_id", F.round("forecast_total"))

    past_payouts_df = income_df.filter("fund_release_date < '2025-01-01'")
    past_orders_df = lines_df.filter("order_creation_time < '2025-01-01'").drop(
        "order_status"
    )
    assert_same_rows(predict_delays(income_df), predict_delays(past_payouts_df))
    assert_same_rows(
        forecast_totals(lines_df, income_df),
        forecast_totals(past_orders_df, past_payouts_df),
    )


@pytest.mark.parametrize(
    "query, estimate",
    [
        (estimates.learned_wallet_category, "confidence"),
        (estimates.learned_release_delay, "predicted_days"),
        (estimates.learned_payout_forecast, "forecast_total"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(strained, tangled, query, estimate):
    values = [row[estimate] for row in collect_rows(query(strained, tangled))]
    assert values and all(0 <= value < math.inf for value in values)
