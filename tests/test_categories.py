from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators import categories, wallet_pivot
from tallyhouse.operators.categories import MatchMode, CategoryRule, RuleBook
from tallyhouse.operators.stores import (
    find_invalid_slots,
    store_dimension,
    with_store_attributes,
)
from tallyhouse.plans.wallet import wallet_pivot_dynamic
from tests.support.exports import make_store_slots
from tests.support.tables import run_sql_definition, make_input_df, collect_rows

RULES = RuleBook(
    [
        CategoryRule(
            2,
            "dana kembali karena penarikan ditolak",
            "Ditolak",
            database_label="bounced",
        ),
        CategoryRule(1, "penarikan dana", "Penarikan", database_label="withdrawal"),
    ]
)


def make_wallet_df(spark, amounts: dict):
    order = {
        "folder_id": "A",
        "order_number": "K1",
        "transaction_date": datetime(2024, 1, 1),
    }
    rows = [
        order | {"description": text, "amount": amount}
        for text, amount in amounts.items()
    ]
    return make_input_df(spark, "wallet_ledger", rows)


@pytest.mark.parametrize(
    "match, label", [(MatchMode.STRICT, "bounced"), (MatchMode.FLEXIBLE, "withdrawal")]
)
def test_earlier_rule_shadows_more_specific_rule_only_in_flexible_mode(
    spark, match, label
):
    wallet_df = make_wallet_df(spark, {"Dana kembali karena PENARIKAN ditolak": 1})
    assert RULES.categorize(wallet_df, match=match).first().database_label == label


def test_rejects_rule_table_exceeding_max_rules(spark, monkeypatch):
    monkeypatch.setattr(categories, "MAX_RULES", 1)
    with pytest.raises(ValueError):
        RuleBook.load(
            make_input_df(
                spark, "wallet_rules", [rule._asdict() for rule in RULES.rules]
            )
        )


def test_dynamic_pivot_builds_unique_sanitized_columns_and_unmatched_map(spark):
    labels = {
        "one": "Fee a.b",
        "two": "fee a`b",
        "three": "Folder ID",
        "four": "🙂",
        "no": "unseen",
    }
    rules = [
        CategoryRule(n, phrase, "x", database_label=labels[phrase])
        for n, phrase in enumerate(labels)
    ]
    amounts = {"one": 1, "two": 2, "three": 4, "four": 8, "Tip 17": 16, "TIP 18": 32}
    wallet_df = make_wallet_df(spark, amounts | {None: 64, "99": 128, "Folder ID": 256})
    row = wallet_pivot.pivot_wallet_dynamic(wallet_df, RuleBook(rules)).first().asDict()
    assert list(row.items())[3:] == [
        ("fee_a_b", 1),
        ("fee_a_b_2", 2),
        ("folder_id_2", 4),
        ("category", 8),
        ("other_amount", 496),
        ("unmatched_amounts", {"tip": 48, "folder id": 256}),
    ]


def test_order_with_600_descriptions_pivots_to_one_row(spark):
    amounts = {f"fee {'x' * n}": n for n in range(1, 601)}
    wallet_df = make_wallet_df(spark, amounts)
    pivot_df = wallet_pivot.pivot_wallet_dynamic(wallet_df, RULES)
    assert [row.unmatched_amounts for row in pivot_df.collect()] == [amounts]
    assert not wallet_pivot.compute_control_totals(wallet_df, pivot_df).first().alert


def test_dynamic_pivot_matches_fixed_pivot(spark, tangled):
    def summarize_totals(rows: list[dict]) -> Counter:
        values = (list(row.values()) for row in rows)
        return Counter(
            (*v[:3], sum(v[3:]), row["order_income"]) for v, row in zip(values, rows)
        )

    expected = summarize_totals(run_sql_definition("wallet_by_order", tangled))
    assert (
        summarize_totals(
            collect_rows(wallet_pivot_dynamic(spark, tangled).drop("unmatched_amounts"))
        )
        == expected
    )


def test_pivot_total_mismatch_logs_warning_without_raising(spark, caplog):
    wallet_df = make_wallet_df(spark, {"a": 5, "b": 7})
    pivot_df = wallet_pivot.pivot_wallet_with_total_check(
        wallet_df.filter("amount = 5"), RULES
    )
    assert "pivot" not in caplog.text
    wallet_pivot.warn_if_total_changed(wallet_df, pivot_df)
    assert "off by 7.00" in caplog.text


def test_unknown_store_gets_null_attributes_or_raises_in_strict_mode(spark):
    stores_df = store_dimension(
        make_input_df(spark, "store_config", make_store_slots("B"))
    )
    wallet_df = make_wallet_df(spark, {"a": 5})
    assert with_store_attributes(wallet_df, stores_df).first().store is None
    with pytest.raises(PySparkException, match="not configured: A"):
        with_store_attributes(wallet_df, stores_df, strict=True).collect()


@pytest.mark.parametrize(
    "tail", [',"B":["2"]', ',"stores":{"B":["2"]}', ',"ended":true}', "}"]
)
def test_slot_with_trailing_text_after_json_is_skipped_and_reported(spark, tail):
    # The malformed config is synthetic test data.
    slots = [*make_store_slots("A"), {"slot_no": 2, "store_json": '{"A":["9"]}' + tail}]
    config_df = make_input_df(spark, "store_config", slots)
    assert store_dimension(config_df).select("folder_id", "store_id").collect() == [
        ("A", "01")
    ]
    assert [row.slot_no for row in find_invalid_slots(config_df).collect()] == [2]
