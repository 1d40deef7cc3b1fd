"""Test that reclassification matches a full close run with the extended rule set."""

import pytest

from tallyhouse.jobs import close, merge
from tallyhouse.jobs.reclassify import reclassify
from tallyhouse.operators.bookkeeping import FullBookkeeping
from tallyhouse.operators.categories import RuleBook
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR
from tallyhouse.sources.tables import BUCKETS
from tallyhouse.sources.warehouse import Warehouse
from tests.support.failures import failing_commits
from tests.support.plans import recorded_scans, recorded_writes
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    read_inputs,
    collect_rows,
    write_inputs,
)

TABLES = {"journal_report": 89, "journal_dashboard": 62}
ACCOUNT_KEY = ["folder_id", "report_month", "category_1", "category_3"]
# These rules give some order income its own journal line, and reclassify advertising as order
# income, which has no line of its own.
NEW_RULES = [
    ("penghasilan pesanan 77", "Bonus"),
    ("saldo iklan", "Penghasilan Dari Pesanan"),
    ("penarikan ditolak", "Saldo Iklan"),
    ("penarikan dana", "Penarikan Dana"),
]


def group_lines_by_period(folder: str) -> dict[tuple, list[str]]:
    lines_by_period = {}
    for line in sorted(run_sql_definition("journal_report", folder), key=repr):
        lines_by_period.setdefault(
            (line["folder_id"], line["report_month"]), []
        ).append(repr(line))
    return lines_by_period


def test_updates_inserts_and_deletes_lines_after_failed_run(
    spark, warehouse, sample, tmp_path
):
    ctx = Context(spark, sample)
    rules = RuleBook.in_order(NEW_RULES)
    tables = read_inputs(sample)
    bookkeeping = ctx.bookkeeping(DEFAULT_CALENDAR)
    close.write_dashboard(
        warehouse, bookkeeping, close.write_report(warehouse, bookkeeping, ctx.labels)
    )
    with failing_commits("journal_report"), pytest.raises(OSError):
        reclassify(warehouse, bookkeeping, rules)
    result = reclassify(warehouse, bookkeeping, rules)

    tables["wallet_rules"] += [
        r._asdict() | {"rule_no": r.rule_no - 100} for r in rules.rules
    ]
    extended_folder = write_inputs(tmp_path / "enlarged", **tables)
    for name, column_count in TABLES.items():
        stored_df = warehouse.table(name).read()
        expected = run_sql_definition(name, extended_folder)
        assert len(stored_df.columns) == column_count
        assert_same_rows(stored_df.select(*expected[0]), expected)
    before = group_lines_by_period(sample)
    after = group_lines_by_period(extended_folder)
    changed_periods = {
        period for period in before | after if before.get(period) != after.get(period)
    }
    assert set(result.restated.collect()) == changed_periods and len(
        changed_periods
    ) < len(before)
    deltas_df = result.summary().selectExpr("category_1", "lines_after - lines_before")
    delta_by_category = dict(deltas_df.groupBy("category_1").sum().collect())
    assert delta_by_category["Saldo Iklan (W)"] < 0 < delta_by_category["Bonus (W)"]

    files = [warehouse.table(name).read().inputFiles() for name in TABLES]
    assert reclassify(warehouse, bookkeeping, rules).restated.isEmpty()
    assert [warehouse.table(name).read().inputFiles() for name in TABLES] == files


def test_lines_unmatched_by_new_rules_are_not_joined_or_shuffled(
    spark, warehouse, sample
):
    ctx = Context(spark, sample)
    bookkeeping = ctx.bookkeeping(DEFAULT_CALENDAR)
    close.write_report(warehouse, bookkeeping, ctx.labels)
    with recorded_writes() as plans:
        reclassify(warehouse, bookkeeping, RuleBook.in_order(NEW_RULES))
    above_first_scan = plans["journal_report"].partition("] parquet")[0]
    assert "Rebalance" not in above_first_scan and "Join" not in above_first_scan


def aggregate_by_account(lines: list[dict]) -> dict[tuple, tuple]:
    amounts = {}
    for line in lines:
        amounts.setdefault(tuple(line[name] for name in ACCOUNT_KEY), []).append(
            line["value_total"]
        )
    return {account: (len(values), sum(values)) for account, values in amounts.items()}


def test_large_report_with_nulls_and_duplicates_is_read_once_and_not_rewritten(
    spark, tangled, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "_BYTES_WORTH_SPARING", 0)
    monkeypatch.setattr(merge, "_MAX_STRUCK_SHARE", 1)
    session = spark.newSession()
    session.conf.set(BUCKETS, "2")
    ctx = Context(session, tangled)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    bookkeeping = FullBookkeeping.of(ctx.bookkeeping(DEFAULT_CALENDAR))
    rules = RuleBook.in_order([("penarikan", "Bank")])
    close.write_dashboard(
        warehouse, bookkeeping, close.write_report(warehouse, bookkeeping, ctx.labels)
    )
    with recorded_scans() as scans:
        result = reclassify(warehouse, bookkeeping, rules)
    assert sum("journal_report/data/write" in path for path in scans) == 1
    assert not any("income_released" in path for path in scans)
    assert set(result.before.inputFiles()) < set(result.after.inputFiles())
    with recorded_scans() as scans:
        summary = result.summary().collect()
    assert sum("journal_report/data/write" in path for path in scans) == 1
    assert sum("restated-periods" in path for path in scans) == 1

    tables = read_inputs(tangled)
    tables["wallet_rules"].append(rules.rules[0]._asdict() | {"rule_no": -100})
    extended_folder = write_inputs(tmp_path / "enlarged", **tables)
    for name in TABLES:
        expected = run_sql_definition(name, extended_folder)
        assert_same_rows(warehouse.table(name).read().select(*expected[0]), expected)
    for version, folder in {"before": tangled, "after": extended_folder}.items():
        actual = {
            row[:4]: (row[f"lines_{version}"], row[f"total_{version}"])
            for row in summary
        }
        expected = aggregate_by_account(run_sql_definition("journal_report", folder))
        assert actual == dict.fromkeys(actual, (0, 0)) | expected


def test_positional_deletes_are_used_only_for_partitions_with_few_deletions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "_BYTES_WORTH_SPARING", 0)
    table = warehouse.table("journal_report")
    month_expr = "if(id < 100, NULL, '202402') AS report_month"
    table.overwrite(
        spark.range(0, 200, 1, 1).selectExpr("id", "'S' AS folder_id", month_expr)
    )
    to_delete_df = table.read(placed=True).filter("id = 50 OR id >= 150")
    rewritten_partitions, positional_deletes = merge.plan_row_deletion(
        table, to_delete_df
    )
    assert [(month, count) for (month, _), count in rewritten_partitions.items()] == [
        ("202402", 50)
    ]
    assert collect_rows(positional_deletes.rows.select("id")) == [{"id": 50}]
