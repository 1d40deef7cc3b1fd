"""Check the output of the scheduled jobs and the warehouse state after a task failure."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.jobs import close, ingest
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR
from tests.support.failures import failing_commits
from tests.support.plain_loader import build_merged_inputs
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    pick,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def merged(tangled, tmp_path_factory) -> str:
    """Write the `tangled` inputs with their exports merged by the pure-Python reference loader."""
    return write_inputs(
        tmp_path_factory.mktemp("merged"), **build_merged_inputs(tangled)
    )


def group_rows(rows: list[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def get_task_statuses(run) -> dict[str, str]:
    return {outcome.task: outcome.status for outcome in run.outcomes}


def test_closing_overlapping_month_ranges_matches_full_close(spark, warehouse, tangled):
    ctx = Context(spark, tangled)
    months = DEFAULT_CALENDAR.report_months
    for month_range in (months[:15], months[14:]):
        calendar = replace(DEFAULT_CALENDAR, report_months=month_range)
        run = close.close_months(
            warehouse, ctx.books(), ctx.stores, ctx.labels, calendar
        )
        run.raise_if_failed()
    column_counts = {
        "order_journal": 60,
        "order_journal_wide": 76,
        "monthly_journal": 66,
        "journal_report": 89,
        "journal_dashboard": 62,
    }
    for name, column_count in column_counts.items():
        actual_df = warehouse.table(name).read()
        expected = run_sql_definition(name, tangled)
        assert len(actual_df.columns) == column_count
        assert_same_rows(actual_df.select(*expected[0]), expected)
    incomplete = [
        row
        for row in run_sql_definition("source_completeness", tangled)
        if not row["complete"]
    ]
    skipped_df = warehouse.table("skipped_periods").read()
    assert_same_rows(skipped_df, pick(incomplete, skipped_df.columns))


def test_empty_source_is_logged_and_journal_is_unchanged(
    spark, warehouse, sample, caplog
):
    bookkeeping = Context(spark, sample).bookkeeping(DEFAULT_CALENDAR)
    before_df = close.write_order_journal(warehouse, bookkeeping)
    books = bookkeeping.books._replace(
        wallet=bookkeeping.books.wallet.filter("order_number = '-'")
    )
    after_df = close.write_order_journal(warehouse, replace(bookkeeping, books=books))
    assert (
        after_df.inputFiles() == before_df.inputFiles()
        and "no wallet rows" in caplog.text
    )


def test_failed_load_is_recorded_and_does_not_block_other_loads(
    spark, warehouse, sample
):
    ctx = Context(spark, sample)
    with failing_commits("order_lines"):
        run = ingest.ingest(warehouse, ctx.exports, ctx.read("remote_files"))
    table_exists = {
        task: warehouse.table(task).exists() for task in get_task_statuses(run)
    }
    assert (
        table_exists == {task: task != "order_lines" for task in table_exists}
        and len(table_exists) == 4
    )
    failed_df = warehouse.sql(
        "SELECT task FROM run_log WHERE status = :how", {"how": "failed"}
    )
    assert failed_df.collect() == [("order_lines",)]


def test_report_is_correct_when_order_journal_write_fails(spark, warehouse, sample):
    ctx = Context(spark, sample)
    stale_df = ctx.bookkeeping(DEFAULT_CALENDAR).order_journal.limit(0)
    warehouse.table("order_journal").overwrite(stale_df)
    close_args = (ctx.books(), ctx.stores, ctx.labels, DEFAULT_CALENDAR)
    with failing_commits("order_journal"):
        run = close.close_months(warehouse, *close_args)
    assert list(get_task_statuses(run).values()) == ["failed", *["done"] * 4]
    expected = run_sql_definition("journal_dashboard", sample)
    assert_same_rows(
        warehouse.table("journal_dashboard").read().select(*expected[0]), expected
    )


def test_closing_one_store_leaves_other_stores_unchanged(spark, warehouse, sample):
    ctx = Context(spark, sample)
    table_names = ["order_journal", "monthly_journal", "journal_dashboard"]
    close_args = (ctx.labels, DEFAULT_CALENDAR)
    close.close_months(
        warehouse, ctx.books(), ctx.stores, *close_args
    ).raise_if_failed()
    rows_before = {
        name: collect_rows(warehouse.table(name).read()) for name in table_names
    }

    target_store = rows_before["journal_dashboard"][0]["folder_id"]
    renamed_stores_df = ctx.stores.withColumn("store", lit("new"))
    scope = close.Extent(ctx.stores.filter(col("folder_id") == target_store))
    close.close_months(
        warehouse, ctx.books(), renamed_stores_df, *close_args, scope
    ).raise_if_failed()
    for name, rows in rows_before.items():
        expected = [
            row | {"store": "new"} if row["folder_id"] == target_store else row
            for row in rows
        ]
        assert_same_rows(warehouse.table(name).read(), expected)
