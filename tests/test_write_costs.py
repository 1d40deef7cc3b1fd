"""Tests that table writes avoid unnecessary shuffles and sorts."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs.close import close_months
from tallyhouse.jobs.ingest import bootstrap_source_tables
from tallyhouse.jobs.merge import replace_periods
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR
from tallyhouse.sources import tables
from tallyhouse.sources.layouts import LAYOUTS
from tallyhouse.sources.tables import OPEN_FILES, Table
from tests.support.plans import get_optimized_plan, recorded_writes
from tests.support.tables import assert_same_rows, run_sql_definition


def make_entries_df(spark, count: int, version: int = 1):
    columns = (
        "'store ' || id % 5 AS folder_id",
        "string(202401 + id % 3) AS report_month",
    )
    return spark.range(count, numPartitions=2).selectExpr(
        *columns, f"{version} AS version"
    )


@pytest.fixture(scope="module")
def closed(spark, sample) -> tuple[Context, dict[str, str]]:
    """Load and close the sample via the large-table path; return the context and write plans."""
    context = Context(spark, sample)
    with patch.object(
        tables, "_BYTES_TO_WRITE_IN_PLACE", 1
    ), recorded_writes() as plans:
        bootstrap_source_tables(context.warehouse, context.books())
        run = close_months(
            context.warehouse, None, context.stores, context.labels, DEFAULT_CALENDAR
        )
    run.raise_if_failed()
    return context, plans


@pytest.mark.parametrize("session", ["spark", "outgrown"])
def test_replace_periods_does_not_shuffle_unchanged_store_months(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    table = Table(spark, f"{tmp_path}/books", "report_month")
    updates_df = make_entries_df(spark, 2, version=2)
    table.overwrite(make_entries_df(spark, 150))
    with recorded_writes() as plans:
        replace_periods(table, updates_df, updates_df.drop("version"), arranged=True)
    assert dict(table.read().groupBy("version").count().collect()) == {1: 130, 2: 2}
    assert "Rebalance" not in plans["books"].partition("] parquet")[0]


@pytest.mark.parametrize("chosen, used", [(None, "24"), ("0", "0")])
def test_writes_skip_sort_unless_session_config_overrides(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set(OPEN_FILES, chosen)
    table = Table(session, str(tmp_path), "report_month")
    table.overwrite(make_entries_df(session, 150), arranged=True)
    assert session.conf.get(OPEN_FILES) == used and table.read().count() == 150
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 6


def test_rebalance_is_skipped_only_for_large_unskewed_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), "report_month")
    df = make_entries_df(spark, 9)
    assert table.arrange(df, size=1 << 40) is df
    assert "Rebalance" in get_optimized_plan(table.arrange(df, size=1 << 20))
    assert "Rebalance" in get_optimized_plan(
        table.arrange(df, df.version == 1, 1 << 40)
    )


def test_large_source_tables_are_written_without_shuffle(closed):
    context, plans = closed
    for layout, source_df in zip(LAYOUTS, context.books()):
        assert "Rebalance" not in plans[layout.table]
        assert_same_rows(context.warehouse.source(layout), source_df)


def test_rows_with_complete_dates_bypass_date_fill_join(spark, sample):
    plan = get_optimized_plan(
        Context(spark, sample).bookkeeping(DEFAULT_CALENDAR).dated
    )
    last_branch = plan.rpartition("\n+- ")[2]
    assert plan.startswith("Union") and "Join" not in last_branch


def assert_written_in_place(
    table_name: str, context: Context, plans: dict[str, str]
) -> None:
    assert "Rebalance" not in plans[table_name]
    expected = run_sql_definition(table_name, context.folder)
    assert_same_rows(
        context.warehouse.table(table_name).read().select(*expected[0]), expected
    )


@pytest.mark.parametrize("name", ["order_journal", "order_journal_wide"])
def test_large_order_journals_are_written_without_rebalance(closed, name):
    assert_written_in_place(name, *closed)


def test_large_monthly_journal_is_written_without_rebalance(closed):
    assert_written_in_place("monthly_journal", *closed)


def test_large_dashboard_is_written_without_rebalance(closed):
    assert_written_in_place("journal_dashboard", *closed)
