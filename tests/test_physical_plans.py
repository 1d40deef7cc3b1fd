"""Test physical plan properties that affect scalability but do not show up in results on small data."""

import inspect
import re
from dataclasses import replace

import pytest

from tallyhouse.jobs.ingest import bootstrap_source_tables
from tallyhouse.operators import manifest, monthly
from tallyhouse.plans import accounting, audits, files, journals, wallet
from tallyhouse.plans.catalog import build_catalog
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR

LAZY_QUERIES = [
    *(
        query
        for query in build_catalog().values()
        if inspect.getmodule(query) in (audits, wallet)
    ),
    accounting.dashboard_tie_out,
    files.export_manifest,
    journals.carry_months,
    journals.reconciliation_summary,
    journals.source_completeness,
]


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_no_single_partition_cross_join_forced_broadcast_or_python_udf(
    at_scale, sample, plan_of, query
):
    plan = plan_of(query(at_scale, sample))
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|InPandas|InArrow", plan
    )


def test_unused_columns_are_pruned(at_scale, sample, plan_of):
    plan = plan_of(journals.reconciliation_summary(at_scale, sample))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert read_schemas and not any(
        "buyer_username" in schema or "program_fee" in schema for schema in read_schemas
    )


def test_date_range_is_pushed_down_to_every_scan(at_scale, sample, plan_of):
    scope = Context(at_scale, sample).bookkeeping(DEFAULT_CALENDAR).order_scope
    pushed_filters = re.findall("PushedFilters: (.*)", plan_of(scope.dates))
    assert pushed_filters and all(
        "2024-01-01" in line and "2025-05-01" in line for line in pushed_filters
    )


def test_month_filter_prunes_source_table_partitions(
    at_scale, warehouse, sample, plan_of
):
    bootstrap_source_tables(warehouse, Context(at_scale, sample).books())
    for df in monthly.month_scope(
        replace(warehouse, spark=at_scale).books(), ["202412"]
    ):
        assert "202412" in re.search("PartitionFilters: (.*)", plan_of(df))[1]


def test_three_monthly_windows_share_one_sort(at_scale, sample, plan_of):
    plan = plan_of(wallet.withdrawal_flags(at_scale, sample)).split("Union")[0]
    assert (plan.count("Window"), plan.count("Sort"), plan.count("Exchange")) == (
        3,
        1,
        1,
    )


def test_newest_files_limit_is_applied_before_shuffle(at_scale, sample, plan_of):
    exports_df = manifest.filter_loadable_exports(
        Context(at_scale, sample).read("export_files")
    )
    assert "row_number(), 1000, Partial" in plan_of(
        manifest.select_newest_exports(exports_df, 1000)
    )
