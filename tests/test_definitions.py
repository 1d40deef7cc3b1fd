"""Check queries against their SQL definitions and on empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import portable_sql
from tallyhouse.plans.catalog import build_catalog
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_inputs,
)

QUERIES = build_catalog()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in portable_sql.names()]
LOOKUP_QUERIES = [
    "journal_report",
    "dedupe_withdrawals",
    "stream_monthly_journal",
    "order_journal_wide",
    "stream_unwithdrawn_balance",
    "fee_rate_outliers",
    "export_manifest",
    "ignored_files",
    "mirror_sync_plan",
    "sheet_records",
]


@pytest.fixture(scope="class")
def results(request, setting):
    """Run the class's selected queries concurrently; running them serially leaves most cores idle."""
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda q: collect_rows(q(*setting)), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, samples):
        return spark, str(samples / "sf0.01")

    @pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
    def test_query_matches_sql_definition(self, name, setting, results):
        expected = run_sql_definition(name, setting[1])
        assert expected
        assert_same_rows(results[name].result(), expected)


class TestOnTangledDataWithHotKeys(TestOnSampleData):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, strained, tangled):
        return strained, tangled


class TestWithHotKeysAndNoWholeBroadcast:
    """Together, these queries cover lookup joins on store, store-month, folder and sheet."""

    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, outgrown, tangled):
        return outgrown, tangled

    @pytest.mark.parametrize("name", LOOKUP_QUERIES)
    def test_query_matches_sql_definition(self, name, setting, results):
        assert_same_rows(results[name].result(), run_sql_definition(name, setting[1]))


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, tmp_path_factory):
        return spark, write_inputs(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_no_rows(self, name, results):
        assert results[name].result() == []
