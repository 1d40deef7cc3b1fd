"""Test that results do not change when Spark recomputes stages."""

from tallyhouse.plans.catalog import build_catalog
from tests.support.failures import losing_shuffle_output
from tests.support.tables import assert_same_rows, run_sql_definition, collect_rows

# Together, these queries cover salted joins, sliced windows and a partitioned table write.
QUERIES = ["journal_report", "withdrawal_allocation", "order_timeline"]


def test_skew_handling_is_correct_after_shuffle_output_loss(strained, tangled):
    with losing_shuffle_output(strained) as retried_stages:
        results = {
            name: collect_rows(build_catalog()[name](strained, tangled))
            for name in QUERIES
        }
    assert retried_stages
    for name, rows in results.items():
        assert_same_rows(rows, run_sql_definition(name, tangled))
