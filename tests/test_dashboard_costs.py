"""The dashboard shuffles wide partial aggregates only when they are fewer than its input rows."""

import re

import pytest

from tallyhouse.operators.report import has_small_periods
from tallyhouse.plans import accounting
from tests.support.tables import assert_same_rows, run_sql_definition


def shuffles_partial_sums(df, capsys) -> bool:
    df.explain()
    return bool(
        re.search(r"Exchange hashpartitioning\(.*category_1", capsys.readouterr().out)
    )


@pytest.mark.parametrize(
    "rows, store, small",
    [
        (0, "id", False),
        (9000, "id", True),
        (9000, "id % 9", False),
        (9000, "least(id, 99)", False),
    ],
    ids=["no rows", "many small ones", "a few large ones", "one that holds nearly all"],
)
def test_detects_small_store_months(spark, rows, store, small):
    journal_df = spark.range(rows).selectExpr(
        f"{store} AS folder_id", "'202401' AS report_month"
    )
    assert has_small_periods(journal_df) is small


def test_small_store_months_do_not_shuffle_partial_aggregates(spark, sample, capsys):
    dashboard_df = accounting.complete_dashboard(spark, sample)
    assert not shuffles_partial_sums(dashboard_df, capsys)
    assert_same_rows(dashboard_df, run_sql_definition("complete_dashboard", sample))
