"""Incremental loads reach the same state after failed runs, even if files arrive before the retry."""

from collections import Counter
from datetime import datetime
from itertools import count

import pytest

from tallyhouse.jobs import ingest
from tallyhouse.jobs.arrivals import load_new_exports
from tallyhouse.jobs.deliveries import DeliveryTracker
from tallyhouse.plans import loading
from tallyhouse.plans.context import Context
from tallyhouse.sources.layouts import LAYOUTS, ORDERS
from tests.support.exports import (
    csv_bytes,
    make_export_file,
    make_export_grid,
    make_store_slots,
)
from tests.support.failures import failing_commits
from tests.support.plain_loader import load_files, build_merged_inputs
from tests.support.tables import run_sql_definition, read_inputs, write_inputs


def orders(name: str, day: int = 1, **prices: int) -> dict:
    lines = [
        {
            "order_number": number,
            "order_creation_time": "2025-04-01",
            "total_product_price": price,
        }
        for number, price in prices.items()
    ]
    return make_export_file(
        f"raw/order/A/{name}.csv", csv_bytes(make_export_grid(ORDERS, lines)), day
    )


def collect_order_prices(warehouse) -> list[tuple]:
    return sorted(
        warehouse.source(ORDERS).select("order_number", "total_product_price").collect()
    )


@pytest.fixture
def tree(spark, tmp_path):
    input_dirs = (tmp_path / f"inputs-{n}" for n in count())

    def make_exports(*files: dict):
        input_dir = write_inputs(
            next(input_dirs), export_files=[*files], store_config=make_store_slots("A")
        )
        return Context(spark, input_dir).exports

    return make_exports


# The correction sorts first by file name, so it can only take precedence through run order.
FIRST = orders("z", X1=100, X2=7)
CORRECTION = orders("a", X1=120)


@pytest.mark.parametrize("stop_at, added", [("order_lines", 3), ("loaded_files", 1)])
def test_retry_with_new_file_matches_two_successful_runs(
    warehouse, tree, stop_at, added
):
    with failing_commits(stop_at), pytest.raises(RuntimeError):
        load_new_exports(warehouse, tree(FIRST))
    report_df = load_new_exports(warehouse, tree(FIRST, CORRECTION))
    assert collect_order_prices(warehouse) == [("X1", 120), ("X2", 7)]
    assert report_df.filter("kind = 'order'").first()[2:] == (2, 0, 1, added, 2, 127)
    assert not DeliveryTracker(warehouse, ORDERS).open_numbers()


def test_consecutive_failed_runs_are_replayed_in_order(warehouse, tree):
    files = [FIRST, CORRECTION, orders("m", X1=130, X3=1), orders("b", X3=2)]
    for num_files, table in enumerate(
        ["rejected_files", "merged_files", "order_lines"], 1
    ):
        with failing_commits(table), pytest.raises(OSError):
            ingest.load_exports(
                warehouse, tree(*files[:num_files]), ORDERS, "incremental"
            )
    assert DeliveryTracker(warehouse, ORDERS).open_numbers() == range(1, 4)
    ingest.load_exports(warehouse, tree(*files), ORDERS, "incremental")
    assert collect_order_prices(warehouse) == [("X1", 130), ("X2", 7), ("X3", 2)]


def test_handles_listed_files_that_change_or_go_missing_temporarily(warehouse, tree):
    tracker = DeliveryTracker(warehouse, ORDERS)
    missing_file = orders("away", X4=4)
    tracker.take(tree(FIRST, missing_file, orders("a", X1=1)))
    modified_file = orders("a", day=2, X1=120)
    for files, extra_rows in [
        ((FIRST, modified_file), []),
        ((FIRST, modified_file, missing_file), [("X4", 4)]),
    ]:
        exports = ingest.load_exports(warehouse, tree(*files), ORDERS, "incremental")
        tracker.close(exports.verdicts)
        assert collect_order_prices(warehouse) == [("X1", 120), ("X2", 7), *extra_rows]


def test_two_incremental_loads_match_file_by_file_merge(spark, sample, tmp_path):
    tables, expected = read_inputs(sample), []
    files = tables["export_files"]
    stores = run_sql_definition("store_dimension", sample)
    for run_no in (1, 2):
        run_files = [
            f
            for f in files
            if (f["modified_at"] < datetime(2025, 4, 15)) == (run_no == 1)
        ]
        input_dir = write_inputs(
            tmp_path / str(run_no), **tables | {"export_files": run_files}
        )
        previous_tables, tables = tables, build_merged_inputs(input_dir)
        for layout in LAYOUTS:
            previous_counts = Counter(
                row["folder_id"] for row in previous_tables[layout.table]
            )
            loaded_files = load_files(input_dir, layout)
            for store in (row["folder_id"] for row in stores):
                store_files = [
                    file for file in loaded_files if file.listing["folder_id"] == store
                ]
                rows = [
                    row for row in tables[layout.table] if row["folder_id"] == store
                ]
                rejected = sum(file.verdict != "accepted" for file in store_files)
                added = sum(len(file.rows) for file in store_files)
                counts = (
                    len(store_files),
                    rejected,
                    previous_counts[store] + added - len(rows),
                    added,
                    len(rows),
                )
                amount = sum(row[layout.control_amount] or 0 for row in rows)
                expected.append((run_no, layout.kind, store, *counts, amount))
    assert sorted(loading.incremental_ingest(spark, sample).collect()) == sorted(
        expected
    )
