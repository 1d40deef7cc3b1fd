"""Streaming output must match the batch result regardless of arrival order or restarts."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.stores import with_store_attributes
from tallyhouse.plans.context import Context
from tallyhouse.plans.streams import stream_export_ingest
from tallyhouse.settings import DEFAULT_CALENDAR
from tallyhouse.sources.layouts import ORDERS, WALLET
from tallyhouse.sources.tables import BUCKETS, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import exports, settlement, wallet
from tests.support.exports import csv_bytes, make_export_file, make_export_grid
from tests.support.failures import failing_commits
from tests.support.plain_loader import load_files, merge_key
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    read_inputs,
)

DELIVERIES = 3

# Maps each output table to a function that starts its stream (given the warehouse, the landing
# context and the static config context) and the name of its reference SQL definition, if any.
STREAMS = {
    "wallet_movements": (
        lambda warehouse, landing, _: wallet.start_distinct_movements_stream(
            warehouse, landing.stream("wallet_ledger")
        ),
        "stream_wallet_dedupe",
    ),
    "wallet_daily": (
        lambda warehouse, landing, static: wallet.start_daily_totals_stream(
            warehouse, landing.stream("wallet_ledger"), static.labels
        ),
        "stream_wallet_daily",
    ),
    "unwithdrawn_balances": (
        lambda warehouse, landing, _: wallet.start_unwithdrawn_balances_stream(
            warehouse, landing.stream("wallet_ledger")
        ),
        "stream_unwithdrawn_balance",
    ),
    "order_states": (
        lambda warehouse, landing, _: settlement.start_order_states_stream(
            warehouse, landing.book_streams()
        ),
        "stream_order_settlement",
    ),
    "monthly_journal": (
        lambda warehouse, landing, static: settlement.start_monthly_journal_stream(
            warehouse,
            landing.book_streams(),
            static.stores,
            DEFAULT_CALENDAR.report_months,
        ),
        "stream_monthly_journal",
    ),
    "newest_order_lines": (
        lambda warehouse, landing, static: exports.start_order_exports_stream(
            warehouse, landing.stream("export_files"), static.stores
        ),
        None,
    ),
}


def get_latest_order_lines(input_dir: str) -> list[dict]:
    files = sorted(
        load_files(input_dir, ORDERS),
        key=lambda f: f.listing["modified_at"],
        reverse=True,
    )
    lines, seen_keys = [], set()
    for file in files:
        lines += [row for row in file.rows if merge_key(row, ORDERS) not in seen_keys]
        seen_keys |= {merge_key(row, ORDERS) for row in file.rows} - {None}
    return lines


def deliver_batch(source_dir: str, landing_dir: Path, batch_index: int) -> None:
    """Write one deterministic random split of each input table to the landing directory."""
    for name, rows in read_inputs(source_dir).items():
        random.Random(name).shuffle(rows)
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows[batch_index::DELIVERIES]),
            table_dir / f"{batch_index}.parquet",
        )


def make_late_record(table_name: str, input_dir: str) -> dict:
    store_id = min(
        row["folder_id"] for row in run_sql_definition("monthly_journal", input_dir)
    )
    if table_name == "export_files":
        lines = [{"order_number": "LATE", "order_creation_time": "2025-04-01"}]
        return make_export_file(
            f"raw/order/{store_id}/late.csv", csv_bytes(make_export_grid(ORDERS, lines))
        )
    credit = {
        "description": "Penghasilan dari pesanan",
        "order_number": "LATE",
        "amount": 5,
    }
    return credit | {
        "txn_seq": -1,
        "folder_id": store_id,
        "transaction_date": datetime(2025, 1, 9),
    }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tangled, tmp_path, name
):
    start_stream, sql_definition = STREAMS[name]
    spark = spark.newSession()
    spark.conf.set(BUCKETS, "5")
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_stream() -> None:
        start_stream(
            warehouse, Context(spark, str(landing_dir)), Context(spark, tangled)
        ).awaitTermination()

    deliver_batch(tangled, landing_dir, 0)
    run_stream()

    # Simulate a crash between the table commit and the checkpoint commit to force a batch replay.
    for commit_file in Path(warehouse.root).glob("feeds/*/commits/*"):
        commit_file.unlink()
    deliver_batch(tangled, landing_dir, 1)
    run_stream()

    # Fail before this table commits; other tables may already have committed the batch.
    deliver_batch(tangled, landing_dir, 2)
    with failing_commits(name), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()

    expected = (
        run_sql_definition(sql_definition, tangled)
        if sql_definition
        else get_latest_order_lines(tangled)
    )
    assert_same_rows(warehouse.table(name).read().select(*expected[0]), expected)

    # One late row or file should read and write only a single bucket of each table.
    source_table = "export_files" if name == "newest_order_lines" else "wallet_ledger"
    late_batch = make_arrow_table(
        source_table, [make_late_record(source_table, tangled)]
    )
    pq.write_table(late_batch, landing_dir / f"{source_table}.parquet" / "late.parquet")
    existing_buckets = set(Path(warehouse.root).rglob("bucket_no=*"))
    with patch.object(
        Table, "_load", autospec=True, side_effect=Table._load
    ) as load_spy:
        run_stream()
    read_buckets = {
        Path(path) for call in load_spy.call_args_list for path in call.args[2]
    } & existing_buckets
    written_buckets = set(Path(warehouse.root).rglob("bucket_no=*")) - existing_buckets
    assert (
        len({path.name for path in read_buckets | written_buckets})
        == 1
        < len({path.name for path in existing_buckets})
    )


def test_stream_writes_to_existing_source_table_with_store_attributes(
    spark, warehouse, sample
):
    context = Context(spark, sample)
    expected_df = with_store_attributes(context.books().wallet, context.stores).select(
        WALLET.stored_columns
    )
    warehouse.table(WALLET.table).overwrite(expected_df.limit(0))
    start_stream, _ = STREAMS["monthly_journal"]
    start_stream(warehouse, context, context).awaitTermination()
    assert_same_rows(warehouse.source(WALLET), expected_df)


def test_export_stream_returns_latest_order_lines_in_single_run(spark, sample):
    assert_same_rows(
        stream_export_ingest(spark, sample), get_latest_order_lines(sample)
    )
