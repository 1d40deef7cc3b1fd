"""Test that merges and their checks avoid unnecessary reads and shuffles."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tallyhouse.jobs.merge import upsert
from tallyhouse.operators import bloom, wallet_pivot
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.keys import KeySet
from tallyhouse.operators.tallies import Tally
from tallyhouse.plans.context import Context
from tallyhouse.sources import footers
from tallyhouse.sources.books import ORDER_KEY
from tallyhouse.sources.tables import BUCKETS, Table
from tests.support.tables import assert_same_rows, run_sql_definition


def orders(spark, count: int, store_expr: str, version: int = 1):
    columns = (
        f"{store_expr} AS folder_id",
        "'k' || id AS order_number",
        "string(id % 3) AS month",
    )
    return spark.range(count).selectExpr(*columns, "id", f"{version} AS version")


def corrupt_parquet_data_pages(files: set[str]) -> None:
    """Simulate corruption by overwriting each Parquet file's data, leaving only its footer readable."""
    for path in (Path(urlparse(file).path) for file in files):
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    "max_words, most_passing", [(bloom.MAX_WORDS, 500), (10, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = orders(spark, 55_000, "'A'")
    bloom_filter = BloomFilter.of(df.filter("id < 5000").select(ORDER_KEY), 5000)
    candidates_df, excluded_df = bloom_filter.sift(df, ORDER_KEY)
    assert (
        excluded_df.filter("id < 5000").isEmpty()
        and bloom_filter.words.count() <= max_words
    )
    assert 55_000 - excluded_df.count() == candidates_df.count() <= 5000 + most_passing


def test_large_history_shuffles_only_candidate_matches(outgrown, capsys):
    history_df = orders(
        outgrown, 60_000, "if(id % 1000 = 7, NULL, 'store ' || id % 20)"
    )
    keys = KeySet.ignoring_case(orders(outgrown, 20_000, "'STORE 7'"), ORDER_KEY)
    unshuffled_df, shuffled_df = keys.apart_from(history_df)
    assert keys.among(history_df).count() == 980
    assert 60_000 - 980 - unshuffled_df.count() == shuffled_df.count() < 600
    unshuffled_df.explain()
    assert "partitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_single_store_upsert_reads_only_its_bucket(spark, tmp_path, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BUCKETS, "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = Table(session, str(tmp_path), "month", ["folder_id"])
    table.overwrite(orders(session, 400, "'store ' || id % 4"))
    store_bucket = (
        table.read().filter("folder_id = 'store 1'").select(table.bucket()).first()
    )
    other_files = set(table.read().inputFiles()) - set(
        table.read(store_bucket).inputFiles()
    )
    corrupt_parquet_data_pages(other_files)
    assert upsert(table, orders(session, 200, "'Store 1'", 2), ORDER_KEY) == (50, 200)
    assert dict(table.read(store_bucket).groupBy("version").count().collect()) == {
        1: 50,
        2: 200,
    }
    assert len(other_files) == 9 and other_files < set(table.read().inputFiles())


def test_column_max_is_read_from_parquet_footers(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path), "month")
    table.overwrite(orders(spark, 0, "'A'"))
    assert footers.get_column_max(table, "id") is None
    table.append(orders(spark, 9001, "'A'"))
    table.overwrite_partitions(orders(spark, 10, "'A'"), ["0"])
    corrupt_parquet_data_pages(set(table.read().inputFiles()))
    assert footers.get_column_max(table, "id") == 8999
    footers.read_max_from_footers(table, "id").explain("formatted")
    assert "PushedAggregation: [MAX(id)]" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_column_max_falls_back_to_scan_for_all_null_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "month")
    table.overwrite(
        orders(spark, 9, "'A'").withColumn("id", expr("if(month = '2', NULL, id)"))
    )
    assert footers.get_column_max(table, "id") == 7


def test_pivot_total_check_reads_wallet_once(spark, sample, caplog):
    ctx = Context(spark, sample)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    wallet_df = ctx.read("wallet_ledger")
    instrumented_df = wallet_df.mapInArrow(count_rows, wallet_df.schema)
    pivot_df = wallet_pivot.pivot_wallet_with_total_check(instrumented_df, ctx.labels)
    assert_same_rows(pivot_df, run_sql_definition("wallet_by_order", sample))
    assert rows_read.value == wallet_df.count() and "off by" not in caplog.text


@pytest.mark.parametrize(
    "fault",
    [{"order_income": "order_income + 1"}, {"folder_id": "'another store'"}],
    ids=["money is made up", "money changes its store"],
)
def test_pivot_store_total_mismatch_is_logged(
    spark, sample, monkeypatch, caplog, fault
):
    ctx = Context(spark, sample)
    original_pivot = wallet_pivot.wallet_by_order
    faulty_columns = {name: expr(value) for name, value in fault.items()}
    monkeypatch.setattr(
        wallet_pivot,
        "wallet_by_order",
        lambda *args: original_pivot(*args).withColumns(faulty_columns),
    )
    wallet_pivot.pivot_wallet_with_total_check(ctx.read("wallet_ledger"), ctx.labels)
    assert "the wallet pivot is off by" in caplog.text


def test_double_counted_tasks_do_not_log_mismatch(spark, sample, monkeypatch, caplog):
    monkeypatch.setattr(Tally, "agrees_with", lambda *_: False)
    ctx = Context(spark, sample)
    wallet_pivot.pivot_wallet_with_total_check(ctx.read("wallet_ledger"), ctx.labels)
    assert "off by" not in caplog.text
