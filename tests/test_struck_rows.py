"""Tests for soft deletes, which remove rows from a large table without rewriting its data files."""

import shutil
from pathlib import Path

import pytest

from tallyhouse.jobs import merge
from tallyhouse.jobs.merge import replace_periods, upsert
from tallyhouse.sources import footers
from tallyhouse.sources.books import ORDER_KEY
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import BUCKETS, Table
from tests.support.tables import assert_same_rows


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(merge, "_BYTES_WORTH_SPARING", 1, raising=False)


@pytest.fixture
def table(spark, tmp_path, large) -> Table:
    return create_table(spark, tmp_path / "a table")


def make_entries_df(spark, predicate: str = "true", version: int = 1):
    """Build and filter 300 orders spread evenly over 20 stores and three months (one null)."""
    df = spark.range(300, numPartitions=1).selectExpr(
        "'store ' || id % 20 AS folder_id",
        "'k' || id AS order_number",
        "nullif(string(202400 + id % 3), '202400') AS report_month",
        "id",
        f"{version} AS version",
    )
    return df.filter(predicate)


def create_table(spark, path: Path) -> Table:
    table = Table(spark, str(path), "report_month", ["folder_id"])
    table.overwrite(make_entries_df(spark), arranged=True)
    return table


def assert_replaced(table: Table, predicate: str) -> None:
    expected_df = make_entries_df(table.spark, f"NOT ({predicate})").union(
        make_entries_df(table.spark, predicate, 2)
    )
    assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize("buckets, broadcast_limit", [("1", "10m"), ("2", "-1")])
def test_small_upsert_across_all_partitions_keeps_existing_files(
    spark, tmp_path, large, buckets, broadcast_limit
):
    session = spark.newSession()
    session.conf.set(BUCKETS, buckets)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = create_table(session, tmp_path)
    snapshot_df = table.read()
    for _ in range(2):
        assert upsert(
            table, make_entries_df(session, "id IN (0, 4, 8)", 2), ORDER_KEY
        ) == (3, 3)
        assert_replaced(table, "id IN (0, 4, 8)")
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert_same_rows(snapshot_df, make_entries_df(session))


def test_replace_periods_does_not_rewrite_unchanged_store_months(spark, table):
    original_files = table.read().inputFiles()
    updates_df = make_entries_df(spark, "id % 60 = 1", 2)
    replace_periods(table, updates_df, make_entries_df(spark, "id IN (1, 2)"))
    assert_same_rows(
        table.read(), make_entries_df(spark, "id % 60 NOT IN (1, 2)").union(updates_df)
    )
    assert set(original_files) < set(table.read().inputFiles())


def test_partition_is_rewritten_when_soft_deletes_exceed_threshold(spark, table):
    upsert(table, make_entries_df(spark, "id < 45", 2), ORDER_KEY)
    assert set(table.struck_rows().values()) == {15}
    next_predicate = "id = 45 OR id > 270 AND id % 3 = 1"
    assert upsert(table, make_entries_df(spark, next_predicate, 2), ORDER_KEY) == (
        11,
        11,
    )
    assert table.struck_rows() == {(None, 0): 16, ("202401", 0): 0, ("202402", 0): 15}
    assert_replaced(table, f"id < 45 OR {next_predicate}")
    superseded_partitions = {Path(folder).name for folder in table.superseded_folders()}
    assert superseded_partitions == {"report_month=202401"}


def test_soft_deletes_are_capped_and_cleared_by_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "_MAX_STRUCK_ROWS", 5)
    assert upsert(table, make_entries_df(spark, "id < 6", 2), ORDER_KEY) == (6, 6)
    assert sorted(table.struck_rows().values()) == [0, 2, 2]
    assert_replaced(table, "id < 6")
    table.compact()
    assert not any(table.struck_rows().values())
    assert_replaced(table, "id < 6")


def test_failed_commit_does_not_soft_delete_rows(spark, table, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Location, "create_text", fail_commit)
        upsert(table, make_entries_df(spark, "id = 1", 2), ORDER_KEY)
    assert_same_rows(table.read(), make_entries_df(spark))
    upsert(table, make_entries_df(spark, "id = 1", 2), ORDER_KEY)
    assert_replaced(table, "id = 1")


def test_compaction_does_not_restore_concurrently_deleted_rows(
    spark, table, monkeypatch
):
    def save_with_concurrent_delete(*args):
        Table._save(table, *args)
        concurrent_writer = Table(
            spark, table.path, table.partition_by, table.bucket_by
        )
        replace_periods(
            concurrent_writer,
            make_entries_df(spark, "false"),
            make_entries_df(spark, "id = 1"),
        )

    monkeypatch.setattr(table, "_save", save_with_concurrent_delete)
    with pytest.raises(RuntimeError, match="another writer"):
        table.compact()
    assert_same_rows(table.read(), make_entries_df(spark, "id % 60 != 1"))


def test_copy_of_unpartitioned_table_preserves_soft_deletes(spark, tmp_path, large):
    table = Table(spark, f"{tmp_path}/first")
    table.overwrite(make_entries_df(spark))
    upsert(table, make_entries_df(spark, "id = 7", 2), ORDER_KEY)
    copied_table = Table(spark, shutil.copytree(table.path, f"{tmp_path}/second"))
    assert copied_table.struck_rows() == {(None, 0): 1}
    assert_replaced(copied_table, "id = 7")


def test_column_max_excludes_soft_deleted_rows(spark, table):
    for delete_predicate, expected_max in [("id = 299", 298), ("id > 296", 296)]:
        upsert(
            table,
            make_entries_df(spark, "false"),
            ORDER_KEY,
            replacing=make_entries_df(spark, delete_predicate),
        )
        assert (
            any(table.struck_rows().values())
            and footers.get_column_max(table, "id") == expected_max
        )
