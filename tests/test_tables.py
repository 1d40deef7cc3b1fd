from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.jobs.ingest import adopt_table
from tallyhouse.jobs.merge import replace_periods, upsert
from tallyhouse.sources import scratch
from tallyhouse.sources.layouts import WALLET
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import BatchId, Table
from tests.support.tables import assert_same_rows, make_input_df


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), "report_month")


@pytest.fixture
def rows(spark):
    def make_df(*values: tuple):
        """Build a DataFrame from (folder_id, report_month, tag) tuples."""
        return spark.createDataFrame(
            list(values), "folder_id string, report_month string, tag int"
        )

    return make_df


def collect_tags(table: Table) -> list[int]:
    return sorted(row.tag for row in table.read().collect())


def test_overwrite_preserves_schema_and_null_partitions(table, rows):
    input_df = rows(("A", "202401", 1), ("A", None, 2), ("B", "000101", 3))
    table.overwrite(input_df)
    assert_same_rows(table.read(), input_df)
    assert table.read([None]).select("tag").collect() == [(2,)]
    table.overwrite(rows())
    assert table.read().dtypes == input_df.dtypes and collect_tags(table) == []


def test_skewed_partition_is_written_to_multiple_files(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(800, numPartitions=8)
    input_df = ids_df.selectExpr("id", "string(202401 + id % 2) AS report_month")
    table.overwrite(
        table.arrange(input_df, input_df.report_month == "202401"), arranged=True
    )
    assert len(table.read(["202401"]).inputFiles()) > 4
    assert len(table.read(["202402"]).inputFiles()) == 1
    assert_same_rows(table.read(), input_df)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_preserves_reader_snapshots_and_superseded_files(table, rows):
    table.overwrite(rows(("A", "202401", 1)))
    snapshot_df = table.read()
    table.overwrite(rows(("A", "202401", 2)))
    assert snapshot_df.select("tag").collect() == [(1,)] and collect_tags(table) == [2]
    (superseded_dir,) = table.superseded_folders()
    assert any(Path(superseded_dir).glob("*.parquet"))


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id, tag in [("0", 1), ("0", 2), ("1", 3)]:
        table.append(rows(("A", "202401", tag)), BatchId("feed", batch_id))
    assert collect_tags(table) == [1, 3]


def test_last_batch_id_is_preserved_by_compaction_and_reset_by_overwrite(table, rows):
    for n in range(3):
        table.append(rows(("A", "202401", n)), BatchId("feed", str(n)))
    table.compact()
    assert collect_tags(table) == [0, 1, 2] and len(table.read().inputFiles()) == 1
    assert table.has_applied(BatchId("feed", "2"))
    table.overwrite(rows())
    assert not table.has_applied(BatchId("feed", "2"))


def test_compaction_fails_on_conflict_with_concurrent_append(table, rows, monkeypatch):
    def save_with_concurrent_append(*args):
        Table._save(table, *args)
        Table(table.spark, table.path, table.partition_by).append(
            rows(("B", "202401", 2))
        )

    table.overwrite(rows(("A", "202401", 1)))
    monkeypatch.setattr(table, "_save", save_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another writer"):
        table.compact()
    assert collect_tags(table) == [1, 2]


def test_upsert_ignores_case_keeps_duplicates_and_never_matches_null_keys(table, rows):
    table.overwrite(
        rows(("ab", "202401", 1), ("ab", "202402", 2), ("ab ", "202401", 3))
    )
    table.append(rows((None, "202401", 4)))
    batch_df = rows(("AB", "202403", 5), ("AB", "202403", 5), (None, "202401", 6))
    assert upsert(table, batch_df, ["folder_id"]) == (2, 3)
    assert collect_tags(table) == [3, 4, 5, 5, 6]
    assert upsert(table, batch_df, ["folder_id"]) == (2, 3)
    assert collect_tags(table) == [3, 4, 5, 5, 6, 6]


def test_upsert_by_day_preserves_same_key_on_other_days(spark, table):
    def make_timestamped_df(*entries: tuple):
        values = [
            ("A", "202401", datetime(2024, 1, day, hour), tag)
            for day, hour, tag in entries
        ]
        schema = "folder_id string, report_month string, time timestamp_ntz, tag int"
        return spark.createDataFrame(values, schema)

    assert upsert(
        table, make_timestamped_df((1, 0, 1), (2, 0, 2)), ["folder_id"], "time"
    ) == (0, 2)
    assert upsert(table, make_timestamped_df((1, 23, 3)), ["folder_id"], "time") == (
        1,
        1,
    )
    assert collect_tags(table) == [2, 3]


def test_failed_commit_leaves_table_unchanged(table, rows, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    table.overwrite(rows(("A", "202401", 1), ("B", "202401", 2)))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Location, "create_text", fail_commit)
        upsert(table, rows(("A", "202401", 3)), ["folder_id"])
    assert collect_tags(table) == [1, 2]
    upsert(table, rows(("A", "202401", 3)), ["folder_id"])
    assert collect_tags(table) == [2, 3]


def test_replace_periods_does_not_rewrite_other_partitions(table, rows):
    table.overwrite(
        rows(*[(store, "202401", 1) for store in "ABa"], ("A", "202402", 2))
    )
    february_files = table.read(["202402"]).inputFiles()
    periods_df = rows(("A", "202401", 0), ("B", "202401", 0)).drop("tag")
    replace_periods(table, rows(("A", "202401", 3)), periods_df)
    assert_same_rows(
        table.read(), rows(("A", "202401", 3), ("a", "202401", 1), ("A", "202402", 2))
    )
    assert table.read(["202402"]).inputFiles() == february_files


def test_adopt_table_conforms_external_history_to_source_schema(strained, warehouse):
    history_df = make_input_df(strained, WALLET.table, [{"folder_id": "A"}]).selectExpr(
        "* EXCEPT (txn_seq, transaction_date, amount)",
        "TIMESTAMP '2024-02-01 06:00:00+07:00' AS transaction_date",
        "0.1D + 0.2D AS amount",
    )
    adopt_table(warehouse, history_df, WALLET)
    stored_df = warehouse.books().wallet.select(
        "month_wallet", "transaction_date", "amount"
    )
    expected = ("202401", datetime(2024, 1, 31, 23), Decimal("0.30"))
    assert stored_df.filter("txn_seq IS NOT NULL").collect() == [expected]


def test_staging_uses_checkpoint_dir_and_cleans_up_only_temporary_data(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    (tmp_path / "neighbour").write_text("not ours")
    retained_df = scratch.stage(session.range(1, numPartitions=1), "lasting")
    with scratch.short_lived_scratch(session):
        scratch.stage(retained_df, "passing")
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert retained_df.count() == 1 and (tmp_path / "neighbour").exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
