"""Write-ahead log for scheduled loads.

The result of a merge depends on how files are batched: a later batch replaces an order, whereas two
files in the same batch both keep their rows. A run therefore logs its files as a numbered delivery
before reading any of them, and closes the delivery only after all downstream work has finished. A
restart replays the open deliveries one at a time, before any newer files, so the tables end up in
the same state as after an uninterrupted run.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.validation import (
    FILE_VERSION_KEY,
    CheckedExports,
    ExportTree,
    join_on_file_version,
)
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.tables import BatchId
from tallyhouse.sources.warehouse import Warehouse

_LISTED, _CLOSED = "pending_files", "loaded_files"


@dataclass(frozen=True)
class DeliveryTracker:
    """Tracks the deliveries of one export kind. Not safe for concurrent runs.

    pending_files holds the files of the latest deliveries, and loaded_files the fully processed
    files. Each commit also records that table's latest delivery number, so every step is one write.
    """

    warehouse: Warehouse
    layout: Layout

    def open_numbers(self) -> range:
        return range(self._reached(_CLOSED) + 1, self._reached(_LISTED) + 1)

    def take(self, tree: ExportTree) -> CheckedExports:
        """Register the tree's new files as a delivery, then validate the files of all open deliveries.

        The validation results include each file's `delivery` number. A pending file is dropped if it
        no longer exists, and treated as new if it has changed. The tree's file limit applies only to
        new files.
        """
        kind = self.layout.kind
        pending_table = self.warehouse.table(_LISTED)
        loaded_table = self.warehouse.table(_CLOSED)
        open_deliveries = self.open_numbers()
        pending_dfs, replay_dfs = [], []
        if open_deliveries:
            pending_dfs.append(
                pending_table.read([kind]).filter(
                    col("delivery") >= open_deliveries.start
                )
            )
            current_files = replace(tree, files_per_folder=None, loaded=None).pick(
                self.layout
            )
            replay_dfs.append(
                join_on_file_version(
                    current_files, pending_dfs[0].drop("kind"), "inner"
                )
            )
        known_dfs = pending_dfs + (
            [loaded_table.read([kind])] if loaded_table.exists() else []
        )
        new_files = replace(
            tree, loaded=union_by_name(known_dfs) if known_dfs else None
        ).pick(self.layout)
        new_files = new_files.withColumn("delivery", lit(open_deliveries.stop))
        if not new_files.isEmpty():
            all_pending = union_by_name(
                [new_files.select("kind", "delivery", *FILE_VERSION_KEY), *pending_dfs]
            )
            pending_table.overwrite_partitions(
                all_pending, [kind], BatchId(kind, str(open_deliveries.stop))
            )
        return tree.check(self.layout, union_by_name([new_files, *replay_dfs]))

    def close(self, loaded_files: DataFrame) -> None:
        """Close all open deliveries. Any of their files not in `loaded_files` count as new again."""
        if batch_id := self._closing():
            self.warehouse.table(_CLOSED).append(
                loaded_files.select("kind", *FILE_VERSION_KEY), batch_id
            )

    def forget(self) -> None:
        """Reset the load history so that all files count as new, for when a source table is rebuilt."""
        loaded_table, pending_table = map(self.warehouse.table, (_CLOSED, _LISTED))
        if loaded_table.exists() or pending_table.exists():
            empty_df = (
                (loaded_table if loaded_table.exists() else pending_table)
                .read([])
                .select("kind", *FILE_VERSION_KEY)
            )
            loaded_table.overwrite_partitions(
                empty_df, [self.layout.kind], self._closing()
            )

    def _closing(self) -> BatchId | None:
        open_deliveries = self.open_numbers()
        return (
            BatchId(self.layout.kind, str(open_deliveries[-1]))
            if open_deliveries
            else None
        )

    def _reached(self, table_name: str) -> int:
        return int(self.warehouse.table(table_name).last_batch(self.layout.kind) or 0)
