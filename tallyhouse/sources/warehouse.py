"""Access to the tables stored under the warehouse root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.books import ORDER_KEY, Books
from tallyhouse.sources.layouts import LAYOUTS, Layout
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Partitions, Table, empty_dataframe

# Partition column for each table. No table is partitioned by store: the number of stores is
# unbounded, and most of them would produce very small files.
PARTITION_COLUMNS = {
    **{layout.table: layout.month for layout in LAYOUTS},
    "order_journal": "month_order",
    "order_journal_wide": "month_order",
    "monthly_journal": "report_month",
    "journal_report": "report_month",
    "journal_dashboard": "report_month",
    "mirror_plan": None,
    "pending_files": "kind",
    "loaded_files": "kind",
    "merged_files": "kind",
    "rejected_files": "kind",
    "rejected_sheets": "kind",
    "skipped_periods": None,
    "run_log": None,
    "newest_order_lines": "month_order",
    "wallet_movements": "month_wallet",
    "wallet_daily": "month_wallet",
    "order_states": "first_month",
    "open_movements": "month_wallet",
    "unwithdrawn_balances": None,
}
# Bucket columns for tables that are updated a few keys at a time.
BUCKET_COLUMNS = {
    **{
        name: ["folder_id"]
        for name, column in PARTITION_COLUMNS.items()
        if "month" in (column or "")
    },
    "unwithdrawn_balances": ["folder_id"],
    "order_states": ORDER_KEY,
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            PARTITION_COLUMNS[name],
            BUCKET_COLUMNS.get(name, ()),
        )

    def stored_tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        names = (
            name
            for name in Location(self.spark, self.root).names()
            if name in PARTITION_COLUMNS
        )
        return {name: table for name in names if (table := self.table(name)).exists()}

    def source(self, layout: Layout, partitions: Partitions = None) -> DataFrame:
        """Read a source table, or return an empty DataFrame if it has never been loaded."""
        table = self.table(layout.table)
        if table.exists():
            return table.read(partitions)
        added_columns_ddl = "".join(f"{name} string, " for name in layout.added_columns)
        return empty_dataframe(
            self.spark, StructType.fromDDL(added_columns_ddl + layout.schema)
        )

    def books(self) -> Books:
        return Books(*map(self.source, LAYOUTS))

    def sql(self, query: str, parameters: dict | None = None) -> DataFrame:
        """Register each stored table as a temporary view of the same name and run the query.

        Parameters use the :name syntax and are bound as values, never interpolated as SQL.
        """
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)
