"""Reads input tables from a folder, each stored as a Parquet file or folder named NAME.parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.books import Books
from tallyhouse.sources.layouts import LAYOUTS
from tallyhouse.sources.storage import Location

SCHEMAS = {
    **{layout.table: layout.schema for layout in LAYOUTS},
    "export_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "remote_files": (
        "file_id bigint, folder_path string, file_name string, trashed boolean, "
        "modified_epoch bigint"
    ),
    "sheet_rows": "sheet_id bigint, row_no int, kind string, folder_id string, cells array<string>",
    "store_config": "slot_no bigint, store_json string",
    "wallet_rules": (
        "rule_no bigint, phrase string, simple_label string, english_label string, "
        "database_label string"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """Input table reader. `files_per_batch` caps new files per micro-batch; None means no limit."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def books(self) -> Books:
        return Books.of(*(self.read(layout.table) for layout in LAYOUTS))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new Parquet files as they land in its folder."""
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file stream source accepts a folder or a glob, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def book_streams(self) -> Books:
        return Books.of(*(self.stream(layout.table) for layout in LAYOUTS))

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
