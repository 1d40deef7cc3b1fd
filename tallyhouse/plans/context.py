"""Shared context for the predefined queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.concurrency import locked_cached_property
from tallyhouse.operators.bookkeeping import BookkeepingPipeline
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.stores import store_dimension
from tallyhouse.operators.validation import ExportTree
from tallyhouse.settings import MAX_FILES_PER_FOLDER, Calendar
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.warehouse import Warehouse


class Context(Inputs):
    """An input folder with its lazily loaded configuration and a new scratch warehouse for output."""

    @locked_cached_property
    def stores(self) -> DataFrame:
        return store_dimension(self.read("store_config"))

    @locked_cached_property
    def labels(self) -> RuleBook:
        return RuleBook.load(self.read("wallet_rules"))

    @locked_cached_property
    def exports(self) -> ExportTree:
        return ExportTree(self.read("export_files"), self.stores, MAX_FILES_PER_FOLDER)

    @locked_cached_property
    def all_exports(self) -> ExportTree:
        """Same as `exports`, but without the per-folder file limit."""
        return ExportTree(self.read("export_files"), self.stores)

    @locked_cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def bookkeeping(
        self, calendar: Calendar, without: Collection[str] = ()
    ) -> BookkeepingPipeline:
        return BookkeepingPipeline(self.books(), self.stores, calendar, without)
