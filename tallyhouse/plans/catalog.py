"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    accounting,
    audits,
    estimates,
    files,
    journals,
    loading,
    operations,
    sheets,
    streams,
    wallet,
)

Query = Callable[[SparkSession, str], DataFrame]


def build_catalog() -> dict[str, Query]:
    ingestion_modules = (files, loading, sheets)
    bookkeeping_modules = (wallet, journals, accounting, operations)
    return {
        name: member
        for module in (
            *ingestion_modules,
            *bookkeeping_modules,
            audits,
            estimates,
            streams,
        )
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
