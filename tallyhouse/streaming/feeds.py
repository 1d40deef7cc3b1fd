"""Shared streaming helpers for exactly-once micro-batch writes to warehouse tables.

Rows can arrive months late, so no watermark could safely evict state. The streams therefore keep
no state in Spark. The stored table holds the state, and each batch rewrites only the affected
parts. Each commit records its batch ID, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.books import Books
from tallyhouse.sources.layouts import LAYOUTS
from tallyhouse.sources.scratch import short_lived_scratch, stage
from tallyhouse.sources.tables import BatchId
from tallyhouse.sources.warehouse import Warehouse


def start_feed(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], object],
    trigger_interval: str | None,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that shrinks each micro-batch with `reduce_batch`, then calls `process_batch`.

    With a `trigger_interval`, such as '1 minute', the query keeps running; otherwise it processes
    the available data and stops. Either way, it resumes from the checkpoint for this feed name.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            process_batch(
                stage(reduce_batch(batch_df), name, warehouse.spark),
                BatchId(name, str(batch_id)),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{warehouse.root}/feeds/{name}")
        .trigger(**trigger)
        .start()
    )


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union the order line, income and wallet streams so that a single writer handles them all."""
    return union_by_name(
        [
            df.select(struct("*").alias(layout.table))
            for df, layout in zip(sources, LAYOUTS)
        ]
    )


def split_sources(batch_df: DataFrame) -> Books:
    """Split a micro-batch from `union_sources` back into one DataFrame per source."""
    table_names = (layout.table for layout in LAYOUTS)
    return Books.of(
        *(
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in table_names
        )
    )
