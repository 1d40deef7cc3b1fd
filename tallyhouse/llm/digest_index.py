"""Exact deduplication against a persistent index of the texts seen so far."""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    translate,
    try_divide,
    unhex,
    when,
)

from tallyhouse.llm.documents import filter_by_verdicts, select_texts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.storage import Location

_SMALLEST_ID = -(2**63)
TEXTS_PER_BUCKET = 20_000_000
_ROOM_TO_GROW = 4


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text with A-Z lowercased. `lower` is a fast path for pure ASCII."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(text) == length(text)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(lowercased), 256))


class DigestIndex:
    """A single-writer, append-only table of (digest, keep_id), bucketed and sorted by digest.

    The index is never shuffled or rewritten: each batch is repartitioned to match its buckets and
    sort-merge joined against them, and only new digests are appended. Ingestion is idempotent:
    retrying a batch, e.g. after a failure, appends only what is missing and returns the same
    results. `buckets` applies only when the first batch creates the index; allow one bucket per 20
    million expected texts. The default is sized for four times the first batch, with at least one
    bucket per shuffle partition.

    Texts of any length are duplicates if they differ only in the case of A-Z; null counts as empty.
    Within a batch, the largest doc_id is kept (null sorts lowest), and exactly one copy of a
    repeated row is kept. Other columns are ignored, and an empty batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self._layout = Location(spark, f"{path}/buckets")
        self.buckets = (
            int(self._layout.read_text()) if self._layout.is_file() else buckets
        )

    def admit(self, docs: DataFrame, installments: int = 1) -> DataFrame:
        """Ingest a batch. Return doc_id, row_key, keep_id, group_size, kept, text_sha256 per row.

        An already indexed text retains its existing keep_id. group_size counts only this batch's
        rows. A large batch can be written in several `installments` (doc_id ranges, highest
        first), so that a failure loses only the one in progress. Each is aggregated separately and
        skips the texts indexed by an earlier one, so the result is the same.
        """
        digests = select_texts(docs).select(
            "doc_id",
            "row_key",
            text_digest(col("text")).alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
        rows = stage(digests, "digests")
        self._settle_buckets(rows)
        groups = rows.groupBy(
            _doc_id_range_index(rows, installments).alias("installment"), "digest"
        ).agg(
            F.max("doc_id").alias("last_id"),
            max_by("row_no", coalesce("doc_id", lit(_SMALLEST_ID))).alias("last_row"),
            F.count("*").alias("copies"),
        )
        groups = stage(groups, "digest-groups")
        totals = (
            self._bucketed(groups)
            .groupBy("digest")
            .agg(
                min_by("last_row", "installment").alias("last_row"),
                F.sum("copies").alias("group_size"),
            )
        )
        with self._table() as table:
            for installment in range(installments):
                installment_groups = groups.filter(col("installment") == installment)
                self._unseen(installment_groups, table).write.insertInto(table)
            indexed = totals.join(self.spark.table(table).hint("merge"), "digest")
            keep_id_lookup = stage(indexed, "keepers")
        return lookup_join(rows, keep_id_lookup, ["digest"]).selectExpr(
            "doc_id",
            "row_key",
            "keep_id",
            "group_size",
            "row_no = last_row AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def new_documents(self, docs: DataFrame, installments: int = 1) -> DataFrame:
        """Ingest a batch and return its deduplicated rows with all their columns."""
        return filter_by_verdicts(docs, self.admit(docs, installments), once=True)

    def _settle_buckets(self, batch: DataFrame) -> None:
        if not self._layout.is_file():
            required_buckets = -(-batch.count() * _ROOM_TO_GROW // TEXTS_PER_BUCKET)
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            self._layout.create_text(
                str(self.buckets or max(required_buckets, shuffle_partitions))
            )
        self.buckets = int(self._layout.read_text())

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as a table, as Spark only gets bucketing from its catalog.

        The table is external, so dropping it deletes no files.
        """
        name = f"digest_index_{uuid4().hex}"
        location = f"{self.path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, "digest")

    def _unseen(self, groups: DataFrame, table: str) -> DataFrame:
        candidates = self._bucketed(groups.select("digest", "last_id"))
        return candidates.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )


def _doc_id_range_index(rows: DataFrame, count: int) -> Column:
    """Bin rows into `count` equal-width doc_id ranges: 0 is the highest, nulls go in the last."""
    if count == 1:
        return lit(0)
    min_id, max_id = (
        float(bound or 0)
        for bound in rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    fraction_from_max = try_divide(max_id - col("doc_id"), lit(max_id - min_id))
    return least(floor(fraction_from_max * count), lit(count - 1))
