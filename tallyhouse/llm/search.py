"""Ranked lexical search with integer BM25 scores over impact-sorted posting lists.

The index is partitioned by document into size-bounded shards within the input partitions, so the
posting list of a very common term is spread across all tasks and indexing needs no shuffle. A
search fetches only the posting lists of its terms and finds each shard's top-k documents with the
no-random-access (NRA) algorithm. Each task tracks a score threshold per query, which allows
earlier termination on subsequent shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import rebatch_by_size, rebatch_by_key
from tallyhouse.llm.documents import map_texts, text_or_empty, select_texts
from tallyhouse.llm.nra import PostingLists
from tallyhouse.llm.postings import (
    POSTINGS_SCHEMA,
    DOC_LIST_TERM,
    Bm25,
    count_terms,
    index_shard,
    item_terms,
)
from tallyhouse.llm.words import counts_to_offsets
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_POSTINGS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: the posting lists of a corpus and its total document and term counts.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. All
    three fields are plain values, so an index can be persisted and reconstructed.
    """

    postings: DataFrame
    documents: int
    terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = 8 << 20
    ) -> "SearchIndex":
        """Index the full text of every document, in shards of about `shard_bytes` of text.

        Each row is a separate document, even if it is a duplicate or has no doc_id. Texts with no
        terms, including nulls, are neither counted nor matched. Other columns are ignored.
        """
        texts = select_texts(docs).drop("row_key")
        counts = map_texts(
            texts.select("text"), count_terms, "documents bigint, terms bigint"
        )
        num_docs, num_terms = (total or 0 for total in counts.groupBy().sum().first())

        def index_partition(batches: Iterable) -> Iterator:
            for batch_index, batch in enumerate(rebatch_by_size(batches, shard_bytes)):
                shard_id = batch["task"][0].as_py() << 32 | batch_index
                yield from index_shard(batch, shard_id, scoring, num_docs, num_terms)

        postings = map_texts(
            texts.withColumn("task", spark_partition_id()),
            index_partition,
            POSTINGS_SCHEMA,
        )
        return cls(stage(postings, "postings"), num_docs, num_terms)

    def search(
        self, items: DataFrame, count: int = 10, block_terms: int = 200_000
    ) -> DataFrame:
        """Return the top `count` documents per item as item_id, rank (1-based), doc_id and score.

        An item's query is the set of distinct terms in its full text. Rows with the same item_id,
        including null, form one item. Ties are broken by doc_id, nulls last. A score of 0 is not a
        hit, so an empty index or an item with no indexed terms returns no rows. Other columns are
        ignored. Any number of items is supported, in blocks of about `block_terms` terms.
        """
        texts = items.select(
            col("item_id").cast("bigint"), text_or_empty().alias("text")
        )
        query_terms = map_texts(
            texts, item_terms, "item_id bigint, term string"
        ).distinct()
        query_terms = stage(query_terms, "item-terms")
        doc_freqs = stage(
            self._frequencies(query_terms.select("term").distinct()), "frequencies"
        )
        num_blocks = query_terms.count() // block_terms + 1
        idf = floor(1000 * ln((2.0 * self.documents + 2) / (2 * col("df") + 1)))
        lookup_terms = (
            query_terms.groupBy(
                pmod(xxhash64("item_id"), lit(num_blocks)).alias("block"), "term"
            )
            .agg(collect_list(struct("item_id")).alias("items"))
            .join(
                doc_freqs.select("term", idf.alias("weight")).filter("weight > 0"),
                "term",
            )
        )
        spark = items.sparkSession
        doc_list_terms = (
            spark.range(num_blocks).toDF("block").withColumn("term", lit(DOC_LIST_TERM))
        )
        lookup_terms = stage(
            union_by_name([lookup_terms, doc_list_terms]), "wanted-terms"
        )

        estimated_postings = num_blocks * (doc_freqs.agg(F.sum("df")).first()[0] or 0)
        num_partitions = max(
            estimated_postings // _POSTINGS_PER_TASK,
            2 * spark.sparkContext.defaultParallelism,
        )
        posting_lists = lookup_join(self.postings, lookup_terms, ["term"]).repartition(
            num_partitions, "block", "shard"
        )
        hits = map_texts(
            posting_lists.sortWithinPartitions("block", "shard", "term"),
            partial(_search_shards, count=count),
            "item_id bigint, doc_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("item_id").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= count).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _frequencies(self, terms: DataFrame) -> DataFrame:
        """Return the document frequency of each given term that appears in the index."""
        shard_freqs = self.postings.select("term", size("docs").alias("df"))
        matched = lookup_join(shard_freqs, terms, ["term"], "left_semi")
        return matched.groupBy("term").agg(F.sum("df").alias("df"))


def _search_shards(batches: Iterable, count: int) -> Iterator:
    """Yield each shard's hits that meet this task's running top-`count` score threshold."""
    shards = rebatch_by_key(batches, "block", "shard")
    for _, block_shards in groupby(shards, lambda shard: shard["block"][0].as_py()):
        top_scores: dict[int | None, list[int]] = {}
        for shard in block_shards:
            yield _search_shard(shard.slice(0, 1), shard.slice(1), count, top_scores)


def _search_shard(
    doc_list: pa.RecordBatch, postings: pa.RecordBatch, count: int, top_scores: dict
) -> pa.RecordBatch:
    columns = postings["docs"], postings["impacts"], doc_list["impacts"]
    offsets = counts_to_offsets(postings["docs"].value_lengths().to_numpy())
    index = PostingLists(offsets, *(column.flatten().to_numpy() for column in columns))
    query_terms = pa.table(
        {
            "item_id": postings["items"].flatten().field("item_id"),
            "row": np.repeat(
                np.arange(len(postings)), postings["items"].value_lengths().to_numpy()
            ),
        }
    )
    queries = query_terms.group_by("item_id", use_threads=False).aggregate(
        [("row", "list")]
    )
    weights = postings["weight"].to_numpy()
    item_ids = []
    doc_indices = []
    scores = []
    for item_id, term_indices in zip(
        queries["item_id"].to_pylist(), queries["row_list"].to_numpy()
    ):
        previous_scores = top_scores.get(item_id, [1] * count)
        hits = index.best(
            term_indices, weights[term_indices], count, previous_scores[0]
        )
        top_scores[item_id] = sorted([*previous_scores, *hits.scores])[-count:]
        item_ids += [item_id] * len(hits.docs)
        doc_indices += hits.docs.tolist()
        scores += hits.scores.tolist()
    return pa.record_batch(
        {
            "item_id": pa.array(item_ids, "int64"),
            "doc_id": doc_list["doc_ids"]
            .flatten()
            .take(pa.array(doc_indices, "int64")),
            "score": pa.array(scores, "int64"),
        }
    )
