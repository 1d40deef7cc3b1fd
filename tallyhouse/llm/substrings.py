"""Remove passages that already appear in an earlier document, using an FM-index per shard.

Comparing every document with every shard would be quadratic, so text is shuffled only to shards
where it may match. Each word window has an anchor (minimizer), the minimum hash of its shorter
n-grams, and is routed to the shard of the document where that anchor first occurs. Identical
windows are therefore always co-located, adjacent windows are mostly shuffled as one passage, and
windows whose anchor is in no other document are not shuffled at all. Each shard indexes its
distinct passages, queries the index with its passages, and reports where the matching statistics
reach the window width. Hashes are used only for routing; the index compares actual words.

Windows with a hot anchor would overload a single shard, so they are routed to their own document's
shard instead, where nearly all of them match an earlier document. The unmatched ones, from at most
one document per shard, are then repartitioned by window hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.documents import (
    map_texts,
    estimate_partition_count,
    release_memory,
    select_texts,
)
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.repeats import find_repeated_fingerprints
from tallyhouse.llm.words import (
    TokenizedTexts,
    concat_ranges,
    find_run_starts,
    splitmix64,
    split_batches,
)

_WINDOWS_PER_PASSAGE = 64
# Words `start` to `end` of a document: a passage to search, or a duplicate span if text is null.
# `version` distinguishes texts with the same doc_id. `crowded` flags a hot anchor, meaning that
# other shards also contain the span's words.
_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(["version", "start", "end", "shard"], pa.int32())
    | {"crowded": pa.bool_(), "text": pa.string()}
)


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 13, crowd: int = 2048, fan_in: int = 4096
) -> DataFrame:
    """Remove every run of `width` words that also appears in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_words, n_removed, removed (half-open ranges of 0-based
    word positions) and text (the remaining words, joined by single spaces). Matching uses the
    original texts. `crowd` (the hot-key threshold) and `fan_in` limit how many copies of a passage
    are sent to one shard, and never affect the result.

    Null and empty texts have no words, and long texts are never truncated. Rows with the same
    doc_id, including duplicate rows, are not deduplicated against each other. Rows with a null
    doc_id are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or crowd < 2 or fan_in < 2:
        raise ValueError(
            "the width must be at least 1, and crowd and fan_in at least 2"
        )
    texts = select_texts(docs)
    keyed_texts = texts.filter("doc_id IS NOT NULL")
    shards = estimate_partition_count(keyed_texts)
    anchors = find_repeated_fingerprints(
        keyed_texts, partial(_fingerprint_anchors, width=width), shards, crowd
    )
    # Pack the anchor's position, 31 bits of its shard key and its hot-key flag into one bigint.
    route = expr(
        "shiftleft(bigint(place), 32) + (home & 2147483647L) * 2 + int(crowded)"
    )
    routes = (
        anchors.filter("elsewhere")
        .groupBy("doc_id")
        .agg(collect_set(route).alias("routes"))
    )
    split_passages = partial(_split_into_passages, width=width, shards=shards)
    schema = from_arrow_schema(_SPAN_SCHEMA)

    def run_search_round(spans: DataFrame, is_last_round: bool) -> DataFrame:
        def process_shard(shard: pa.Table) -> pa.Table:
            result = _search_shard(shard, width, is_last_round)
            release_memory()
            return result

        return spans.groupBy("shard").applyInArrow(process_shard, schema)

    num_salts = shards
    spans = run_search_round(
        map_texts(keyed_texts.join(routes, "doc_id"), split_passages, schema),
        is_last_round=num_salts == 1,
    )
    while num_salts > 1:
        num_salts = -(-num_salts // fan_in)
        resharded = spans.withColumn("shard", _next_shard(num_salts, shards))
        spans = run_search_round(resharded, is_last_round=num_salts == 1)

    duplicate_spans = spans.groupBy("doc_id").agg(
        collect_list(struct("version", "start", "end")).alias("found")
    )
    texts_with_spans = keyed_texts.join(duplicate_spans, "doc_id", "left")
    return map_texts(
        texts_with_spans.unionByName(
            texts.filter("doc_id IS NULL"), allowMissingColumns=True
        ),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, text string",
    )


def _next_shard(num_salts: int, shards: int) -> Column:
    """Route each unmatched window to at most `num_salts` shards; matched spans keep their shard."""
    salt = pmod(xxhash64("doc_id"), lit(num_salts))
    window_shard = pmod(xxhash64("text", salt), lit(shards)).cast("int")
    return when(col("text").isNull(), col("shard")).otherwise(window_shard)


class _Passages:
    """Runs of consecutive windows with the same row index and label."""

    def __init__(self, windows: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        run_starts = find_run_starts(windows - np.arange(len(windows)), rows, labels)
        chunk_counts = -(
            -np.diff(run_starts, append=len(windows)) // _WINDOWS_PER_PASSAGE
        )
        chunk_starts = (
            np.repeat(run_starts, chunk_counts)
            + concat_ranges(0, chunk_counts) * _WINDOWS_PER_PASSAGE
        )
        self.starts = windows[chunk_starts]
        self.rows = rows[chunk_starts]
        self.labels = labels[chunk_starts]
        self.windows = np.diff(chunk_starts, append=len(windows))

    @classmethod
    def by_anchor(cls, words: TokenizedTexts, width: int) -> "_Passages":
        ngram_size = width // 2 + 1
        ngram_hashes = words.gram_hashes(ngram_size)
        anchors = ngram_hashes.copy()
        for offset in range(1, width - ngram_size + 1):
            np.minimum(anchors[:-offset], ngram_hashes[offset:], out=anchors[:-offset])
        windows, rows = words.windows(width)
        return cls(windows, rows, anchors[windows])


def _fingerprint_anchors(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    passages = _Passages.by_anchor(TokenizedTexts(texts), width)
    return (
        splitmix64(passages.labels),
        passages.rows,
        concat_ranges(0, np.bincount(passages.rows)),
    )


def _get_row_versions(batch: pa.RecordBatch) -> np.ndarray:
    return batch["row_key"].to_numpy().astype(np.int32)


def _split_into_passages(batches: Iterable, width: int, shards: int) -> Iterator:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        passages = _Passages.by_anchor(words, width)
        row_offsets = np.searchsorted(passages.rows, np.arange(len(batch) + 1))
        rows = pc.list_parent_indices(batch["routes"]).to_numpy()
        routes = batch["routes"].flatten().to_numpy()
        passage_indices = row_offsets[rows] + (routes >> 32)
        # An out-of-range position belongs to another text with the same doc_id.
        valid = np.flatnonzero(passage_indices < row_offsets[rows + 1])
        valid = valid[np.lexsort((routes[valid], rows[valid]))]
        window_counts = passages.windows[passage_indices[valid]]
        passages = _Passages(
            concat_ranges(passages.starts[passage_indices[valid]], window_counts),
            np.repeat(rows[valid], window_counts),
            np.repeat(routes[valid] & 0xFFFFFFFF, window_counts),
        )
        rows = passages.rows
        lengths = passages.windows + width - 1
        positions = passages.starts - words.first[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "version": _get_row_versions(batch)[rows],
                "start": positions,
                "end": positions + lengths,
                "shard": (passages.labels >> 1) % shards,
                "crowded": passages.labels & 1 == 1,
                "text": words.joined(concat_ranges(passages.starts, lengths), lengths),
            }
        ).cast(_SPAN_SCHEMA)


def _search_shard(shard: pa.Table, width: int, is_last_round: bool) -> pa.Table:
    """Return the shard's duplicate spans and, before the last round, its unmatched hot windows."""
    results = [shard.filter(shard["text"].is_null()).cast(_SPAN_SCHEMA)]
    passages = shard.filter(shard["text"].is_valid())
    if not len(passages):
        return results[0]
    doc_ids = passages["doc_id"].to_numpy()
    encoded = passages["text"].combine_chunks().dictionary_encode()
    words = TokenizedTexts(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(words.counts), doc_ids.max())
    max_doc_ids = np.full(len(words.counts), doc_ids.min())
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    np.maximum.at(max_doc_ids, text_ids, doc_ids)

    vocabulary = words.take(np.arange(len(words.starts))).dictionary_encode()
    token_ids = vocabulary.indices.to_numpy() + 1
    index = FMIndex(token_ids, words.counts, min_doc_ids, len(vocabulary.dictionary))
    # All documents with a passage, except the first, get the same result and can share one query.
    queries = (
        (np.arange(len(min_doc_ids)), min_doc_ids),
        (np.flatnonzero(max_doc_ids > min_doc_ids), max_doc_ids),
    )
    match_masks = np.stack(
        [
            _mark_matched_windows(
                index,
                token_ids,
                words.first[indices],
                words.first[indices + 1],
                ids[indices],
                width,
            )
            for indices, ids in queries
        ]
    )

    window_counts = words.counts[text_ids] - width + 1
    windows = concat_ranges(words.first[text_ids], window_counts)
    positions = concat_ranges(passages["start"].to_numpy(), window_counts)
    rows = np.repeat(np.arange(len(passages)), window_counts)
    matched = match_masks[(doc_ids > min_doc_ids[text_ids]).astype(int)[rows], windows]

    def build_spans(
        window_indices: np.ndarray, lengths: np.ndarray, text: pa.Array
    ) -> pa.Table:
        source_rows = passages.drop_columns("text").take(rows[window_indices])
        overrides = {
            "start": positions[window_indices],
            "end": positions[window_indices] + lengths,
            "text": text,
        }
        return pa.table(
            dict(zip(source_rows.column_names, source_rows.columns)) | overrides
        ).cast(_SPAN_SCHEMA)

    run_starts = find_run_starts(rows, matched)
    lengths = (np.diff(run_starts, append=len(rows)) + width - 1)[matched[run_starts]]
    results.append(
        build_spans(run_starts[matched[run_starts]], lengths, pa.nulls(len(lengths)))
    )
    if not is_last_round:
        unmatched_hot = np.flatnonzero(~matched & passages["crowded"].to_numpy()[rows])
        lengths = np.full(len(unmatched_hot), width)
        text = words.joined(concat_ranges(windows[unmatched_hot], lengths), lengths)
        results.append(build_spans(unmatched_hot, lengths, text))
    return pa.concat_tables(results)


def _mark_matched_windows(
    index: FMIndex,
    token_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask marking the first word of each window that appears in an earlier document.

    One backward search from the end of a passage resolves all windows within its match. Each
    remaining window is searched individually.
    """
    match_lengths = index.matching_statistics(token_ids, starts, ends, doc_ids)
    resolved_counts = np.maximum(match_lengths - width + 1, 0)
    matched = np.zeros(len(token_ids), bool)
    matched[concat_ranges(ends - match_lengths, resolved_counts)] = True
    remaining_counts = ends - starts - width + 1 - np.maximum(resolved_counts, 1)
    windows = concat_ranges(starts, remaining_counts)
    query_doc_ids = np.repeat(doc_ids, remaining_counts)
    matched[windows] = (
        index.matching_statistics(token_ids, windows, windows + width, query_doc_ids)
        == width
    )
    return matched


def _remove_spans(batches: Iterable) -> Iterator:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        rows = pc.list_parent_indices(batch["found"]).to_numpy()
        version, start, end = (
            field.to_numpy() for field in batch["found"].flatten().flatten()
        )
        same_version = version == _get_row_versions(batch)[rows]
        removed = words.covered(
            (words.first[rows] + start)[same_version],
            (words.first[rows] + end)[same_version],
        )

        word_rows = words.text_numbers()
        run_starts = find_run_starts(word_rows, removed)
        lengths = np.diff(run_starts, append=len(word_rows))[removed[run_starts]]
        run_starts = run_starts[removed[run_starts]]
        positions = run_starts - words.first[word_rows[run_starts]]
        spans = pa.StructArray.from_arrays(
            [positions, positions + lengths], ["start", "end"]
        )
        n_removed = np.bincount(word_rows[removed], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(run_starts, words.first), spans
                ),
                "text": words.joined(
                    np.flatnonzero(~removed), words.counts - n_removed
                ),
            }
        )
