"""Builds the impact-sorted posting lists of one shard from a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import rebatch_by_size, chunk_long_texts
from tallyhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    to_byte_buffer,
    find_run_starts,
    split_batches,
)

# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Sentinel term, never found in a text, under which a shard stores its doc_ids and minimum impacts.
DOC_LIST_TERM = ""
POSTINGS_SCHEMA = "shard bigint, term string, docs array<int>, impacts array<int>, doc_ids array<bigint>"
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term saturation k1 in tenths, and length normalisation b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute impacts, in millionths of the term weight, from term frequencies and length norms."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        ).astype(np.int32)

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Compute length norms: 100 for a document of average length, and more for longer ones."""
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)


class TermCounts(NamedTuple):
    """Sparse term frequencies per (term, row) pair. `terms` holds indices into `vocabulary`."""

    vocabulary: pa.Array
    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def term_counts(batch: pa.RecordBatch) -> TermCounts:
    """Count each term in each row of a batch. Long texts are processed in chunks."""
    indexed_batch = pa.record_batch(
        {"row": np.arange(len(batch)), "text": batch["text"]}
    )
    terms, rows, counts = [], [], []
    for chunk in rebatch_by_size(
        chunk_long_texts(indexed_batch, _SEPARATORS, _CHUNK_BYTES), _CHUNK_BYTES
    ):
        words = TokenizedTexts(pc.ascii_lower(chunk["text"]), _SEPARATORS)
        encoded = words.take(np.arange(len(words.starts))).dictionary_encode()
        row_indices = np.repeat(chunk["row"].to_numpy(), words.counts)
        pairs, pair_counts = np.unique(
            row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        terms.append(
            pa.DictionaryArray.from_arrays(pairs.astype(np.int32), encoded.dictionary)
        )
        rows.append(pairs >> 32)
        counts.append(pair_counts)
    terms = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
    pairs = terms.indices.to_numpy().astype(np.int64) << 32 | np.concatenate(rows)
    order = np.argsort(pairs)
    starts = find_run_starts(pairs := pairs[order])
    pairs = pairs[starts]
    counts = np.add.reduceat(np.concatenate(counts)[order], starts)
    vocabulary = terms.dictionary.cast(pa.binary()).view(pa.string())
    return TermCounts(vocabulary, pairs >> 32, pairs.astype(np.int32), counts)


def count_terms(batches: Iterable) -> Iterator:
    """Yield, per batch, the number of texts with at least one term and the total term occurrences."""
    term_byte_table = bytes(byte not in _SEPARATORS for byte in range(256))
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        in_term = np.frombuffer(data.tobytes().translate(term_byte_table) + b"\0", bool)
        prev_in_term = np.roll(in_term, 1)
        prev_in_term[offsets] = False
        doc_lengths = np.diff(
            np.searchsorted(np.flatnonzero(in_term & ~prev_in_term), offsets)
        )
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}
        )


def item_terms(batches: Iterable) -> Iterator:
    """Yield (item_id, term) for each distinct term of each row."""
    for batch in split_batches(batches):
        vocabulary, term_ids, rows, _ = term_counts(batch)
        yield batch.select(["item_id"]).take(rows).append_column(
            "term", vocabulary.take(term_ids)
        )


def index_shard(
    batch: pa.RecordBatch, shard: int, scoring: Bm25, num_docs: int, total_terms: int
) -> Iterator:
    """Yield the shard's document list and posting lists. Documents are numbered in tie-break order."""
    batch = batch.sort_by("doc_id")
    vocabulary, term_ids, doc_indices, term_freqs = term_counts(batch)
    if not len(term_ids):
        return
    norms = scoring.norms(
        np.bincount(doc_indices, term_freqs, len(batch)).astype(np.int64),
        num_docs,
        total_terms,
    )
    impacts = scoring.impacts(term_freqs, norms[doc_indices])
    order = np.argsort((term_ids << 32) - impacts, kind="stable")

    def build_batch(
        terms: pa.Array, offsets: np.ndarray, **list_values: np.ndarray
    ) -> pa.RecordBatch:
        columns = {"shard": np.full(len(terms), shard), "term": terms}
        for name, dtype in {
            "docs": "int32",
            "impacts": "int32",
            "doc_ids": "int64",
        }.items():
            list_offsets = offsets if name in list_values else np.zeros_like(offsets)
            columns[name] = pa.ListArray.from_arrays(
                list_offsets, pa.array(list_values.get(name, []), dtype)
            )
        return pa.record_batch(columns)

    min_impacts = scoring.impacts(np.ones_like(norms), norms)
    doc_list_offsets = counts_to_offsets([len(batch)])
    yield build_batch(
        pa.array([DOC_LIST_TERM]),
        doc_list_offsets,
        impacts=min_impacts,
        doc_ids=batch["doc_id"],
    )
    yield build_batch(
        vocabulary,
        counts_to_offsets(np.bincount(term_ids)),
        docs=doc_indices[order],
        impacts=impacts[order],
    )
