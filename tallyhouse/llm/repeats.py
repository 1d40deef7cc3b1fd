"""Find fingerprints that occur more than once in a corpus.

Most text in a corpus is unique. Identifying the repeated parts shuffles only a few bytes per
fingerprint and lets the similarity join and the substring search skip most of their work. Hash
collisions can cause false positives, but never false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.documents import map_texts
from tallyhouse.llm.words import find_run_starts, splitmix64, split_batches

# A fingerprint with this many occurrences is a hot key and should not be sent to a single task.
HOT_KEY_THRESHOLD = 256
_ENTRIES_PER_FLUSH = 2_000_000
# Approximate ratio of the total number of flushes to the number of buckets.
_FLUSHES_PER_BUCKET = 1 / 8
_POSITIONS_PER_SHARD_KEY = 64
_FIELD_DTYPES = {
    "doc_id": np.int64,
    "place": np.int32,
    "mark": np.int32,
    "crowded": np.bool_,
}

# Maps a batch of texts to 64-bit fingerprints, their row indices and their positions in the text.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_repeated_fingerprints(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    buckets: int,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per occurrence of a repeated fingerprint. Every text must have a doc_id.

    Columns: doc_id, place (position in the text), mark (32 bits of the fingerprint), crowded
    (hot-key flag, the same for all occurrences), elsewhere (false only if no other doc_id contains
    the fingerprint) and home (shard key). The shard key hashes the document segment of the first
    occurrence. For a hot key, each occurrence uses its own segment instead.
    """
    # The more flushes there are, the fewer duplicate entries each may send to one bucket.
    local_threshold = min(
        crowd, max(2, int(_ENTRIES_PER_FLUSH / (buckets * _FLUSHES_PER_BUCKET)))
    )
    bucketize = partial(
        _bucket_fingerprints,
        fingerprinter=fingerprinter,
        buckets=buckets,
        crowd=local_threshold,
    )
    # Sort so that a retried task assigns its entries to exactly the same buckets.
    sorted_texts = texts.sortWithinPartitions("doc_id", "row_key")
    blocks = map_texts(sorted_texts, bucketize, "bucket bigint, block binary")
    return blocks.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeats_in_bucket(bucket, crowd),
        "doc_id bigint, place int, mark int, crowded boolean, elsewhere boolean, home int",
    )


def _bucket_fingerprints(
    batches: Iterable, fingerprinter: Fingerprinter, buckets: int, crowd: int
) -> Iterator:
    buffer, num_entries = [], 0
    for batch in split_batches(batches):
        fingerprints, rows, positions = fingerprinter(batch["text"])
        buffer.append(
            (fingerprints, batch["doc_id"].to_numpy()[rows], positions.astype(np.int32))
        )
        num_entries += len(fingerprints)
        if num_entries >= _ENTRIES_PER_FLUSH:
            yield _blocks(*map(np.concatenate, zip(*buffer)), buckets, crowd)
            buffer, num_entries = [], 0
    if num_entries:
        yield _blocks(*map(np.concatenate, zip(*buffer)), buckets, crowd)


def _blocks(
    fingerprints: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    buckets: int,
    crowd: int,
) -> pa.RecordBatch:
    """Serialize the entries into one binary block per bucket.

    If a fingerprint is already hot within this task, one entry goes to its usual bucket to flag
    it as hot. The rest do not need to be counted and are distributed by doc_id to avoid skew.
    """
    bucket_ids = ((fingerprints >> 32) % buckets).astype(np.min_scalar_type(buckets))
    sorted_fingerprints = np.sort(fingerprints)
    shifted = sorted_fingerprints[crowd - 1 :]
    hot_keys = np.unique(shifted[shifted == sorted_fingerprints[: len(shifted)]])
    is_hot = np.zeros(len(fingerprints), bool)
    if len(hot_keys):
        is_hot = (
            hot_keys.take(np.searchsorted(hot_keys, fingerprints), mode="clip")
            == fingerprints
        )
        _, first_indices = np.unique(fingerprints[is_hot], return_index=True)
        redistributed = np.delete(np.flatnonzero(is_hot), first_indices)
        bucket_ids[redistributed] = (
            splitmix64(doc_ids[redistributed].view(np.uint64)) % buckets
        )
    order = np.argsort(bucket_ids, kind="stable")
    fields = (doc_ids, positions, fingerprints.astype(np.int32), is_hot)
    # Byte planes keep the high bytes of IDs and positions contiguous, so they compress well.
    planes = np.vstack(
        [field[order].view(np.uint8).reshape(len(order), -1).T for field in fields]
    )
    starts = find_run_starts(bucket_ids[order])
    blocks = [block.tobytes() for block in np.split(planes, starts[1:], axis=1)]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), "block": blocks}
    )


def _find_repeats_in_bucket(blocks: pa.Table, crowd: int) -> pa.Table:
    field_ends = np.cumsum(
        [np.dtype(dtype).itemsize for dtype in _FIELD_DTYPES.values()]
    )
    buffers = (np.frombuffer(block.as_buffer(), np.uint8) for block in blocks["block"])
    planes = np.hstack([block.reshape(field_ends[-1], -1) for block in buffers])
    entries = {
        name: field.T.copy().view(dtype).ravel()
        for (name, dtype), field in zip(
            _FIELD_DTYPES.items(), np.split(planes, field_ends[:-1])
        )
    }
    order = np.argsort(entries["mark"])
    counts = np.diff(find_run_starts(entries["mark"][order]), append=len(order))
    order = order[np.repeat(counts > 1, counts) | entries["crowded"][order]]
    entries = {name: values[order] for name, values in entries.items()}

    starts = find_run_starts(entries["mark"])
    counts = np.diff(starts, append=len(order))

    def reduce_by_fingerprint(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, starts), counts)

    doc_ids = entries["doc_id"]
    positions = entries["place"]
    is_hot = reduce_by_fingerprint(np.logical_or, entries["crowded"]) | np.repeat(
        counts >= crowd, counts
    )
    first_doc_id = reduce_by_fingerprint(np.minimum, doc_ids)
    first_position = reduce_by_fingerprint(
        np.minimum,
        np.where(doc_ids == first_doc_id, positions, positions.max(initial=0)),
    )
    doc_hash = splitmix64(np.where(is_hot, doc_ids, first_doc_id).view(np.uint64))
    segment = (
        np.where(is_hot, positions, first_position).astype(np.uint64)
        // _POSITIONS_PER_SHARD_KEY
    )
    return pa.table(
        entries
        | {
            "crowded": is_hot,
            "elsewhere": is_hot
            | (first_doc_id < reduce_by_fingerprint(np.maximum, doc_ids)),
            "home": splitmix64(doc_hash + segment).astype(np.int32),
        }
    )
