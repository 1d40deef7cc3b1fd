"""Helpers for rebatching and chunking the Arrow record batches within a task."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import find_run_starts


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, emitting each as soon as it reaches `target_bytes` of text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            # Add a fixed per-row overhead so that batches of empty texts stay bounded.
            cumulative_bytes = buffered_bytes + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + np.int64(16)
            )
            num_rows = min(
                np.searchsorted(cumulative_bytes, target_bytes) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            buffered_bytes = cumulative_bytes[num_rows - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def chunk_long_texts(
    batch: pa.RecordBatch, separators: bytes, chunk_bytes: int, overlap: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield the rows, splitting texts over `chunk_bytes` at word boundaries into one row per chunk.

    Each chunk ends with the first `overlap` words of the next. The added `own` column holds the
    chunk's length in bytes, excluding that overlap.
    """
    sizes = pc.binary_length(batch["text"]).cast(pa.int64())
    batch = batch.append_column("own", sizes)
    is_long = pc.greater(sizes, chunk_bytes)
    yield batch.filter(pc.invert(is_long))
    escaped_separators = re.escape(separators)
    word_end_pattern = re.compile(b"[^%s]*+" % escaped_separators)
    overlap_pattern = re.compile(
        b"(?:[%s]++[^%s]++){0,%d}" % (escaped_separators, escaped_separators, overlap)
    )
    for row_index in pc.indices_nonzero(is_long).to_pylist():
        row = batch.slice(row_index, 1)
        text = row["text"].view(pa.binary())[0].as_py()
        start = 0
        while start < len(text):
            end = word_end_pattern.match(text, start + chunk_bytes).end()
            chunk = pa.array(
                [text[start : overlap_pattern.match(text, end).end()]]
            ).view(pa.string())
            overrides = {"text": chunk, "own": pa.array([end - start])}
            columns = [overrides.get(name, row[name]) for name in row.column_names]
            yield pa.record_batch(columns, schema=row.schema)
            start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of the numeric `keys`. The input must be sorted by them."""

    def iter_key_runs() -> Iterator[tuple]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*find_run_starts(*key_arrays), len(batch)]):
                yield [values[start] for values in key_arrays], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_key_runs(), lambda run: run[0]):
        yield pa.concat_batches([rows for _, rows in group])
