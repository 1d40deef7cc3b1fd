"""Computes exact counts of frequent phrases, using fingerprints to avoid materialising rare ones.

1. The corpus is staged in evenly sized blocks, so long documents, dominant languages and duplicates
   cause no task skew, and a (block, place) pointer remains valid if a task is retried.
2. Each block's n-grams become `Sightings`: a fingerprint, a count and a pointer to an occurrence.
3. Shuffles group the records by fingerprint and sum their counts. A hash collision can only
   increase a sum, so no frequent phrase is missed.
4. Pointers of frequent fingerprints are routed back to their source blocks and resolved to text.
   Recounting by text separates colliding phrases and removes the false positives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, spark_partition_id

from tallyhouse.llm.batches import rebatch_by_size, chunk_long_texts, rebatch_by_key
from tallyhouse.llm.documents import map_texts, text_or_empty
from tallyhouse.llm.fingerprints import (
    BLANKS,
    BREAKS,
    MAX_WIDTH,
    TokenizedBlock,
    Sightings,
)
from tallyhouse.llm.words import (
    from_byte_buffer,
    to_byte_buffer,
    find_run_starts,
    splitmix64,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.scratch import stage

UNKNOWN_LANGUAGE = "und"
_BLOCK_SCHEMA = "block bigint, words map<string, bigint>, content binary"
# A message is addressed to a network node or, if `home` is true, to its pointers' source block.
_MESSAGE_SCHEMA = "home boolean, address bigint, content binary"
# Sentinel block id of a witness: a record with no pointer that only marks a fingerprint as frequent.
_WITNESS_MARKER = -1
_BLOCKS_PER_TASK = 8


class PhraseCounts(NamedTuple):
    """Frequent `phrases` (lang, phrase, width, count) and per-language totals of `words` (lang, n)."""

    phrases: DataFrame
    words: DataFrame


@dataclass(frozen=True)
class PhraseCounter:
    """Finds phrases of 1 to `max_width` words that occur at least `min_count` times in a language.

    ASCII letters are lower-cased. Words are separated by spaces and tabs, and phrases never cross a
    line break or any of . , ; : ! ? All occurrences are counted, including overlapping ones.

    The other settings do not affect the result. A task sends to at most 2**`fan_out_bits`
    destinations to keep messages large, so a larger corpus needs more shuffle rounds instead. By
    default, the fingerprint width is derived from the corpus size.
    """

    max_width: int = 4
    min_count: int = 30
    block_bytes: int = 4 << 20
    fan_out_bits: int = 10
    fingerprint_bits: int | None = None

    def __post_init__(self):
        if not 1 <= self.max_width <= MAX_WIDTH or self.min_count < 1:
            raise ValueError(
                f"max_width must be from 1 to {MAX_WIDTH}, and min_count at least 1"
            )

    def count(self, docs: DataFrame) -> PhraseCounts:
        """Count phrases in the full text of every row, including duplicate rows.

        A null text is treated as empty and a null lang as 'und'. Other columns are ignored, and
        empty input gives empty output.
        """
        blocks = stage(
            self._blocks(docs), "text-blocks", rows_per_file=_BLOCKS_PER_TASK
        )
        block_word_counts = blocks.select(explode("words").alias("lang", "n"))
        word_totals = stage(
            block_word_counts.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals"
        )
        num_blocks = blocks.count()
        num_partitions = max(
            num_blocks // _BLOCKS_PER_TASK,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        def shuffle_and_map(
            messages: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            shuffled = messages.repartition(
                num_partitions, "address"
            ).sortWithinPartitions("address", "home")
            return map_texts(shuffled, func, schema)

        network = self._network(num_blocks)
        emit_fn = partial(_emit_fingerprints, network=network, max_width=self.max_width)
        messages = map_texts(
            blocks.select("block", "content"), emit_fn, _MESSAGE_SCHEMA
        )
        resolve_inputs = [
            blocks.selectExpr("false AS home", "block AS address", "content")
        ]
        for level in range(1, network.levels + 1):
            aggregate_fn = partial(
                _aggregate_fingerprints,
                network=network,
                level=level,
                min_count=self.min_count,
            )
            messages = shuffle_and_map(
                messages.filter("NOT home"), aggregate_fn, _MESSAGE_SCHEMA
            )
            if level < network.levels:
                messages = stage(messages, "sightings")
            resolve_inputs.append(messages.filter("home"))

        resolved = shuffle_and_map(
            union_by_name(resolve_inputs),
            _resolve_phrases,
            "lang string, phrase string, width int, count int",
        )
        exact_counts = resolved.groupBy("lang", "phrase", "width").agg(
            F.sum("count").alias("count")
        )
        frequent_phrases = exact_counts.filter(col("count") >= self.min_count)
        return PhraseCounts(stage(frequent_phrases, "frequent-phrases"), word_totals)

    def _blocks(self, docs: DataFrame) -> DataFrame:
        lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        texts = docs.select(lang, text_or_empty(), spark_partition_id())
        split_fn = partial(
            _split_into_blocks, block_bytes=self.block_bytes, overlap=self.max_width - 1
        )
        return map_texts(texts.toDF("lang", "text", "task"), split_fn, _BLOCK_SCHEMA)

    def _network(self, num_blocks: int) -> "_Network":
        # Size the hash space for the maximum n-gram count, so few rare ones collide with frequent ones.
        max_ngrams = (num_blocks + 1) * self.block_bytes // 2 * self.max_width
        bits = self.fingerprint_bits or max_ngrams.bit_length()
        return _Network(
            bits, min(max(num_blocks.bit_length(), 1), bits), self.fan_out_bits
        )


class _Network(NamedTuple):
    """A butterfly network of 2**`node_bits` nodes, each handling about one block's records.

    At each level, more of the leading bits of the destination address come from the fingerprint,
    and the rest come from the sender. After the last level, equal fingerprints are co-located.
    """

    fingerprint_bits: int
    node_bits: int
    fan_out_bits: int

    @property
    def levels(self) -> int:
        return -(-self.node_bits // self.fan_out_bits)

    def parcels(self, records: Sightings, sender: int, level: int) -> pa.RecordBatch:
        """Partition sorted records into one message per destination node at `level`."""
        prefix_bits = min(level * self.fan_out_bits, self.node_bits)
        nodes_per_prefix = 1 << self.node_bits - prefix_bits
        prefixes = records.fingerprint >> np.uint64(self.fingerprint_bits - prefix_bits)
        starts = find_run_starts(prefixes)
        groups = (
            records.take(slice(*bounds))
            for bounds in pairwise([*starts, len(prefixes)])
        )
        addresses = (
            prefixes[starts].astype(np.int64) * nodes_per_prefix
            + sender % nodes_per_prefix
        )
        return _build_message_batch(
            False,
            addresses,
            pa.array([group.packed() for group in groups], pa.binary()),
        )


def _build_message_batch(
    to_source_block: bool, addresses: np.ndarray, payloads: pa.Array
) -> pa.RecordBatch:
    to_source_flags = np.full(len(addresses), to_source_block)
    return pa.record_batch(
        {"home": to_source_flags, "address": addresses, "content": payloads}
    )


def _split_into_blocks(batches: Iterable, block_bytes: int, overlap: int) -> Iterator:
    chunks = (
        chunk
        for batch in batches
        for chunk in chunk_long_texts(batch, BREAKS + BLANKS, block_bytes, overlap)
    )
    write_options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", 4), use_threads=False
    )
    for block_index, batch in enumerate(rebatch_by_size(chunks, block_bytes)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=write_options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "block": [batch["task"][0].as_py() << 32 | block_index],
                "words": pa.array(
                    [TokenizedBlock(batch).word_counts()],
                    pa.map_(pa.string(), pa.int64()),
                ),
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_block(content: pa.Scalar) -> TokenizedBlock:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return TokenizedBlock(
        pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()
    )


def _emit_fingerprints(
    batches: Iterable, network: _Network, max_width: int
) -> Iterator:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        senders = splitmix64(block_ids.astype(np.uint64)).tolist()
        for block_id, sender, content in zip(block_ids, senders, batch["content"]):
            records = _deserialize_block(content).sightings(
                block_id, max_width, network.fingerprint_bits
            )
            yield network.parcels(Sightings.merged(records), sender, 1)


def _aggregate_fingerprints(
    batches: Iterable, network: _Network, level: int, min_count: int
) -> Iterator:
    """Route pointers of already frequent fingerprints to their source blocks and forward the rest.

    Only one witness record is forwarded per frequent fingerprint. This limits skew: even for the
    most common word, a node receives at most `min_count` records from each sender.
    """
    for messages in rebatch_by_key(batches, "address"):
        records = Sightings.merged(
            map(Sightings.unpacked, messages["content"].to_pylist())
        )
        starts = find_run_starts(records.fingerprint)
        meets_min_count = (
            np.add.reduceat(records.count, starts, dtype=np.int64) >= min_count
        )
        is_frequent = np.repeat(
            meets_min_count, np.diff(starts, append=len(records.count))
        )
        yield _pack_pointers(
            records.take(is_frequent & (records.block != _WITNESS_MARKER))
        )
        if level < network.levels:
            witnesses = records.take(starts[meets_min_count])
            witnesses.block[:], witnesses.place[:], witnesses.count[:] = (
                _WITNESS_MARKER,
                0,
                min_count,
            )
            forwarded = Sightings.merged([records.take(~is_frequent), witnesses])
            yield network.parcels(forwarded, messages["address"][0].as_py(), level + 1)


def _pack_pointers(records: Sightings) -> pa.RecordBatch:
    """Build one message per source block, encoding its records as 32-bit (position, count) pairs."""
    records = records.take(np.argsort(records.block))
    starts = find_run_starts(records.block)
    pairs = np.column_stack([records.place, records.count])
    payloads = from_byte_buffer(pairs, np.append(starts, len(pairs)) * 8).cast(
        pa.binary()
    )
    return _build_message_batch(True, records.block[starts], payloads)


def _resolve_phrases(batches: Iterable) -> Iterator:
    """Resolve pointers to phrase text. The first row for each address must be the block itself."""
    for rows in rebatch_by_key(batches, "address"):
        if len(rows) > 1:
            pairs, _ = to_byte_buffer(rows["content"][1:])
            positions, counts = (
                np.frombuffer(pairs.tobytes(), np.int32).reshape(-1, 2).T
            )
            phrases = _deserialize_block(rows["content"][0]).phrases(positions)
            yield phrases.append_column("count", pa.array(counts))
