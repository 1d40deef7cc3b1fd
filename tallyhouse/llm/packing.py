"""Packs pieces into sequences using best-fit decreasing bin packing over the whole corpus.

Pieces of equal length are interchangeable, as are sequences with equal free space. The algorithm
therefore needs only a length histogram, with at most `capacity` entries regardless of corpus size,
and can place many equal-length pieces in one step. Spark computes the histogram, ranks the pieces
within each length, and joins them to the resulting plan. The sequences are exactly as full as if
the pieces had been placed one at a time.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import add_row_number
from tallyhouse.sources.scratch import stage


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences.

    Every sequence receives `each` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, bucketed by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, id_range: range) -> None:
        if free_space and id_range:
            self._runs[free_space].append(id_range)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range with the least free space that fits `length`, in O(log capacity) time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        id_range = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, id_range

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield the placements for a histogram of piece lengths."""
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            best_fit = open_sequences.take_tightest(length)
            free_space = best_fit[0] if best_fit else capacity
            # The best-fit sequence stays the best fit as it fills, so add pieces until none fits.
            per_sequence = min(free_space // length, remaining)
            id_range = (
                best_fit[1]
                if best_fit
                else range(num_sequences, num_sequences + remaining // per_sequence)
            )
            used_ids = id_range[: remaining // per_sequence]
            rank = length_counts[length] - remaining
            yield Placement(
                length,
                rank,
                used_ids.start,
                len(used_ids),
                per_sequence,
                capacity - free_space,
            )
            open_sequences.put(free_space, id_range[len(used_ids) :])
            open_sequences.put(free_space - per_sequence * length, used_ids)
            remaining = remaining - per_sequence * len(used_ids)
            num_sequences = max(num_sequences, used_ids.stop)


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add sequence_id (from 0) and offset (contiguous from 0) to pieces (doc_id, piece, length).

    Other columns are passed through; existing sequence_id and offset columns are replaced. Pieces
    of equal length are ordered by the `order` columns, nulls first, and then by a hash of the row.
    Duplicate rows are placed separately, and empty input gives empty output. Raises ValueError if
    a length is null or not between 1 and `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stage(pieces.select(*order, "length", struct("*").alias("row")), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan size depends only on the capacity, because each length splits only a few ranges.
    plan_json = json.dumps(
        [
            placement._asdict()
            for placement in best_fit_decreasing(length_counts, capacity)
        ]
    )
    fields = ", ".join(f"{name}: bigint" for name in Placement._fields)
    placements = from_json(lit(plan_json), f"array<struct<{fields}>>")
    plan = pieces.sparkSession.range(1).select(inline(placements))
    return (
        add_row_number(pieces, "rank", "length", [*order, xxhash64(to_json("row"))])
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + sequences * each")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def pack_shuffled(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like `pack_pieces`, but stage the token ids in a table and join them back after packing.

    Pieces of equal length are ordered by a hash of their position in that table, so copies of a
    document share a sequence only by chance.
    """
    # xxhash64 is one-to-one on 64-bit integers, so every piece gets a unique key.
    shuffle_key = xxhash64(monotonically_increasing_id()).alias("lot")
    payload = struct(*pieces.drop("sequence_id", "offset").columns).alias("whole")
    staged_pieces = stage(pieces.select(shuffle_key, "length", payload), "whole-pieces")
    assignments = pack_pieces(staged_pieces.drop("whole"), capacity, order=["lot"])
    return staged_pieces.join(assignments, "lot").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence_id, with its binary token ids and its pieces' doc_ids and lengths."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
