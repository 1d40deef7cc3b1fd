import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tallyhouse.llm.sharding import Shard, ShardTree
from tests.llm.corpus import documents, make_edge_case_rows

TREE = ShardTree.even(12, racks_per_region=2, shards_per_rack=2)


def count_shard_moves(spark, new_tree):
    """Count 60,000 documents by (shard in TREE, shard in new_tree)."""
    shard_cols = (tree.locate(col("id"))["number"] for tree in (TREE, new_tree))
    counts_df = (
        spark.range(60_000)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def test_adding_shard_rebalances_evenly_with_minimal_movement(spark):
    counts = count_shard_moves(
        spark, ShardTree.even(13, racks_per_region=2, shards_per_rack=2)
    )
    assert set(counts) == {(old, new) for old in range(12) for new in (old, 12)}
    assert all(counts[n, n] == pytest.approx(60_000 / 13, rel=0.06) for n in range(12))


def test_incremental_growth_moves_documents_only_to_new_shard(spark):
    shard_cols = [
        ShardTree.even(count).locate(col("id"))["number"] for count in range(1, 66)
    ]
    histories = [
        row[0]
        for row in spark.range(2000).select(array(*shard_cols).alias("at")).collect()
    ]
    for history in histories:
        assert all(
            new in (old, added) for added, (old, new) in enumerate(pairwise(history), 1)
        )
    assert all(
        set(used) == set(range(count)) for count, used in enumerate(zip(*histories), 1)
    )


def test_out_of_service_shard_redistributes_only_its_own_documents(spark):
    reduced_tree = ShardTree(
        (replace(TREE.shards[0], in_service=False), *TREE.shards[1:])
    )
    counts = count_shard_moves(spark, reduced_tree)
    assert set(counts) == {(old, new) for new in range(1, 12) for old in (0, new)}
    sizes = [counts[0, n] + counts[n, n] for n in range(1, 12)]
    assert sizes == pytest.approx([60_000 / 11] * 11, rel=0.06)


def test_locate_selects_in_service_shard_with_lowest_score(spark):
    shards = [
        replace(s, weight=1 + s.number % 3, in_service=s.number % 7 > 1)
        for s in TREE.shards
    ]
    paths = {shard: (shard.region, shard.rack, str(shard.number)) for shard in shards}
    weights = Counter()
    for shard, path in paths.items():
        weights.update({path[:depth]: shard.weight for depth in (1, 2, 3)})
    hashes_col = array(*(xxhash64("id", lit("/" + "/".join(node))) for node in weights))
    shard_col = ShardTree(tuple(shards)).locate(col("id"))["number"]
    for number, hashes in spark.range(500).select(shard_col, hashes_col).collect():
        uniform = (((value % 2**64 >> 12) + 0.5) / 2**52 for value in hashes)
        draws = {
            node: -math.log(u) / weights[node] for node, u in zip(weights, uniform)
        }
        deltas = {
            n: draws[n] - min(draws[m] for m in draws if m[:-1] == n[:-1])
            for n in draws
        }
        scores = {
            s: deltas[p[:1]] + deltas[p[:2]] + deltas[p] for s, p in paths.items()
        }
        assert number == min((s for s in shards if s.in_service), key=scores.get).number


def test_slots_for_duplicate_ids_are_independent_of_row_order(spark):
    rows = [(7, f"version {n}") for n in range(30)]
    first, second = (
        dict(
            TREE.assign(documents(spark, ordered_rows)).select("text", "slot").collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and sorted(first.values()) == [*range(30)]


def test_increasing_weight_moves_documents_only_into_its_subtree(spark):
    reweighted_tree = ShardTree((replace(TREE.shards[0], weight=4), *TREE.shards[1:]))
    counts = count_shard_moves(spark, reweighted_tree)
    sizes = Counter()
    for (old, new), count in counts.items():
        sizes[new] += count
        before, after = TREE.shards[old], TREE.shards[new]
        assert old == new or after.region == "region-0"
        assert old == new or before.region != "region-0" or after.rack == "rack-0"
    assert [sizes[n] for n in range(12)] == pytest.approx(
        [16_000] + [4000] * 11, rel=0.06
    )


def test_zero_weight_shard_is_empty_and_zero_total_weight_raises(spark):
    drained_tree = ShardTree((replace(TREE.shards[0], weight=0), *TREE.shards[1:]))
    assert 0 not in {new for _, new in count_shard_moves(spark, drained_tree)}
    with pytest.raises(ValueError):
        ShardTree((Shard(0, "region", "rack", weight=0),))


def test_slots_are_contiguous_with_skewed_ids(spark):
    rows = (
        [(n, "text") for n in range(3000)]
        + [(7, "copy")] * 1500
        + make_edge_case_rows()
    )
    result = (
        TREE.assign(documents(spark, rows))
        .select("doc_id", "shard", "slot", "row")
        .collect()
    )
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert len({row[:2] for row in result}) == len({row[0] for row in rows})
    sizes = Counter(row.shard for row in result)
    assert {row[1:] for row in result} == {
        (s, n, "extra") for s in sizes for n in range(sizes[s])
    }


def test_write_preserves_all_rows(spark, tmp_path):
    TREE.write(documents(spark, make_edge_case_rows()), f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row[:4] for row in stored) == Counter(make_edge_case_rows())
    assert all(TREE.shards[row.shard].region == row.region for row in stored)


def test_empty_input(spark):
    assert TREE.assign(documents(spark, [])).collect() == []
