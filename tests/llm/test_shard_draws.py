"""Compare ShardTree assignments with a pure-Python reference implementation."""

from collections import Counter
from math import log

from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tallyhouse.llm.sharding import Shard, ShardTree

SPARK_HASH_SEED = 42


def reference_assign_shard(shards: list[Shard], doc_id: int | None) -> int:
    seed, path = SPARK_HASH_SEED, ""
    if doc_id is not None:
        seed = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed)
    for level in ("region", "rack", "number"):
        weights, scores = Counter(), {}
        for shard in shards:
            weights[getattr(shard, level)] += shard.weight
        for child, weight in weights.items():
            bits = xxh64_intdigest(f"{path}/{child}".encode(), seed) >> 12
            scores[child] = -log((bits + 0.5) / 2**52) / weight
        selected = min(scores, key=scores.get)
        shards = [shard for shard in shards if getattr(shard, level) == selected]
        path = f"{path}/{selected}"
    return shards[0].number


def test_shard_assignment_matches_reference(spark):
    shards = [
        Shard(n, f"region-{n % 3}", f"rack-{n % 4}", 0.5 + n % 5) for n in range(30)
    ]
    ids_df = spark.range(-1000, 1000).selectExpr("nullif(id, 0) * 1000000007 AS doc_id")
    assigned_df = ids_df.select(
        "doc_id", ShardTree(tuple(shards)).locate(col("doc_id"))["number"]
    )
    actual = dict(assigned_df.collect())
    assert actual == {
        doc_id: reference_assign_shard(shards, doc_id) for doc_id in actual
    }
    assert len(set(actual.values())) == len(shards)
