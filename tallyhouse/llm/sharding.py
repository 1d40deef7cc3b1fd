"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level, every child gets the score -ln(u) / weight, where u is a hash of the doc_id and the
child's name, and the lowest score wins. A child is therefore selected in proportion to its weight,
and its score is independent of its siblings. When weights change, documents move only into or out
of the subtrees whose weight changed.

A region may include planned shards that are not in service. It is scored with its planned weight,
plus a penalty: the difference between the best score of its in-service shards and the best score
of all its shards. Scores are exponentially distributed and thus memoryless, so assignment stays
proportional to weight. Activating a shard moves documents only to that shard, and deactivating one
moves only its own documents. A fully in-service subtree is traversed only if it is selected.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import add_row_number

_TOPOLOGY_LEVELS = ("region", "rack", "number")
_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, in_service: boolean, complete: boolean, {}>>"
_SHARDS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    "region: string, rack: string, number: int"
)
_REGIONS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    "children: " + _NODES_SCHEMA_TEMPLATE.format("children: " + _SHARDS_SCHEMA)
)


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. A document's placement depends only on the topology and its doc_id.

    Text is not used, so null, empty and very long texts need no special handling. Rows with the
    same doc_id, including null, go to the same shard and get separate slots, ordered by a hash of
    their values. A shard with weight 0 is drained. Input columns with the same names as output
    columns are overwritten, and empty input returns no rows.
    """

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        if any(shard.weight < 0 for shard in self.shards):
            raise ValueError("weights must not be negative")
        if not any(shard.weight and shard.in_service for shard in self.shards):
            raise ValueError("a shard of positive weight must be in service")

    @classmethod
    def even(
        cls, count: int, racks_per_region: int = 4, shards_per_rack: int = 5
    ) -> "ShardTree":
        """Create `count` equally weighted shards, filling racks and regions in order.

        The last region is padded with planned, out-of-service shards. Adding a shard therefore
        changes only that shard, and the topology depends on the count, not the resize history.
        """
        shards_per_region = racks_per_region * shards_per_rack

        def make_shard(number: int) -> Shard:
            region, rack = divmod(number // shards_per_rack, racks_per_region)
            return Shard(
                number, f"region-{region}", f"rack-{rack}", in_service=number < count
            )

        return cls(
            tuple(
                map(
                    make_shard,
                    range(-(-count // shards_per_region) * shards_per_region),
                )
            )
        )

    def locate(self, doc_id: Column) -> Column:
        """Return a struct with the region, rack and number of the document's shard."""
        tree = _build_subtrees(
            [shard for shard in self.shards if shard.weight], "", _TOPOLOGY_LEVELS
        )
        region = _winner(
            from_json(lit(json.dumps(tree)), _REGIONS_SCHEMA), doc_id, height=2
        )
        rack = _winner(region["children"], doc_id, height=1)
        return _winner(rack["children"], doc_id, height=0)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `shard` and `slot`, the 0-based row number within the shard, ordered by doc_id."""
        assigned = docs.withColumn("shard", self.locate(col("doc_id"))["number"]).drop(
            "slot"
        )
        wrapped = assigned.select("shard", "doc_id", struct("*").alias("row"))
        wrapped = wrapped.withColumn("tie", xxhash64(to_json("row")))
        return add_row_number(wrapped, "slot", "shard", ["doc_id", "tie"]).select(
            "row.*", "slot"
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the documents to a new Parquet directory partitioned by region, rack and shard."""
        leaf = self.locate(col("doc_id"))
        partition_cols = {
            "region": leaf["region"],
            "rack": leaf["rack"],
            "shard": leaf["number"],
        }
        docs.withColumns(partition_cols).hint("rebalance", "shard").write.partitionBy(
            *partition_cols
        ).parquet(path)


def _build_subtrees(
    shards: list[Shard], parent_path: str, levels: Sequence[str]
) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[f"{parent_path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in node_shards),
            "in_service": any(shard.in_service for shard in node_shards),
            "complete": all(shard.in_service for shard in node_shards),
        }
        | (
            {"children": _build_subtrees(node_shards, name, levels[1:])}
            if levels[1:]
            else vars(node_shards[0])
        )
        for name, node_shards in shards_by_node.items()
    ]


def _rendezvous_score(node: Column, doc_id: Column) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(doc_id.cast("bigint"), node["name"]), 12)
    return -log((hash_bits + 0.5) / 2.0**52) / node["weight"]


def _subtree_score(node: Column, doc_id: Column, height: int) -> Column:
    """Return the node's rendezvous score plus the penalty for its out-of-service shards."""
    if not height:
        return _rendezvous_score(node, doc_id)
    planned_scores = transform(
        node["children"], lambda child: _rendezvous_score(child, doc_id)
    )
    in_service_scores = transform(
        _filter_in_service(node["children"]),
        lambda child: _subtree_score(child, doc_id, height - 1),
    )
    penalty = when(node["complete"], 0.0).otherwise(
        array_min(in_service_scores) - array_min(planned_scores)
    )
    return _rendezvous_score(node, doc_id) + penalty


def _filter_in_service(nodes: Column) -> Column:
    return F.filter(nodes, lambda node: node["in_service"])


def _winner(nodes: Column, doc_id: Column, height: int) -> Column:
    def with_score(node: Column) -> Column:
        return struct(
            _subtree_score(node, doc_id, height).alias("wait"), node.alias("node")
        )

    return array_min(transform(_filter_in_service(nodes), with_score))["node"]
