"""Token-group matrix for the Jaccard join: finds the candidate groups for each set.

Tokens that occur in the same groups have identical matrix rows. They are merged into one pattern,
so a passage shared by many texts is a single entry regardless of its length. All overlap bounds
are computed on these group summaries (`outlines`), and a set or group is only shuffled once its
bound reaches the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    ceil,
    collect_list,
    count,
    expr,
    greatest,
    least,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tallyhouse.llm.documents import broadcast_if_small, map_texts
from tallyhouse.llm.token_groups import (
    GROUP_CONTENT_COLUMNS,
    GROUP_SUMMARY_SCHEMA,
    CANDIDATE_PAIR_SCHEMA,
    outline_groups,
    qualifying_sets,
)
from tallyhouse.operators.skew import find_hot_keys, lookup_join, salted_join
from tallyhouse.sources.scratch import stage

# Groups that share a pattern are joined pairwise, so even a small count makes it a hot key.
_SPLIT_PATTERNS_ABOVE = 200


@dataclass(frozen=True)
class GroupMatrix:
    """Summaries of all groups that share a token with a group from a different `party`."""

    outlines: DataFrame
    percent: int

    @classmethod
    def of(cls, groups: DataFrame, percent: int) -> "GroupMatrix":
        cells = groups.select(
            "group", "party", posexplode("tokens").alias("column", "token")
        )
        # A hash collision between two patterns is safe: it only loosens the bounds.
        token_stats = cells.groupBy("token").agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("group")).alias("pattern"),
            (F.min("party") < F.max("party")).alias("is_shared"),
        )
        shared_tokens = (
            lookup_join(
                cells,
                stage(token_stats.filter("is_shared"), "shared-tokens"),
                ["token"],
            )
            .groupBy("group")
            .agg(collect_list(struct("column", "holders", "pattern")).alias("shared"))
        )
        enriched = groups.join(shared_tokens, "group").select(
            "group",
            "party",
            array_min("sizes").alias("smallest"),
            array_max("sizes").alias("largest"),
            struct(*GROUP_CONTENT_COLUMNS).alias("content"),
            "shared",
        )
        summaries = map_texts(
            enriched, partial(outline_groups, percent=percent), GROUP_SUMMARY_SCHEMA
        )
        return cls(stage(summaries, "outlines"), percent)

    def visits(self, block_load: int) -> DataFrame:
        """Return (node, group) for each set that must be compared with another group's members.

        If two sets match, each is a candidate for the other's group. Two groups are therefore
        compared only if both have candidates, and only the side with fewer tokens is shuffled, so
        every matching pair is evaluated exactly once.
        """
        matrix_columns = self.outlines.selectExpr(
            "group AS host", "smallest", "largest", "patterns", "size(patterns) AS load"
        )
        neighbours = stage(self._neighbours(), "neighbours")
        candidates = cogroup_in_blocks(
            lookup_join(neighbours, matrix_columns, ["host"]),
            self.outlines.drop("offered", "asked"),
            "host",
            block_load,
            partial(qualifying_sets, percent=self.percent),
            CANDIDATE_PAIR_SCHEMA,
        )
        smaller_side = min_by(struct("host", "nodes"), struct("load", "host")).alias(
            "lighter"
        )
        return (
            candidates.groupBy(least("guest", "host"), greatest("guest", "host"))
            .agg(smaller_side, count("*").alias("sides"))
            .filter("sides = 2")
            .selectExpr("explode(lighter.nodes) AS node", "lighter.host AS group")
        )

    def _neighbours(self) -> DataFrame:
        """Return (group, host) pairs, in both directions, for groups that share a rare token."""
        group_info = "struct(group, party, smallest, largest)"
        probe_side = self.outlines.selectExpr(
            "explode(asked) AS pattern", f"{group_info} AS a"
        )
        index_side = self.outlines.selectExpr(
            "explode(offered) AS pattern", f"{group_info} AS b"
        )
        hot_keys = find_hot_keys(probe_side, ["pattern"], _SPLIT_PATTERNS_ABOVE)
        return (
            salted_join(probe_side, index_side, ["pattern"], "inner", hot_keys)
            .filter("a.party != b.party AND a.smallest <= b.largest")
            .filter(f"100 * a.largest >= {self.percent} * b.smallest")
            .selectExpr("stack(2, a.group, b.group, b.group, a.group) AS (group, host)")
            .distinct()
        )


def cogroup_in_blocks(
    probes: DataFrame,
    groups: DataFrame,
    hash_column: str,
    block_load: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `probes` with their group's single row in `groups` and apply `func` to each block.

    Each group's probe rows are hash-partitioned on `hash_column` into blocks with a total `load`
    of about `block_load`. A group is replicated once per block, and skipped if it has no probes.
    """
    block_counts = probes.groupBy("group").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    block_counts = stage(block_counts, "blocks")
    salted = lookup_join(probes, block_counts, ["group"]).withColumn(
        "block", pmod(xxhash64(hash_column), "blocks")
    )
    replicated = groups.join(broadcast_if_small(block_counts), "group").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )

    def process_block(probe_rows: pa.Table, group_row: pa.Table) -> pa.Table:
        # Hash partitioning may leave a block without probe rows.
        return func(probe_rows, group_row) if len(probe_rows) else pa.table({})

    # Re-alias the columns so that Spark does not treat those shared by both sides as ambiguous.
    left, right = (
        df.toDF(*df.columns).groupBy("group", "block") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(process_block, schema)
