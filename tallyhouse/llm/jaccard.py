"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Identical sets are deduplicated into one node. Sets with too many unique tokens are pruned.
2. Similar sets are partitioned into groups of bounded size, by hashes of their repeated tokens.
3. Each group stores the union of its members' tokens: its column of the token-group matrix.
4. The matrix is probed with each set's rarest tokens, which yields all of its candidate groups.
5. A set's overlap with a group's union is an upper bound on its overlap with any member. A set is
   only shuffled to a group and compared with each member if this bound reaches the threshold.

A large cluster of near-duplicates would fill many groups that are all candidates for each other.
To avoid this, sets that overflow a group are first compared with one central set (the `leader`).
Those that match form a pre-cluster (a `family`), whose groups need not be compared with each other.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    broadcast_if_small,
    filter_by_verdicts,
    map_texts,
    estimate_partition_count,
    select_texts,
)
from tallyhouse.llm.group_matrix import GroupMatrix, cogroup_in_blocks
from tallyhouse.llm.repeats import find_repeated_fingerprints
from tallyhouse.llm.token_groups import (
    GROUP_CONTENT_COLUMNS,
    GROUP_SCHEMA,
    LINK_SCHEMA,
    build_group,
    describe_sets,
    linked_to_leader,
    links_to_host,
    links_within,
    probed_tokens,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.skew import find_hot_keys, lookup_join, salted_join
from tallyhouse.sources.scratch import stage, stage_result

_SET_SCHEMA = (
    "doc_id bigint, row_key bigint, n_shingles bigint, n_probed bigint, digest binary"
)
_MEMBERS_PER_GROUP = 512
_KEYS_PER_SET = 3
# Broadcast the leaders' texts if their total size is at most this many bytes.
BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have at least `percent` Jaccard similarity.

    Only A-Z are lower-cased, and shingles are compared by 64-bit hash. A text shorter than `width`
    words is a single shingle, and long texts are never truncated. Groups hold about `group_tokens`
    tokens; this setting never affects the result.

    Rows with no words (including null text) or a null doc_id match nothing. Duplicate rows match
    each other, and rows that only share a doc_id are each evaluated on their own text.
    Other columns are ignored, and empty input produces empty output.
    """

    width: int = 5
    percent: int = 75
    group_tokens: int = 1 << 17

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be at least 1, and the percentage from 1 to 100"
            )

    def classes(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return doc_id, row_key, n_shingles and component_id for each row.

        component_id is the minimum doc_id in the row's connected component.

        `count_links` adds n_links, the number of other rows that a row matches directly. It
        disables pre-clustering, so a large cluster of near-duplicates takes quadratic time,
        processed block by block.
        """
        texts = select_texts(docs)
        describe = partial(describe_sets, width=self.width, percent=self.percent)
        digests = stage(map_texts(texts, describe, _SET_SCHEMA), "set-digests")
        is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        distinct_sets = (
            digests.filter(is_linkable)
            .groupBy("digest", "n_shingles", "n_probed")
            .agg(
                F.min("doc_id").alias("doc_id"),
                min_by("row_key", "doc_id").alias("row_key"),
                count("*").alias("copies"),
            )
        )
        texts_with_id = texts.filter("doc_id IS NOT NULL")
        components = stage_result(
            docs.sparkSession,
            "set-classes",
            lambda: self._classify(texts_with_id, distinct_sets, count_links),
        )
        n_links = when(is_linkable, col("n_links")).otherwise(0).alias("n_links")
        return lookup_join(digests, components, ["digest"], "left").select(
            "doc_id",
            "row_key",
            "n_shingles",
            when(is_linkable, col("least_id"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            *([n_links] if count_links else []),
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return the first document of each component with all columns, without duplicate rows."""
        keep_flags = self.classes(docs).withColumn(
            "kept", expr("doc_id <=> component_id")
        )
        return filter_by_verdicts(docs, keep_flags, once=True)

    def _classify(
        self, texts: DataFrame, sets: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return each distinct set's digest, its component's least_id, and n_links per copy."""
        nodes = stage(self._contenders(texts, sets), "nodes")
        node_lookup = broadcast_if_small(
            nodes.select("doc_id", "row_key", "node", "copies", "load")
        )
        node_texts = texts.join(node_lookup, ["doc_id", "row_key"]).drop(
            "doc_id", "row_key"
        )
        node_texts = stage(node_texts.dropDuplicates(["node"]), "node-texts")

        preclusters = None if count_links else self._families(nodes, node_texts)
        groups = stage(self._groups(nodes, node_texts, preclusters), "groups")
        candidates = stage(
            GroupMatrix.of(groups, self.percent).visits(self.group_tokens), "visits"
        )
        matches = stage(
            self._open(groups, lookup_join(candidates, node_texts, ["node"])), "links"
        )
        edges = matches.select("node", "reached")
        roots = find_connected_components(
            edges if preclusters is None else edges.union(preclusters)
        )

        match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        assigned = nodes.join(roots, "node", "left").join(match_counts, "node", "left")
        assigned = assigned.withColumn("root", coalesce("root", "node"))
        min_ids = stage(
            assigned.groupBy("root").agg(F.min("doc_id").alias("least_id")), "least-ids"
        )
        components = lookup_join(assigned, min_ids, ["root"], like=roots)
        components = components.select("digest", "least_id", "partners")
        return sets.join(components, "digest", "left").selectExpr(
            "digest",
            "coalesce(least_id, doc_id) AS least_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )

    def _contenders(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the sets that could match another, with a node id and MinHash blocking keys.

        Tokens in a subset of the hash space are counted across all documents. Those that occur
        only once cannot be in any intersection, and all other tokens are assumed to be shared, so
        pruning causes no false negatives.
        """
        probe = partial(probed_tokens, width=self.width, percent=self.percent)
        minhashes = [F.min(xxhash64("mark", lit(n))) for n in range(_KEYS_PER_SET)]
        repeat_stats = (
            find_repeated_fingerprints(texts, probe, estimate_partition_count(texts))
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_repeated"),
                count_if("crowded").alias("n_crowded"),
                array(*minhashes).alias("keys"),
            )
        )
        max_overlap = expr("n_shingles - n_probed + coalesce(n_repeated, 0)")
        return (
            sets.join(repeat_stats, "doc_id", "left")
            .filter(100 * max_overlap >= self.percent * col("n_shingles"))
            .select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "doc_id",
                "row_key",
                "copies",
                coalesce("keys", array(xxhash64("digest"))).alias("keys"),
                expr(
                    f"greatest(n_shingles, {self.group_tokens // _MEMBERS_PER_GROUP}) AS load"
                ),
                expr(
                    "coalesce(try_divide(n_repeated + n_crowded, n_probed), 0) AS centrality"
                ),
            )
        )

    def _families(self, nodes: DataFrame, node_texts: DataFrame) -> DataFrame | None:
        """Return (node, root) for the sets connected through the leaders of oversized buckets.

        Returns None if no bucket is oversized. Each root is listed as a member of its own family.
        Otherwise it could land in another group and give that group the family's `party`, and
        groups with the same `party` are never compared.
        """
        keyed = nodes.select("node", "load", "centrality", explode("keys").alias("key"))
        buckets = keyed.groupBy("key").agg(
            max_by("node", "centrality").alias("leader"),
            (F.sum("load") - F.max("load") > self.group_tokens).alias("overfull"),
        )
        leaders = stage(buckets.filter("overfull"), "leaders")
        if leaders.isEmpty():
            return None
        pairs = lookup_join(keyed, leaders, ["key"]).select("node", "leader").distinct()
        leader_ids = broadcast_if_small(leaders.selectExpr("leader AS node"))
        leader_texts = node_texts.join(leader_ids, "node", "left_semi").select(
            "node", "text"
        )
        leader_texts = stage(leader_texts.toDF("leader", "theirs"), "leader-texts")
        member_texts = pairs.join(node_texts, "node")
        if (
            leader_texts.agg(F.sum(octet_length("theirs") + 32)).first()[0]
            <= BROADCAST_BYTES
        ):
            text_pairs = member_texts.join(broadcast(leader_texts), "leader")
        else:
            hot_keys = find_hot_keys(pairs, ["leader"], _MEMBERS_PER_GROUP)
            text_pairs = salted_join(
                member_texts, leader_texts, ["leader"], "inner", hot_keys
            )
        compare = partial(linked_to_leader, width=self.width, percent=self.percent)
        roots = find_connected_components(
            map_texts(text_pairs, compare, "node bigint, leader bigint")
        )
        return roots.union(roots.selectExpr("root AS node", "root").distinct())

    def _groups(
        self, nodes: DataFrame, node_texts: DataFrame, preclusters: DataFrame | None
    ) -> DataFrame:
        """Bucket the sets by family, or else by first key, and split each bucket into groups.

        Each bucket is sorted by the remaining keys first, which keeps the groups' unions small.
        """
        if preclusters is None:
            nodes = nodes.withColumn("family", lit(None).cast("bigint"))
        else:
            nodes = nodes.join(preclusters.toDF("node", "family"), "node", "left")
        bucketed = nodes.selectExpr(
            "node", "load", "family", "keys", "coalesce(family, keys[0]) AS pool"
        )
        hot_keys = find_hot_keys(bucketed, ["pool"], _MEMBERS_PER_GROUP)
        ordered = OrderedGroups.of(bucketed, ["pool"], ["keys", "node"], hot_keys)
        assignments = ordered.scan(reach=running_sum("load")).rows.selectExpr(
            "node", "family", "pool", f"(reach - load) DIV {self.group_tokens} AS slice"
        )
        width = self.width
        grouped = node_texts.join(assignments, "node").groupBy(
            "family", "pool", "slice"
        )
        return grouped.applyInArrow(
            lambda group: build_group(group, width), GROUP_SCHEMA
        )

    def _open(self, groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare the members of each group with its candidate sets and with each other."""
        content = struct(*GROUP_CONTENT_COLUMNS).alias("content")
        compare_between = partial(links_to_host, width=self.width, percent=self.percent)
        group_contents = groups.select("group", content)
        unconnected = groups.filter("NOT connected")
        cross_links = cogroup_in_blocks(
            candidates,
            group_contents,
            "node",
            self.group_tokens,
            compare_between,
            LINK_SCHEMA,
        )
        compare_within = partial(links_within, percent=self.percent)
        return cross_links.union(
            map_texts(unconnected.select(content), compare_within, LINK_SCHEMA)
        )
