"""Executor-side functions of the Jaccard join, applied to text batches, groups or group pairs."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    split_batches,
)

GROUP_SCHEMA = (
    "group bigint, party bigint, connected boolean, nodes array<bigint>, copies array<bigint>, "
    "sizes array<bigint>, tokens array<bigint>, cells array<int>"
)
GROUP_CONTENT_COLUMNS = ("nodes", "copies", "sizes", "tokens", "cells")
# Sparse COO layout: group member `rows[i]` has `counts[i]` tokens of pattern `patterns[columns[i]]`.
GROUP_SUMMARY_SCHEMA = (
    "group bigint, party bigint, smallest bigint, largest bigint, nodes array<bigint>, "
    "sizes array<bigint>, patterns array<bigint>, offered array<bigint>, asked array<bigint>, "
    "rows array<int>, columns array<int>, counts array<int>"
)
CANDIDATE_PAIR_SCHEMA = "guest bigint, host bigint, load bigint, nodes array<bigint>"
LINK_SCHEMA = "node bigint, reached bigint, partners bigint"
_DENSE_COLUMNS = 4096


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether Jaccard similarity is at least `percent`. Accepts arrays or Spark columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    offsets = counts_to_offsets(counts)
    tokens = words.gram_hashes(width)[concat_ranges(words.first[:-1], counts)]
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_texts = words.joined(
        concat_ranges(words.first[short_rows], words.counts[short_rows]),
        words.counts[short_rows],
    )
    for offset, text in zip(offsets[short_rows], short_texts):
        tokens[offset] = xxhash.xxh3_64_intdigest(text.as_buffer())
    tokens = tokens.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_duplicate = np.zeros(len(tokens), bool)
    is_duplicate[1:] = tokens[1:] == tokens[:-1]
    is_duplicate[offsets[:-1][counts > 0]] = False
    return tokens[~is_duplicate], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def _is_probed(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Check which tokens fall in a fixed sample of the hash space.

    The sampling rate is 1.5 times the fraction of tokens that a similar set may be missing.
    """
    return tokens & 0xFF < 256 * 1.5 * (101 - percent) / 100


def probed_tokens(texts: pa.Array, width: int, percent: int) -> tuple[np.ndarray, ...]:
    tokens, offsets = build_shingle_sets(texts, width)
    probed = np.flatnonzero(_is_probed(tokens, percent))
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(probed, offsets)))
    return tokens[probed].view(np.uint64), rows, np.zeros(len(probed), np.int32)


def describe_sets(batches: Iterable, width: int, percent: int) -> Iterator:
    for batch in split_batches(batches):
        tokens, offsets = build_shingle_sets(batch["text"], width)
        probed = np.flatnonzero(_is_probed(tokens, percent))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "n_probed": np.diff(np.searchsorted(probed, offsets)),
                "digest": [
                    xxhash.xxh3_128_digest(tokens[a:b])
                    for a, b in pairwise(offsets.tolist())
                ],
            }
        )


def linked_to_leader(batches: Iterable, width: int, percent: int) -> Iterator:
    """Yield (node, leader) for rows whose `text` is similar to the leader's text, `theirs`."""

    def to_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        tokens, offsets = build_shingle_sets(texts, width)
        return np.split(tokens, offsets[1:-1])

    for batch in split_batches(batches):
        leaders = batch["theirs"].dictionary_encode()
        node_sets, leader_sets = to_shingle_sets(batch["text"]), to_shingle_sets(
            leaders.dictionary
        )
        pairs = zip(
            node_sets, (leader_sets[index] for index in leaders.indices.to_numpy())
        )
        sizes = (
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        )
        is_similar = [meets_jaccard_threshold(*counts, percent) for counts in sizes]
        yield batch.select(["node", "leader"]).filter(pa.array(is_similar))


def build_group(members: pa.Table, width: int) -> pa.Table:
    """Build a single row with the members' token union and each set encoded as indices into it."""
    group = _Group.of_texts(members, width)
    family = members["family"][0].as_py()
    return pa.table(
        {
            "group": [group.nodes.min()],
            "party": [group.nodes.min() if family is None else family],
            "connected": [family is not None or len(group.nodes) == 1],
            **{name: [getattr(group, name)] for name in GROUP_CONTENT_COLUMNS},
        }
    )


def outline_groups(batches: Iterable, percent: int) -> Iterator:
    """Yield each group's column of the pattern-by-group matrix and its members' pattern counts.

    For prefix filtering, tokens are ordered by the number of groups containing them. If a set is
    similar at threshold t to one at least as large, its prefix of fraction (1 - t) / (1 + t)
    (`asked`) must intersect the other set's prefix of fraction 1 - t (`offered`).
    """
    for batch in batches:
        summaries = [
            _summarize_group(_Group.of_row(content), shared_tokens, percent)
            for content, shared_tokens in zip(batch["content"], batch["shared"])
        ]
        result = batch.select(["group", "party", "smallest", "largest"])
        for name in summaries[0]:
            result = result.append_column(
                name, pa.array([row[name] for row in summaries])
            )
        yield result


def _summarize_group(
    group: "_Group", shared_tokens: pa.ListScalar, percent: int
) -> dict[str, np.ndarray]:
    columns, group_counts, pattern_ids = (
        field.to_numpy() for field in shared_tokens.values.flatten()
    )
    frequency, pattern_index = np.zeros((2, len(group.tokens)), np.int64)
    frequency[columns] = group_counts
    patterns, pattern_index[columns] = np.unique(pattern_ids, return_inverse=True)

    rows = group.rows
    cells = group.cells[
        np.lexsort((pattern_index[group.cells], frequency[group.cells], rows))
    ]
    size = group.sizes[rows]
    is_shared = frequency[cells] > 0
    cell_patterns = pattern_index[cells]
    remaining = size - concat_ranges(0, group.sizes)
    flat_indices, counts = np.unique(
        (rows * len(patterns) + cell_patterns)[is_shared], return_counts=True
    )
    return {
        "nodes": group.nodes,
        "sizes": group.sizes,
        "patterns": patterns,
        "offered": patterns[
            np.unique(cell_patterns[is_shared & (100 * remaining >= percent * size)])
        ],
        "asked": patterns[
            np.unique(
                cell_patterns[
                    is_shared & meets_jaccard_threshold(remaining, size, size, percent)
                ]
            )
        ],
        "rows": (flat_indices // len(patterns)).astype(np.int32),
        "columns": (flat_indices % len(patterns)).astype(np.int32),
        "counts": counts.astype(np.int32),
    }


def qualifying_sets(hosts: pa.Table, guest: pa.Table, percent: int) -> pa.Table:
    """For each host group, select the guest group's sets that overlap its token union enough.

    Hosts with no candidate sets are omitted.
    """
    nodes, sizes, patterns, rows, columns, counts = (
        guest[name][0].values.to_numpy()
        for name in ("nodes", "sizes", "patterns", "rows", "columns", "counts")
    )
    size_ranges = zip(hosts["smallest"].to_numpy(), hosts["largest"].to_numpy())
    candidates = []
    for host_patterns, (min_size, max_size) in zip(hosts["patterns"], size_ranges):
        in_union = _search_sorted(patterns, host_patterns.values.to_numpy())[1]
        overlap = np.bincount(rows, counts * in_union[columns], len(sizes)).astype(
            np.int64
        )
        # Overlap with the union is an upper bound on the overlap with any single member.
        bound = np.minimum(overlap, max_size)
        candidates.append(
            np.flatnonzero(
                meets_jaccard_threshold(
                    bound, sizes, np.maximum(bound, min_size), percent
                )
            )
        )
    return pa.table(
        {
            "guest": hosts["group"],
            "host": hosts["host"],
            "load": [sizes[indices].sum() for indices in candidates],
            "nodes": pa.array(
                [nodes[indices] for indices in candidates], pa.list_(pa.int64())
            ),
        }
    ).filter(pa.array([len(indices) > 0 for indices in candidates]))


def links_to_host(
    visitors: pa.Table, host: pa.Table, width: int, percent: int
) -> pa.Table:
    """Match the candidate sets in `visitors` against the members of the host group.

    Returns one row per matched set on either side, regardless of the number of matching pairs,
    with its minimum reachable node ID (`reached`) and its match count (`partners`).
    """
    guest = _Group.of_texts(visitors, width)
    host_group = _Group.of_row(host["content"][0])
    links = _compute_link_matrix(guest, host_group, percent)
    guest_labels, host_labels = _propagate_min_labels(
        links, guest.nodes, host_group.nodes
    )
    return pa.Table.from_batches(
        [
            _build_link_batch(guest.nodes, guest_labels, links @ host_group.copies),
            _build_link_batch(host_group.nodes, host_labels, guest.copies @ links),
        ]
    )


def links_within(batches: Iterable, percent: int) -> Iterator:
    """Match each group's members against each other, with the same output as `links_to_host`."""
    for batch in batches:
        results = []
        for group in map(_Group.of_row, batch["content"]):
            links = _compute_link_matrix(group, group, percent)
            labels = _propagate_min_labels(links, group.nodes, group.nodes)[0]
            results.append((group.nodes, labels, links @ group.copies - group.copies))
        yield _build_link_batch(*map(np.concatenate, zip(*results)))


def _build_link_batch(
    nodes: np.ndarray, labels: np.ndarray, match_counts: np.ndarray
) -> pa.RecordBatch:
    columns = {"node": nodes, "reached": labels, "partners": match_counts}
    return pa.record_batch(
        {name: values[match_counts > 0] for name, values in columns.items()}
    )


class _Group:
    """Sparse member-by-token matrix: member `rows[i]` contains token `tokens[cells[i]]`."""

    def __init__(self, *content: np.ndarray):
        self.nodes, self.copies, self.sizes, self.tokens, self.cells = content

    @classmethod
    def of_row(cls, content: pa.StructScalar) -> "_Group":
        return cls(*(content[name].values.to_numpy() for name in GROUP_CONTENT_COLUMNS))

    @classmethod
    def of_texts(cls, members: pa.Table, width: int) -> "_Group":
        shingles, offsets = build_shingle_sets(members["text"].combine_chunks(), width)
        tokens, cells = np.unique(shingles, return_inverse=True)
        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        return cls(nodes, copies, np.diff(offsets), tokens, cells.astype(np.int32))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the dense 0/1 member-by-token matrix for the given indices into `tokens`."""
        position = np.full(len(self.tokens), len(columns))
        position[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.sizes), len(columns) + 1), np.float32)
        matrix[self.rows, position[self.cells]] = 1
        return matrix[:, :-1]


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a sorted array, and whether it is present."""
    position = np.searchsorted(sorted_values, values)
    return position, sorted_values.take(position, mode="clip") == values


def _compute_link_matrix(guest: _Group, host: _Group, percent: int) -> np.ndarray:
    """Return a boolean matrix of the (guest, host) member pairs that meet the Jaccard threshold."""
    position, in_union = _search_sorted(guest.tokens, host.tokens)
    columns = np.flatnonzero(in_union)
    overlap = np.zeros((len(guest.sizes), len(host.sizes)), np.int64)
    for chunk in np.array_split(columns, len(columns) // _DENSE_COLUMNS + 1):
        overlap += (guest.incidence(chunk) @ host.incidence(position[chunk]).T).astype(
            np.int64
        )
    return meets_jaccard_threshold(overlap, guest.sizes[:, None], host.sizes, percent)


def _propagate_min_labels(
    links: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple:
    """Propagate the minimum row and column labels along the links until convergence."""
    while True:
        col_labels = np.minimum(
            col_labels, np.where(links, row_labels[:, None], col_labels).min(axis=0)
        )
        new_row_labels = np.where(links, col_labels, row_labels[:, None]).min(axis=1)
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels
