"""Compressed FM-index over one shard of passages. Searches are vectorized across each batch."""

import numpy as np

from tallyhouse.llm.succinct import RangeMinimum, WaveletTree, build_huffman_code
from tallyhouse.llm.words import counts_to_offsets, concat_ranges

_SEARCH_BATCH_SIZE = 1 << 15


class FMIndex:
    """Index of passages of symbols 1 to `alphabet`, each with its first containing document's id.

    Stores only the Burrows-Wheeler transform, as a Huffman-shaped wavelet tree, and the ranks of
    the document ids in suffix array order. A separator follows each passage, so no match spans
    two. Suffixes are sorted in the tree's leaf order, rotated to start at the separator's leaf.
    A leaf position therefore maps to a suffix array position without a cumulative count table.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        alphabet: int,
    ):
        offsets = counts_to_offsets(lengths + 1)
        text = np.zeros(offsets[-1], np.int32)
        text[concat_ranges(offsets[:-1], lengths)] = symbols
        counts = np.bincount(text, minlength=alphabet + 1)
        codes, leaves = build_huffman_code(counts)
        order = np.argsort(leaves)
        suffix_array = _build_suffix_array(((order - order[0]) % len(order))[text])
        self.size = len(text)
        self.turn = counts[leaves[: order[0]]].sum()
        self.transform = WaveletTree(text[suffix_array - 1], codes)
        self.holders, ranks = np.unique(doc_ids, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(self.holders)))
        self.first_holder = RangeMinimum(np.repeat(ranks, lengths + 1)[suffix_array])

    @property
    def nbytes(self) -> int:
        """Total size in bytes of the data structures used by a search."""
        return self.transform.nbytes + self.holders.nbytes + self.first_holder.nbytes

    def matching_statistics(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        id_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each `stream[start:end]`.

        Only documents with an id strictly below the query's entry in `id_limits` can match.
        """
        queries = np.stack([starts, ends, np.searchsorted(self.holders, id_limits)])
        batches = np.array_split(queries, len(ends) // _SEARCH_BATCH_SIZE + 1, axis=1)
        return np.concatenate([self._search(stream, *batch) for batch in batches])

    def _search(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        rank_limits: np.ndarray,
    ) -> np.ndarray:
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(starts < ends)
        interval = np.repeat(
            np.array([[0], [self.size]], np.int64), len(active), axis=1
        )
        length = 0
        while len(active):
            length += 1
            position = ends[active] - length
            interval = self.transform.leaf_rank(stream[position], interval) - self.turn
            interval += (interval <= 0) * self.size
            found = self.first_holder(*interval) < rank_limits[active]
            match_lengths[active[found]] = length
            remaining = np.flatnonzero(found & (position > starts[active]))
            active = active[remaining]
            interval = interval.take(remaining, axis=1)
        return match_lengths


def _huffman_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each pass merges all nodes no heavier than the next parent."""
    n_symbols = n_nodes = len(weights)
    nodes, merges = np.arange(n_symbols), []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = n_nodes + np.arange(n_paired // 2)
        merges.append((nodes[:n_paired], np.repeat(parents, 2)))
        nodes = np.concatenate([nodes[n_paired:], parents])
        n_nodes = n_nodes + len(parents)
        weights = np.concatenate(
            [weights[n_paired:], weights[:n_paired:2] + weights[1:n_paired:2]]
        )
    depths = np.zeros(n_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = depths[parents] + 1
    return depths[:n_symbols].copy()


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Separators (0) sort first, ordered by position.
    """
    size = len(text)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = np.where(text == 0, suffix_array - size, text)
    prefix_len = 1
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        suffixes = suffix_array[tied][order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
