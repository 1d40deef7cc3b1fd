"""Succinct data structures for the FM-index. All queries are vectorized over NumPy arrays."""

from functools import reduce

import numpy as np

from tallyhouse.llm.words import counts_to_offsets


class BitPackedArray:
    """Array of integers from 0 to 2^56, packed at the bit width of the largest value."""

    def __init__(self, values: np.ndarray):
        self.width = max(int(values.max()).bit_length(), 1)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=self.width, bitorder="little")
        packed = np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))
        self.nbytes = packed.nbytes
        # Strided view of overlapping 8-byte windows, one starting at each byte offset.
        self._windows = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)

    def take(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * np.int64(self.width)
        return (self._windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class RankBitVector:
    """Bit vector that stores an absolute rank every 65,536 bits and a relative rank every 64."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<i8")
        ranks = counts_to_offsets(np.bitwise_count(self._blocks.view("<u8")))
        self._full = ranks[::1024].astype(np.int64)
        self._short = (ranks - np.repeat(self._full, 1024)[: len(ranks)]).astype(
            np.uint16
        )
        self.zeros = len(bits) - int(ranks[-1])
        self.nbytes = self._blocks.nbytes + self._full.nbytes + self._short.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        rank_in_block = np.bitwise_count(
            self._blocks.take(block) & ~(-1 << (positions & 63))
        )
        return self._full.take(block >> 10) + (self._short.take(block) + rank_in_block)


class WaveletTree:
    """Wavelet tree over the codes from `build_huffman_code`, with one bit vector per level.

    Each level partitions its zeros before its ones, and codes that terminate at that level sort
    last. The next level is therefore just a shorter bit vector, and no node pointers are needed.
    """

    def __init__(self, symbols: np.ndarray, codes: np.ndarray):
        self._codes = BitPackedArray(codes)
        self._levels = []
        remaining = codes.astype(np.min_scalar_type(codes.max()))[symbols]
        for _ in range(self._codes.width - 1):
            bits = (remaining & 1) > 0
            self._levels.append(RankBitVector(bits))
            remaining = (
                np.concatenate([remaining.compress(~bits), remaining.compress(bits)])
                >> 1
            )
            remaining = remaining[: np.count_nonzero(remaining > 1)]
        self.nbytes = self._codes.nbytes + sum(level.nbytes for level in self._levels)

    def leaf_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank at the given positions, plus the size of all earlier leaves.

        `positions` has one column per symbol.
        """
        codes = self._codes.take(symbols)
        lengths = (np.frexp(codes)[1] - 1).astype(np.uint8)
        order = np.argsort(lengths, kind="stable")
        codes = codes.take(order)
        cursors = positions.take(order, axis=1)
        for depth, num_finished in enumerate(np.bincount(lengths).cumsum()[:-1]):
            level = self._levels[depth]
            active = cursors[:, num_finished:]
            ones = level.ones_before(active)
            active -= ones
            active += (codes[num_finished:] >> depth & 1) * (
                level.zeros + ones - active
            )
        ranks = np.empty_like(cursors)
        ranks[:, order] = cursors
        return ranks


class RangeMinimum:
    """Segment tree for batched range minimum queries over half-open ranges.

    Only every fourth level is stored, for a space overhead of 1/15 over the packed values. Nodes
    on the other levels are computed on demand from at most eight stored descendants.
    """

    def __init__(self, values: np.ndarray):
        self._stored = []
        while len(values):
            self._stored.append(BitPackedArray(values))
            values = values[: len(values) // 16 * 16].reshape(-1, 16).min(axis=1)
        self.nbytes = sum(level.nbytes for level in self._stored)

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = np.full(len(low), np.iinfo(np.int64).max)
        query_ids, level = np.arange(len(low)), 0
        while len(active := np.flatnonzero(low < high)):
            query_ids = query_ids[active]
            low = low[active]
            high = high[active]
            boundary_minima = np.minimum(
                self._nodes(level, low), self._nodes(level, high - 1)
            )
            minima[query_ids] = np.minimum(minima[query_ids], boundary_minima)
            low = (low + 1) >> 1
            high = high >> 1
            level = level + 1
        return minima

    def _nodes(self, level: int, indices: np.ndarray) -> np.ndarray:
        values = self._stored[level // 4]
        span = 1 << level % 4
        return reduce(
            np.minimum, (values.take(indices * span + n) for n in range(span))
        )


def build_huffman_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's Huffman code, and the symbols in wavelet tree leaf order.

    Codes are read least significant bit first and terminated by a sentinel 1 bit.
    """
    lengths = _code_lengths(np.maximum(counts, 1))
    codes = np.zeros(len(counts), np.int64)
    prefixes = np.zeros(1, np.int64)
    for depth in range(lengths.max()):
        leaves = np.flatnonzero(lengths == depth + 1)
        children = np.concatenate([prefixes, prefixes | 1 << depth])
        prefixes, leaf_codes = np.split(children, [len(children) - len(leaves)])
        codes[leaves] = leaf_codes | 2 << depth
    return codes, np.argsort(-lengths, kind="stable")


def _code_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute optimal Huffman code lengths.

    Each pass merges, in pairs, all nodes whose weight is at most the sum of the two smallest.
    """
    num_symbols = num_nodes = len(weights)
    nodes, merges = np.arange(num_symbols), []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        cutoff = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = num_nodes + np.arange(cutoff // 2)
        merges.append((nodes[:cutoff], np.repeat(parents, 2)))
        nodes = np.concatenate([nodes[cutoff:], parents])
        num_nodes = num_nodes + len(parents)
        weights = np.concatenate(
            [weights[cutoff:], weights[:cutoff:2] + weights[1:cutoff:2]]
        )
    depths = np.zeros(num_nodes, np.int8)
    for children, parents in reversed(merges):
        depths[children] = depths[parents] + 1
    return depths[:num_symbols]
