"""Vectorised tokenization and hashing of Arrow text batches, without a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 48


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator:
    """Split batches on row boundaries into slices of about `target_bytes` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(sizes) // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """Words of a batch of texts, indexed consecutively: text i spans `first[i]:first[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        prefixed = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()), space
        )
        data, bounds = to_byte_buffer(prefixed)
        separators_to_spaces = bytes.maketrans(separators, b" " * len(separators))
        self.data = data.tobytes().translate(separators_to_spaces) + b" " * 8
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes of `data` at each position as a little-endian uint64."""
        blocks = np.ndarray(len(self.data) - 7, "V8", self.data, strides=(1,))
        return blocks[positions].view("<u8")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        starts, lengths = self.starts, self.lengths
        hashes = splitmix64(
            self.eight_bytes(starts) & BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                self.eight_bytes(starts[pending] + offset)
                & BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.data[starts[index] : starts[index] + lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word n-gram starting at each word. See `windows` for the valid starts."""
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for offset in range(1, width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-offset] ^= word_hashes[offset:]
        return splitmix64(ngram_hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def take(self, word_indices: np.ndarray) -> pa.Array:
        return from_byte_buffer(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_indices
        )

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the given words into space-separated texts, with `counts[i]` words in text i."""
        word_lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), self.take(word_indices)
        )
        texts = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
        return texts.cast(pa.binary()).view(pa.string())

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given half-open index ranges."""
        size = len(self.starts) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0
