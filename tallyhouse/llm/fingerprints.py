"""Rabin-Karp fingerprints of the n-grams in a block of texts, with their positions in the block."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.words import (
    TokenizedTexts,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
    splitmix64,
)

# BREAKS are phrase delimiters, which no n-gram spans. BLANKS only separate words.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
# `place` packs the index of an n-gram's first word in its block, with n - 1 in the low bits.
_WIDTH_BITS = 3
MAX_WIDTH = 1 << _WIDTH_BITS
# The polynomial hash is computed modulo 2**64, where any odd base is invertible.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_PACKED_DTYPE = np.dtype(
    [("gap", "<u8"), ("block", "<i8"), ("place", "<i4"), ("count", "<i4")]
)


class Sightings(NamedTuple):
    """Columnar n-gram counts: the n-gram at `place` in `block` occurs `count` times in it."""

    fingerprint: np.ndarray
    block: np.ndarray
    place: np.ndarray
    count: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable["Sightings"]) -> "Sightings":
        """Concatenate `parts` and sort the result by fingerprint."""
        columns = [*zip(*parts)]
        order = np.argsort(np.concatenate(columns[0]))
        # Merge one column at a time, so the inputs and the output are never both fully in memory.
        return cls(*(np.concatenate(columns.pop(0))[order] for _ in cls._fields))

    @classmethod
    def unpacked(cls, payload: bytes) -> "Sightings":
        size = int.from_bytes(payload[:4]) * _PACKED_DTYPE.itemsize
        byte_planes = np.frombuffer(pa.decompress(payload[4:], size, "zstd"), np.uint8)
        records = (
            byte_planes.reshape(_PACKED_DTYPE.itemsize, -1)
            .T.copy()
            .view(_PACKED_DTYPE)
            .ravel()
        )
        return cls(
            np.cumsum(records["gap"]), *(records[name] for name in cls._fields[1:])
        )

    def packed(self) -> bytes:
        """Delta-encode and compress. Sorted records have small deltas and take about five bytes."""
        deltas = np.diff(self.fingerprint, prepend=np.uint64(0))
        records = np.rec.fromarrays([deltas, *self[1:]], _PACKED_DTYPE)
        byte_planes = (
            records.view(np.uint8, np.ndarray)
            .reshape(-1, _PACKED_DTYPE.itemsize)
            .T.copy()
        )
        return len(deltas).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)

    def take(self, indices: np.ndarray | slice) -> "Sightings":
        return Sightings(*(column[indices] for column in self))


class TokenizedBlock:
    """A batch of text chunks (lang, text, own), tokenized into lowercase words."""

    def __init__(self, batch: pa.RecordBatch):
        lowercased = pc.ascii_lower(batch["text"])
        self.words = words = TokenizedTexts(lowercased, BREAKS + BLANKS)
        self.langs = batch["lang"].dictionary_encode()
        self.rows = words.text_numbers().astype(np.int32)
        self._data, text_offsets = to_byte_buffer(lowercased)
        # `TokenizedTexts` prepends a separator byte to each text.
        self._offsets = (words.starts - self.rows - 1).astype(np.int32)
        self.is_own = (
            self._offsets < (text_offsets[:-1] + batch["own"].to_numpy())[self.rows]
        )

    def word_counts(self) -> list[tuple[str, int]]:
        """Count words per language, including only those that start in a chunk's `own` bytes."""
        counts = np.bincount(self._lang_numbers()[self.is_own])
        return [*zip(self.langs.dictionary.to_pylist(), counts.tolist())]

    def sightings(
        self, block_id: int, max_width: int, num_bits: int
    ) -> Iterator[Sightings]:
        """Yield n-gram counts for each width up to `max_width`, with `num_bits`-bit fingerprints.

        With the prefix polynomial P(i) = sum of word j times B**j for j < i, the n-gram starting at
        i has the fingerprint (P(i + n) - P(i)) / B**i. To guard against hash collisions,
        occurrences with the same fingerprint are counted together only if their words match.
        """
        num_words = len(self.rows)
        lang_ids = self._lang_numbers()
        prefix_hashes = np.append(
            np.uint64(0),
            np.cumsum(self.words.hashes() * _powers(_HASH_BASE, num_words)),
        )
        lang_names = self.langs.dictionary.cast(pa.binary()).to_pylist()
        salts = np.array([*map(xxhash.xxh3_64_intdigest, lang_names)], np.uint64)
        word_ids = (
            self.words.take(np.arange(num_words)).dictionary_encode().indices.to_numpy()
        )
        width_limits = self._room()
        inverse_powers = _powers(_HASH_BASE_INVERSE, num_words)
        for width in range(1, max_width + 1):
            starts = np.flatnonzero(self.is_own & (width_limits >= width))
            fingerprints = (
                prefix_hashes[starts + width] - prefix_hashes[starts]
            ) * inverse_powers[starts]
            fingerprints = splitmix64(
                fingerprints ^ salts[lang_ids[starts]]
            ) >> np.uint64(64 - num_bits)
            order = np.argsort(fingerprints)
            starts = starts[order]
            run_starts = find_run_starts(
                lang_ids[starts],
                *(word_ids[starts + offset] for offset in range(width))
            )
            packed_positions = (starts[run_starts] << _WIDTH_BITS | width - 1).astype(
                np.int32
            )
            counts = np.diff(run_starts, append=len(starts)).astype(np.int32)
            block_ids = np.broadcast_to(block_id, len(run_starts))
            yield Sightings(
                fingerprints[order[run_starts]], block_ids, packed_positions, counts
            )

    def phrases(self, packed_positions: np.ndarray) -> pa.RecordBatch:
        """Return the lang, phrase and width of the n-gram at each packed position."""
        starts = packed_positions >> _WIDTH_BITS
        widths = packed_positions % MAX_WIDTH + 1
        return pa.record_batch(
            {
                "lang": self.langs.dictionary.take(self._lang_numbers()[starts]),
                "phrase": self.words.joined(concat_ranges(starts, widths), widths),
                "width": widths.astype(np.int32),
            }
        )

    def _lang_numbers(self) -> np.ndarray:
        return self.langs.indices.to_numpy()[self.rows]

    def _room(self) -> np.ndarray:
        """Return, for each word, the width of the longest n-gram that can start at it."""
        break_table = bytes(byte in BREAKS for byte in range(256))
        break_offsets = np.flatnonzero(
            np.frombuffer(self._data.tobytes().translate(break_table), bool)
        )
        is_segment_start = np.zeros(len(self.rows) + 1, bool)
        is_segment_start[np.searchsorted(self._offsets, break_offsets)] = (
            is_segment_start[self.words.first]
        ) = True
        boundaries = np.flatnonzero(is_segment_start)
        remaining_words = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(self.rows)
        )
        return np.minimum(remaining_words, MAX_WIDTH).astype(np.int8)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
