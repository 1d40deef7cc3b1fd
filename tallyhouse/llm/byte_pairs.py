"""Vectorized byte-level BPE within a task: pre-tokenize a batch of texts and apply merges."""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.words import (
    from_byte_buffer,
    counts_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
)

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# Contraction suffixes that stay attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Maximum lookahead, in bytes, needed to decide whether a word starts at a given byte.
_LOOKAHEAD = 12
# Fragments up to this length are merged as one vectorized batch. Longer ones would be stragglers.
_SHORT_FRAGMENT_LENGTH = 64

_char_class_cache: dict[bytes, int] = {}


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, parsed from its JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[
            *zip(*{pair for t in id_to_bytes.values() for pair in zip(t, t[1:])})
        ] = True
        self.byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {token_id: content for content, token_id in self.added.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)],
            "large_binary",
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        left, right, self.merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        rank_by_token = np.full(len(self.tokens), -1)
        rank_by_token[self.merged] = ranks = np.arange(len(pairs))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError("a merge is ranked before one that makes its parts")
        self._pairs, self._ranks = np.unique(left << 32 | right, return_index=True)
        self.never = len(pairs)

    def encode(self, texts: pa.Array, chunk_bytes: int = 2 << 20) -> pa.Array:
        """Encode each text as little-endian uint32 token ids. Memory scales with `chunk_bytes`."""
        data, offsets = to_byte_buffer(texts)
        chunks = [np.zeros(0, np.uint8)]
        output_offsets = np.zeros(len(offsets), np.int64)
        for splits in self.fragments(data, offsets, chunk_bytes):
            distinct = from_byte_buffer(data, splits).dictionary_encode()
            ids, id_offsets = to_byte_buffer(
                self._encode_each(distinct.dictionary).take(distinct.indices)
            )
            chunks.append(ids)
            output_offsets += id_offsets[np.searchsorted(splits[:-1], offsets)]
        return from_byte_buffer(np.concatenate(chunks), output_offsets).cast(
            pa.binary()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = to_byte_buffer(encoded)
        if (offsets % 4).any():
            raise ValueError("token ids must take four bytes each")
        ids = np.minimum(data.view("<u4"), len(self.tokens) - 1)
        token_bytes, token_offsets = to_byte_buffer(self.tokens.take(ids))
        texts = from_byte_buffer(token_bytes, token_offsets[offsets // 4])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def fragments(
        self, data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
    ) -> Iterator[np.ndarray]:
        """Yield the split offsets that no token can span, one chunk of the texts at a time.

        Texts are split at word starts and between any two bytes that are never adjacent in a
        token. Each chunk ends at a word boundary that the text after it cannot affect.
        """
        start = 0
        size = chunk_bytes
        lookahead = _LOOKAHEAD + max(map(len, self.added), default=0)
        while start < len(data):
            chunk = data[start : start + size + lookahead]
            boundaries = (
                offsets[(offsets > start) & (offsets < start + len(chunk))] - start
            )
            is_split, in_added_token = self._word_starts(chunk, boundaries)
            end = (
                len(chunk)
                if start + len(chunk) == len(data)
                else np.flatnonzero(is_split[:size])[-1]
            )
            if end:
                is_split[1:-1] |= (
                    ~self.joinable[chunk[:-1], chunk[1:]] & ~in_added_token[1:-1]
                )
                yield start + np.flatnonzero(is_split[: end + 1])
            start = start + end
            size = chunk_bytes if end else 2 * size

    def _word_starts(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the word or added-token starts and of the offsets inside added tokens."""
        is_boundary, in_added_token = np.zeros((2, len(data) + 1), bool)
        is_boundary[boundaries] = is_boundary[[0, -1]] = True
        if self.added:
            longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
            pattern = re.compile(b"|".join(longest_first))
            content = data.tobytes()
            if pattern.search(content):
                for start, end in zip([0, *boundaries], [*boundaries, len(data)]):
                    for match in pattern.finditer(content, start, end):
                        is_boundary[[*match.span()]] = in_added_token[
                            match.start() + 1 : match.end()
                        ] = True
        return _find_word_starts(data, is_boundary) & ~in_added_token, in_added_token

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(fragments)
        # Each token's id is stored at its first byte; its remaining bytes hold -1.
        tokens = self.byte_ids[data]
        lengths = np.diff(offsets)
        for content, token_id in self.added.items():
            if (idx := fragments.index(content).as_py()) >= 0:
                tokens[offsets[idx] : offsets[idx + 1]] = -1
                tokens[offsets[idx]], lengths[idx] = token_id, 0
        for idx in np.flatnonzero(lengths > _SHORT_FRAGMENT_LENGTH):
            self._merge_by_heap(tokens[offsets[idx] : offsets[idx + 1]])
            lengths[idx] = 0
        fragment_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._merge_side_by_side(
            tokens, concat_ranges(offsets[:-1], lengths), fragment_ids
        )
        return from_byte_buffer(
            tokens[tokens >= 0].astype("<u4"),
            counts_to_offsets(tokens >= 0)[offsets] * 4,
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], self.never)

    def _merge_side_by_side(
        self, tokens: np.ndarray, positions: np.ndarray, fragment_ids: np.ndarray
    ):
        """Merge fragments in lockstep, applying each one's lowest-ranked merge left to right."""
        ranks, stale = np.full(len(positions), self.never), np.ones(
            len(positions), bool
        )
        while len(positions):
            ranks[stale] = self.never
            pairs = np.flatnonzero(stale[:-1] & (fragment_ids[:-1] == fragment_ids[1:]))
            ranks[pairs] = self._rank(
                tokens[positions[pairs]], tokens[positions[pairs + 1]]
            )
            starts = find_run_starts(fragment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            active = min_ranks < self.never
            selected = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap within a run of identical tokens, so only every other one can merge.
            run_starts = find_run_starts(selected - np.arange(len(selected)))
            selected = selected[
                concat_ranges(0, np.diff(run_starts, append=len(selected))) % 2 == 0
            ]
            tokens[positions[selected]], tokens[positions[selected + 1]] = (
                self.merged[ranks[selected]],
                -1,
            )
            active[selected + 1] = stale[:] = False
            stale[selected] = stale[selected - 1] = True
            positions, fragment_ids, ranks, stale = (
                a[active] for a in (positions, fragment_ids, ranks, stale)
            )

    def _merge_by_heap(self, tokens: np.ndarray) -> None:
        """Merge one long fragment in rank order, visiting only the pairs with the current rank."""
        size = len(tokens)
        positions_by_rank = {}
        rank_heap = []
        next_pos = np.arange(1, size + 2)
        prev_pos = np.arange(-1, size)

        def rank_pairs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            positions = positions[(positions >= 0) & (next_pos[positions] < size)]
            return positions, self._rank(tokens[positions], tokens[next_pos[positions]])

        def enqueue(positions: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks)
            for group in np.split(order, find_run_starts(ranks[order]))[1:]:
                if (rank := int(ranks[group[0]])) not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[group])

        enqueue(*rank_pairs(np.arange(size)))
        while rank_heap and (rank := heapq.heappop(rank_heap)) < self.never:
            positions, ranks = rank_pairs(
                np.unique(np.concatenate(positions_by_rank.pop(rank)))
            )
            positions = positions[ranks == rank]
            run_starts = np.flatnonzero(positions != np.roll(next_pos[positions], 1))
            positions = positions[
                concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
            ]
            tokens[positions], tokens[next_pos[positions]] = self.merged[rank], -1
            next_pos[positions] = next_pos[next_pos[positions]]
            prev_pos[next_pos[positions]] = positions
            enqueue(*rank_pairs(np.concatenate([prev_pos[positions], positions])))


def _find_word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of where the pre-tokenizer regex starts a match. No match spans a boundary.

    A word is a run of letters, digits or other symbols, plus one leading space. In a run of
    whitespace before a word, the last character is split from the rest.
    """
    char_classes = _classify_bytes(data)
    is_char_start = (data & 0xC0) != 0x80
    transitions = (
        np.flatnonzero((char_classes[1:] != char_classes[:-1]) & ~is_boundary[1:-1]) + 1
    )
    is_split = is_boundary.copy()
    is_split[transitions[data[transitions - 1] != ord(" ")]] = True
    last_whitespace = transitions[char_classes[transitions - 1] == _BLANK] - 1
    for _ in range(2):
        last_whitespace -= ~is_char_start[last_whitespace]
    is_split[last_whitespace] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    return is_split


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = bytes(
        _classify_char(bytes([byte])) if byte < 128 else _OTHER for byte in range(256)
    )
    char_classes = np.frombuffer(
        bytearray(data.tobytes() + b"   ").translate(ascii_table), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    positions = concat_ranges(lead_positions, widths)
    characters = from_byte_buffer(
        data.take(positions, mode="clip"), counts_to_offsets(widths)
    ).dictionary_encode()
    class_lookup = np.fromiter(
        map(_classify_char, characters.dictionary.to_pylist()), np.uint8
    )
    char_classes[positions] = np.repeat(
        class_lookup[characters.indices.to_numpy()], widths
    )
    return char_classes[: len(data)]


def _classify_char(character: bytes) -> int:
    """Classify by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
    if character not in _char_class_cache:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        text = character.decode(errors="replace")
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + text)) == 1
        )
        _char_class_cache[character] = next(matches, _BLANK)
    return _char_class_cache[character]


def _build_byte_alphabet() -> dict[str, int]:
    """Map alphabet characters to bytes. Space and unprintable bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
