"""Tokenizes documents and splits the token IDs into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.documents import map_texts, select_texts
from tallyhouse.llm.words import (
    from_byte_buffer,
    counts_to_offsets,
    concat_ranges,
    to_byte_buffer,
    split_batches,
)

_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 32
_WORDS_PER_CALL, _WORDS_PER_TEXT = 2000, 100
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece (zero-based), start, length and ids (little-endian
    32-bit integers, as binary).

    `end_id` is appended to every document, so a null or empty text gives one piece of length 1.
    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. Every row is processed, including duplicates and rows with a null doc_id. Other
    columns are ignored, and empty input gives empty output.
    """
    # A broadcast value lives as long as its Python worker, so it doubles as an encoder cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterable) -> Iterator:
        if "encoder" not in worker_state.value:
            # Each task has one core, and every extra thread would allocate its own heap.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = Encoder(worker_state.value["definition"])
        for batch in split_batches(batches, 5 << 20):
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            end = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_index) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": from_byte_buffer(
                        ids, counts_to_offsets(end - start) * ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(select_texts(docs).drop("row_key"), tokenize_batches, schema)


class Encoder:
    """Caching tokenizer wrapper that gives the same IDs but encodes each distinct word only once.

    A byte-level tokenizer always starts a new token at the first whitespace after a word, so texts
    can safely be split there. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_on_whitespace(config)
        self._widths = (
            _token_byte_lengths(self._tokenizer, config["model"])
            if self._by_word
            else None
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the offsets between texts."""
        data, text_offsets = to_byte_buffer(texts)
        if self._by_word:
            split_points = _find_word_boundaries(data, text_offsets)
            words = from_byte_buffer(data, split_points).dictionary_encode()
            encoded = self._remembered(words.dictionary).take(words.indices)
        else:
            split_points = text_offsets
            encoded = self._encode_each(
                from_byte_buffer(data, text_offsets).to_pylist()
            )
        ids, id_offsets = to_byte_buffer(encoded)
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words in the cache, encoding any misses.

        The cache is stored in Arrow arrays, which use a fraction of the memory of a dict.
        """
        word_indices = pc.index_in(self._known_words, value_set=words)
        is_miss = np.ones(len(words), bool)
        is_miss[hits := word_indices.drop_null().to_numpy()] = False
        misses = words.filter(is_miss)
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded_misses = map(self._encode_words, batches)
        encoded = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), *encoded_misses]
        )
        if len(self._known_words) < _REMEMBERED_WORDS:
            is_cacheable = pc.less_equal(pc.binary_length(misses), _LONGEST_REMEMBERED)
            ids_to_cache = encoded.slice(len(hits)).filter(is_cacheable)
            self._known_words = pa.concat_arrays(
                [self._known_words, misses.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids_to_cache])
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([hits, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        return encoded.take(inverse_order)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs to amortize the tokenizer's per-text overhead.

        Words are joined only at safe split points, and the resulting IDs are mapped back to words
        using token byte lengths.
        """
        if self._widths is not None:
            data, word_offsets = to_byte_buffer(words)
            is_split = ~np.isin(
                word_offsets, _find_word_boundaries(data, word_offsets[:0])
            )
            is_split[::_WORDS_PER_TEXT] = True
            ids, _ = to_byte_buffer(
                self._encode_each(
                    from_byte_buffer(data, word_offsets[is_split]).to_pylist()
                )
            )
            token_offsets = counts_to_offsets(self._widths[ids.view("<u4")])
            # Invalid UTF-8 decodes to longer replacement characters, which misaligns the offsets.
            if token_offsets[-1] == len(data):
                return from_byte_buffer(
                    ids, np.searchsorted(token_offsets, word_offsets) * 4
                )
        return self._encode_each(words.to_pylist())

    def _encode_each(self, texts: Iterable[bytes]) -> pa.Array:
        # Encode one text at a time so each encoding is freed while it is still in the CPU cache.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [encode([text.decode(errors="replace")])[0].ids for text in texts]
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return from_byte_buffer(
            ids, counts_to_offsets(np.fromiter(map(len, encoded), np.int64)) * 4
        )


def _token_byte_lengths(tokenizer: Tokenizer, model: dict) -> np.ndarray | None:
    """Return token byte lengths by ID, or None if tokens do not reproduce the text exactly."""
    vocab = tokenizer.get_vocab()
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_byte_exact = vocab.keys() >= set(ByteLevel.alphabet()) and all(
        map(str.isascii, added_tokens)
    )
    if model.get("type") != "BPE" or has_affixes or not is_byte_exact:
        return None
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    byte_lengths[list(vocab.values())] = list(map(len, vocab))
    return byte_lengths


def _splits_on_whitespace(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    consumes_whitespace = (
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(consumes_whitespace)
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets, plus each space or newline known to follow non-whitespace."""
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    candidates = candidates[candidates >= 3]
    is_lead_byte = np.isin(np.arange(256), _UNICODE_SPACE_LEAD_BYTES)
    may_follow_space = data[candidates - 1] <= ord(" ")
    may_follow_space |= (
        is_lead_byte[data[candidates - 2]] | is_lead_byte[data[candidates - 3]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~may_follow_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
