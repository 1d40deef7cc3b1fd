import os
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from tallyhouse.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [*"a'sé1.漢😀 \n\t\r\x1c\x85\xa0  　", "the", "  ", "<|endoftext|>"]


@cache
def tokenizers(name):
    tokenizer_json = (TOKENIZER_DIR / name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_unseen_words_are_concatenated_before_tokenizing():
    encoder, tokenizer = tokenizers("byte_bpe_50k.json")
    text = " ".join(f"wört{n}" for n in range(5000))
    with patch.object(encoder, "_encode_each", wraps=encoder._encode_each) as spy:
        ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(len(call.args[0]) for call in spy.call_args_list) < 100


def test_invalid_utf8_does_not_shift_subsequent_words():
    encoder, tokenizer = tokenizers("byte_bpe_50k.json")
    # Synthetic text containing an invalid UTF-8 byte.
    texts = [b"one b\xffd word", b" two more"]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text.decode(errors="replace")).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 20), max_size=120))
def test_batched_best_fit_matches_per_piece_best_fit(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fill = max((fill for fill in expected if fill + length <= 20), default=0)
        if best_fill:
            expected.remove(best_fill)
        expected.append(best_fill + length)
    fill_levels = Counter()
    for step in best_fit_decreasing(Counter(lengths), 20):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert fill_levels[sequence_id] == step.first_offset
            fill_levels[sequence_id] += step.each * step.length
    assert sorted(fill_levels.values()) == sorted(expected)


def test_plan_size_does_not_grow_with_corpus_size():
    length_counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 1024).tolist(), 1)
    )
    assert len([*best_fit_decreasing(length_counts, 1024)]) < 10_000


def test_all_documents_are_recoverable_from_packed_sequences(spark):
    rows = (
        [(n, generate_text(n, n)) for n in range(80)]
        + [(n, "") for n in range(100, 1500)]
        + make_edge_case_rows()
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), str(TOKENIZER_DIR / "byte_bpe_50k.json"), 64, end_id=2
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS rank", "'stale' AS offset"), 64
    )
    placements = packed_df.collect()
    sequences = dict(row[:2] for row in assemble_sequences(packed_df).collect())

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizers("byte_bpe_50k.json")[1].encode(text or "").ids, 2]
        end_offsets = sorted(range(len(ids), 0, -64))
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1
    actual = Counter(
        (
            *row[:3],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in placements
    )
    assert actual == expected and {row.rank for row in placements} == {"extra"}
    sequence_lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) == sum(
        row.length for row in placements
    )
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 64)


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), str(TOKENIZER_DIR / "byte_bpe_50k.json"), 64, end_id=2
    )
    assert pack_pieces(pieces_df, 64).collect() == []


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 65L AS length"), 64)


def test_packing_with_duplicate_doc_ids_is_order_independent(spark):
    pieces_df = spark.range(12).selectExpr(
        "7L AS doc_id", "0 AS piece", "4L AS length", "id"
    )
    placements = [
        sorted(pack_pieces(pieces_df.orderBy("id", ascending=ascending), 8).collect())
        for ascending in (True, False)
    ]
    assert placements[0] == placements[1]
    assert len({(row.sequence_id, row.offset) for row in placements[0]}) == 12
