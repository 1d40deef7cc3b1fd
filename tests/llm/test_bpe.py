import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.byte_pairs import Vocabulary
from tallyhouse.llm.queries import default_tokenizer_path
from tallyhouse.llm.words import to_byte_buffer
from tests.llm.corpus import documents, make_edge_case_rows

# Fragments that, when concatenated, exercise edge cases of the pre-tokenizer regex.
TEXT_FRAGMENTS = [
    *"astdm'' \n\t\r1²!é漢😀\0\x1c\x85\xa0 　́",
    "ll",
    "re",
    "ve",
    "  ",
    "'S",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>", "aaaaa", "-" * 70]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return packed(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=6,
    ),
    st.sampled_from([2, 17, 1 << 20]),
)
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts, chunk_size):
    encoded = vocabulary.encode(pa.array(texts, pa.string()), chunk_size)
    assert encoded.to_pylist() == [encode_packed_ids(tokenizer, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encode_matches_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 61),
        *range(0xE000, 0x110000, 97),
    ]
    text = "".join(f"a{chr(code)}1{chr(code)} {chr(code)}'s" for code in code_points)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        encode_packed_ids(tokenizer, text)
    ]


def test_encodes_long_words_without_forced_boundary(vocabulary, tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("aeinrst", "01", "=-", "a")
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encode_packed_ids(tokenizer, t) for t in texts
    ]


def test_splits_word_only_at_byte_pairs_absent_from_all_tokens(vocabulary):
    word = "漢字かな交じり文жизньqxzj".encode()
    tokens = b"\n".join(vocabulary.tokens.to_pylist())
    forced_boundaries = [
        i for i in range(1, len(word)) if word[i - 1 : i + 1] not in tokens
    ]
    (boundaries,) = vocabulary.fragments(*to_byte_buffer(pa.array([word])), 1000)
    assert (
        boundaries.tolist() == [0, *forced_boundaries, len(word)]
        and len(forced_boundaries) > 5
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    codec = BytePairCodec(default_tokenizer_path())
    rows = make_edge_case_rows()
    encoded_df = codec.encode(documents(spark, rows), ["doc_id", "lang"])
    decoded_df = codec.decode(encoded_df, ["doc_id", "lang", "ids", "n_tokens"])
    expected = [
        (doc_id, lang, encode_packed_ids(tokenizer, text), text or "")
        for doc_id, text, lang, _ in rows
    ]
    expected = [
        (doc_id, lang, ids, len(ids) // 4, text) for doc_id, lang, ids, text in expected
    ]
    assert sorted(map(tuple, decoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_decode_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    id_pool = [*range(100, 256), *range(50_250, 50_260)]
    id_lists = [rng.choices(id_pool, k=length) for length in range(200)]
    encoded_df = spark.createDataFrame(
        [*enumerate(map(packed, id_lists)), (-1, None)], "n int, ids binary"
    )
    decoded_df = BytePairCodec(default_tokenizer_path()).decode(encoded_df, ["n"])
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert dict(decoded_df.collect()) == dict(enumerate(expected)) | {-1: ""}


def test_pickled_vocabulary_works_without_tallyhouse_installed(vocabulary, tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: vocabulary.decode(vocabulary.encode(pa.array(["né 1"])))
    )
    worker_script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
