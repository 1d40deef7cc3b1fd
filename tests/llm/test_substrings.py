import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tallyhouse.llm.succinct import RangeMinimum, WaveletTree, build_huffman_code
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=40)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), SYMBOLS), min_size=1),
    SYMBOLS,
    st.integers(0, 6),
)
def test_matching_statistics_match_brute_force(passages, query, id_limit):
    doc_ids, texts = zip(*passages)
    index = FMIndex(
        np.concatenate(texts), np.array([*map(len, texts)]), np.array(doc_ids), 3
    )
    ends = np.arange(1, len(query) + 1)
    earlier = b"\0".join(bytes(text) for doc_id, text in passages if doc_id < id_limit)
    expected = [
        max(n for n in range(e + 1) if bytes(query[e - n : e]) in earlier) for e in ends
    ]
    query = np.array(query, np.int32)
    assert [
        *index.matching_statistics(query, 0 * ends, ends, 0 * ends + id_limit)
    ] == expected


def test_wavelet_tree_ranks_match_brute_force_on_skewed_sequence():
    rng = np.random.default_rng(3)
    symbols = rng.zipf(1.4, 200_000) % 300
    codes, leaves = build_huffman_code(np.bincount(symbols, minlength=320))
    order = np.argsort(leaves)
    queries = rng.integers(0, 320, 300)
    positions = rng.integers(0, len(symbols) + 1, (2, 300))
    ranked = order[symbols]
    expected = [
        [
            (ranked < leaf).sum() + (ranked[:pos] == leaf).sum()
            for leaf, pos in zip(order[queries], row)
        ]
        for row in positions
    ]
    assert (
        WaveletTree(symbols, codes).leaf_rank(queries, positions).tolist() == expected
    )


@pytest.mark.parametrize("size", [1, 15, 16, 17, 256, 5000])
def test_range_minimum_matches_brute_force(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 2**16, size, np.uint16)
    first, last = np.sort(
        np.append(rng.integers(0, size, (2, 500)), [[0], [size - 1]], 1), 0
    )
    expected = [values[a : b + 1].min() for a, b in zip(first, last)]
    assert RangeMinimum(values)(first, last + 1).tolist() == expected


def test_index_is_smaller_than_source_text(samples):
    texts = pq.read_table(samples / "sf0.01" / "documents.parquet")["text"].to_pylist()
    tokenized = [split_words(text) for text in texts]
    words = [word for tokens in tokenized for word in tokens]
    vocab = {word: word_id for word_id, word in enumerate(dict.fromkeys(words), 1)}
    symbols = np.array([*map(vocab.get, words)])
    lengths = np.array([*map(len, tokenized)])
    index = FMIndex(symbols, lengths, np.arange(len(texts)) << 40, len(vocab))
    assert index.nbytes + len(" ".join(vocab).encode()) < len(" ".join(words).encode())


def reference_remove_substrings(rows, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]

    min_doc_id = {}
    for doc_id, text, *_ in rows:
        for gram in extract_ngrams(text) if doc_id is not None else []:
            min_doc_id[gram] = min(min_doc_id.get(gram, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        ngrams = extract_ngrams(text) if doc_id is not None else []
        removed = {
            n + k
            for n, gram in enumerate(ngrams)
            if min_doc_id[gram] < doc_id
            for k in range(width)
        }
        remaining = [
            word for n, word in enumerate(split_words(text)) if n not in removed
        ]
        yield doc_id, len(remaining) + len(removed), len(removed), " ".join(remaining)


@pytest.mark.parametrize(
    "width, tuning", [(13, {}), (13, {"crowd": 4, "fan_in": 3}), (2, {"crowd": 99})]
)
def test_substring_removal_matches_reference(spark, width, tuning):
    rng = random.Random(1)
    passage = generate_text("passage", 150)
    rows = [
        (n, f"{generate_text(n, n % 20)} {apply_random_edits(passage, n, n % 5)}")
        for n in range(40, 0, -1)
    ]
    rows += [(100 + n, " ".join(rng.choices("ab", k=5 * n))) for n in range(40)]
    rows += [(200 + n, "ha " * (100 * n + 12)) for n in range(4)]
    rows += [
        (300 + n, f"{generate_text('line', 13)}\n{generate_text(n, 8)}")
        for n in range(400)
    ] + make_edge_case_rows()
    result = (
        remove_duplicate_substrings(documents(spark, rows), width, **tuning)
        .drop("removed")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        reference_remove_substrings(rows, width)
    )


def test_spans_are_merged_and_matched_against_original_text(spark):
    rows = [(1, "a b c"), (2, "a b c d"), (3, "b c d x a b c d A b c")]
    result = (
        remove_duplicate_substrings(documents(spark, rows), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.text) for row in result] == [
        ([], "a b c"),
        ([(0, 3)], "d"),
        ([(0, 3), (4, 8)], "x A b c"),
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
