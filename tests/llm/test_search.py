import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.nra import PostingLists
from tallyhouse.llm.search import SearchIndex
from tallyhouse.llm.words import counts_to_offsets
from tests.llm.corpus import documents, fold, make_edge_case_rows, generate_text
from tests.support.failures import losing_shuffle_output


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text)))


def brute_force_search(rows: list[tuple], items: list[tuple], count: int) -> Counter:
    docs = [(row[0], terms) for row in rows if (terms := count_terms(row[1]))]
    num_docs = len(docs)
    total_length = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= set(count_terms(text))

    def bm25_score(terms: Counter, query_terms: set) -> int:
        norm = 10 + 90 * terms.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * norm))
            for term in query_terms & terms.keys()
        )

    hits = []
    for item_id, query_terms in terms_by_item.items():
        scored = [
            (n, score) for n, terms in docs if (score := bm25_score(terms, query_terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(scored[:count], 1)]
    return Counter(hits)


def make_items_df(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def make_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from a term-by-document impact matrix, where 0 means no posting."""
    docs = [np.argsort(-row)[: np.count_nonzero(row)] for row in impacts]
    sorted_impacts = np.concatenate(
        [row[doc_ids] for row, doc_ids in zip(impacts, docs)]
    )
    min_impacts = np.where(impacts > 0, impacts, impacts.max()).min(axis=0)
    return PostingLists(
        counts_to_offsets([*map(len, docs)]),
        np.concatenate(docs),
        sorted_impacts,
        min_impacts,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 12), st.integers(1, 12)
)
def test_top_k_matches_brute_force_including_ties(seed, num_docs, count, min_score):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(0, rng.integers(2, 6), (5, num_docs)) * (
        rng.random(num_docs) < 0.7
    )
    impacts[0, 0], weights = 1, rng.integers(1, 4, 5)
    scores = weights @ impacts
    expected = [
        n for n in np.argsort(-scores, kind="stable")[:count] if scores[n] >= min_score
    ]
    top_k = make_posting_lists(impacts).best(np.arange(5), weights, count, min_score)
    assert dict(zip(top_k.docs, top_k.scores)) == {n: scores[n] for n in expected}


def test_top_k_terminates_early():
    impacts = np.random.default_rng(0).integers(1, 100, (3, 50_000))
    impacts[:, 1000:1010], impacts[2, 1000] = 1000, 0
    postings = make_posting_lists(impacts)
    query_args = (np.arange(3), np.ones(3, np.int64), 10)
    top_k = postings.best(*query_args)
    assert top_k.docs.tolist() == [*range(1000, 1010)] and top_k.postings_read < 100
    assert top_k.scores.tolist() == [2000, *[3000] * 9]
    assert postings.best(*query_args, bar=3001).postings_read == 0


ROWS = [(n, generate_text(n, 5 + n % 90).replace(" ka", "-KA_")) for n in range(300)]
ROWS += [
    (2000 - n, generate_text("copied", 30)) for n in range(150)
] + make_edge_case_rows()
ITEMS = [(n, generate_text(("item", n), 1 + n)) for n in range(25)]
ITEMS += [
    (30, generate_text("copied", 9)),
    (31, generate_text("twice", 70)),
    (32, "ONE, one"),
    (32, "漢字 😀"),
]
ITEMS += [
    (None, generate_text("no id", 8)),
    (33, None),
    (34, "?!"),
    (35, "unheard"),
    (36, generate_text(0, 9000)),
]


@pytest.mark.parametrize(
    "shard_bytes, block_terms, count", [(1 << 23, 10**6, 10), (3000, 400, 3)]
)
def test_search_matches_brute_force(spark, shard_bytes, block_terms, count):
    index = SearchIndex.build(documents(spark, ROWS), shard_bytes=shard_bytes)
    hits = index.search(make_items_df(spark, ITEMS), count, block_terms)
    assert Counter(hits.collect()) == brute_force_search(ROWS, ITEMS, count)


def test_search_without_broadcasts_survives_lost_shuffle_output(outgrown):
    with losing_shuffle_output(outgrown):
        index = SearchIndex.build(documents(outgrown, ROWS), shard_bytes=3000)
        hits = index.search(make_items_df(outgrown, ITEMS)).collect()
    assert Counter(hits) == brute_force_search(ROWS, ITEMS, 10)


def test_multi_chunk_text_is_scored_as_one_document(spark):
    rows = [
        (1, f"{generate_text(1, 5000)} " * 150 + "needle"),
        (2, "needle ka"),
        (3, "lo"),
    ]
    items = [(1, "needle"), (2, "ka lo")]
    hits = SearchIndex.build(documents(spark, rows)).search(make_items_df(spark, items))
    assert Counter(hits.collect()) == brute_force_search(rows, items, 10)


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), ([(1, None), (2, "-")], ITEMS), (ROWS, [])]
)
def test_empty_index_or_no_queries_returns_no_hits(spark, rows, items):
    assert (
        SearchIndex.build(documents(spark, rows))
        .search(make_items_df(spark, items))
        .collect()
        == []
    )
