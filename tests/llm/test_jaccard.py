import random
from collections import Counter

import pytest

from tallyhouse.llm import documents as common
from tallyhouse.llm import group_matrix, jaccard
from tallyhouse.llm.group_matrix import GroupMatrix
from tallyhouse.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    make_near_duplicate_rows,
    documents,
    apply_random_edits,
    fold,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_jaccard(rows, width, percent):
    """Yield each row's doc_id, shingle count, lowest doc_id in its connected component and degree."""
    word_lists = [split_words(fold(text)) for _, text, *_ in rows]
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    valid_indices = [
        n for n, row in enumerate(rows) if row[0] is not None and shingles[n]
    ]
    neighbors = {n: set() for n in range(len(rows))}
    for a in valid_indices:
        for b in valid_indices:
            overlap = len(shingles[a] & shingles[b])
            if a != b and 100 * overlap >= percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                neighbors[a].add(b)
    for n, row in enumerate(rows):
        visited = frontier = {n}
        while frontier := set().union(*(neighbors[m] for m in frontier)) - visited:
            visited = visited | frontier
        yield row[0], len(shingles[n]), min(rows[m][0] for m in visited), len(
            neighbors[n]
        )


def make_jaccard_edge_cases():
    rng = random.Random(2)
    base_text = generate_text("base", 120)
    chain_words = generate_text("chain", 400).split()
    threshold_words = [f"w{n}" for n in range(104)]
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(120)]
    texts += [" ".join(chain_words[n : n + 80]) for n in range(0, 320, 10)]
    texts += [" ".join(threshold_words[:n]) for n in (104, 79, 60)]
    texts += [
        f"{generate_text('shared', 80)} {generate_text(n, n)}" for n in range(5, 45)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(25))) for _ in range(120)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(group_tokens=1000)])
def test_components_match_brute_force(spark, join):
    rows = make_jaccard_edge_cases()
    result = join.classes(documents(spark, rows)).drop("row_key").collect()
    assert Counter(map(tuple, result)) == Counter(
        row[:3] for row in brute_force_jaccard(rows, 5, 75)
    )


def test_chained_variants_join_component_of_oversized_group(spark):
    rows = make_near_duplicate_rows("first") + [
        (1000 + n, text) for n, text in make_near_duplicate_rows("other")
    ]
    result = JaccardJoin().classes(documents(spark, rows)).drop("row_key").collect()
    assert {row.component_id for row in result} == {0, 1000}
    assert Counter(map(tuple, result)) == Counter(
        row[:3] for row in brute_force_jaccard(rows, 5, 75)
    )


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 40)])
def test_finds_all_similar_pairs(spark, width, percent):
    rows = make_jaccard_edge_cases()
    join = JaccardJoin(width, percent, group_tokens=2000)
    result = (
        join.classes(documents(spark, rows), count_links=True).drop("row_key").collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        brute_force_jaccard(rows, width, percent)
    )


def test_keeps_one_row_per_component_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = JaccardJoin().representatives(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [9001, 9002, 9003, 9004, 9004, 9005, None, None, 9006, 9008, -(2**62)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_prunes_most_candidate_groups_for_texts_with_shared_paragraphs(
    spark, monkeypatch
):
    rng = random.Random(4)
    paragraphs = [generate_text(("paragraph", n), 40) for n in range(60)]
    texts = [" ".join(rng.sample(paragraphs, 10)) for _ in range(300)]
    rows = [
        *enumerate(texts + [apply_random_edits(text, text, 9) for text in texts[:40]])
    ]
    original_visits = GroupMatrix.visits
    candidate_ratios = []

    def spy_visits(matrix, block_load):
        candidates_df = original_visits(matrix, block_load)
        candidate_ratios.append(
            candidates_df.count() / (len(rows) * matrix.outlines.count() / 2)
        )
        return candidates_df

    monkeypatch.setattr(GroupMatrix, "visits", spy_visits)
    result_df = JaccardJoin(group_tokens=2000).classes(
        documents(spark, rows), count_links=True
    )
    assert Counter(map(tuple, result_df.drop("row_key").collect())) == Counter(
        brute_force_jaccard(rows, 5, 75)
    )
    assert 0 < candidate_ratios[0] < 0.1


def test_splits_large_cluster_when_broadcasts_are_disabled(outgrown, monkeypatch):
    monkeypatch.setattr(jaccard, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(group_matrix, "_SPLIT_PATTERNS_ABOVE", 0)
    rows = [
        (n, apply_random_edits(generate_text("crowd", 70), n, 1 + (n % 50 == 0)))
        for n in range(700)
    ]
    result = JaccardJoin().classes(documents(outgrown, rows)).drop("row_key").collect()
    assert Counter(map(tuple, result)) == Counter(
        row[:3] for row in brute_force_jaccard(rows, 5, 75)
    )


def test_empty_input(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []
