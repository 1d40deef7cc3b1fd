import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.collocations import top_k_per_language, score_collocations
from tallyhouse.llm.phrase_counts import PhraseCounter, PhraseCounts
from tests.llm.corpus import documents, fold, make_edge_case_rows
from tests.support.failures import losing_shuffle_output


def generate_phrase_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    words = [
        *"abcdÉé漢",
        "z\0",
        "New York",
        "new\tyork  city",
        "as well as it",
        "ha ha",
    ]
    separators = [" "] * 12 + [*".,;:!?\n\v\f\r", " - "]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))


ROWS = [
    (n, generate_phrase_text(n, 40), ("en", "de", None, "und")[n % 4])
    for n in range(120)
]
ROWS += [(500, "the same words, over and over", "en")] * 60
ROWS += [
    (501, re.sub("[^\\w ]", "", generate_phrase_text(0, 4000)), "fr"),
    *make_edge_case_rows(),
]


def count_phrases(rows: list[tuple]) -> Counter:
    return Counter(
        ("und" if lang is None else lang, *words[start : start + width])
        for _, text, lang, *_ in rows
        for segment in re.split("[.,;:!?\n-\r]", fold(text))
        for words in [re.findall("[^ \t]+", segment)]
        for width in range(1, 5)
        for start in range(len(words) - width + 1)
    )


def brute_force_collocations(
    rows: list[tuple], min_count: int, limit: int
) -> list[tuple]:
    counts = count_phrases(rows)
    totals = Counter()
    collocations = []
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    frequent = [
        (k[0], k[1:], freq)
        for k, freq in counts.items()
        if len(k) > 2 and freq >= min_count
    ]
    padded_phrases = [
        (lang, f" {' '.join(words)} ", freq) for lang, words, freq in frequent
    ]
    for (lang, words, freq), (_, phrase, _) in zip(frequent, padded_phrases):
        containing_freqs = (
            f
            for other_lang, p, f in padded_phrases
            if phrase in p and phrase != p and other_lang == lang
        )
        if 100 * max(containing_freqs, default=0) < 80 * freq:
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in split_points
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            score = 2_000_000 * freq // sum(weakest_split)
            collocations.append(
                (lang, " ".join(words), freq, *weakest_split, totals[lang], score)
            )
    collocations.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    return sorted(
        (lang, rank, *row[1:])
        for lang in totals
        for rank, row in enumerate(
            [row for row in collocations if row[0] == lang][:limit], 1
        )
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_bytes": 4000, "fan_out_bits": 3},
        {"block_bytes": 20_000, "fan_out_bits": 2, "fingerprint_bits": 3},
        {"block_bytes": 20_000, "fingerprint_bits": 16},
    ],
    ids=["plain", "several shuffles", "all collide", "some collide"],
)
def test_counts_are_exact_regardless_of_block_size_and_hash_collisions(spark, settings):
    counts = PhraseCounter(min_count=7, **settings).count(documents(spark, ROWS))
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in count_phrases(ROWS).items()
    ]
    assert sorted(counts.phrases.collect()) == sorted(
        row for row in expected if row[3] >= 7
    )
    totals = Counter()
    for lang, _, width, count in expected:
        totals[lang] += count * (width == 1)
    assert dict(counts.words.collect()) == totals


@pytest.mark.parametrize("limit", [2, 10_000])
def test_collocations_match_brute_force(spark, limit):
    counts = PhraseCounter(min_count=5).count(documents(spark, ROWS))
    top_df = top_k_per_language(score_collocations(counts), limit)
    assert sorted(top_df.collect()) == brute_force_collocations(ROWS, 5, limit)


def test_mining_without_broadcasts_recovers_from_lost_shuffle_output(outgrown):
    with losing_shuffle_output(outgrown, every_seconds=3):
        counts = PhraseCounter(min_count=5, block_bytes=50_000).count(
            documents(outgrown, ROWS)
        )
        top_rows = top_k_per_language(score_collocations(counts), 50).collect()
    assert sorted(top_rows) == brute_force_collocations(ROWS, 5, 50)


def test_scoring_handles_nested_phrases_ties_and_int64_overflow(spark):
    large_count = 4 * 10**18
    counts = {
        "x": large_count,
        "y": large_count + 1,
        "x y": large_count,
        "a": 10,
        "b": 20,
        "c": 11,
    }
    # "a b c" has exactly 80% of the count of "a b" and under 80% of "b c". Its two splits tie.
    counts |= {"a b": 10, "b c": 11, "a b c": 8}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    phrases_df = spark.createDataFrame(
        rows, "lang string, phrase string, width int, count bigint"
    )
    word_totals_df = spark.createDataFrame([("en", 1)], "lang string, n bigint")
    assert sorted(
        score_collocations(PhraseCounts(phrases_df, word_totals_df))
        .drop("lang", "n")
        .collect()
    ) == [
        ("a b c", 8, 10, 11, 761_904),
        ("b c", 11, 20, 11, 709_677),
        ("x y", large_count, large_count, large_count + 1, 999_999),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " .", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    counts = PhraseCounter().count(documents(spark, rows))
    assert top_k_per_language(score_collocations(counts), 10).collect() == []
