import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.mcd import fit_raw_mcd, fit_reweighted_mcd
from tallyhouse.llm.quality import STATISTIC_COLUMNS, QualityRules
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = len(
        {n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    stats = (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return *stats, repeated, len(words) < 50 or 100 * repeated > 50 * len(words)


def test_statistics_match_reference(spark):
    vocab = [f"w{n}" for n in range(100)]
    boundary_cases = (49, 0), (50, 0), (75, 25), (74, 25)
    texts = [
        " ".join(vocab[:unique] + vocab[:repeated])
        for unique, repeated in boundary_cases
    ]
    texts += [
        "a b\n\n \na b\na b \n\na b\r\n<é> #|",
        "a a a a",
        "a a a",
        "a b c x a b c",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = QualityRules().judge(documents(spark, rows))
    result = result.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept"
    ).collect()
    expected = Counter((row[0], *reference_statistics(row[1])) for row in rows)
    assert Counter(row[:-1] for row in result) == expected
    assert not any(row.kept for row in result if row.base_failed)
    assert all(row.kept for row in result if row.doc_id in (9004, 9006, None))


def test_outliers_are_detected_per_source(spark):
    def markup_text(n):
        return generate_text(n, 100).replace(" ", "## ")

    web = [
        (n, markup_text(n) if n % 5 == 0 else generate_text(n, 100), "en", "web")
        for n in range(100)
    ]
    code = [(n, markup_text(n), "en", None) for n in range(100, 130)]
    docs_df = documents(spark, web + code + web[:2])
    accepted_df = QualityRules().accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    expected = [1, *(n for n in range(130) if n % 5 or n >= 100)]
    assert sorted(row.doc_id for row in accepted_df.collect()) == expected


def test_reweighted_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([50, -20], [[400, 270], [270, 225]], 4000)
    outliers = rng.normal([70, -60], 3, (1000, 2))
    rows = [("only", point) for point in np.vstack([inliers, outliers]).tolist()]
    points = (
        spark.createDataFrame(rows, "stratum string, point array<double>")
        .coalesce(2)
        .cache()
    )
    [estimate] = fit_reweighted_mcd(points, dimensions=2, support=0.75).collect()
    assert estimate.centre == pytest.approx(inliers.mean(axis=0), abs=1)
    covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert covariance == pytest.approx(np.cov(inliers.T), rel=0.1)


def test_rejects_multivariate_outlier_with_typical_marginals(spark):
    def make_text(seed, word_length, symbol_rate):
        rng = random.Random(seed)
        chars = rng.choices(
            "abcdefghij#", [1 - symbol_rate] * 10 + [10 * symbol_rate], k=12_000
        )
        offsets = [round(n * word_length) for n in range(int(len(chars) / word_length))]
        return " ".join("".join(chars[a:b]) for a, b in zip(offsets, offsets[1:]))

    def trend_params(fraction):
        return 4 * 4**fraction, (0.3 + 0.4 * fraction) ** 3

    # Symbol rate increases with word length. The last text has short words and many symbols, but
    # other texts are more extreme on each axis, so a diagonal covariance could not isolate it.
    rows = [(n, make_text(n, *trend_params(n / 149))) for n in range(150)]
    rows.append((150, make_text(150, trend_params(0.2)[0], trend_params(0.8)[1])))
    rejected_df = QualityRules().judge(documents(spark, rows)).filter("NOT kept")
    assert [row.doc_id for row in rejected_df.collect()] == [150]


def test_heavy_duplication_does_not_make_other_texts_outliers(spark):
    rows = [(n, generate_text(min(n, 60), 60 + 5 * min(n, 60))) for n in range(1000)]
    result = QualityRules().judge(documents(spark, rows)).collect()
    assert all(row.kept for row in result)
    assert len({row.distance for row in result if row.doc_id >= 60}) == 1


def test_raw_mcd_matches_exhaustive_search_on_small_strata(spark):
    rng, strata = np.random.default_rng(1), {}
    for name in "abcdef":
        inliers = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 9)
        strata[name] = np.vstack([inliers, rng.normal([6, -6], 2, (3, 2))])
    rows = [
        (name, point) for name, points in strata.items() for point in points.tolist()
    ]
    rows += [("large", point) for point in rng.normal(size=(3000, 2)).tolist()]
    points = (
        spark.createDataFrame(rows, "stratum string, point array<double>")
        .coalesce(2)
        .cache()
    )
    centres = dict(
        fit_raw_mcd(points, 2, support=0.75).select("stratum", "centre").collect()
    )
    for name, points in strata.items():
        subsets = map(np.array, combinations(points, 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert centres[name] == pytest.approx(best_subset.mean(axis=0))


def test_empty_input(spark):
    assert QualityRules().judge(documents(spark, [])).collect() == []
