import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import mixing, rounding
from tallyhouse.llm.mixing import SourceMixer
from tallyhouse.llm.queries import STANDARD_MIX, weights_in_turn
from tests.llm.corpus import documents, make_edge_case_rows, split_words


def make_corpus(words_per_source):
    """Generate documents of 1 to 60 words that sum to each source's word count."""
    rng, rows = random.Random(3), []
    for source, remaining in words_per_source.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            lang = "fr" if rng.random() < (0.6 if source == "a" else 0.2) else "en"
            rows.append((len(rows), "word " * size, lang, source))
            remaining -= size
    return rows


def test_targets_are_capped_redistributed_and_met(spark):
    # 60,000 words at weights 3, 1, 2, 3. B is capped first, then b after B's excess is redistributed.
    rows = make_corpus({"B": 2000, "a": 15_000, "b": 8000, None: 15_000})
    allocations = STANDARD_MIX.allot(documents(spark, rows)).collect()
    targets = {"B": 4000, "a": 10_000, "b": 16_000, None: 30_000}
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    sampled_words = Counter()
    for row in allocations:
        sampled_words[row.source] += row.size * row.copies
        assert np.floor(row.rate) <= row.copies <= min(np.ceil(row.rate), 2)
    assert sampled_words == pytest.approx(targets, abs=2)
    reordered_allocations = STANDARD_MIX.allot(
        documents(spark, rows[::-1]).repartition(5)
    ).collect()
    assert {(r.doc_id, r.copies) for r in reordered_allocations} == {
        (r.doc_id, r.copies) for r in allocations
    }


def test_rates_follow_exponential_tilt_and_satisfy_constraints(spark):
    rows = make_corpus({"a": 10_000, "b": 20_000, "c": 10_000})
    prior = 1.0 + col("doc_id") % 2
    is_french = col("lang") == "fr"
    mixer = SourceMixer(
        weights_in_turn, volume=1.0, max_copies=9, prior=prior, traits=[is_french]
    )
    pdf = mixer.allot(documents(spark, rows)).orderBy("doc_id").toPandas()
    weighted_words = pdf["size"] * pdf.rate
    assert [*weighted_words.groupby(pdf.source).sum()] == pytest.approx(
        [20_000, 6667, 13_333], rel=1e-3
    )
    features = np.column_stack(
        [[row[2] == "fr" for row in rows], np.log1p(pdf["size"])]
    )
    assert weighted_words @ features == pytest.approx(pdf["size"] @ features, rel=2e-3)
    design_matrix = np.column_stack(
        [features, *(pdf.source == source for source in "abc")]
    )
    _, residual, *_ = np.linalg.lstsq(
        design_matrix, np.log(pdf.rate / (1 + pdf.doc_id % 2))
    )
    assert residual < 1e-12


def test_apply_replicates_rows_by_allocated_copies(spark):
    rows = (
        make_corpus({"a": 500}) + [(99, None, "en", "wordless")] + make_edge_case_rows()
    )
    docs_df = documents(spark, rows)
    allocations = STANDARD_MIX.allot(docs_df).collect()
    mixed_df = STANDARD_MIX.apply(docs_df)
    expected_sizes = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, row.size) for row in allocations for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected
    )


def test_rounding_matches_sequential_greedy_selection(spark):
    # All rates are 0.5, so the `luck` column alone sets the order. A long text at the cutoff
    # leaves much of the target unfilled.
    sizes = [5, 9000, *(1 + n % 7 for n in range(900))]
    rows = [("only", size, (n + 1) / 1000) for n, size in enumerate(sizes)]
    units_df = (
        spark.createDataFrame(rows, "key string, size bigint, luck double")
        .coalesce(2)
        .cache()
    )
    plan_df = rounding.with_rounding(
        units_df, spark.sql("SELECT 'only' key, 2500D target"), lit(0.5)
    )
    rounded_df = (
        units_df.join(plan_df, "key").withColumn("rate", lit(0.5)).orderBy("luck")
    )
    remaining, expected = 2500, []
    for size in sizes:
        expected.append(int(size <= remaining))
        remaining -= size * expected[-1]
    assert [
        row[0] for row in rounded_df.select(rounding.copies()).collect()
    ] == expected and remaining == 0


def test_rejects_infeasible_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_ITERATIONS", 4)
    single_doc_prior = (col("doc_id") == 0).cast("double")
    with pytest.raises(ArithmeticError):
        SourceMixer(weights_in_turn, prior=single_doc_prior).allot(
            documents(spark, make_corpus({"a": 2000}))
        )


def test_empty_input(spark):
    assert STANDARD_MIX.allot(documents(spark, [])).collect() == []
