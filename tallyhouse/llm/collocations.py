"""Collocation extraction from the counts of frequent phrases.

Every subphrase of a frequent phrase is also frequent, so that one table has all the counts needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    split,
    xxhash64,
)

from tallyhouse.llm.phrase_counts import PhraseCounts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_PHRASE_KEY = ["lang", "phrase"]
# Ratio of input rows to retained rows in each top-k ranking task.
_REDUCTION_FACTOR = 64


def score_collocations(counts: PhraseCounts, nested_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase, returning lang, phrase, a, l, r, n and score.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts when split in
    two, and `n` is the total word count of its language. The score is the minimum Dice coefficient
    over all splits, in millionths and rounded down; ties go to the first split. A phrase is
    excluded if a longer frequent phrase contains it and accounts for at least `nested_percent`
    percent of its occurrences.
    """
    phrases = counts.phrases.withColumn("words", split("phrase", " "))
    splits = (
        phrases.filter("width > 1")
        .withColumn("cut", expr("explode(sequence(1, width - 1))"))
        .selectExpr(
            *_PHRASE_KEY,
            "count AS a",
            "cut",
            "array_join(slice(words, 1, cut), ' ') AS head",
            "array_join(slice(words, cut + 1, width), ' ') AS tail",
        )
    )
    splits_with_counts = splits
    for part_col, count_col in {"head": "l", "tail": "r"}.items():
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits_with_counts = lookup_join(
            splits_with_counts, part_counts, ["lang", part_col], like=splits
        )
    score_expr = (
        "cast(a AS decimal(20)) * 2000000 div (cast(l AS decimal(20)) + r) AS score"
    )
    min_score_split = expr(f"min(struct({score_expr}, cut, l, r)) AS weakest")
    non_nested_phrases = (
        splits_with_counts.groupBy(*_PHRASE_KEY, "a")
        .agg(min_score_split)
        .join(_max_superphrase_counts(phrases), _PHRASE_KEY, "left")
        .filter(f"longer IS NULL OR longer * 100BD < a * {int(nested_percent)}BD")
    )
    return lookup_join(non_nested_phrases, counts.words, ["lang"], like=phrases).select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_k_per_language(scored: DataFrame, count: int) -> DataFrame:
    """Return the top `count` collocations per language, with a 1-based rank.

    Ties are broken by higher `a`, then by the phrase's byte order. The data may be skewed towards
    one language, so rows are ranked in hash buckets of bounded size, and the top rows of each
    bucket are re-ranked in fewer buckets until only one remains.
    """
    scored = stage(scored, "collocations")
    order = [desc("score"), desc("a"), "phrase"]
    num_buckets = -(-scored.count() // count)
    while True:
        num_buckets = max(-(-num_buckets // _REDUCTION_FACTOR), 1)
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(num_buckets)))
        scored = scored.withColumn("rank", row_number().over(window.orderBy(order)))
        scored = scored.filter(col("rank") <= count)
        if num_buckets == 1:
            rank = col("rank").cast("bigint")
            return scored.select("lang", rank, "phrase", "a", "l", "r", "n", "score")


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """For each nested multi-word phrase, return the highest count of any longer phrase with it."""
    return (
        phrases.filter("width > 2")
        .withColumn("inner", expr("explode(sequence(2, width - 1))"))
        .withColumn("start", expr("explode(sequence(1, width - inner + 1))"))
        .groupBy("lang", expr("array_join(slice(words, start, inner), ' ') AS phrase"))
        .agg(F.max("count").alias("longer"))
    )
