"""Test that hot keys are split across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, row_number, spark_partition_id

from tallyhouse.operators import ordered, skew
from tallyhouse.operators.copies import explode_copies
from tallyhouse.operators.ordered import OrderedGroups
from tests.support.tables import assert_same_rows


def crowded(session, value_col: str, hot, seed: int, size: int = 600):
    """Build a skewed DataFrame of key, position and mostly null value; half the rows have key `hot`."""
    rng = random.Random(seed)
    keys = [hot if n % 2 else rng.choice([None, *range(80)]) for n in range(size)]
    values = [rng.randrange(-9, 9) if rng.random() < 0.03 else None for _ in keys]
    rows = list(zip(keys, rng.sample(range(size), size), values))
    return session.createDataFrame(
        rows, f"key int, {value_col}_at int, {value_col} int"
    )


def test_hot_keys_must_exceed_task_share_and_min_row_count(spark, strained):
    df = crowded(strained, "a", hot=7, seed=1)
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert df.filter(hot_keys.matches).select("key").distinct().collect() == [(7,)]
    assert not skew.find_hot_keys(df, ["a_at"])
    assert not skew.find_hot_keys(crowded(spark, "a", hot=7, seed=1), ["key"])


@pytest.mark.parametrize("hot", [7, None])
def test_sliced_scans_match_native_window_functions(strained, hot):
    df = crowded(strained, "a", hot, seed=2)
    window = Window.partitionBy("key").orderBy(desc("a_at"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected = df.withColumns(
        {
            "n": row_number().over(window),
            "so_far": F.sum("a").over(window),
            "latest": last("a", True).over(window),
            "before": last("a", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "in_all": F.sum("a").over(unbounded_window),
        }
    ).withColumn("peak", F.max("so_far").over(unbounded_window))
    groups = OrderedGroups.of(df, ["key"], [desc("a_at")])
    assert groups.sliced is not None
    scanned = groups.scan(
        n=ordered.row_number(),
        so_far=ordered.running_sum("a"),
        latest=ordered.last_non_null("a"),
        before=ordered.previous_non_null("a"),
        in_all=ordered.group_sum("a"),
    ).scan(peak=ordered.group_max("so_far"))
    assert_same_rows(scanned.rows, expected)


def test_duplicate_rows_are_distributed_across_slices(strained):
    duplicates_df = strained.range(8000).selectExpr("1 AS key", "2 AS time")
    groups = OrderedGroups.of(duplicates_df, ["key"], ["time"])
    assert (
        max(size for _, size in groups.sliced.groupBy("_slice").count().collect())
        < 2000
    )
    row_numbers = groups.scan(n=ordered.row_number()).rows.select("n").collect()
    assert sorted(n for (n,) in row_numbers) == list(range(1, 8001))


@pytest.mark.parametrize("hot", [(7, 8), (7, 7), (500, None)])
def test_skew_full_join_matches_plain_join(strained, hot):
    sides = [crowded(strained, "a", 3, seed=3, size=6)]
    sides += [
        crowded(strained, "b", hot[0], 4, 120),
        crowded(strained, "c", hot[1], 5, 100),
    ]
    hot_keys_by_side = [None, *skew.find_hot_keys_by_side(sides[1:], ["key"])]
    assert any(hot_keys_by_side)
    expected = sides[0].join(sides[1], "key", "full").join(sides[2], "key", "full")
    assert_same_rows(skew.skew_full_join(sides, ["key"], hot_keys_by_side), expected)


@pytest.mark.parametrize("hot", [7, 500, None])
def test_skew_left_join_matches_plain_join(strained, hot):
    left_df = crowded(strained, "a", 7, 6, 60)
    right_df = crowded(strained, "b", hot, 7, 100)
    hot_keys_by_side = skew.find_hot_keys_by_side([left_df, right_df], ["key"])
    expected = left_df.join(right_df, "key", "left")
    assert_same_rows(
        skew.skew_left_join(left_df, right_df, ["key"], *hot_keys_by_side), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    left_df = crowded(strained, "a", 7, 8, 200)
    right_df = crowded(strained, "b", 7, 9, 6)
    joined_df = skew.salted_join(
        left_df, right_df, ["key"], how, skew.find_hot_keys(left_df, ["key"])
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot", [7, 500, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_plain_join(outgrown, how, hot):
    df = crowded(outgrown, "a", hot, 11, 200)
    lookup_df = outgrown.range(60).selectExpr(
        "int(nullif(id % 40, 0)) AS key", "id AS b"
    )
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_on_large_aggregate_keeps_hot_key_distributed(outgrown):
    df = outgrown.range(8000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    rows = joined_df.select("key", "count", spark_partition_id()).collect()
    assert (
        len(rows) == 8000
        and len({partition_id for key, _, partition_id in rows if key == 0}) == 8
    )


def test_lookup_join_on_small_table_skips_hot_key_scan(strained):
    unreadable_df = strained.range(9).selectExpr(
        "bigint(raise_error('scanned')) AS key"
    )
    assert skew.lookup_join(
        unreadable_df, strained.range(9).toDF("key"), ["key"]
    ).columns == ["key"]


@pytest.mark.parametrize("adaptive", ["false", "true"])
def test_salted_join_distributes_duplicates_from_single_partition(strained, adaptive):
    session = strained.newSession()
    session.conf.set(skew.MIN_HOT_ROWS_CONF, "0")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    duplicates_df = session.range(8000, numPartitions=1).selectExpr(
        "id div 8000 AS key"
    )
    right_df = session.range(5).toDF("key").hint("merge")
    joined_df = skew.salted_join(
        duplicates_df,
        right_df,
        ["key"],
        "inner",
        skew.find_hot_keys(duplicates_df, ["key"]),
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


def test_salting_is_independent_of_row_order_within_partition(strained):
    df = crowded(strained, "a", hot=7, seed=10).drop("a_at").coalesce(1)
    hot_keys = skew.find_hot_keys(df, ["key"])
    salts_df = strained.range(1000).toDF(skew.SALT_COLUMN)
    orderings = [
        df,
        strained.createDataFrame(df.collect()[::-1], df.schema).coalesce(1),
    ]
    assert_same_rows(
        *(
            skew.with_salt(input_df, hot_keys).join(salts_df, skew.SALT_COLUMN)
            for input_df in orderings
        )
    )


def test_explode_copies_distributes_one_row_across_partitions(spark):
    counts = {"one": 1, "full portion": 1024, "one more": 1025, None: 200_000}
    df = spark.createDataFrame([*counts.items()], "key string, copies bigint").coalesce(
        1
    )
    exploded_df = explode_copies(df)
    assert (
        exploded_df.columns == ["key"]
        and dict(exploded_df.groupBy("key").count().collect()) == counts
    )
    assert (
        max(
            size
            for _, size in exploded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000
    )
