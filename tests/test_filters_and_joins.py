import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.operators import filters
from tallyhouse.operators.aggregates import greatest_per_key, reaggregate_totals
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.joins import join_filtered_dimension, join_lookup_unique
from tallyhouse.operators.projections import project_columns
from tallyhouse.operators.skew import (
    BROADCAST_LIMIT_CONF_KEY,
    join_lookup,
    join_many_to_many,
    repeated_lookups,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    largest_partition_share,
    make_numbered_lines_df,
    get_query_plan,
    settings,
)


def make_skewed_df(spark, hot_key: int | None):
    """Build a 30,000-row DataFrame with a third of the keys set to `hot_key`."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    return spark.range(30_000, numPartitions=64).select(key.cast("bigint").alias("key"))


def test_positional_projection_ignores_quotes_and_handles_missing_fields(spark):
    projected_df = project_columns(
        make_numbered_lines_df(spark, '1,"a,b",3', "1"), ",", {"first": 0, "fourth": 3}
    )
    assert_rows_equal(projected_df, [("file", 1, "1", "3"), ("file", 2, "1", None)])


def test_field_count_has_an_optional_maximum(spark):
    lines_df = make_numbered_lines_df(spark, "", "a,,", "a,b", "a,b,c").select("line")
    assert_rows_equal(
        filters.filter_field_count(lines_df, ",", 2), [("a,b",), ("a,b,c",)]
    )
    assert_rows_equal(
        filters.filter_field_count(lines_df, ",", 1, 2), [("a,,",), ("a,b",)]
    )


def test_invalid_measures_are_rejected_unchanged(spark):
    valid_df, rejected_df = filters.split_by_measure_validity(
        make_df(spark, [("1.5",), ("abc",), ("",), (None,)], "x string"), "x"
    )
    assert_rows_equal(valid_df, [(Decimal("1.5"),)])
    assert_rows_equal(rejected_df, [("abc",), ("",), (None,)])


def test_reaggregation_drops_only_zero_totals(spark):
    amounts = [("a", "0.1"), ("a", "0.2"), ("a", "-0.3"), ("b", "-3")]
    subtotals_df = make_df(
        spark,
        [(label, Decimal(x)) for label, x in amounts],
        "label string, total decimal(18,2)",
    )
    assert_rows_equal(reaggregate_totals(subtotals_df, "label"), [("b", -3)])


def test_greatest_per_key_returns_the_entire_row(spark):
    df = make_df(
        spark,
        [(1, 2, None), (1, 1, "z"), (None, None, "a"), (None, 0, "b")],
        "key int, rank int, x string",
    )
    assert_rows_equal(
        greatest_per_key(df, ["key"], ["rank"]), [(1, 2, None), (None, 0, "b")]
    )


def test_duplicate_dimension_keys_resolve_to_one_label(spark, either_size):
    labels = [(1, "old"), (1, "renamed"), (1, ""), (2, ""), (3, None), (None, "x")]
    dimension_df = make_df(spark, labels, "key int, label string")
    fact_df = make_df(spark, [(1,), (1,), (2,), (3,), (4,), (None,)], "key int")
    assert_rows_equal(
        join_lookup_unique(fact_df, dimension_df, "key", "label"), [(1, "renamed")] * 2
    )


def test_filtered_dimension_join_does_not_merge_keys_with_the_same_label(spark):
    versions = [(1, "a", "Y"), (1, "z", "N"), (2, "a", "Y"), (3, "c", "N")]
    dimension_df = make_df(spark, versions, "key int, label string, on string")
    fact_df = make_df(spark, [(1, 5), (1, 2), (2, -3), (3, 1)], "key int, x int")
    subtotals_df = join_filtered_dimension(
        fact_df, dimension_df, "key", "label", "x", col("on") == "Y"
    )
    assert_rows_equal(subtotals_df, [(1, "a", 7), (2, "a", -3)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [2, 1, None])
def test_lookup_join_mitigates_skew_and_matches_plain_join(
    spark, as_if_large, how, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_is_broadcast_based_on_measured_size(spark):
    df = spark.range(100).toDF("key")
    with settings(
        spark,
        {
            BROADCAST_LIMIT_CONF_KEY: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        narrow_df, wide_df = (
            join_lookup(df, df.withColumn("x", lit("x" * n)), ["key"])
            for n in (1, 1000)
        )
        assert "Exchange\nInput" not in get_query_plan(narrow_df).replace(
            "BroadcastExchange", ""
        )
        assert "hashpartitioning" in get_query_plan(wide_df)


@pytest.mark.parametrize("n_left, n_right", [(300, 300), (3000, 2), (2, 3000)])
def test_many_to_many_join_emits_each_pair_once_with_skew_on_either_side(
    spark, as_if_large, n_left, n_right
):
    def make_join_input(n_hot_rows: int, value_column: str):
        return spark.range(-n_hot_rows, 500).select(
            greatest("id", lit(-1)).alias("key"), col("id").alias(value_column)
        )

    left_df = make_join_input(n_left, "a")
    right_df = make_join_input(n_right, "b")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    assert largest_partition_share(joined_df) < 0.3


def test_repeated_lookups_shuffle_the_large_side_only_once(spark, as_if_large):
    skewed_df = make_skewed_df(spark, 2)
    with repeated_lookups(skewed_df, "key") as look_up:
        for keys in ([2], [2, 5, 7], []):
            joined_df = look_up(make_df(spark, [(key,) for key in keys], "key bigint"))
            assert joined_df.count() == skewed_df.filter(col("key").isin(keys)).count()
        plan = get_query_plan(look_up(spark.range(3).toDF("key")))
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize(
    "min_baskets, small_basket", [(1, 0), (2, 0), (2, 5), (3, 5), (2, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, small_basket):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in (35, 30, 30, 12, 6, 5, 5, 4, 3, 3, 2, 2, 1)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = make_df(spark, rows, "basket int, item int")
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    assert_rows_equal(
        find_frequent_pairs(basket_items_df, min_baskets, small_basket), expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    # Enumerating either large basket would produce five billion pairs.
    first_large_df = spark.range(100_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    second_large_df = spark.range(99_998, 200_000).select(lit(1), "id")
    small_df = make_df(spark, [(2, 5), (2, 6), (2, 150_000)], "basket int, item bigint")
    assert_rows_equal(
        find_frequent_pairs(first_large_df.union(second_large_df).union(small_df), 2),
        [(5, 6, 2), (99_998, 99_999, 2)],
    )
