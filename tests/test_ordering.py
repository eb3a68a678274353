import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, when

from tallyhouse.operators import ordering
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.quantiles import (
    median_from_frequencies,
    percentiles_from_frequencies,
)
from tallyhouse.operators.topk import top_k, top_k_per_group
from tests.support import (
    assert_rows_equal,
    make_df,
    largest_partition_share,
    collect_rows,
    settings,
)

# About half of the values are identical, so the tied rows must span several partitions.
VALUES = random.Random(2).choices([50] * 100 + list(range(100)), k=400)


@pytest.fixture
def values(spark):
    return make_df(spark, enumerate(VALUES), "id int, value int", partitions=5)


def test_strings_sort_by_code_point_and_numbers_by_value(spark):
    strings_df = make_df(
        spark,
        [(text,) for text in ("𝔵", "a", None, "2", "ｚ", "10", "Z", "")],
        "key string",
    )
    ascending = ["", "10", "2", "Z", "a", "ｚ", "𝔵"]
    assert [
        row.key for row in ordering.sort_by_key_asc(strings_df, "key").collect()
    ] == [*ascending, None]
    assert [
        row.key for row in ordering.sort_by_key_desc(strings_df, "key").collect()
    ] == [*reversed(ascending), None]
    assert collect_rows(
        ordering.sort_by_key_asc(make_df(spark, [(10,), (2,)], "key int"), "key")
    ) == [(2,), (10,)]


def test_row_numbers_are_consecutive_and_follow_sort_order(values, either_size):
    numbered_df = ordering.with_row_number(values.orderBy("value", "id"))
    expected = sorted(enumerate(VALUES), key=lambda row: row[::-1])
    assert collect_rows(numbered_df) == [
        (pos, *row) for pos, row in enumerate(expected, 1)
    ]
    assert collect_rows(numbered_df.filter("id = 7").select("pos")) == [
        (expected.index((7, VALUES[7])) + 1,)
    ]


def test_sort_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(6400, numPartitions=32).select(lit("same").alias("key"))
    numbered_df = ordering.with_row_number(
        ordering.sort_by_key_asc(duplicates_df, "key")
    )
    assert largest_partition_share(numbered_df) < 0.25
    assert [row.pos for row in numbered_df.collect()] == list(range(1, 6401))


def test_ties_share_a_rank_across_partitions(values, either_size):
    rows_desc = sorted(enumerate(VALUES), key=lambda row: (-row[1], row[0]))
    expected = [
        (row_id, value, 1 + sum(other > value for other in VALUES))
        for row_id, value in rows_desc
    ]
    assert collect_rows(ordering.rank_by_measure(values, "value", "id")) == expected


def test_running_totals_reset_per_group_including_null_group(values, either_size):
    grouped_df = values.withColumn("group", when(col("id") % 3 == 0, 0))
    expected = []
    for group in (0, None):
        rows = [row for row in enumerate(VALUES) if (row[0] % 3 == 0) == (group == 0)]
        running_totals = list(accumulate(value for _, value in rows))
        expected += [
            (*row, group, running_total, running_totals[-1])
            for row, running_total in zip(rows, running_totals)
        ]
    assert_rows_equal(
        ordering.with_running_totals(grouped_df, ["id"], ["value"], within=["group"]),
        expected,
    )


def test_next_value_is_found_across_partitions(values, either_size):
    next_ids = [
        next((j for j in range(i + 1, len(VALUES)) if VALUES[j] == v), None)
        for i, v in enumerate(VALUES)
    ]
    assert_rows_equal(
        ordering.with_next_value(values, ["value"], "id", "next"),
        zip(range(len(VALUES)), VALUES, next_ids),
    )


def test_medians_and_percentiles_are_exact(spark, either_size):
    groups = {1: VALUES, 2: [3, 8], 3: [-1], 4: [1, 1, 2, 2], None: list(range(201))}
    df = make_df(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key int, value int",
    )
    counts_df = count_by(df, "key", "value")
    expected_medians = [
        (key, float(statistics.median(group))) for key, group in groups.items()
    ]
    assert_rows_equal(
        median_from_frequencies(counts_df, ["key"], "value", "n", "median"),
        expected_medians,
    )
    expected_percentiles = [
        (key, percent, len(group), sorted(group)[-(-len(group) * percent // 100) - 1])
        for key, group in groups.items()
        for percent in (1, 50, 100)
    ]
    assert_rows_equal(
        percentiles_from_frequencies(counts_df, ["key"], "value", "n", [1, 50, 100]),
        expected_percentiles,
    )


@pytest.mark.parametrize("k", [1, 150, 1000])
def test_top_k_matches_first_k_rows_of_full_sort(values, k):
    order_by = [desc("value"), "id"]
    assert (
        collect_rows(top_k(values, k, order_by))
        == collect_rows(ordering.with_row_number(values.orderBy(*order_by)))[:k]
    )


def test_k_below_one_is_clamped_to_one_with_a_warning(values):
    with pytest.warns(UserWarning, match="at least 1"):
        assert top_k(values, -3, ["id"]).count() == 1


@pytest.mark.parametrize("k", [2.5, "3", True, None])
def test_k_must_be_an_integer(values, k):
    with pytest.raises(TypeError):
        top_k(values, k, ["id"])


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_per_group_limits_each_group_to_k_rows(spark, values, threshold):
    group_counts, expected = Counter(), []
    for row_id, value in enumerate(VALUES):
        group_counts[value] += 1
        expected += (
            [(value, group_counts[value], row_id)] if group_counts[value] <= 2 else []
        )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_rows_equal(top_k_per_group(values, 2, ["value"], ["id"]), expected)
