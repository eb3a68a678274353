"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in a very large basket.

Two items that share t baskets still share at least one after each item's t - 1 largest baskets are deferred (prefix
filtering: Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", WWW 2007). Candidate pairs are therefore
generated only from non-deferred baskets, and the remaining co-occurrences are counted by lookup. A large basket
generates candidates only for items that also appear in t - 1 even larger baskets, so the largest baskets generate
none. No qualifying pair is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    when,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.filters import having_min_count
from tallyhouse.operators.skew import (
    Lookup,
    join_lookup,
    join_lookups,
    join_many_to_many,
)
from tallyhouse.operators.topk import top_k_per_group
from tallyhouse.session import durable, measured

# Up to this basket size, enumerating pairs is cheaper than looking them up. Affects performance only, not results.
MAX_SMALL_BASKET_SIZE = 128

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return (item_a, item_b, n) for each pair item_a < item_b that co-occurs in n >= `min_support` baskets.

    `basket_items` must have distinct, non-null (basket, item) rows. It is read several times, so checkpoint it first.
    """
    basket_sizes = count_by(basket_items, "basket", name="size")
    large_baskets, n_large = measured(
        basket_sizes.filter(col("size") > max_small_basket_size), count("*")
    )
    if min_support <= 1 or not n_large:
        return having_min_count(_count_pairs(basket_items), min_support)

    large_basket_items = durable(join_lookup(basket_items, large_baskets, ["basket"]))
    largest_first = [desc("size"), "basket"]
    deferred_items = durable(
        top_k_per_group(
            large_basket_items, min_support - 1, ["item"], largest_first
        ).select("basket", "item")
    )
    candidates = durable(
        _count_pairs(
            durable(
                join_lookup(
                    basket_items, deferred_items, ["basket", "item"], "left_anti"
                )
            )
        )
    )
    deferred_matches = _find_deferred_cooccurrences(
        candidates, deferred_items, large_basket_items.select("basket", "item")
    )
    counts = join_lookup(
        candidates,
        count_by(deferred_matches, *_PAIR_COLUMNS, name="found"),
        _PAIR_COLUMNS,
        "left",
    ).fillna({"found": 0})
    return having_min_count(
        counts.select(*_PAIR_COLUMNS, (col("n") + col("found")).alias("n")), min_support
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    left, right = (
        basket_items.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    )
    pairs = join_many_to_many(left, right, ["basket"]).filter(
        col("item_a") < col("item_b")
    )
    return count_by(pairs, *_PAIR_COLUMNS)


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that was deferred for one item and also contains the other.

    An item with no deferred baskets is not in any large basket, so the inner joins drop no matches. Each item's
    collected list has fewer baskets than the minimum support.
    """
    baskets_by_item = durable(
        deferred_items.groupBy("item").agg(collect_list("basket"))
    )
    lookups = [
        Lookup(baskets_by_item.toDF(f"item_{side}", f"aside_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    pairs = durable(join_lookups(candidates.drop("n"), lookups))
    probe_df = pairs.withColumn("basket", explode(array_union("aside_a", "aside_b")))
    other_item = when(
        array_contains("aside_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    probe_df = probe_df.select(*_PAIR_COLUMNS, "basket", other_item.alias("item"))
    return join_lookup(probe_df, large_basket_items, ["basket", "item"], "left_semi")
