"""Word count reports over `lines`, a DataFrame with a `line` column.

Raw tokens preserve case and punctuation; words are lowercased and stripped of punctuation.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    pmod,
    posexplode_outer,
    spark_partition_id,
)

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.functions.text import tokens
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.filters import filter_token_length, having_min_count
from tallyhouse.operators.projections import tokenize_normalized, tokenize_whitespace
from tallyhouse.operators.topk import top_k, top_k_per_group

# Pre-merge sketches in this many groups so that no single task has to read the sketches of all input splits.
SKETCH_MERGE_GROUPS = 512


def extract_long_words(lines: DataFrame, min_length: int = 5) -> DataFrame:
    """Return one row per occurrence of a word with at least `min_length` code points."""
    return filter_token_length(tokenize_normalized(lines), min_length)


def word_count(lines: DataFrame, min_count: int = 1) -> DataFrame:
    """Return (word, n) for every raw token that occurs at least `min_count` times."""
    return having_min_count(count_by(tokenize_whitespace(lines), "word"), min_count)


def word_count_filtered(
    lines: DataFrame, min_length: int = 5, min_count: int = 11
) -> DataFrame:
    """Return (word, n) for words that meet both the `min_length` and `min_count` thresholds."""
    return having_min_count(
        count_by(extract_long_words(lines, min_length), "word"), min_count
    )


def topk_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return (pos, word, n) for the k most frequent raw tokens, breaking ties by code point order."""
    return top_k(word_count(lines), k, [desc("n"), "word"])


def top_words_per_file(lines: DataFrame, k: int = 10, min_length: int = 5) -> DataFrame:
    """Return (file_name, pos, word, n) for the k most frequent long words in each file."""
    counts = count_by(extract_long_words(lines, min_length), "file_name", "word")
    return top_k_per_group(counts, k, ["file_name"], [desc("n"), "word"])


def word_count_stats(lines: DataFrame, min_count: int = 2) -> DataFrame:
    """Return one row counting lines, tokens, distinct tokens, and distinct tokens occurring at least `min_count` times.

    Each line is counted with its first token (a null token for blank lines), so a single pass is enough.
    """
    occurrences = lines.select(posexplode_outer(tokens("line")).alias("index", "word"))
    counts = occurrences.groupBy("word").agg(
        count("word").alias("n"),
        count_if(coalesce("index", lit(0)) == 0).alias("n_lines"),
    )
    return counts.agg(
        sum_counts("n_lines").alias("n_lines"),
        sum_counts("n").alias("n_tokens"),
        count("word").alias("n_distinct"),
        count_if(col("word").isNotNull() & (col("n") >= min_count)).alias("n_output"),
    )


def approx_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return (word, approx_n, n_tokens) for every raw token with at least `min_share` of all occurrences.

    Fixed-size frequent-item sketches are built in one pass, so the vocabulary is never materialized or shuffled.
    A sketch with m counters has an error bound of 2.7 / m of the total token count. Here that is below
    0.25 * `min_share`, so a threshold of 0.75 * `min_share` gives no false negatives and excludes all tokens whose
    true share is below 0.5 * `min_share`.
    """
    n_counters = math.ceil(12 / min_share)
    max_results = math.ceil(2 / min_share)
    merge_group = pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS))
    sketches = (
        tokenize_whitespace(lines.select(merge_group.alias("group"), "line"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Without a grouping key, an empty partition would still emit a partial aggregate, which makes Spark fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_results})"
        ).alias("top"),
        sum_counts("n").alias("n_tokens"),
    )
    estimates = merged.select(inline("top").alias("word", "approx_n"), "n_tokens")
    return estimates.filter(col("approx_n") >= 0.75 * min_share * col("n_tokens"))
