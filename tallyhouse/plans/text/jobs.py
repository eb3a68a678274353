"""Jobs that process a directory of text files or the `text_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.filters import drop_blank_lines
from tallyhouse.operators.ordering import sort_by_key_asc, with_row_number
from tallyhouse.operators.projections import tokenize_normalized, tokenize_whitespace
from tallyhouse.operators.topk import validate_k
from tallyhouse.plans.text import reports
from tallyhouse.session import durable
from tallyhouse.sources.key_value import sink_kv_text
from tallyhouse.sources.tables import read_text_lines


def word_count(
    spark: SparkSession, source: str, output: str | None = None, *, min_count: int = 1
) -> DataFrame:
    """Count every raw token and write the vocabulary in ascending order."""
    counts = with_row_number(
        sort_by_key_asc(
            reports.word_count(read_text_lines(spark, source), min_count), "word"
        )
    )
    sink_kv_text(counts, "word", "n", output, "word_count")
    return counts


def word_count_filtered(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_length: int = 5,
    min_count: int = 11
) -> DataFrame:
    """Count the frequent long words, ignoring case and punctuation, and write them in ascending order."""
    counts = reports.word_count_filtered(
        read_text_lines(spark, source), min_length, min_count
    )
    counts = durable(sort_by_key_asc(counts, "word"))
    sink_kv_text(counts, "word", "n", output, "word_count_filtered")
    return counts


def topk_words(
    spark: SparkSession, source: str, output: str | None = None, *, k: int = 10
) -> DataFrame:
    """Write the k most frequent raw tokens in descending order of frequency."""
    k = validate_k(k)
    top_words = durable(reports.topk_words(read_text_lines(spark, source), k))
    sink_kv_text(top_words, "word", "n", output, "topk_words")
    return top_words


def word_count_stats(
    spark: SparkSession, source: str, *, min_count: int = 2
) -> DataFrame:
    """Return one row with counts of lines, tokens, distinct tokens and repeated tokens."""
    return reports.word_count_stats(read_text_lines(spark, source), min_count)


def top_words_per_file(
    spark: SparkSession, source: str, *, k: int = 10, min_length: int = 5
) -> DataFrame:
    """Find the k most frequent long words in each file."""
    return reports.top_words_per_file(read_text_lines(spark, source), k, min_length)


def approx_frequent_words(
    spark: SparkSession, source: str, *, min_share: float = 0.001
) -> DataFrame:
    """Estimate the frequent tokens (heavy hitters) when the vocabulary is too large to count exactly."""
    return reports.approx_frequent_words(read_text_lines(spark, source), min_share)


def repeated_tokens(
    spark: SparkSession, source: str, *, min_count: int = 2
) -> DataFrame:
    """Return unsorted counts of the raw tokens that occur at least `min_count` times."""
    return reports.word_count(read_text_lines(spark, source), min_count)


def non_blank_lines(spark: SparkSession, source: str) -> DataFrame:
    """List the lines that contain at least one token, with their file names."""
    return drop_blank_lines(read_text_lines(spark, source))


def token_occurrences(spark: SparkSession, source: str) -> DataFrame:
    """List every occurrence of a raw token, with its file name."""
    return tokenize_whitespace(read_text_lines(spark, source))


def word_occurrences(spark: SparkSession, source: str) -> DataFrame:
    """List every occurrence of a word, lowercased and without punctuation, with its file name."""
    return tokenize_normalized(read_text_lines(spark, source))


def long_word_occurrences(
    spark: SparkSession, source: str, *, min_length: int = 5
) -> DataFrame:
    """List every occurrence of a long word, with its file name."""
    return reports.extract_long_words(read_text_lines(spark, source), min_length)
