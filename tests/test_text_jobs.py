from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.plans.text import jobs, reports
from tallyhouse.plans.text.sql import TOKEN_OCCURRENCES
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_single_run_dir,
    collect_rows,
    get_sample_dir,
    write_files,
    read_output_lines,
)


def assert_frequent_words(estimates_df, exact_counts: Counter):
    n_tokens = exact_counts.total()
    rows = estimates_df.collect()
    assert {word for word, n in exact_counts.items() if n >= 0.001 * n_tokens} <= {
        row.word for row in rows
    }
    for word, approx_n, reported_total in rows:
        assert reported_total == n_tokens
        assert (
            exact_counts[word]
            >= 0.0005 * n_tokens
            >= abs(approx_n - exact_counts[word])
        )


def test_filtered_word_count_applies_min_length_and_min_count(spark, source, output):
    write_files(
        source,
        {
            "a.txt": ["four fiver tenth"] * 10,
            "b.txt": ["", "  FOUR, FIVER!"],
            "c.txt": ["apple-" * 11],
        },
    )
    assert collect_rows(jobs.word_count_filtered(spark, source, output)) == [
        ("apple", 11),
        ("fiver", 11),
    ]
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "apple\t11",
        "fiver\t11",
    ]


def test_word_count_is_globally_sorted_across_part_files(
    spark, source, output, as_if_large
):
    vocabulary = [str(number) for number in range(300)]
    jobs.word_count(spark, write_files(source, {"a.txt": vocabulary}), output)
    report_dir = get_single_run_dir(output) / "report"
    assert len(list(report_dir.glob("part-*"))) > 1
    assert read_output_lines(report_dir) == [
        f"{word}\t1" for word in sorted(vocabulary)
    ]


def test_topk_words_drops_ties_beyond_k(spark, source, output):
    write_files(source, {"a.txt": ["  to be", "to Be, to be Be,", "\t"]})
    assert collect_rows(jobs.topk_words(spark, source, output, k=2)) == [
        (1, "to", 3),
        (2, "Be,", 2),
    ]
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "to\t3",
        "Be,\t2",
    ]


def test_invalid_k_fails_before_any_io(spark, output):
    with pytest.raises(TypeError):
        jobs.topk_words(spark, "no such folder", output, k=1.5)
    assert not output.exists()


def test_blank_lines_affect_only_line_count(spark, source):
    write_files(source, {"my notes.txt": ["", " ", "alpha beta alpha"]})
    assert_rows_equal(jobs.word_count_stats(spark, source), [(3, 3, 2, 1)])
    assert_rows_equal(
        jobs.top_words_per_file(spark, source), [("my notes.txt", 1, "alpha", 2)]
    )


def test_approx_frequent_words_is_within_error_bounds(
    spark, odd_source, empty_source, either_size
):
    for source_dir in (get_sample_dir("sf0.1"), odd_source, empty_source):
        exact_counts = Counter(
            word
            for _, word in connect_duckdb(source_dir).sql(TOKEN_OCCURRENCES).fetchall()
        )
        assert_frequent_words(
            jobs.approx_frequent_words(spark, source_dir), exact_counts
        )


def test_approx_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    line_col = (
        when(id_col % 1000 == 0, "spread")
        .when(id_col <= 600, "bunched")
        .when(id_col < 900, "rare")
    )
    lines_df = spark.range(600_000, numPartitions=5).select(
        line_col.otherwise(id_col.cast("string")).alias("line")
    )
    assert_frequent_words(
        reports.approx_frequent_words(lines_df),
        Counter(lines_df.toArrow()["line"].to_pylist()),
    )
