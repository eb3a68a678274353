import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm import batches, jobs, sql, substrings
from tallyhouse.session import durable
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    generate_text,
    with_marker_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    sort_rows,
    get_query_plan,
    get_sample_dir,
    settings,
)


def reference_substring_dedup(rows, window):
    def sliding_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(sliding_windows(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(sliding_windows(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words(text)), len(removed_positions), [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_substring_dedup_matches_brute_force(spark, either_size, window):
    rng = random.Random(window)
    shared_passage = generate_text(0, 60)
    texts = [" ".join(rng.choices("abC", k=rng.randint(0, 40))) for _ in range(80)]
    texts += [
        f"{generate_text(n, n % 9)}\n{shared_passage}\t{generate_text(-n, 3)}"
        for n in range(40)
    ] + [generate_text(5, 30_000)] * 2
    rows = [
        *zip(rng.sample(range(999), len(texts)), texts),
        *make_edge_case_rows(),
        (-1, shared_passage),
        (-2, shared_passage),
        (None, shared_passage),
    ]
    result = substrings.remove_duplicate_substrings(
        documents(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d . x y z x y z"),
        (2, "ö\n a  b c\td x y z  keep\tthis b c d"),
        (3, None),
        (4, " a  b "),
    ]
    docs = with_marker_columns(
        documents(spark, rows), "removed", "row", "variant", "cut", "_height"
    )
    result = substrings.remove_duplicate_substrings(docs, 3)
    expected = [
        (rows[0][1], []),
        ("ö\n keep\tthis ", [(1, 8), (10, 13)]),
        (None, []),
        (" a  b ", []),
    ]
    assert_rows_equal(result.select("text", "removed"), expected)
    assert preserves_marker_columns(result, "row", "variant", "cut", "_height")
    assert substrings.remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_batch_of_duplicate_texts_emits_each_window_once():
    columns = {
        "doc_id": range(500),
        "variant": pa.array([0] * 500, pa.int32()),
        "text": [generate_text(0, 112)] * 500,
    }
    assert [
        len(rows)
        for rows in substrings._build_window_rows(pa.record_batch(columns), 13, 8)
    ] == [100, 499]


def test_batch_of_duplicate_rows_emits_each_window_once():
    texts = [generate_text(0, 14)] * 500 + [generate_text(1, 15)]
    columns = {
        "doc_id": [7] * 501,
        "variant": pa.array([0] * 500 + [1], pa.int32()),
        "text": texts,
    }
    assert [
        len(rows)
        for rows in substrings._build_window_rows(pa.record_batch(columns), 13, 8)
    ] == [2 + 3, 0]


@pytest.mark.parametrize(("n_shards", "n_batches"), [(1, 5), (8, 2), (5000, 1)])
def test_packets_contain_all_windows_and_buffering_scales_with_shard_count(
    n_shards, n_batches
):
    docs = [
        {
            "doc_id": [n],
            "variant": pa.array([0], pa.int32()),
            "text": [generate_text(n, 712)],
        }
        for n in range(5)
    ]
    output_batches = list(
        substrings._hash_batches(13, n_shards, map(pa.record_batch, docs))
    )
    packets = [packet for batch in output_batches for packet in batch.to_pylist()]
    positions = [
        position
        for packet in packets
        for position in zip(packet["doc_id"], packet["start"], strict=True)
    ]
    assert sorted(positions) == [(n, start) for n in range(5) for start in range(700)]
    assert len(output_batches) == n_batches and all(
        len(batch["shard"].unique()) == len(batch) for batch in output_batches
    )


def test_windows_are_shuffled_only_in_packets(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('word ', 20) AS text")
    operators = re.findall(
        r"^\(\d+\) (Exchange|Generate|Window)",
        get_query_plan(substrings.find_duplicate_intervals(docs)),
        re.MULTILINE,
    )
    assert operators == ["Exchange", "Generate", "Window", "Exchange"]


def test_packets_are_deterministic_regardless_of_input_order(spark):
    rows = [
        (n, f"{generate_text(n % 3, 30)} {generate_text(n + 9, 5)}") for n in range(20)
    ]
    input_dfs = [
        spark.createDataFrame(ordered_rows, "doc_id bigint, text string")
        for ordered_rows in (rows, rows[::2] + rows[1::2])
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        first, second = (
            sort_rows(
                substrings._shuffle_window_packets(docs.coalesce(1), 13, 8).collect()
            )
            for docs in input_dfs
        )
    assert first == second


def test_only_shuffled_documents_are_sorted(spark):
    docs = jobs.read_corpus_table(spark, get_sample_dir("sf0.001")).select(
        "doc_id", "text"
    )
    plans = [
        get_query_plan(substrings._shuffle_window_packets(df, 13, 8))
        for df in (docs, docs.repartition("doc_id"))
    ]
    assert [") Sort" in plan for plan in plans] == [False, True]


def test_shard_count_scales_with_source_file_size_not_plan_estimates(
    spark, monkeypatch
):
    docs = jobs.read_corpus_table(spark, get_sample_dir("sf0.01"))
    monkeypatch.setattr(
        substrings, "SHARD_BYTES", batches.estimate_source_bytes(docs) // 40
    )
    joined = docs.join(docs.select("doc_id"), "doc_id")
    assert [
        substrings._estimate_shard_count(df) for df in (docs, joined, durable(joined))
    ] == [40, 40, 8]


@pytest.mark.parametrize("shard_bytes", [substrings.SHARD_BYTES, 50_000])
def test_job_matches_sql(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    sample_dir = get_sample_dir("sf0.01")
    assert (
        assert_matches_sql(
            jobs.remove_repeated_passages(spark, sample_dir),
            sql.REMOVE_REPEATED_PASSAGES,
            sample_dir,
        )
        > 0
    )
