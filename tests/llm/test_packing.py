import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, packing
from tallyhouse.llm.configurations import (
    pack_best_fit_decreasing,
    plan_sequences,
    solve_lp_relaxation,
)
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_marker_columns,
)
from tests.support import assert_rows_equal, make_df, sort_rows, get_sample_dir


def expected_pieces(rows, name, capacity):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(
                chunk := ids[start : start + capacity]
            ), chunk.tobytes()


def count_sequences(chunks, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sequence_lengths[chunk.sequence_id]
            <= capacity - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    return len(sequence_lengths)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 10**12))
)
def test_packing_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for configuration, n in plan_sequences(histogram, 40).items():
        assert n > 0 and sum(configuration) <= 40
        packed_counts += {
            length: n * count for length, count in Counter(configuration).items()
        }
    assert packed_counts == histogram


def test_linear_program_finds_optimum_that_best_fit_misses():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(solve_lp_relaxation(histogram, 100).values()) == pytest.approx(
        9000, abs=2
    )
    assert (
        pack_best_fit_decreasing(histogram, 100).total(),
        plan_sequences(histogram, 100).total(),
    ) == (11_000, 9000)


def test_padding_overhead_is_under_half_a_percent_for_hard_to_pack_lengths():
    lengths = random.Random(0).choices(range(450, 900), k=20_000)
    assert plan_sequences(Counter(lengths), 2048).total() < 1.005 * sum(lengths) / 2048


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_tokenizer_output(spark, name):
    rows = [
        *((n, "a " * n) for n in (62, 63, 64, 127)),
        (1, generate_text(0, 20_000)),
        (2, "x<|endoftext|>y"),
        *make_edge_case_rows(),
    ]
    docs = with_marker_columns(documents(spark, rows), "length", "ids")
    assert_rows_equal(
        packing.tokenize_and_chunk(docs, jobs.resolve_tokenizer_path(name), 64),
        expected_pieces(rows, name, 64),
    )


def test_pack_handles_skewed_duplicate_and_invalid_lengths(spark, either_size):
    lengths = [3] * 300 + [7] * 100 + [4] * 100 + [10] * 5 + [None, 0, 11]
    chunks = with_marker_columns(
        make_df(spark, zip(lengths), "length int", 5), "part", "row", "offset", "shift"
    )
    packed = packing.pack(chunks, 10)
    assert (
        count_sequences(packed.filter("sequence_id IS NOT NULL").collect(), 10) == 205
    )
    assert_rows_equal(
        packed.filter("offset IS NULL").select("length"), [(None,), (0,), (11,)]
    )
    assert packed.count() == len(lengths) and preserves_marker_columns(
        packed, "part", "row", "shift"
    )


def test_assemble_sequences_concatenates_chunks(spark):
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    packed = packing.pack(
        packing.tokenize_and_chunk(
            documents(spark, make_edge_case_rows()), tokenizer_path, 16
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for chunk in packed.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.doc_id in sequences[chunk.sequence_id].doc_ids
    assert (
        packing.pack(
            packing.tokenize_and_chunk(documents(spark, []), tokenizer_path)
        ).collect()
        == []
    )


def test_job_packs_sample_at_least_as_tightly_as_best_fit(spark):
    result = jobs.pack_documents(spark, get_sample_dir("sf0.01")).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(folder="sf0.01")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(rows, jobs.WORD_TOKENIZER, 2048)
    ]
    assert sort_rows(row[:5] for row in result) == sort_rows(expected)
    assert (
        count_sequences(result, 2048)
        <= pack_best_fit_decreasing(Counter(row.length for row in result), 2048).total()
    )
