import base64
import random
import re
import string
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from tallyhouse.llm import batches, bpe, jobs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_marker_columns,
)
from tests.support import assert_rows_equal, get_query_plan, get_sample_dir, settings


def load(name=jobs.BYTE_RANKS):
    vocabulary = bpe.read_vocabulary(jobs.resolve_tokenizer_path(name))
    reference_encoding = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, reference_encoding.encode_ordinary


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary, reference_encode = load(name)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab .=0\né", k=rng.randint(1, 60))) for _ in range(300)
    ]
    stress_texts = [
        "a" * 50_001,
        "=" * 999,
        "ab" * 3000,
        generate_text(1, 50_000),
        "<|endoftext|>",
    ]
    rows = [*enumerate(random_texts + stress_texts), *make_edge_case_rows()]
    encoded = bpe.encode(
        with_marker_columns(documents(spark, rows), "ids", "kind", "words", "values"),
        vocabulary,
    )
    decoded = encoded.withColumn("text", bpe.decode(col("ids"), vocabulary))
    assert_rows_equal(
        decoded,
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_word_boundaries_match_tiktoken_across_code_points(spark):
    vocabulary, reference_encode = load()
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 997),
    ]
    # The apostrophe starts a contraction after a letter or digit, but not after other symbols.
    rows = [
        (n, "".join(f"{chr(code_point)}'s " for code_point in code_points[n::64]))
        for n in range(64)
    ]
    actual_ids = dict(bpe.encode(documents(spark, rows, 8), vocabulary).collect())
    assert [n for n, text in rows if actual_ids[n] != reference_encode(text)] == []


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_long_word_encoding_matches_tiktoken(spark, name):
    vocabulary, reference_encode = load(name)
    rng = random.Random(2)
    ideographs = list(map(chr, range(0x4E00, 0x5200)))
    alphabets = [
        string.ascii_letters,
        string.ascii_lowercase,
        string.punctuation,
        ideographs,
        "aéßжя日\U0001d518",
    ]
    long_words = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (64, 65, 8000)
    ]
    rows = [
        *enumerate(
            text
            for word in long_words
            for text in (word, None, f"before {word} and {word[:99]}", "short")
        )
    ]
    assert_rows_equal(
        bpe.encode(documents(spark, rows), vocabulary),
        [(n, reference_encode(text or "")) for n, text in rows],
    )


def test_long_words_split_only_at_unmergeable_character_boundaries():
    joinable = bpe._build_joinable_byte_matrix(
        bpe.Vocabulary({b"ab": 256, b"aba": 257}, {})
    )
    words = pa.array(["", "abxab", "ab" * 40 + "xéab", "", "x" + "ab" * 40])
    parts, parts_per_text = bpe._split_long_words(
        words, np.array([0, 2, 2, 1, 0]), joinable
    )
    assert parts.to_pylist() == [
        "",
        "abxab",
        "ab" * 40,
        "x",
        "é",
        "ab",
        "",
        "x",
        "ab" * 40,
    ]
    assert parts_per_text.tolist() == [0, 2, 5, 2, 0]


def test_encoding_is_correct_after_word_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(batches, "REMEMBERED_WORD_BYTES", 2000)
    vocabulary, reference_encode = load()
    rows = [(n, generate_text(n % 7, 40)) for n in range(60)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(
            bpe.encode(documents(spark, rows, 1), vocabulary),
            [(n, reference_encode(text)) for n, text in rows],
        )


def test_handles_empty_input_and_invalid_token_ids(spark):
    vocabulary, _ = load()
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    ids = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert_rows_equal(
        ids.select(bpe.decode(col("ids"), vocabulary).alias("text")),
        [(b"ab",), (None,)],
    )


@pytest.mark.parametrize(
    "tokens", [[b"a"], [*(bytes([byte]) for byte in range(256)), b"abc"]]
)
def test_rejects_invalid_bpe_vocabulary(tmp_path, tokens):
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError):
        bpe.read_vocabulary(str(tmp_path / "ranks"))


def test_job_computes_expected_digests_without_shuffle(spark):
    _, reference_encode = load()
    expected = []
    for row in read_sample_rows():
        ids = reference_encode(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result = jobs.byte_pair_round_trip(spark, get_sample_dir("sf0.001"))
    assert not re.search(r"\(\d+\) Exchange", get_query_plan(result))
    assert_rows_equal(result, expected)
