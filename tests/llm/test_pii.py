"""All names, numbers and keys in these tests are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tallyhouse.llm import jobs, pii
from tallyhouse.llm.pii_examples import create_examples_df, generate_examples
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_marker_columns,
)
from tests.support import assert_rows_equal, get_sample_dir


def reference_spans(text):
    """Return the base PII spans using the simplest form of each regex."""

    def extract_digits(match):
        return re.sub(r"\D", "", match)

    def is_luhn_valid(number):
        return (
            sum(
                sum(map(int, str(int(d) * (1 + i % 2))))
                for i, d in enumerate(reversed(number))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train(create_examples_df(spark))


def test_base_spans_match_reference_patterns(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"0012..@@+- (é🙂a",
        "0255",
        "256",
        "1.2.3",
        "a.b",
        "+1 555",
        "4111 1111 1111 1111",
        "000000",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(900)
    ] + make_edge_case_rows()
    result = pii.detect_pii(
        with_marker_columns(documents(spark, rows), "spans", "kind"), tagger
    )
    base_findings = [
        (row.text or "", [span[:3] for span in row.spans if span.is_base])
        for row in result.collect()
    ]
    assert len(base_findings) == len(rows) and all(
        spans == reference_spans(text) for text, spans in base_findings
    )
    assert {kind for _, spans in base_findings for kind, _, _ in spans} == set(
        pii.BASE_KINDS
    ) and preserves_marker_columns(result, "kind")


def test_held_out_examples_are_tagged(spark, tagger):
    held_out = generate_examples(600, seed=1)
    result = pii.detect_pii(
        documents(spark, enumerate(text for text, _ in held_out)), tagger
    ).collect()
    predicted = {
        (row.doc_id, *span[:3])
        for row in result
        for span in row.spans
        if not span.is_base
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(held_out) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redact_replaces_only_pii(spark, tagger):
    long_prefix = (
        f"{'a' * 300_000} {'7' * 300_000} {generate_text(0, 50_000, 'aeinost')} "
    )
    expected_redactions = {
        "Ask Dr. Ödön Quillfeather, who lives at 12 Maple Street.": "Ask Dr. <NAME>, who lives at <ADDRESS>.",
        'é token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" then\nx@y.example': 'é token = "<SECRET>" then\n<EMAIL>',
        "Her SSN is 000-12-3456; call (555) 010-0199.": "Her SSN is <NATIONAL_ID>; call <LOCAL_PHONE>.",
        "mail 192.0.2.1@192.0.2.2 now": "mail <EMAIL> now",
        long_prefix + "x@y.example": long_prefix + "<EMAIL>",
    }
    clean_rows = [
        (1, "In 2021 the New York office sold 1,200 units of version 3.1 for $4.50."),
        *make_edge_case_rows(),
    ]
    result = pii.redact(
        documents(spark, [*((0, text) for text in expected_redactions), *clean_rows]),
        tagger,
    )
    assert_rows_equal(
        result, [*((0, text) for text in expected_redactions.values()), *clean_rows]
    )


def test_empty_tables(spark, tagger):
    assert pii.redact(documents(spark, []), tagger).collect() == []
    assert_rows_equal(pii.redact(documents(spark, [(1, None)]), tagger), [(1, None)])
    untrained_tagger = pii.train(create_examples_df(spark, 0))
    assert (
        pii.redact(documents(spark, [(1, "Mr. Quill a@b.example")]), untrained_tagger)
        .first()
        .text
        == "Mr. Quill <EMAIL>"
    )


def test_job_detects_pii_in_sample_without_flagging_prose(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(folder="sf0.01")}
    result = jobs.find_personal_data(spark, get_sample_dir("sf0.01")).collect()
    assert len(result) == len(texts) and any("secret" in row.spans for row in result)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            re.search(r"\d", texts[row.doc_id]) or not row.spans
        )
