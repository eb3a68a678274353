import random
import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_rules import RULES, LicenseRule
from tallyhouse.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    read_sample_rows,
    with_marker_columns,
)
from tests.support import assert_rows_equal, get_query_plan, get_sample_dir

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "See the GNU General Public License for details.": ["gpl"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Apache License, Version 2.0, or BSD-3-Clause. Tous droits réservés.": [
        "all-rights-reserved",
        "apache-2",
        "bsd-3-clause",
    ],
    "Er kam mit dem Apache-Hubschrauber, a general in public; the permit licensed nothing.": [],
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_base_findings(text):
    tokens = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def detections(text):
    """Compute detections by brute force: run every rule without its keyword prefilter and resolve overlaps pairwise."""
    normalized_text = " ".join(tokenize_words(text))
    matches = []
    for priority, rule in enumerate(RULES):
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        ):
            start = normalized_text[: match.start()].count(" ")
            matches.append(
                (set(range(start, start + len(match[0].split(" ")))), priority)
            )
    return sorted(
        (min(span), max(span) + 1, RULES[priority].label, RULES[priority].confidence)
        for span, priority in matches
        if not any(
            span < other_span
            or (
                span & other_span
                and not other_span < span
                and other_priority < priority
            )
            for other_span, other_priority in matches
        )
    )


def generate_matching_text(pattern, rng):
    """Generate random text that matches the pattern, expanding the innermost groups first."""

    def expand_group(group):
        n_repeats = int(group[3]) if group[3] else rng.randint(0, 1) if group[2] else 1
        return rng.choice(group[1].split("|")) * n_repeats

    text = (
        re.sub(r"\(\?!.*?\] \)", "", pattern)
        .replace(r"\S+", "word")
        .replace(".", " ")
        .replace("1-4", "1234")
    )
    text = re.sub(r"\[(.*?)]", lambda char_class: rng.choice(char_class[1]), text)
    text = re.sub(
        r"([^)}])\?", lambda optional_char: rng.choice(["", optional_char[1]]), text
    )
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\?|\{(\d+)[,\d]*}\??)?", expand_group, text)
    return text


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (rule, generate_matching_text(rule.pattern, rng))
        for rule in RULES
        for _ in range(8)
    ]


def test_every_rule_match_contains_its_keyword(examples):
    assert len(RULES) >= 200
    for rule, example in examples:
        assert re.fullmatch(rule.pattern, example) and rule.keyword in tokenize_words(
            example
        ), (rule, example)


def test_detections_match_brute_force(spark, examples):
    rng = random.Random(1)
    texts = [
        f"{example} {rng.choice(examples)[1]}, {rng.choice(examples)[1]}"
        for _, example in examples[::8]
    ]
    result = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "detections"
    )
    assert_rows_equal(result, enumerate(map(detections, texts)))


def test_prefilter_keeps_all_rule_variants(spark, examples):
    texts = sorted({example for _, example in examples})
    result = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "detections"
    )
    assert_rows_equal(result, enumerate(map(detections, texts)))


def test_statements_get_their_most_specific_labels(spark):
    result = scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS)))
    assert_rows_equal(result.select("text", "labels"), LICENSE_STATEMENTS.items())
    assert all(
        (0 < row.score <= 1) if row.labels else row.score == 0
        for row in result.collect()
    )


def test_priority_resolves_ties_and_partial_overlaps(spark):
    rules = [
        LicenseRule(f"rule {n}", "b", pattern, 0.5)
        for n, pattern in enumerate(["b", "b c", "a b", "b c"])
    ]
    result = scan_licenses(
        documents(spark, [(1, "a b c - a b - b")]), rules, {}
    ).first()
    assert [match[:3] for match in result.detections] == [
        (1, 3, "rule 1"),
        (3, 5, "rule 2"),
        (5, 6, "rule 0"),
    ]


def test_base_phrase_matching_handles_edge_cases(spark):
    texts = [
        "CC_by\nNC cc by ncé cc by nK",
        "thunder the mit license",
        "Under the MIT license. " * 20_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = scan_licenses(
        with_marker_columns(documents(spark, rows), "labels", "x", "words")
    )
    base_findings = result.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_rows_equal(
        base_findings,
        [(doc_id, *reference_base_findings(text)) for doc_id, text in rows],
    )
    assert (
        preserves_marker_columns(result, "x", "words")
        and scan_licenses(documents(spark, [])).collect() == []
    )


def test_common_keyword_alone_does_not_trigger_regex(spark):
    # The quantifier range is deliberately invalid, so the scan fails if the regex is evaluated.
    rules = [LicenseRule("made-up", "only", "for (the )?members only x{2,1}", 0.5)]
    assert (
        scan_licenses(documents(spark, [(1, "Only for you")]), rules, {}).first().labels
        == []
    )
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE.PATTERN"):
        scan_licenses(documents(spark, [(1, "Only for members")]), rules, {}).collect()


def test_query_plan_avoids_regexp_extract_all_and_array_join(spark):
    plan = get_query_plan(
        scan_licenses(jobs.read_corpus_table(spark, get_sample_dir("sf0.001")))
    )
    assert "regexp_extract_all" not in plan and "array_join" not in plan


def test_prefilter_keeps_matches_across_regex_constructs(spark):
    text_by_pattern = {
        "key abc?d": "key abd",
        "key ab*c{0,12}?d+": "key add",
        "key (one|two( more)?)": "key two",
        "(key one|(a |the )?key two)": "key two",
        "(one )?key|(two) key( three)": "key",
        "key ((a|b)c ){0,3}?d(e|)f": "key df",
        "key " + "(a|b)" * 40: "key " + "ab" * 20,
        "key [xyz|(]1": "key y1",
        "key [^abc]": "key d",
        r"key \x61\d\p{Lower}": "key a1b",
        r"key \Qab\E": "key ab",
        "(?x)k e y #note\n": "key",
        "key(?! word)": "key",
        "^key$": "- key -",
    }
    rules = [LicenseRule(pattern, "key", pattern, 0.5) for pattern in text_by_pattern]
    for rule in rules:
        result = scan_licenses(
            documents(spark, [(1, text_by_pattern[rule.pattern])]), [rule], {}
        )
        assert result.first().labels == [rule.label]


def test_case_folding_is_ascii_only(spark):
    rules = [
        LicenseRule(word, word, word, 0.5) for word in ("État", "état", "kit", "ΟΔΟΣ")
    ]
    labels_by_text = {
        "ÉTAT": ["État"],
        "éTAT": ["état"],
        "\u212ait KİT": [],
        "KIT é": ["kit"],
        "ΟΔΟΣ.A": ["ΟΔΟΣ"],
    }
    result = scan_licenses(documents(spark, enumerate(labels_by_text)), rules, {})
    assert_rows_equal(
        result.select("text", "labels", "n_words"),
        [(*pair, len(tokenize_words(pair[0]))) for pair in labels_by_text.items()],
    )


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " .\n"),
        *[(4, "(MIT license)")] * 2,
        (None, "only"),
    ]
    result = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "detections"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(tokenize_words(text)), detections(text))
            for doc_id, text in rows
        ],
    )


def test_job_scans_sample_without_python_udfs_or_shuffle(spark):
    result = jobs.find_licenses(spark, get_sample_dir("sf0.01"))
    expected = (
        (row["doc_id"], *reference_base_findings(row["text"]))
        for row in read_sample_rows(folder="sf0.01")
    )
    assert_rows_equal(
        result.drop("labels", "score"),
        [(*counts, ",".join(labels)) for *counts, labels in expected],
    )
    assert not re.search("EvalPython|InArrow|Exchange", get_query_plan(result))
