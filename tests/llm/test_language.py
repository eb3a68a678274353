import zlib

import pytest

from tallyhouse.llm import jobs, language
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_marker_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, get_sample_dir

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        jobs.read_corpus_table(spark, get_sample_dir("sf0.01")).filter(
            ~jobs.is_held_out()
        )
    )


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2


def test_predicts_language_of_held_out_documents(spark):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(folder="sf0.01")
    }
    predictions = jobs.identify_languages(spark, get_sample_dir("sf0.01")).collect()
    assert len(predictions) == len(expected_langs) and all(
        row.held_out == is_held_out(row) and 0 < row.score <= 1 for row in predictions
    )
    correct = [
        row.lang_pred == expected_langs[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.98


def test_predicts_word_level_language_in_code_switched_text(spark, model):
    held_out = [
        row
        for row in read_sample_rows(folder="sf0.01")
        if is_held_out(row) and len(words(row["text"])) > 100
    ]
    doc_groups = [held_out[start : start + 4] for start in range(0, 120, 4)]
    texts = [
        " ".join(word for row in group for word in words(row["text"])[60:72])
        for group in doc_groups
    ]
    correct = []
    for prediction in language.predict_language(
        documents(spark, enumerate(texts)), model
    ).collect():
        labels = [
            segment.lang
            for segment in prediction.segments
            for _ in range(segment.n_words)
        ]
        assert (
            len(labels) == 48
            and prediction.segments[-1].first_word
            == 48 - prediction.segments[-1].n_words
        )
        correct += [
            label == doc_groups[prediction.doc_id][position // 12]["lang"]
            for position, label in enumerate(labels)
        ]
    assert sum(correct) / len(correct) > 0.95


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 %% ́"),
        (2, "the of and that " * 5000 + "der die und nicht " * 20_000),
    ]
    docs = with_marker_columns(documents(spark, rows), "score", "lang", "_record0")
    predictions = language.predict_language(docs, model)
    assert preserves_marker_columns(
        predictions, "lang", "_record0"
    ) and predictions.count() == len(rows)
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in model.languages
                and 0 < row.score <= 1
                and (row.doc_id != 2 or row.lang_pred == "de")
            )
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])
    assert language.predict_language(documents(spark, []), model).collect() == []
    assert (
        language.predict_language(documents(spark, [(1, None)]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_training_sample_includes_rare_language(spark):
    rows = [(n, generate_text(n, 30), "common") for n in range(300)] + [
        (300, generate_text(0, 60, "αβγδεζ"), "rare")
    ]
    invalid_rows = [
        (301, None, "null text"),
        (302, "123", "no letter"),
        (None, "no label", None),
    ]
    trained_model = language.train(
        make_df(spark, rows + invalid_rows, LABELLED_SCHEMA), sample_size=10
    )
    assert trained_model.languages == ["common", "rare"]
    assert (
        language.predict_language(
            documents(spark, [(1, generate_text(9, 9, "αβγδεζ"))]), trained_model
        )
        .first()
        .lang_pred
        == "rare"
    )


def test_stratified_sample_deduplicates_rows(spark):
    rows = [(n, generate_text(n, 30), "abcd"[n % 4]) for n in range(12)]
    sample = language._stratified_sample(
        make_df(spark, rows * 3 + rows[:1] * 500, LABELLED_SCHEMA), 20, 400
    )
    assert_rows_equal(sample, [(lang, text) for _, text, lang in rows])


def test_predicts_undetermined_without_training_labels(spark):
    predictions = language.predict_language(
        documents(spark, [(1, "words"), (2, None)]),
        language.train(make_df(spark, [], LABELLED_SCHEMA)),
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score"), [("und", 1.0), ("und", 0.0)]
    )
