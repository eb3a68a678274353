import pytest

import corpus_pipeline
from tallyhouse.sources.runs import Run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_marker_columns,
    generate_text,
    with_marker_columns,
)
from tests.support import (
    assert_rows_equal,
    snapshot_files,
    make_df,
    get_single_run_dir,
    stopped_at,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = ("score", "row", "n_words", "spans", "fingerprint", "length")


def write_documents(spark, source_dir, rows):
    docs = make_df(
        spark,
        [
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text, lang in rows
        ],
        DOCUMENTS_SCHEMA,
    )
    with_marker_columns(docs, *CONFLICTING_COLUMNS).write.parquet(
        str(source_dir / "documents.parquet")
    )
    return str(source_dir)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, source, output
):
    long_text = generate_text(0, 3000)
    shared_passage = generate_text(1, 60)
    unique_text = generate_text(2, 80)
    # The email address is synthetic.
    texts = [
        long_text,
        long_text,
        f"{long_text} end",
        f"{generate_text(3, 99)} {shared_passage}",
        f"{shared_passage} {unique_text}",
        shared_passage,
        "write to a@b.example",
    ]
    rows = [
        (n, text, "en" if n % 3 else None)
        for n, text in enumerate([*texts, "12 34", *EDGE_CASE_TEXTS[:3]])
    ]
    source_dir = write_documents(spark, source, [*rows, rows[6], (None, "no id", None)])
    with stopped_at(Run, "write_table", lambda step, *_: "/pii" in str(step.folder)):
        corpus_pipeline.run(spark, source_dir, str(output))
    first_stage_snapshot = snapshot_files(get_single_run_dir(output) / "language_id")
    packed = corpus_pipeline.run(spark, source_dir, str(output))
    assert (
        snapshot_files(get_single_run_dir(output) / "language_id")
        == first_stage_snapshot
    )

    stage_outputs = {
        name: Run(spark, get_single_run_dir(output)).step(name).read_table()
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }
    assert_rows_equal(
        stage_outputs["language_id"].select("doc_id"),
        zip([0, 1, 2, 3, 4, 5, 6, 6, None]),
    )
    assert_rows_equal(
        stage_outputs["simhash_near_dedup"].select("doc_id"), zip([0, 3, 4, 5, 6, None])
    )
    expected_texts = {
        0: long_text,
        3: texts[3],
        4: unique_text,
        6: "write to <EMAIL>",
        None: "no id",
    }
    assert_rows_equal(
        stage_outputs["pii"].select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected_texts.items()],
    )
    assert (
        stage_outputs["pii"].dtypes
        == spark.read.parquet(f"{source_dir}/documents.parquet").dtypes
    )
    assert preserves_marker_columns(stage_outputs["pii"], *CONFLICTING_COLUMNS)
    assert_rows_equal(
        packed.filter("piece = 0 AND offset IS NOT NULL").select("doc_id"),
        zip(expected_texts),
    )


@pytest.mark.parametrize("rows", [[], [(1, "no row has a language", None)]])
def test_pipeline_handles_empty_or_unlabelled_input(spark, source, rows):
    assert corpus_pipeline.run(
        spark, write_documents(spark, source, rows)
    ).count() == len(rows)
