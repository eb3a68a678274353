from tallyhouse import cli
from tallyhouse.llm.__main__ import JOBS
from tallyhouse.sources.runs import get_latest_run
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal


def test_corpus_job_accepts_cli_options_and_writes_table(
    spark, monkeypatch, source, output
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    documents(spark, [(1, generate_text(0, 104)), (2, None)]).write.parquet(
        str(source / "documents.parquet")
    )
    cli.main(
        ["sketch_documents", str(source), "--output", str(output), "--scale", "1"], JOBS
    )
    sketches = get_latest_run(spark, output, "sketch_documents").read_table()
    assert_rows_equal(sketches.selectExpr("doc_id", "size(sketch)"), [(1, 100), (2, 1)])
