"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Each stage takes (spark, docs, source directory). Its output is written to Parquet and read back as the next stage's
`docs`, so an interrupted run resumes after the last completed stage. Every stage except the last preserves the input
columns, and every stage returns an empty result for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.llm import language, packing, pii, simhash, substrings
from tallyhouse.llm.columns import unnest_row
from tallyhouse.llm.jobs import (
    WORD_TOKENIZER,
    is_held_out,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tallyhouse.llm.pii_examples import create_examples_df
from tallyhouse.session import build_session, temporary_checkpoints
from tallyhouse.sources.runs import resume_run
from tallyhouse.sources.tables import get_table_location

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null text) or where no language covers at least half of the letters.

    The language model is trained on the labelled documents. If there are none, only the first filter applies.
    """
    predictions = language.predict_language(
        _nest_input_row(docs), language.train(docs.filter(~is_held_out()))
    )
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster. Identical rows are kept once."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents that lose all their words."""
    deduplicated = substrings.remove_duplicate_substrings(_nest_input_row(docs))
    return _apply_text_edits(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`. No documents are dropped."""
    return _apply_text_edits(
        pii.redact(_nest_input_row(docs), pii.train(create_examples_df(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, assigned sequence and offset in that sequence."""
    return packing.pack(
        packing.tokenize_and_chunk(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's result to a run directory under `output`."""
    docs, input_paths = read_corpus_table(spark, sf_dir), [
        str(get_table_location(spark, sf_dir, "documents"))
    ]
    with resume_run(spark, output, "corpus_pipeline", {}, input_paths) as pipeline_run:
        for name, stage in PIPELINE_STAGES:
            with temporary_checkpoints():
                completed = pipeline_run.steps(
                    {name: lambda step: step.write_table(stage(spark, docs, sf_dir))}
                )
            docs = completed[name].read_table()
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a `row` struct so that operators can't overwrite them."""
    return docs.select(struct("*").alias("row"), "doc_id", "text")


def _apply_text_edits(nested_df: DataFrame) -> DataFrame:
    """Unnest the input rows with their edited text, recomputing `n_chars` where the text changed."""
    columns = {"text": col("text")}
    if "n_chars" in (row_schema := nested_df.schema["row"].dataType).names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        columns["n_chars"] = when(col("text") != col("row.text"), length).otherwise(
            col("row.n_chars")
        )
    return unnest_row(nested_df, **columns)


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
