"""Jobs that run the corpus operators on a source folder with the Parquet tables `documents`, `embeddings` and `pages`.

Each job returns a compact row per document for comparing runs, with digests in place of texts and token ids.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm import (
    bpe,
    fingerprints,
    language,
    licenses,
    packing,
    pii,
    search,
    simhash,
    substrings,
    warc,
)
from tallyhouse.llm.columns import sanitize_text, extract_words
from tallyhouse.llm.pii_examples import create_examples_df
from tallyhouse.sources.runs import start_run
from tallyhouse.sources.tables import get_table_location

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(str(get_table_location(spark, source, name)))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def byte_pair_round_trip(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and the decoded text."""
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(BYTE_RANKS, tokenizers))
    token_ids = col("ids")
    return bpe.encode(read_corpus_table(spark, source), vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training to evaluate language identification accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labelled documents outside the holdout set, then predict the language of every document."""
    docs_df = read_corpus_table(spark, source)
    predictions_df = language.predict_language(
        docs_df.select("doc_id", "text"), language.train(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and find the top `k` matches for each id divisible by `query_every`."""
    vector = search.quantize_vector(col("embedding"), 256).alias("vector")
    vectors_df = read_corpus_table(spark, source, "embeddings").select("vec_id", vector)
    return search.find_top_k_matches(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def remove_repeated_passages(
    spark: SparkSession, source: str, *, window: int = substrings.WINDOW
) -> DataFrame:
    """Deduplicate passages, returning each document's removed word count and a digest of its remaining words."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, source).select("doc_id", "text"), window
    )
    text_digest = sha2(array_join(extract_words(sanitize_text()), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def archive_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read the records back. Corrupt records raise an error."""
    with start_run(spark, output, "archive_pages") as run:
        manifest = warc.write_archives(
            read_corpus_table(spark, source, "pages"),
            str(run.folder),
            min_revisit_bytes,
        )
    headers, error = col("headers"), col("error")
    corrupt_record_error = raise_error(concat_ws(" ", "path", "offset", error))
    return warc.read_archives(manifest).select(
        headers[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        when(error.isNull(), col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type"),
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def sketch_documents(
    spark: SparkSession, source: str, *, scale: int = fingerprints.SCALE
) -> DataFrame:
    """Compute each document's sketch, sampling one in `scale` shingles, to store and compare with later documents."""
    return read_corpus_table(spark, source).select(
        "doc_id", fingerprints.sketch(sanitize_text(), scale=scale).alias("sketch")
    )


def pack_documents(
    spark: SparkSession,
    source: str,
    *,
    capacity: int = packing.SEQUENCE_CAPACITY,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, with a checksum of each chunk's token ids."""
    chunks_df = packing.tokenize_and_chunk(
        read_corpus_table(spark, source),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers),
        capacity,
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def find_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it declares."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, source))
    label_cols = [
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    return scanned_df.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *label_cols, "score"
    )


def find_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end` and count the fixed-pattern matches by kind."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    docs_df = read_corpus_table(spark, source).select("doc_id", "text")
    return pii.detect_pii(docs_df, pii.train(create_examples_df(spark))).select(
        "doc_id",
        *map(count_base_spans, pii.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its exact and near duplicates."""
    clusters_df = simhash.near_duplicates(read_corpus_table(spark, source))
    return clusters_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
