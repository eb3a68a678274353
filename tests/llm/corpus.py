"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS\n",
    "it's they'LL 12345 6.5%  end  ",
    "no break space\x1cand\x85more\x00nul",
    "été ΣΊΣΥΦΟΣ İstanbul 日本語のテキスト 🙂🙂 \U0001d518",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", partitions)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate id and a null id."""
    duplicates = [
        (-1, "the same row twice"),
        (-1, "the same row twice"),
        (-1, "one id, another text"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicates,
        (None, "a row without an id"),
    ]


def with_marker_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return docs.withColumns({name: lit(name) for name in names})


def preserves_marker_columns(df: DataFrame, *names: str) -> bool:
    return all(row[name] == name for row in df.collect() for name in names)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(table: str = "documents", folder: str = "sf0.001") -> list[dict]:
    return pq.read_table(Path(get_sample_dir(folder)) / f"{table}.parquet").to_pylist()
