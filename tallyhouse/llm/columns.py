"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it at each reference in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def json_literal(value: object, data_type: str) -> Column:
    """Build a large constant of the given type from a single JSON string, which Catalyst folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name and keeping all others."""
    temp_name = _get_unused_column_name(df.columns)
    return _flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def unnest_row(df: DataFrame, **added: Column) -> DataFrame:
    """Select the fields of the `row` struct plus the `added` columns, which replace fields of the same name.

    Operators nest their input in this struct to avoid name collisions with their intermediate columns.
    """
    temp_name = _get_unused_column_name(df.schema["row"].dataType.names)
    struct_col = struct(*[value.alias(name) for name, value in added.items()])
    return _flatten_struct(df.select("row.*", struct_col.alias(temp_name)), temp_name)


def _get_unused_column_name(names: Iterable[str]) -> str:
    existing_names = {name.lower() for name in names}
    return next(
        name for suffix in count() if (name := f"_record{suffix}") not in existing_names
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {name: col(column)[name] for name in df.schema[column].dataType.names}
    ).drop(column)
