"""Operators that derive columns or token rows from text lines without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, inline, struct

from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.text import concat_null_as_empty, tokens, words


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for downstream filters on them.

    Spark pushes a filter below a plain projection by inlining the expressions, which would split or parse a line
    once per reference. It can't push a filter below the generator that produces the column.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def project_columns(
    lines: DataFrame, separator: str, positions: Mapping[str, int]
) -> DataFrame:
    """Replace `line` with the named fields at the given 0-based positions. Missing fields are null."""
    fields = split_fields("line", separator)
    projected_columns = [
        get(fields, position).alias(name) for name, position in positions.items()
    ]
    return lines.select(*lines.drop("line").columns, *projected_columns)


def with_composite_label(
    df: DataFrame, columns: Sequence[str], separator: str, name: str = "label"
) -> DataFrame:
    """Concatenate `columns` into a label column. For display only, as different values can produce the same label."""
    return df.withColumn(name, concat_null_as_empty(separator, *columns))


def tokenize_whitespace(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace the text column with `word`, exploded to one row per raw token."""
    return df.select(*df.drop(column).columns, explode(tokens(column)).alias("word"))


def tokenize_normalized(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace the text column with `word`, one row per lowercase word, splitting on whitespace and punctuation."""
    return df.select(*df.drop(column).columns, explode(words(column)).alias("word"))
