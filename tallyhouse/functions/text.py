"""Column expressions for tokenizing, matching and labelling text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
)

from tallyhouse.functions.conditions import first_matching_label

ColumnOrName = Column | str

# In Java regexes \s matches only ASCII whitespace, so a non-breaking space doesn't split a token.
TOKEN_PATTERN = r"\S+"
WORD_PATTERN = r"[^\s\p{P}]+"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Uses `\\z` because `$` would also accept a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def tokens(line: ColumnOrName) -> Column:
    """Split on ASCII whitespace into non-empty tokens, preserving case and punctuation."""
    return regexp_extract_all(line, lit(TOKEN_PATTERN), 0)


def words(line: ColumnOrName) -> Column:
    """Split on whitespace and Unicode punctuation into non-empty lowercase words, keeping symbols such as + and $."""
    # With the default collation, lowercasing depends on the JVM locale: Turkish maps I to a dotless i.
    lowercased = collate(lower(collate(line, "UNICODE")), "UTF8_BINARY")
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return ~as_column(line).rlike(r"\S")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def concat_null_as_empty(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate columns with `separator`, treating nulls as empty strings to preserve field positions."""
    return concat_ws(
        separator,
        *[coalesce(as_column(column).cast("string"), lit("")) for column in columns],
    )


def first_matching_substring(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return the first of `substrings` that the text contains (case-sensitive), or null if none matches."""
    return first_matching_label(
        {substring: as_column(text).contains(substring) for substring in substrings}
    )
