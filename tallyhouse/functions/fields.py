"""Split delimited lines into fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    transform,
    when,
)

from tallyhouse.functions.text import ColumnOrName, as_column, is_full_match

# RFC 4180: a quoted field is one or more adjacent quoted segments, and quotes are not allowed elsewhere. The patterns
# never backtrack, which keeps matching linear and avoids stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = r'(?:"(?>[^"]*)")++'


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line on a literal separator, keeping empty fields. Quotes have no special meaning."""
    return split(line, re.escape(separator))


def split_fields_drop_trailing_empty(line: ColumnOrName, separator: str) -> Column:
    """Split like `split_fields` on a single character, dropping trailing empty fields. An empty line has no fields."""
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    trimmed = rtrim(line, lit(separator))
    return when(trimmed == "", array().cast("array<string>")).otherwise(
        split_fields(trimmed, separator)
    )


def csv_fields(line: ColumnOrName, delimiter: str = ",") -> Column:
    """Parse an RFC 4180 line into fields, removing only the quoting. Return null if the quoting is invalid.

    Spark's CSV reader tolerates malformed quoting instead of reporting it, so it can't be used to validate lines.
    """
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote, not {delimiter!r}"
        )
    line, sep = as_column(line), re.escape(delimiter)
    is_valid = is_full_match(
        line,
        rf'(?>[^"]*)(?:(?<![^{sep}]){_QUOTED_FIELD_PATTERN}(?![^{sep}])(?>[^"]*))*+',
    )
    fields = regexp_extract_all(
        concat(line, lit(delimiter)),
        lit(f"({_QUOTED_FIELD_PATTERN}|[^{sep}]*){sep}"),
        1,
    )
    return when(~line.contains('"'), split_fields(line, delimiter)).when(
        is_valid, transform(fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
