"""Row and group filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size

from tallyhouse.functions.fields import split_fields_drop_trailing_empty
from tallyhouse.functions.numbers import parse_point_decimal
from tallyhouse.functions.text import is_blank


def filter_active_rows(
    df: DataFrame, flag_column: str, active_value: str = "Y"
) -> DataFrame:
    """Keep rows where `flag_column` equals `active_value`. The match is case- and whitespace-sensitive."""
    return df.filter(col(flag_column) == active_value)


def filter_field_count(
    lines: DataFrame, separator: str, minimum: int, maximum: int | None = None
) -> DataFrame:
    """Keep lines with `minimum` to `maximum` fields, ignoring trailing empty fields."""
    n_fields = size(split_fields_drop_trailing_empty("line", separator))
    return lines.filter(
        n_fields >= minimum if maximum is None else n_fields.between(minimum, maximum)
    )


def split_by_measure_validity(
    df: DataFrame, column: str, scale: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows, with the string `column` parsed as a decimal, and invalid rows, left unchanged."""
    parsed_value = parse_point_decimal(column, scale)
    return df.withColumn(column, parsed_value).filter(
        col(column).isNotNull()
    ), df.filter(parsed_value.isNull())


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only ASCII whitespace."""
    return lines.filter(~is_blank("line"))


def filter_token_length(tokens: DataFrame, min_length: int = 5) -> DataFrame:
    """Keep rows whose `word` has at least `min_length` code points."""
    return tokens.filter(length("word") >= min_length)


def having_min_count(
    counts: DataFrame, min_count: int = 11, column: str = "n"
) -> DataFrame:
    """Keep groups with a count of at least `min_count`."""
    return counts.filter(col(column) >= min_count)


def having_nonzero(totals: DataFrame, column: str) -> DataFrame:
    """Drop groups whose total is zero or null. Negative totals are kept."""
    return totals.filter(col(column) != 0)
