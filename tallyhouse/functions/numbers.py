"""Strict parsers for numeric strings.

A plain cast would accept padding, exponents and signs such as `+`, and would silently drop extra decimal places.
Monetary amounts are parsed as decimals so that totals don't depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    rtrim,
    try_divide,
    when,
)

from tallyhouse.functions.text import ColumnOrName, as_column, is_full_match

MAX_INTEGER_DIGITS = 12
NUMBER_PATTERN = "[+-]?(?=[.]?[0-9])([0-9]*+)[.]?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"


def identifier(text: ColumnOrName) -> Column:
    """Parse a key of 1 to 18 ASCII digits as a bigint, so `007` and `7` are the same key."""
    return when(is_full_match(text, "[0-9]{1,18}"), as_column(text).try_cast("bigint"))


def parse_unsigned_int(text: ColumnOrName, digits: int = 9) -> Column:
    """Parse an unsigned number of up to `digits` ASCII digits as an int."""
    return when(
        is_full_match(text, f"[0-9]{{1,{digits}}}"), as_column(text).try_cast("int")
    )


def parse_point_decimal(
    text: ColumnOrName, scale: int, whole_digits: int = MAX_INTEGER_DIGITS
) -> Column:
    """Parse a number such as `-12.5` or `12` with at most `scale` decimal places."""
    fraction_pattern = f"(?:[.][0-9]{{1,{scale}}})?" if scale else ""
    value = as_column(text).try_cast(
        f"decimal({max(18, whole_digits + scale)},{scale})"
    )
    return when(
        is_full_match(text, f"-?[0-9]{{1,{whole_digits}}}{fraction_pattern}"), value
    )


def comma_decimal(text: ColumnOrName, scale: int = 2) -> Column:
    """Parse a decimal-comma amount such as `1204,5`, `12`, `,07` or `-,5` with at most `scale` decimal places."""
    pattern = f"-?(?:[0-9]{{0,{MAX_INTEGER_DIGITS}}}+,[0-9]{{1,{scale}}}|[0-9]{{1,{MAX_INTEGER_DIGITS}}})"
    value = replace(as_column(text), lit(","), lit(".")).try_cast(
        f"decimal(18,{scale})"
    )
    return when(is_full_match(text, pattern), value)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite number in plain or scientific notation (`+5.`, `.125`, `1.0E7`) to the nearest double."""
    value = as_column(text).try_cast("double")
    return when(
        is_full_match(text, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_exact_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a number in plain or scientific notation if it fits decimal(precision, scale) without rounding."""
    int_part, fraction, exponent = (
        regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significand = rtrim(concat(int_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    is_exact = (significand == "") | (
        length(significand) - length(int_part) - shift <= scale
    )
    return when(
        is_full_match(text, NUMBER_PATTERN) & is_exact,
        as_column(text).try_cast(f"decimal({precision},{scale})"),
    )


def truncate_to_integer(amount: ColumnOrName, scale: int = 2) -> Column:
    """Truncate an amount toward zero, which is equivalent to ignoring its fraction field."""
    return as_column(amount).cast("bigint").cast(f"decimal(18,{scale})")


def total(amount: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate: sum amounts or subtotals exactly as decimal(28, scale), returning null if there are no values."""
    return F.sum(amount).cast(f"decimal(28,{scale})")


def sum_or_zero(amount: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate: sum like `total`, returning 0 if there are no values."""
    return coalesce(total(amount, scale), lit(0).cast(f"decimal(28,{scale})"))


def sum_counts(count: ColumnOrName) -> Column:
    """Aggregate: sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero. Decimal division would lose precision."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
