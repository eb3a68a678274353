"""Parse line fields into typed columns and record why invalid lines are rejected.

Every line parser returns *screened lines*: the input columns, the typed fields, and a `reason` that is null
for a valid line and `header` for a header. No lines are dropped, so row counts always reconcile.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, get, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.numbers import (
    identifier,
    parse_unsigned_int,
    parse_point_decimal,
)
from tallyhouse.functions.text import is_full_match, null_if_empty
from tallyhouse.functions.times import (
    ISO_DATE_FORMAT,
    parse_date_strict,
    strict_timestamp,
)
from tallyhouse.operators.projections import with_columns_no_pushdown

HEADER = "header"
# Columns that identify a row's source file and line.
LINEAGE_COLUMNS = ("file_name", "line_no")


def is_first_line() -> Column:
    return col("line_no") == 1


def read_strictly(
    text: Column, data_type: DataType, date_format: str = ISO_DATE_FORMAT
) -> Column:
    """Parse a field from an internal file, where integers are ids and counts. Return null for invalid values."""
    match data_type:
        case LongType():
            return identifier(text)
        case IntegerType():
            return parse_unsigned_int(text)
        case ShortType():
            return parse_point_decimal(text, scale=0, whole_digits=4).cast(data_type)
        case DecimalType():
            return parse_point_decimal(text, data_type.scale).try_cast(data_type)
        case DateType():
            return parse_date_strict(text, date_format)
        case TimestampNTZType():
            return strict_timestamp(text)
    return text.try_cast(data_type)


def read_published(text: Column, data_type: DataType) -> Column:
    """Parse a third-party field, accepting any value the type represents exactly, including negatives and `.5`."""
    match data_type:
        case LongType() | IntegerType():
            return when(is_full_match(text, "-?[0-9]+"), text.try_cast(data_type))
        case DecimalType():
            pattern = f"-?(?=[.]?[0-9])[0-9]*(?:[.][0-9]{{0,{data_type.scale}}}0*)?"
            return when(is_full_match(text, pattern), text.try_cast(data_type))
    return read_strictly(text, data_type)


def screen(
    lines: DataFrame,
    reject_rules: Mapping[str, Column],
    raw_fields: Mapping[str, Column],
    columns: StructType,
    parse_field: Callable[[Column, DataType], Column] = read_strictly,
) -> DataFrame:
    """Add `columns` parsed from `raw_fields`, and set `reason` to the first matching reject rule or invalid field.

    Empty fields become null. In a `not null` column they are invalid, except for strings, which stay empty.
    """
    typed_columns = {
        field.name: parse_field(raw_fields[field.name], field.dataType)
        for field in columns
        if field.dataType != StringType()
    }
    values, reject_rules = [], dict(reject_rules)
    for field in columns:
        text = raw_fields[field.name]
        value = (
            col(field.name)
            if field.name in typed_columns
            else null_if_empty(text) if field.nullable else text
        )
        values.append(value.alias(field.name))
        if not field.nullable:
            reject_rules[f"bad_{field.name}"] = value.isNull()
        elif field.name in typed_columns:
            reject_rules[f"bad_{field.name}"] = value.isNull() & (text != "")
    parsed = (
        with_columns_no_pushdown(lines, **typed_columns) if typed_columns else lines
    )
    # Whole-stage codegen fuses adjacent operators into one method, and the JVM won't JIT-compile one over 8,000 bytes.
    # array_compact can't be fused, which keeps wide schemas under that limit and runs twice as fast as coalesce.
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in reject_rules.items()])
    )
    return parsed.select(*lines.columns, *values, get(reasons, 0).alias("reason"))


def reject_where(screened: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Mark lines matching `condition` as rejected, preserving any existing reason."""
    return screened.withColumn("reason", coalesce("reason", when(condition, reason)))


def accepted(screened: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return screened.filter(col("reason").isNull()).drop("line", "reason")


def rejected(screened: DataFrame) -> DataFrame:
    """The rejected lines, unaltered, with where they stood and why. Headers are not among them."""
    return screened.filter(col("reason") != HEADER).select(
        *LINEAGE_COLUMNS, "reason", "line"
    )
