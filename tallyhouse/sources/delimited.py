"""Parsers for quoted CSV files with a header, and for pipe-delimited files with every field terminated by `|`."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    flatten,
    get,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.fields import (
    csv_fields,
    split_fields_drop_trailing_empty,
    split_fields,
)
from tallyhouse.functions.times import ISO_DATE_FORMAT
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import durable
from tallyhouse.sources.lines import Paths, scan_numbered_lines
from tallyhouse.sources.screening import (
    HEADER,
    accepted,
    is_first_line,
    read_published,
    read_strictly,
    screen,
)

# Spark CSV reader options: skip each file's header and treat a doubled quote as an escaped quote.
CSV_DIALECT = {"header": True, "escape": '"'}
# Typed columns are renamed if they would collide with the raw text column of validated lines.
RESERVED_COLUMN_RENAMES = {"line": "line_id"}


class HeaderMismatchError(ValueError):
    """Raised when an expected column is missing or duplicated in a file's header."""


def parse_csv_lines(
    lines: DataFrame,
    layout: str,
    columns: str | None = None,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Parse and validate numbered CSV lines, requiring RFC 4180 quoting and exactly the fields of `layout`.

    `columns` is the schema of the fields to read, matched to `layout` by name. Other values are not validated.
    """
    field_names = StructType.fromDDL(layout).names
    target_schema = StructType.fromDDL(columns or layout)
    fields = col("_fields")
    reject_rules = {
        HEADER: is_first_line(),
        "bad_quoting": fields.isNull(),
        "wrong_width": size(fields) != len(field_names),
    }
    raw_values = {
        name: get(fields, field_names.index(name)) for name in target_schema.names
    }
    parse_value = partial(read_strictly, date_format=date_format)
    return screen(
        with_columns_no_pushdown(lines, _fields=csv_fields("line")),
        reject_rules,
        raw_values,
        target_schema,
        parse_value,
    ).drop("_fields")


def parse_headed_lines(
    lines: DataFrame,
    schema: str,
    columns: Mapping[str, str] | None = None,
    delimiter: str = ",",
    whole_files: DataFrame | None = None,
) -> DataFrame:
    """Parse and validate numbered CSV lines against `schema`, resolving columns by name from each file's header.

    `columns` maps header names to column names and defaults to the identity mapping. Unmapped fields are ignored.
    Raises `HeaderMismatchError` unless each column appears exactly once in the header. Each line must have the same
    field count as its header. If `lines` may be missing headers, supply them through `whole_files`. Columns are
    renamed according to `RESERVED_COLUMN_RENAMES`.
    """
    target_schema, fields = StructType.fromDDL(schema), col("_fields")
    header_mapping = columns or dict(zip(target_schema.names, target_schema.names))
    layouts = _parse_header_layouts(
        lines if whole_files is None else whole_files,
        target_schema.names,
        header_mapping,
        delimiter,
    )
    target_schema = rename_reserved_fields(target_schema)
    lines_with_layout = with_columns_no_pushdown(
        join_lookup(lines, layouts, ["file_name"], "left"),
        _fields=csv_fields("line", delimiter),
    )
    has_expected_width = size(fields).eqNullSafe(col("_n_fields"))
    reject_rules = {
        HEADER: is_first_line(),
        "bad_quoting": fields.isNull(),
        "wrong_width": ~has_expected_width,
    }
    raw_values = {
        name: get(fields, get("_positions", index))
        for index, name in enumerate(target_schema.names)
    }
    return screen(
        lines_with_layout, reject_rules, raw_values, target_schema, read_published
    ).drop("_fields", "_n_fields", "_positions")


def rename_reserved_fields(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                RESERVED_COLUMN_RENAMES.get(field.name, field.name), field.dataType
            )
            for field in schema
        ]
    )


def parse_pipe_lines(lines: DataFrame, layout: str, header: bool = False) -> DataFrame:
    """Parse and validate numbered, unquoted lines with exactly the fields of `layout`, each terminated by `|`."""
    target_schema = StructType.fromDDL(layout)
    fields = col("_fields")
    reject_rules = {HEADER: is_first_line()} if header else {}
    reject_rules["wrong_width"] = (size(fields) != len(target_schema) + 1) | ~col(
        "line"
    ).endswith("|")
    raw_values = {
        name: get(fields, position) for position, name in enumerate(target_schema.names)
    }
    return screen(
        with_columns_no_pushdown(lines, _fields=split_fields("line", "|")),
        reject_rules,
        raw_values,
        target_schema,
    ).drop("_fields")


def parse_selected_pipe_fields(
    lines: DataFrame, layout: str, columns: str
) -> DataFrame:
    """Parse and validate only `columns` from headerless pipe-delimited lines, so truncated lines may still be valid.

    Trailing empty fields are treated as missing.
    """
    field_names = StructType.fromDDL(layout).names
    target_schema = StructType.fromDDL(columns)
    raw_values = {
        name: get("_fields", field_names.index(name)) for name in target_schema.names
    }
    return screen(
        with_columns_no_pushdown(
            lines, _fields=split_fields_drop_trailing_empty("line", "|")
        ),
        {},
        raw_values,
        target_schema,
    ).drop("_fields")


def scan_csv_header(
    spark: SparkSession, paths: Paths, schema: str, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Read trusted CSV files with Spark's built-in reader, skipping headers. Malformed values become null.

    Use `parse_csv_lines` when invalid lines must be detected and retained.
    """
    return spark.read.csv(paths, schema, dateFormat=date_format, **CSV_DIALECT)


def scan_pipe_tbl(
    spark: SparkSession, paths: Paths, schema: str, header: bool = False
) -> DataFrame:
    """Read the rows of pipe-delimited files that match `schema`. If `header` is set, skip each file's first line."""
    valid_rows = accepted(
        parse_pipe_lines(scan_numbered_lines(spark, paths), schema, header)
    )
    return valid_rows.select(*StructType.fromDDL(schema).names)


def _parse_header_layouts(
    lines: DataFrame, names: list[str], columns: Mapping[str, str], delimiter: str
) -> DataFrame:
    """Return each file's header field count and the header position of each column in `names`."""
    if set(columns.values()) != set(names):
        raise ValueError(
            f"the mapping must lead to exactly the columns {', '.join(names)}"
        )

    def find_positions(name: str) -> Column:
        header_names = [
            header_name for header_name, column in columns.items() if column == name
        ]
        return array_compact(
            transform(
                "header",
                lambda header_name, index: when(header_name.isin(header_names), index),
            )
        )

    header = coalesce(csv_fields("line", delimiter), array()).alias("header")
    headers = lines.filter(is_first_line()).select("file_name", header)
    header_matches = durable(
        headers.withColumn("found", array(*map(find_positions, names)))
    )
    if (
        mismatch := header_matches.filter(
            exists("found", lambda positions: size(positions) != 1)
        )
        .orderBy("file_name")
        .first()
    ):
        errors = {
            name: "repeats" if positions else "lacks"
            for name, positions in zip(names, mismatch.found)
            if len(positions) != 1
        }
        messages = (
            f"{errors[name]} {header_name!r}"
            for header_name, name in columns.items()
            if name in errors
        )
        raise HeaderMismatchError(
            f"the header of {mismatch.file_name} {', '.join(messages)}"
        )
    return header_matches.select(
        "file_name",
        size("header").alias("_n_fields"),
        flatten("found").alias("_positions"),
    )
