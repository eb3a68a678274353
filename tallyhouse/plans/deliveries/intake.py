"""Routing and initial validation of raw input lines, before their fields are parsed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.fields import split_fields_drop_trailing_empty
from tallyhouse.functions.text import first_matching_substring, is_blank
from tallyhouse.sources.screening import is_first_line

# Substrings matched against the file name; the first match determines the source table.
ROUTES = ("customers", "orders", "facturation", "actifs", "superstore")
# Default table per folder for files that match no route. Unmatched files in other folders are ignored.
FOLDER_DEFAULTS = {"join": "orders"}
# Minimum and maximum field count per line for each export, excluding trailing empty fields.
EXPORT_FIELD_COUNT_RANGES = {
    "facturation": (11, 17),
    "actifs": (10, 16),
    "incident": (12, 15),
    "monitoring": (13, 15),
}


def route_lines(
    lines: DataFrame,
    routes: Sequence[str] = ROUTES,
    folder_defaults: Mapping[str, str] = FOLDER_DEFAULTS,
) -> DataFrame:
    """Add a `source` column with the table each line's file is routed to, or null if the file should be ignored."""
    return lines.withColumn(
        "source",
        coalesce(
            first_matching_substring("file_name", routes),
            _map_column_values("folder", folder_defaults),
        ),
    )


def manifest(routed_lines: DataFrame) -> DataFrame:
    """Return one row per file with its source table, line count and blank line count."""
    return routed_lines.groupBy("folder", "file_name", "source").agg(
        count("*").alias("n_lines"), count_if(is_blank("line")).alias("n_blank")
    )


def validate_field_counts(
    lines: DataFrame,
    field_count_ranges: Mapping[str, tuple[int, int]] = EXPORT_FIELD_COUNT_RANGES,
) -> DataFrame:
    """Return the data lines of known exports with their field count and a `reason`: `short`, `wide`, or null if valid."""
    data_lines = lines.filter(~is_first_line()).withColumn(
        "source", first_matching_substring("file_name", list(field_count_ranges))
    )
    export_lines = data_lines.filter(col("source").isNotNull()).withColumn(
        "n_fields", size(split_fields_drop_trailing_empty("line", ","))
    )
    min_fields, max_fields = (
        _map_column_values(
            "source",
            {name: bounds[index] for name, bounds in field_count_ranges.items()},
        )
        for index in (0, 1)
    )
    reason = first_matching_label(
        {"short": col("n_fields") < min_fields, "wide": col("n_fields") > max_fields}
    )
    return export_lines.select(
        "file_name", "line_no", "source", "n_fields", reason.alias("reason"), "line"
    )


def _map_column_values(column: str, mapping: Mapping[str, object]) -> Column:
    return coalesce(
        *[when(col(column) == key, value) for key, value in mapping.items()], lit(None)
    )
