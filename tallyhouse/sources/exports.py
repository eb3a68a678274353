"""Parsers for warehouse exports: unquoted files with a header and a comma as both delimiter and decimal separator.

`12,5` spans two fields but `12` only one, so the field count varies. On a full-width line, every amount spans two
fields. On a shorter line, it is ambiguous which amounts are integers. There are two strategies: keep only the first
amount and flag the line, or, where the amounts must reconcile, search for the only candidate parse in which they do.
"""

import json
import re
from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from itertools import accumulate, product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.numbers import comma_decimal, truncate_to_integer
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.sources.lines import Paths, scan_numbered_lines
from tallyhouse.sources.schemas import WAREHOUSE_SCHEMAS
from tallyhouse.sources.screening import HEADER, accepted, is_first_line, screen

COST_COMPONENTS = ("electricite", "maintenance", "materiel", "personnel")
# Components are rounded individually, so their sum may differ from the total by this much.
COMPONENT_TOLERANCE = Decimal("0.02")
# Maximum allowed difference between the net amount and gross + tax - discount.
NET_TOLERANCE = Decimal("0.01")

# Maps file name patterns to export names. The first match wins, so longer names come first to keep
# `mode_facturation` files from matching `facturation`.
FILE_NAME_PATTERNS = {
    **{name: name for name in sorted(WAREHOUSE_SCHEMAS, key=len, reverse=True)},
    "service": "services",
    "^date[_.]|date_aws": "calendrier",
}


class _Layout:
    """An export's field layout: non-decimal fields, contiguous amounts, then optional further non-decimal fields."""

    def __init__(self, schema: str):
        self.columns = StructType.fromDDL(schema)
        self.scales = {
            f.name: f.dataType.scale
            for f in self.columns
            if isinstance(f.dataType, DecimalType)
        }
        self.start = min(
            map(self.columns.names.index, self.scales), default=len(self.columns)
        )
        if self.columns.names[self.start : self.start + len(self.scales)] != list(
            self.scales
        ):
            raise ValueError("the amounts of an export must stand next to each other")
        self.fields = col("_fields")
        self.n_pairs = size(self.fields) - len(self.columns)
        self.is_full = self.n_pairs == len(self.scales)

    def screen_plain_fields(self, lines: DataFrame) -> DataFrame:
        raw_values = {
            name: get(
                self.fields,
                position if position < self.start else self.n_pairs + position,
            )
            for position, name in enumerate(self.columns.names)
            if name not in self.scales
        }
        reject_rules = {
            HEADER: is_first_line(),
            "short": self.n_pairs < 0,
            "wide": self.n_pairs > len(self.scales),
        }
        non_decimal_schema = StructType([self.columns[name] for name in raw_values])
        return screen(
            with_columns_no_pushdown(lines, _fields=split_fields("line", ",")),
            reject_rules,
            raw_values,
            non_decimal_schema,
        )

    def paired_amounts(self) -> dict[str, Column]:
        """Parse the amounts by position, assuming a full-width line."""
        amounts = {}
        for index, (name, scale) in enumerate(self.scales.items()):
            integer_part, fractional_part = (
                get(self.fields, self.start + 2 * index + offset) for offset in (0, 1)
            )
            amounts[name] = comma_decimal(
                concat(integer_part, lit(","), fractional_part), scale
            )
        return amounts

    def readings(self) -> Column:
        """Return an array of candidate parses, one struct for each way of grouping the line's fields into amounts."""
        boundaries_by_pair_count = [[] for _ in range(len(self.scales) + 1)]
        for widths in product((1, 2), repeat=len(self.scales)):
            boundaries_by_pair_count[widths.count(2)].append(
                list(accumulate(widths, initial=self.start + 1))
            )
        candidate_boundaries = get(
            from_json(
                lit(json.dumps(boundaries_by_pair_count)), "array<array<array<int>>>"
            ),
            self.n_pairs,
        )

        def parse_amounts(boundaries: Column) -> Column:
            amounts = []
            for index, (name, scale) in enumerate(self.scales.items()):
                parts = F.slice(
                    self.fields,
                    boundaries[index],
                    boundaries[index + 1] - boundaries[index],
                )
                amounts.append(comma_decimal(array_join(parts, ","), scale).alias(name))
            return struct(*amounts)

        return transform(candidate_boundaries, parse_amounts)


def parse_decimal_comma_lines(
    lines: DataFrame, schema: str, truncate: bool = False
) -> DataFrame:
    """Parse and validate numbered export lines. Short lines keep only their first amount and set `is_ambiguous`.

    If `truncate` is set, fractional parts are dropped, matching tools that split on every comma.
    """
    layout = _Layout(schema)
    amounts = {}
    for name, amount in layout.paired_amounts().items():
        amount = (
            truncate_to_integer(amount, layout.scales[name]) if truncate else amount
        )
        amounts[name] = when(layout.is_full, amount) if amounts else amount
    flags = [(~layout.is_full).alias("is_ambiguous")] if amounts else []
    parsed = layout.screen_plain_fields(lines).withColumns(amounts)
    return parsed.select(*lines.columns, *layout.columns.names, *flags, "reason")


def parse_reconciled_lines(
    lines: DataFrame, schema: str, reconciles: Callable[[Column], Column]
) -> DataFrame:
    """Parse and validate numbered export lines, resolving a short line to the only parse that satisfies `reconciles`.

    If zero or multiple candidates remain, or an amount is malformed, all amounts are null and `is_resolved` is false.
    """
    layout = _Layout(schema)

    def is_valid_candidate(candidate: Column) -> Column:
        has_all_amounts = reduce(
            and_, (candidate[name].isNotNull() for name in layout.scales)
        )
        return has_all_amounts & (layout.is_full | reconciles(candidate))

    # Most lines are full-width and have a single candidate. Parsing it by position is much cheaper than searching.
    paired = struct(
        *[amount.alias(name) for name, amount in layout.paired_amounts().items()]
    )
    candidates = when(layout.is_full, array("_paired")).otherwise(layout.readings())
    parsed = with_columns_no_pushdown(layout.screen_plain_fields(lines), _paired=paired)
    parsed = with_columns_no_pushdown(
        parsed, _fitting=F.filter(candidates, is_valid_candidate)
    )
    is_resolved = size("_fitting") == 1
    parsed = parsed.withColumns(
        {name: when(is_resolved, get("_fitting", 0)[name]) for name in layout.scales}
    )
    return parsed.select(
        *lines.columns,
        *layout.columns.names,
        is_resolved.alias("is_resolved"),
        "reason",
    )


def parse_unambiguous_amounts(
    lines: DataFrame, schema: str, reconciles: Callable[[Column], Column]
) -> DataFrame:
    """Parse and validate numbered export lines, keeping unambiguous amounts and setting the rest to null.

    On a full-width line, amounts are parsed independently, so a malformed one doesn't affect the others. On a short
    line, an amount is kept if it is identical in all candidate parses that satisfy `reconciles`, or in all candidates
    if none does. `is_ambiguous` is true when those candidates disagree on the first amount.
    """
    layout = _Layout(schema)
    candidates = col("_readings")
    parsed = with_columns_no_pushdown(
        layout.screen_plain_fields(lines),
        _readings=when(~layout.is_full, layout.readings()),
    )
    parsed = with_columns_no_pushdown(
        parsed,
        _likely=coalesce(nullif(F.filter(candidates, reconciles), array()), candidates),
    )
    is_unambiguous = {
        name: size(array_distinct(col("_likely")[name])) == 1 for name in layout.scales
    }
    amounts = {
        name: when(layout.is_full, paired).when(
            is_unambiguous[name], get("_likely", 0)[name]
        )
        for name, paired in layout.paired_amounts().items()
    }
    is_ambiguous = (~layout.is_full & ~is_unambiguous[next(iter(amounts))]).alias(
        "is_ambiguous"
    )
    return parsed.withColumns(amounts).select(
        *lines.columns, *layout.columns.names, is_ambiguous, "reason"
    )


def parse_for_reports(lines: DataFrame, name: str) -> DataFrame:
    """Parse and validate an export's numbered lines for reports, which need individual amounts, not complete rows."""
    reconciles = {"facturation": _net_reconciles, "actifs": _components_reconcile}.get(
        name
    )
    return (
        parse_unambiguous_amounts(lines, WAREHOUSE_SCHEMAS[name], reconciles)
        if reconciles
        else parse_export(lines, name)
    )


def parse_export(lines: DataFrame, name: str) -> DataFrame:
    """Parse and validate the numbered lines of one of the sixteen exports for loading."""
    if name == "actifs":
        return parse_reconciled_lines(
            lines, WAREHOUSE_SCHEMAS[name], _components_reconcile
        )
    return parse_decimal_comma_lines(lines, WAREHOUSE_SCHEMAS[name])


def scan_decimal_comma(
    spark: SparkSession, paths: Paths, schema: str, truncate: bool = False
) -> DataFrame:
    """Read the valid lines of export files into the columns of `schema`, plus `is_ambiguous`."""
    lines = scan_numbered_lines(spark, paths)
    return accepted(parse_decimal_comma_lines(lines, schema, truncate)).drop(
        *lines.columns
    )


def match_export_name(file_name: str) -> str | None:
    """Return the name of the export that `file_name` matches, or None."""
    return next(
        (
            name
            for pattern, name in FILE_NAME_PATTERNS.items()
            if re.search(pattern, file_name)
        ),
        None,
    )


def export_name_column() -> Column:
    """Return the expression equivalent to `match_export_name` for the `file_name` column."""

    def matches_file_name(pattern: str) -> Column:
        return (
            col("file_name").contains(pattern)
            if pattern.isidentifier()
            else col("file_name").rlike(pattern)
        )

    return coalesce(
        *[
            when(matches_file_name(pattern), name)
            for pattern, name in FILE_NAME_PATTERNS.items()
        ]
    )


def _net_reconciles(charge: Column) -> Column:
    return (
        F.abs(
            charge["total_brut"]
            + charge["total_taxe"]
            - charge["remise"]
            - charge["total_net"]
        )
        <= NET_TOLERANCE
    )


def _components_reconcile(costs: Column) -> Column:
    difference = (
        sum(costs[f"cout_{component}"] for component in COST_COMPONENTS)
        - costs["cout_total"]
    )
    return F.abs(difference) <= COMPONENT_TOLERANCE
