"""Read and write `key TAB value` text, the format used to pass totals between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    raise_error,
    size,
    trim,
)

from tallyhouse.functions.fields import split_fields_drop_trailing_empty, split_fields
from tallyhouse.functions.numbers import (
    NUMBER_PATTERN,
    parse_exact_decimal,
    parse_double,
    parse_point_decimal,
)
from tallyhouse.functions.text import ColumnOrName, is_full_match
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.sources.lines import Paths, scan_text_lines
from tallyhouse.sources.runs import REPORT, start_run

# Decimal precision and scale large enough for any exact total that a job writes.
EXACT_PRECISION_AND_SCALE = (38, 12)


def parse_key_values(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Parse lines with exactly two fields and a numeric second field into (key, value). Other lines are dropped."""
    pairs = with_columns_no_pushdown(
        lines, _fields=split_fields_drop_trailing_empty("line", "\t")
    ).filter(size("_fields") == 2)
    parsed = with_columns_no_pushdown(
        pairs, value=parse_point_decimal(get("_fields", 1), scale)
    )
    return parsed.select(get("_fields", 0).alias("key"), "value").filter(
        col("value").isNotNull()
    )


def parse_results(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Parse lines whose trimmed second field is a number in any notation into (key, value).

    Only short and non-numeric lines are dropped. Values are decimals with `EXACT_PRECISION_AND_SCALE`, and a number
    that doesn't fit raises an error. With `exact=False`, values are rounded to the nearest double, and numbers outside
    the double range are treated as non-numeric.
    """
    fields = split_fields("line", "\t")
    raw_value = col("_text")
    pairs = with_columns_no_pushdown(
        lines.select("line"), key=get(fields, 0), _text=trim(get(fields, 1))
    )
    if not exact:
        return (
            with_columns_no_pushdown(pairs, value=parse_double(raw_value))
            .filter(isnotnull("value"))
            .select("key", "value")
        )
    precision_error = raise_error(
        concat(
            raw_value,
            lit(
                f" doesn't fit decimal{EXACT_PRECISION_AND_SCALE}; read it with exact=False"
            ),
        )
    )
    value = coalesce(
        parse_exact_decimal(raw_value, *EXACT_PRECISION_AND_SCALE), precision_error
    )
    return pairs.filter(is_full_match(raw_value, NUMBER_PATTERN)).select(
        "key", value.alias("value")
    )


def scan_kv_tsv(spark: SparkSession, paths: Paths, exact: bool = True) -> DataFrame:
    """Read a previous job's output with `parse_results`."""
    return parse_results(scan_text_lines(spark, paths), exact)


def sink_kv_text(
    df: DataFrame,
    key: ColumnOrName,
    value: ColumnOrName,
    output: str | None,
    prefix: str,
    run_id: int | None = None,
) -> str:
    """Write `df` to a new run directory and return the text output path. Fails if `run_id` already exists."""
    with start_run(df.sparkSession, output, prefix, run_id) as run:
        run.write_lines(df, key, value)
    return run.path(REPORT)
