"""Exact medians and percentiles. Unlike the built-in functions, these never collect a group's values in one task.

The input `counts` is a frequency table with one row per group and distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.operators.ordering import with_running_totals


def median_from_frequencies(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    name: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's exact median as the double column `name`, along with the extra aggregates in `also`.

    Rows with frequency 0 don't affect the median. It is the mean of the two middle values for an even count, and null
    for a group with no values.
    """
    frequency = col(count_column)
    running_count = col(f"running_{count_column}")
    total_count = col(f"overall_{count_column}")
    middle_value = when(
        (frequency > 0)
        & (2 * running_count >= total_count)
        & (2 * (running_count - frequency) <= total_count),
        col(value_column),
    )
    median = (F.min(middle_value) + F.max(middle_value)).cast("double") / 2
    return (
        with_running_totals(counts, [value_column], [count_column], within=keys)
        .groupBy(*keys)
        .agg(*also, median.alias(name))
    )


def percentiles_from_frequencies(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    percents: Sequence[int],
) -> DataFrame:
    """Return one row per group and `percent`, with the group size and the nearest-rank percentile value."""
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must be above 0 and at most 100, not {percents}")
    frequency = col(count_column)
    running_count = col(f"running_{count_column}")
    total_count = col(f"overall_{count_column}")
    cumulative_df = with_running_totals(
        counts, [value_column], [count_column], within=keys
    ).withColumn("percent", explode(lit(list(percents))))
    threshold = total_count * col("percent")
    percentiles = cumulative_df.filter(
        (100 * (running_count - frequency) < threshold)
        & (threshold <= 100 * running_count)
    )
    return percentiles.select(
        *keys, "percent", total_count.alias(count_column), value_column
    )
