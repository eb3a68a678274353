"""Global sorting, row numbering, ranking and running totals.

A window over a whole table or a single skewed group runs in one task. These operators instead sort into range
partitions (slices), compute within each slice, and use one summary row per slice to handle the boundaries. The sorted
slices are checkpointed because range boundaries are sampled and would change if the sort were recomputed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.text import ColumnOrName
from tallyhouse.session import measured

_SLICE, _PART = "_slice", "_part"

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_by_key_asc(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys` ascending, nulls last. Strings are compared by code point."""
    return sort_with_partition_tiebreak(df, *map(asc_nulls_last, keys))


def sort_by_key_desc(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys` descending, nulls last. Strings are compared by code point."""
    return sort_with_partition_tiebreak(df, *map(desc_nulls_last, keys))


def sort_by_measure_desc(df: DataFrame, measure: str, *labels: str) -> DataFrame:
    """Sort by `measure` descending, breaking ties by `labels` ascending."""
    return sort_with_partition_tiebreak(
        df, desc_nulls_last(measure), *map(asc_nulls_last, labels)
    )


def sort_with_partition_tiebreak(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort globally, breaking ties by source partition id so that a skewed sort key can span several partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def with_row_number(sorted_df: DataFrame, name: str = "pos") -> DataFrame:
    """Add consecutive 1-based row numbers as the first column of a sorted DataFrame, preserving its order."""
    numbered_df, _ = _assign_row_numbers(sorted_df, name)
    return numbered_df.select(name, *sorted_df.columns)


def rank_by_measure(df: DataFrame, measure: str, *labels: str) -> DataFrame:
    """Sort with `sort_by_measure_desc` and add the rank as `place`: 1 plus the number of rows with a greater measure."""
    numbered_df, n_slices = _assign_row_numbers(
        sort_by_measure_desc(df, measure, *labels), "_pos"
    )
    rank = F.min("_pos").over(Window.partitionBy(_SLICE, measure))
    if n_slices > 1:
        # A tie that spans a slice boundary is always the last value of the slice where it starts.
        last_values = numbered_df.groupBy(_SLICE).agg(
            F.min(struct(measure, "_pos")).alias("tail")
        )
        boundary_ties = last_values.groupBy(col("tail")[measure].alias("_tied")).agg(
            F.min("tail._pos").alias("_tie_start")
        )
        numbered_df = numbered_df.join(
            broadcast(boundary_ties), col(measure).eqNullSafe(col("_tied")), "left"
        )
        rank = coalesce("_tie_start", rank)
    return (
        numbered_df.withColumn("place", rank)
        .orderBy("_pos")
        .select(*df.columns, "place")
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_x` (cumulative sum through the current row) and `overall_x` (group total) for each x in `columns`.

    `columns` must be non-null. `within` lists the grouping keys, and `order` must be unique within each group.
    """
    sliced_df, _ = _checkpoint_with_slice_ids(
        sort_with_partition_tiebreak(df, *within, *order)
    )
    sliced_df = sliced_df.withColumn(_PART, struct(*within, _SLICE)).drop(_SLICE)
    subtotals = sliced_df.groupBy(_PART).agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    group_window = Window.partitionBy(*[col(_PART)[key] for key in within])
    cumulative_window = group_window.orderBy(col(_PART)[_SLICE])
    offsets = subtotals.select(
        _PART,
        *[
            (F.sum(column).over(cumulative_window) - col(column)).alias(
                f"running_{column}"
            )
            for column in columns
        ],
        *[
            F.sum(column).over(group_window).alias(f"overall_{column}")
            for column in columns
        ],
    )
    slice_window = (
        Window.partitionBy(_PART)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{column}": col(f"running_{column}") + F.sum(column).over(slice_window)
        for column in columns
    }
    return sliced_df.join(offsets, _PART).withColumns(running_totals).drop(_PART)


def with_next_value(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the next higher value of `column` per key (lead), or null for the last row. Values must be unique per key."""
    sliced_df, _ = _checkpoint_with_slice_ids(
        sort_with_partition_tiebreak(df, *keys, column)
    )
    first_rows = sliced_df.groupBy(_SLICE).agg(
        F.min(struct(struct(*keys).alias("keys"), column)).alias("_head")
    )
    next_first_rows = first_rows.select(
        _SLICE, lead("_head").over(Window.orderBy(_SLICE)).alias("_head")
    )
    local_lead = lead(column).over(Window.partitionBy(_SLICE, *keys).orderBy(column))
    boundary_lead = when(col("_head.keys") == struct(*keys), col("_head")[column])
    return sliced_df.join(broadcast(next_first_rows), _SLICE).select(
        *df.columns, coalesce(local_lead, boundary_lead).alias(name)
    )


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, coalescing a single-partition result so later aggregations and sorts need no shuffle."""
    sliced_df, _ = _checkpoint_with_slice_ids(df)
    return sliced_df.drop(_SLICE)


def _checkpoint_with_slice_ids(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame with a slice id column, and the number of slices."""
    sliced_df, max_slice_id = measured(
        sorted_df.withColumn(_SLICE, spark_partition_id()), F.max(_SLICE)
    )
    # A small result is sorted into one slice. coalesce(1) tells the planner this, avoiding further shuffles.
    return sliced_df if max_slice_id else sliced_df.coalesce(1), max_slice_id + 1


def _assign_row_numbers(sorted_df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like `_checkpoint_with_slice_ids`, but add global row numbers. Collects only one count per slice to the driver."""
    sliced_df, n_slices = _checkpoint_with_slice_ids(sorted_df)
    slice_sizes = (
        dict(sliced_df.groupBy(_SLICE).count().collect()) if n_slices > 1 else {}
    )
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(n_slices - 1)),
            initial=1,
        )
    )
    offset = get(lit(offsets).cast("array<bigint>"), col(_SLICE))
    return (
        sliced_df.withColumn(
            name, offset + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        ),
        n_slices,
    )
