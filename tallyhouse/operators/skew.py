"""Equi-joins that stay balanced when join keys are skewed.

A side is broadcast only after its size has been measured. Otherwise the keys are counted and each skewed key is salted
over a grid of tasks. Left rows are assigned to one grid row and replicated across its columns, and right rows are
assigned to one grid column and replicated across its rows, so every pair is joined in exactly one cell (Afrati and
Ullman, "Optimizing Joins in a Map-Reduce Environment", EDBT 2010). All other keys use a single-cell grid.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.session import (
    cached,
    run_concurrently,
    durable,
    measured,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_CONF_KEY = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_BYTES, _FIELD_BYTES = 16, 8
_SALT_COLUMNS = ["_grid_row", "_grid_column"]


class Lookup(NamedTuple):
    """A lookup table with at most one row per key, its join keys and join type (inner, left, left_semi or left_anti)."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a single lookup table. See `Lookup` for its requirements."""
    return join_lookups(rows, [Lookup(table, keys, how)])


def join_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join `rows` to each lookup in order. Key counts all come from `rows` itself, so no join is computed twice."""

    def prepare_lookup(lookup: Lookup) -> tuple[DataFrame, DataFrame | None]:
        table, fits_broadcast = _materialize_and_check_broadcast(lookup.table)
        return table, (
            None
            if fits_broadcast
            else _build_lookup_salt_grids(
                count_by(rows, *lookup.keys, name="_m"), lookup.keys
            )
        )

    prepared_lookups = run_concurrently(
        rows.sparkSession, [partial(prepare_lookup, lookup) for lookup in lookups]
    )
    joined_df = rows
    for (_, keys, how), (table, salt_grids) in zip(lookups, prepared_lookups):
        if salt_grids is None:
            joined_df = joined_df.join(broadcast(table), list(keys), how)
        else:
            joined_df = _salted_join(joined_df, table, keys, salt_grids, how)
    return joined_df


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting each key by its output size (m left rows times n right rows)."""
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("_is_left")
    n_left = col("_m")
    n_right = col("_n")
    # Add one to each side's count because rows with unmatched keys are shuffled too.
    key_counts = tagged_keys.groupBy(*keys).agg(
        (count_if(is_left) + 1.0).alias("_m"), (count_if(~is_left) + 1.0).alias("_n")
    )
    n_cells = col("_cells")
    height = least(n_cells, ceil(sqrt(n_cells * n_left / n_right)))
    salt_grids = _find_skewed_keys(key_counts, n_left * n_right).select(
        *keys, height.alias("_height"), ceil(n_cells / height).alias("_width")
    )
    return _salted_join(left, right, keys, durable(salt_grids), "inner")


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `rows` for repeated inner joins, as in a graph traversal, and yield a function that joins one lookup.

    Each lookup must have at most one row per key of `rows` and at most one extra fixed-width column, so if the full key
    set can be broadcast, every lookup can. Otherwise `rows` is repartitioned once, and each join shuffles only its lookup.
    """
    key_counts, fits_broadcast = _materialize_and_check_broadcast(
        count_by(rows, key, name="_m")
    )
    if fits_broadcast:
        yield lambda lookup: rows.join(broadcast(lookup), key)
        return
    salt_grids = _build_lookup_salt_grids(key_counts, [key])
    join_keys = [key, *_SALT_COLUMNS]
    with cached(
        _salt_left(rows, [key], salt_grids).repartition(
            get_shuffle_partitions(rows.sparkSession), *join_keys
        )
    ) as partitioned_df:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        partitioned_df.count()
        yield lambda lookup: partitioned_df.join(
            _salt_right(lookup, [key], salt_grids).hint("shuffle_hash"), join_keys
        ).drop(*_SALT_COLUMNS)


def _materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it with a flag for whether its estimated size is within the broadcast limit."""
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    materialized_df, n_bytes = measured(
        df,
        F.sum(
            sum(map(_estimate_field_bytes, df.schema), lit(_ROW_BYTES).cast("bigint"))
        ),
    )
    return materialized_df, n_bytes <= broadcast_limit


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return (
            coalesce(octet_length(col(field.name).cast("string")), lit(0))
            + _FIELD_BYTES
        )
    return lit(_FIELD_BYTES)


def _find_skewed_keys(key_counts: DataFrame, cost: Column) -> DataFrame:
    """Return keys costing more than half the average task load, with the `_cells` needed to get under that threshold.

    Cost shares sum to 1, so there are fewer skewed keys than twice the shuffle partition count: safe to broadcast.
    """
    cost_share = try_divide(cost, key_counts.agg(F.sum(cost)).scalar())
    n_cells = ceil(cost_share * 2 * get_shuffle_partitions(key_counts.sparkSession))
    return key_counts.withColumn("_cells", n_cells).filter(col("_cells") > 1)


def _build_lookup_salt_grids(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build single-column salt grids, so left rows are never replicated and outer and anti joins remain correct."""
    skewed_keys = _find_skewed_keys(key_counts, col("_m"))
    return durable(
        skewed_keys.select(
            *keys, col("_cells").alias("_height"), lit(1).alias("_width")
        )
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_grids: DataFrame,
    how: str,
) -> DataFrame:
    return (
        _salt_left(left, keys, salt_grids)
        .join(_salt_right(right, keys, salt_grids), [*keys, *_SALT_COLUMNS], how)
        .drop(*_SALT_COLUMNS)
    )


def _salt_left(df: DataFrame, keys: Sequence[str], salt_grids: DataFrame) -> DataFrame:
    salt_exprs = _assign_salt(df, "_height").alias("_grid_row"), _explode_salts(
        "_width"
    ).alias("_grid_column")
    return _with_salt_grid(df, keys, salt_grids).select(*df.columns, *salt_exprs)


def _salt_right(df: DataFrame, keys: Sequence[str], salt_grids: DataFrame) -> DataFrame:
    salt_exprs = _explode_salts("_height").alias("_grid_row"), _assign_salt(
        df, "_width"
    ).alias("_grid_column")
    return _with_salt_grid(df, keys, salt_grids).select(*df.columns, *salt_exprs)


def _with_salt_grid(
    df: DataFrame, keys: Sequence[str], salt_grids: DataFrame
) -> DataFrame:
    # Struct comparison treats null fields as equal, so a skewed null key is salted like any other.
    grids_by_key = salt_grids.select(
        struct(*keys).alias("_heavy_key"), "_height", "_width"
    )
    return df.join(broadcast(grids_by_key), struct(*keys) == col("_heavy_key"), "left")


def _assign_salt(df: DataFrame, salt_count_column: str) -> Column:
    # Salts must be deterministic across task retries, which rules out random numbers and floats (last digits may vary).
    # Hashing the partition id spreads identical rows across salts.
    hash_columns = [
        name
        for name, dtype in df.dtypes
        if not re.search(r"\b(float|double|map)\b", dtype)
    ]
    salt = xxhash64(*hash_columns, spark_partition_id())
    return (
        when(col(salt_count_column) > 1, pmod(salt, col(salt_count_column)))
        .otherwise(0)
        .cast("int")
    )


def _explode_salts(salt_count_column: str) -> Column:
    return explode(
        sequence(lit(0), coalesce(col(salt_count_column).cast("int"), lit(1)) - 1)
    )
