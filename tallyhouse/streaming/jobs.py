"""Streaming jobs. Each stores its table and checkpoint under `output`; rerun it to process newly arrived data.

No job uses a watermark: rows arrive months late, and one bad future date would make a watermark drop valid rows.
`max_files` limits the files per micro-batch. `every` sets a trigger interval; without it, the job stops once caught up.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    window,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.aggregates import greatest_per_key
from tallyhouse.plans.orders.files import is_customer_line
from tallyhouse.plans.retail.files import validate_stream_lines
from tallyhouse.plans.taxi.demand import DISPUTE
from tallyhouse.plans.text.reports import word_count_filtered
from tallyhouse.plans.transit.traffic import (
    filter_valid_departures,
    transit_hourly_by_mode,
)
from tallyhouse.plans.warehouse.model import (
    BILLING,
    CALENDAR,
    SERVICE,
    find_unparseable_rows,
)
from tallyhouse.plans.warehouse.revenue import (
    sum_revenue_subtotals,
    monthly_service_revenue,
)
from tallyhouse.plans.warehouse.upkeep import find_invalid_charges
from tallyhouse.session import cached
from tallyhouse.sources.delimited import parse_pipe_lines
from tallyhouse.sources.exports import export_name_column, parse_for_reports
from tallyhouse.sources.lines import number_lines
from tallyhouse.sources.schemas import ORDERS_SCHEMA
from tallyhouse.sources.screening import HEADER, LINEAGE_COLUMNS, accepted, rejected
from tallyhouse.sources.stored import VersionedTable
from tallyhouse.sources.tables import (
    ORDER_FILES,
    STORE_FILES,
    WAREHOUSE_FILES,
    ExportReader,
    has_table,
    with_lineage,
)
from tallyhouse.streaming.arrivals import (
    deduplicate_stream,
    stream_raw_files,
    stream_table,
)
from tallyhouse.streaming.sink import upsert_stream


def stream_word_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_length: int = 5,
    min_count: int = 2,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts of long words. Words below `min_count` are tracked only in the state store."""
    if has_table(spark, source, "text_lines"):
        lines = stream_table(spark, source, "text_lines", max_files)
    else:
        lines = stream_raw_files(spark, source, max_files=max_files)
    return upsert_stream(
        word_count_filtered(lines, min_length, min_count), output, ["word"], every=every
    )


def stream_revenue_by_service(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update monthly revenue per service as billing data arrives, and quarantine unparseable amounts."""
    key = ["nom_service", "month"]
    schema = "nom_service string, month date, n_rows bigint, revenue decimal(28,2)"
    if is_parquet := has_table(spark, source, BILLING):
        # Spark can't prune columns through foreachBatch, so select the required ones here.
        stream = with_lineage(stream_table(spark, source, BILLING, max_files))
        stream = stream.select(*LINEAGE_COLUMNS, "id_service", "id_date", "total_brut")
    else:
        stream = stream_raw_files(spark, source, WAREHOUSE_FILES, max_files)

    def upsert_batch(
        table: VersionedTable, batch_name: str, batch_df: DataFrame
    ) -> None:
        dimensions = list(
            map(ExportReader(spark, source).rows, (SERVICE.table, CALENDAR))
        )
        with cached(batch_df if is_parquet else _parse_billing_batch(batch_df)) as df:
            invalid_df = (
                find_unparseable_rows(df, "total_brut")
                if is_parquet
                else find_invalid_charges(df)
            )
            table.upsert(
                batch_name,
                monthly_service_revenue(
                    df if is_parquet else accepted(df), *dimensions
                ),
                invalid_df,
            )

    return upsert_stream(
        stream,
        output,
        key,
        schema,
        upsert_batch,
        every,
        merge=lambda df: sum_revenue_subtotals(df, *key),
    )


def stream_load_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load order files as they arrive, keeping the latest record per order by file name and line number."""
    key = ["o_orderkey"]
    schema = f"{ORDERS_SCHEMA}, file_name string, line_no bigint"
    if has_line_numbers := has_table(spark, source, "file_lines"):
        stream = stream_table(spark, source, "file_lines", max_files).filter(
            col("folder") == ORDER_FILES
        )
    else:
        stream = stream_raw_files(spark, source, ORDER_FILES, max_files)

    def upsert_batch(
        table: VersionedTable, batch_name: str, batch_df: DataFrame
    ) -> None:
        lines = (batch_df if has_line_numbers else number_lines(batch_df)).filter(
            ~is_customer_line()
        )
        with cached(
            parse_pipe_lines(lines.select(*LINEAGE_COLUMNS, "line"), ORDERS_SCHEMA)
        ) as screened:
            table.upsert(batch_name, accepted(screened), rejected(screened))

    keep_latest = partial(greatest_per_key, keys=key, order=LINEAGE_COLUMNS)
    return upsert_stream(
        stream, output, key, schema, upsert_batch, every, merge=keep_latest
    ).drop(*LINEAGE_COLUMNS)


def stream_distinct_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each retail customer to a versioned table exactly once, when first seen in the order lines."""
    key = ["customer_id"]
    schema = "customer_id string, customer_name string"
    min_name = F.min("customer_name").alias("customer_name")
    if has_table(spark, source, "superstore"):
        sales = stream_table(spark, source, "superstore", max_files).filter(
            isnotnull("customer_id")
        )
        return upsert_stream(
            deduplicate_stream(sales, key, min_name), output, key, every=every
        )

    def upsert_batch(
        table: VersionedTable, batch_name: str, batch_df: DataFrame
    ) -> None:
        with cached(batch_df) as df:
            table.upsert(
                batch_name,
                df.filter(isnull("fault")),
                df.filter(isnotnull("fault")).select("fault.*"),
            )

    # Each rejected line gets its own deduplication key in the state store, so it is quarantined only once.
    lines = validate_stream_lines(
        stream_raw_files(spark, source, STORE_FILES, max_files),
        "customer_id",
        "customer_name",
    )
    flagged_df = lines.withColumn(
        "fault", when(col("reason") != HEADER, struct("path", "reason", "line"))
    )
    filtered_df = flagged_df.filter(
        isnotnull("fault") | (isnull("reason") & isnotnull("customer_id"))
    )
    return upsert_stream(
        deduplicate_stream(filtered_df, [*key, "fault"], min_name),
        output,
        key,
        schema,
        upsert_batch,
        every,
    )


def stream_transit_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly tram and bus counts per stop from a feed with duplicate and late-arriving rows."""
    key = ["stop_name", "hour_start"]
    schema = "stop_name string, hour_start timestamp_ntz, n_tram bigint, n_bus bigint"

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(
            F.sum("n_tram").alias("n_tram"), F.sum("n_bus").alias("n_bus")
        )

    def upsert_batch(
        table: VersionedTable, batch_name: str, batch_df: DataFrame
    ) -> None:
        table.upsert(batch_name, transit_hourly_by_mode(batch_df))

    departures = filter_valid_departures(
        stream_table(spark, source, "passages", max_files)
    )
    deduplicated_df = deduplicate_stream(departures, departures.columns)
    return upsert_stream(
        deduplicated_df, output, key, schema, upsert_batch, every, merge=sum_counts
    )


def stream_taxi_zone_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate pickups, disputes and fares per zone over one-hour windows that slide every 30 minutes."""
    trips = stream_table(spark, source, "taxi_trips", max_files).filter(
        col("pickup_zone").isNotNull()
    )
    windowed_df = trips.groupBy(
        "pickup_zone", window("pickup_ts", "1 hour", "30 minutes")
    ).agg(
        count("*").alias("n_trips"),
        count_if(col("payment_type") == DISPUTE).alias("n_disputes"),
        sum_or_zero("fare_amount").alias("fares"),
    )
    key = ["pickup_zone", "period_start"]
    demand = windowed_df.withColumn("period_start", col("window.start")).select(
        *key, "n_trips", "n_disputes", "fares"
    )
    return upsert_stream(demand, output, key, every=every)


def _parse_billing_batch(batch_df: DataFrame) -> DataFrame:
    screened = parse_for_reports(
        number_lines(batch_df).filter(export_name_column() == BILLING), BILLING
    )
    return screened.select(
        *LINEAGE_COLUMNS,
        "line",
        "reason",
        "id_service",
        "id_date",
        "total_brut",
        "is_ambiguous",
    )
