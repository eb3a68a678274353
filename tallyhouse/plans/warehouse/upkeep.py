"""Incremental loads for the daily revenue and user history tables."""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract, when
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.aggregates import greatest_per_key
from tallyhouse.operators.ordering import with_next_value
from tallyhouse.plans.warehouse.model import amount
from tallyhouse.session import durable
from tallyhouse.sources.exports import parse_for_reports
from tallyhouse.sources.receipts import IncomingFiles
from tallyhouse.sources.screening import accepted, reject_where, rejected
from tallyhouse.sources.stored import VersionedTable
from tallyhouse.sources.tables import ExportReader, read_parquet_table, with_lineage

DAILY_REVENUE_SCHEMA = "id_date bigint, id_service bigint, n_rows bigint, total_brut decimal(28,2), last_export date"
# The last two columns are stored to resolve conflicts with versions that arrive in later batches.
USER_HISTORY_SCHEMA = """
    id_utilisateur bigint, date_debut timestamp_ntz, valid_until timestamp_ntz, pays_utilisateur string,
    secteur_activite string, est_actif string, date_export date, delivered_flag string"""

_DAY_KEY = ["id_date", "id_service"]
_VERSION_KEY = ["id_utilisateur", "date_debut"]
_PRECEDENCE = ["date_export", "pays_utilisateur", "secteur_activite", "delivered_flag"]


class IncrementalBatch(NamedTuple):
    """A batch of rows to apply, named after its latest export date.

    `receipts` is the table's ingestion log after the batch is applied. Raw lines include their validation results.
    """

    name: str
    rows: DataFrame
    receipts: DataFrame

    @property
    def is_raw(self) -> bool:
        return "reason" in self.rows.columns


def iter_pending_batches(
    source: str, export: str, table: VersionedTable, cutoffs: Sequence[date]
) -> Iterator[IncrementalBatch]:
    """Yield the export rows that the table hasn't ingested, split into batches at `cutoffs` by `date_export`.

    Dates only set batch boundaries. The table's ingestion log determines which rows are new, so data may arrive late
    or out of order.
    """
    ingested_files, cutoffs = table.receipts(), sorted(cutoffs)
    if (rows := read_parquet_table(table.spark, source, export)) is None:
        incoming = IncomingFiles(
            ExportReader(table.spark, source).dated_lines(export), ["line"]
        )
    else:
        # Use paths starting at the table directory so files are still recognized if the table is moved.
        relative_path = regexp_extract("file_name", f".*/({export}[.]parquet.*)", 1)
        incoming = IncomingFiles(
            with_lineage(rows).withColumn("file_name", relative_path), rows.columns
        )
    pending_rows = incoming.untaken(ingested_files)
    export_date = coalesce("date_export", lit(date.max))
    period = sum(((export_date >= cutoff).cast("int") for cutoff in cutoffs), lit(0))
    periods = sorted(
        pending_rows.groupBy(period.alias("period")).agg(F.max(export_date)).collect()
    )
    files = durable(
        incoming.files(
            F.min(export_date).alias("first_day"), F.max(export_date).alias("last_day")
        )
    )
    for period_index, last_day in periods:
        batch_rows = pending_rows.filter(period == period_index)
        processed_files = files
        for cutoff in cutoffs[period_index : period_index + 1]:
            ingested_until = when(col("last_day") >= cutoff, cutoff)
            processed_files = files.filter(col("first_day") < cutoff).withColumn(
                "until", ingested_until
            )
        processed_files = processed_files.drop("first_day", "last_day")
        yield IncrementalBatch(
            last_day.isoformat(),
            parse_for_reports(batch_rows, export) if rows is None else batch_rows,
            (
                processed_files
                if ingested_files is None
                else processed_files.union(ingested_files).distinct()
            ),
        )


def get_daily_revenue_table(spark: SparkSession, path: object) -> VersionedTable:
    """Return the versioned table of revenue per day and service."""
    return VersionedTable(
        spark,
        path,
        StructType.fromDDL(DAILY_REVENUE_SCHEMA),
        _DAY_KEY,
        merge=_aggregate_daily_revenue,
    )


def upsert_billing(table: VersionedTable, batch: IncrementalBatch) -> None:
    """Merge a billing batch into the totals of the affected days and services, including late-arriving data."""
    billing = accepted(batch.rows) if batch.is_raw else batch.rows
    invalid_rows = find_invalid_charges(batch.rows) if batch.is_raw else None
    rows = billing.select(
        *_DAY_KEY, lit(1), amount(billing, "total_brut"), "date_export"
    ).toDF(*table.schema.names)
    table.upsert(batch.name, rows, invalid_rows, batch.receipts)


def find_invalid_charges(validated_lines: DataFrame) -> DataFrame:
    """Return raw billing lines that were rejected or add no revenue due to an ambiguous or unparseable gross amount."""
    flagged = reject_where(validated_lines, "ambiguous_total_brut", col("is_ambiguous"))
    return rejected(reject_where(flagged, "bad_total_brut", isnull("total_brut")))


def get_user_history_table(spark: SparkSession, path: object) -> VersionedTable:
    """Return the user history table (SCD Type 2)."""
    return VersionedTable(
        spark, path, StructType.fromDDL(USER_HISTORY_SCHEMA), _VERSION_KEY
    )


def upsert_user_versions(table: VersionedTable, batch: IncrementalBatch) -> None:
    """Rebuild the history of the users in a batch, and quarantine rows with no start date."""
    users = batch.rows
    has_start_date = col("date_debut").isNotNull()
    if batch.is_raw:
        users, invalid_rows = accepted(users), rejected(
            reject_where(users, "no_date_debut", ~has_start_date)
        )
    else:
        invalid_rows = users.filter(~has_start_date).withColumn(
            "reason", lit("no_date_debut")
        )
    new_versions = users.filter(has_start_date).withColumnRenamed(
        "est_actif", "delivered_flag"
    )
    candidate_versions = table.with_stored(
        new_versions.select(*_VERSION_KEY, *_PRECEDENCE), ["id_utilisateur"]
    )
    table.upsert(
        batch.name,
        _build_user_history(candidate_versions),
        invalid_rows,
        batch.receipts,
    )


def _aggregate_daily_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        sum_or_zero("total_brut").alias("total_brut"),
        F.max("last_export").alias("last_export"),
    )


def _build_user_history(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and end each at the start of the user's next one. Only the latest can be active."""
    deduplicated = greatest_per_key(versions, _VERSION_KEY, _PRECEDENCE)
    history = with_next_value(
        deduplicated, ["id_utilisateur"], "date_debut", "valid_until"
    )
    is_active = col("valid_until").isNull() & (col("delivered_flag") == "Y")
    return history.withColumn("est_actif", when(is_active, "Y").otherwise("N"))
