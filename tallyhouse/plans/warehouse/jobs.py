"""Warehouse job entry points. Each input is read from the source as a Parquet table or as raw export files."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.filters import filter_active_rows
from tallyhouse.operators.joins import join_lookup_unique
from tallyhouse.operators.ordering import checkpoint_and_coalesce
from tallyhouse.plans.warehouse import (
    audits,
    costs,
    marts,
    operations,
    revenue,
    upkeep,
    users,
)
from tallyhouse.plans.warehouse.full_load import load_warehouse
from tallyhouse.plans.warehouse.marts import MARTS, Grain, Mart
from tallyhouse.plans.warehouse.model import (
    ASSETS,
    BILLING,
    CALENDAR,
    COUNTRY,
    MAIN_AMOUNT,
    SERVICE,
    ZONE,
    amount,
)
from tallyhouse.session import run_concurrently, temporary_checkpoints
from tallyhouse.sources.exports import parse_export
from tallyhouse.sources.key_value import scan_kv_tsv, sink_kv_text
from tallyhouse.sources.loading import load_new_files
from tallyhouse.sources.runs import Run, resolve_output_dir, resume_run, start_run
from tallyhouse.sources.schemas import WAREHOUSE_SCHEMAS
from tallyhouse.sources.tables import (
    EXPORT_LINES,
    FILE_LINES,
    WAREHOUSE_FILES,
    ExportReader,
    read_parquet_table,
    read_raw_lines,
    read_export,
    with_lineage,
)

SERVICES = SERVICE.table
USERS = COUNTRY.table
LOCATIONS = ZONE.table


def revenue_by_service(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grain: Grain = "label",
    truncate: bool = False,
) -> DataFrame:
    """Rank cloud services by gross revenue, write the ranking, and quarantine rows with an unparseable amount."""
    return _publish_mart(
        spark, source, output, marts.revenue_by_service, grain, truncate
    )


def revenue_by_country(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Rank countries by the gross revenue of their active users, and write the ranking."""
    return _publish_mart(
        spark, source, output, marts.revenue_by_country, truncate=truncate
    )


def billing_rows_by_service(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grain: Grain = "label",
) -> DataFrame:
    """Rank cloud services by their number of billing rows, and write the ranking."""
    return _publish_mart(spark, source, output, marts.billing_rows_by_service, grain)


def cost_by_zone(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grain: Grain = "label",
    truncate: bool = False,
) -> DataFrame:
    """Rank availability zones by operating cost, and write the ranking."""
    return _publish_mart(spark, source, output, marts.cost_by_zone, grain, truncate)


def cost_by_month(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Rank the months of the year by operating cost summed across all years, and write the ranking."""
    return _publish_mart(spark, source, output, marts.cost_by_month, truncate=truncate)


def distinct_users_by_service(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank cloud services by their exact number of distinct billed users, and write the ranking."""
    ranking = marts.distinct_users_by_service(
        *_read_exports(spark, source, BILLING, SERVICES)
    )
    sink_kv_text(
        ranking,
        "nom_service",
        "nombre_utilisateurs",
        output,
        "distinct_users_by_service",
    )
    return ranking


def run_all_marts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Publish the five rankings under one run folder, scanning each fact table once for all its reports.

    If the last run was interrupted and no input file has changed, it resumes and skips its completed steps.
    """
    reader = ExportReader(spark, source)

    def aggregate_fact(fact_table: str, step: Run) -> None:
        facts = with_lineage(reader.rows(fact_table, step))
        subtotals, unparseable = marts.compute_subtotals_and_unparseable_rows(
            facts, fact_table, marts.get_mart_keys(fact_table), truncate
        )
        run_concurrently(
            spark,
            [
                partial(step.write_table, subtotals),
                partial(step.quarantine, unparseable),
            ],
        )

    def publish_ranking(mart: Mart, step: Run) -> None:
        subtotals = run.step(mart.fact).read_table(schema=marts.SUBTOTALS_SCHEMA)
        _write_ranking(
            step, mart, mart.rank(subtotals, reader.rows(mart.dimension.table, step))
        )

    def read_ranking(mart: Mart) -> DataFrame:
        ranking = (
            run.step(mart.name)
            .read_table(schema=mart.schema)
            .toDF("label", "total", "place")
        )
        return ranking.select(
            lit(mart.name).alias("report"),
            "label",
            col("total").cast("decimal(28,2)"),
            "place",
        )

    table_names = {name for mart in MARTS for name in (mart.fact, mart.dimension.table)}
    input_paths = [path for name in table_names for path in reader.paths(name)]
    with temporary_checkpoints(), resume_run(
        spark, output, "run_all_marts", {"truncate": truncate}, input_paths
    ) as run:
        run.steps(
            {
                fact_table: partial(aggregate_fact, fact_table)
                for fact_table in MAIN_AMOUNT
            }
        )
        run.steps({mart.name: partial(publish_ranking, mart) for mart in MARTS})
    return reduce(DataFrame.union, map(read_ranking, MARTS))


def refresh_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoffs: Sequence[date] = (date(2025, 1, 1), date(2025, 7, 1)),
) -> DataFrame:
    """Upsert pending billing batches, one at a time, into the table of daily revenue per service in `output`."""
    table = upkeep.get_daily_revenue_table(spark, resolve_output_dir(spark, output))
    with temporary_checkpoints():
        for batch in upkeep.iter_pending_batches(source, BILLING, table, cutoffs):
            upkeep.upsert_billing(table, batch)
    return table.read()


def merge_user_versions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoffs: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Upsert pending batches of user versions into the history table in `output`.

    A user's versions never overlap, and at most one is active.
    """
    table = upkeep.get_user_history_table(spark, resolve_output_dir(spark, output))
    with temporary_checkpoints():
        for batch in upkeep.iter_pending_batches(source, USERS, table, cutoffs):
            upkeep.upsert_user_versions(table, batch)
    return table.read().drop("date_export", "delivered_flag")


def publish_user_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_id: int | None = None,
) -> DataFrame:
    """Write each user's gross revenue as `key TAB value` lines, and return the written totals."""
    totals = _read_totals(
        spark, _write_user_revenue(read_export(spark, source, BILLING), output, run_id)
    )
    return totals.select(
        col("key").cast("bigint").alias("id_utilisateur"), col("value").alias("total")
    )


def compare_report_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1),
    earlier: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Write a new run of revenue per user, and list the users whose totals differ from an earlier run's.

    `earlier` is the folder of an existing baseline report. If omitted, the baseline is first built from the rows
    exported before `cutoff`. Reusing an existing `run_id` raises an error and leaves that run unchanged.
    """
    billing = read_export(spark, source, BILLING)
    output = str(resolve_output_dir(spark, output))
    earlier = earlier or _write_user_revenue(
        billing.filter(col("date_export") < cutoff), output
    )
    latest = _write_user_revenue(billing, output, run_id)
    changes = audits.compare_totals(
        _read_totals(spark, earlier), _read_totals(spark, latest)
    )
    return changes.select(
        col("key").cast("bigint").alias("id_utilisateur"),
        "old_total",
        "new_total",
        "status",
    )


def load_billing_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load new billing exports, preserving cents and flagging short lines with ambiguous amounts."""
    lines = _read_matching_lines(spark, source, BILLING)
    return load_new_files(
        lines, partial(parse_export, name=BILLING), output, "load_billing_export"
    )


def load_asset_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load new asset exports, recovering the amounts on short lines when the cost components disambiguate them."""
    lines = _read_matching_lines(spark, source, ASSETS)
    return load_new_files(
        lines, partial(parse_export, name=ASSETS), output, "load_asset_export"
    )


def load_whole_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every export type in the source into typed tables in a resumable run, with quarantine and key checks.

    An export with no raw files falls back to its Parquet table. If neither exists, it is reported as not delivered.
    """
    reader = ExportReader(spark, source)
    lines_by_export = reader.delivered_lines()
    tables = {
        name: read_parquet_table(spark, source, name)
        for name in WAREHOUSE_SCHEMAS
        if name not in lines_by_export
    }
    tables = {name: table for name, table in tables.items() if table is not None}
    return load_warehouse(spark, lines_by_export, tables, output, reader.all_paths())


def join_star(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write billing as a denormalized table, joined to its user, service, location and calendar dimensions."""
    with temporary_checkpoints(), start_run(spark, output, "join_star") as run:
        tables = _read_exports(
            spark, source, BILLING, USERS, SERVICES, LOCATIONS, CALENDAR, run=run
        )
        return run.write_table(revenue.denormalize_billing(*tables))


def billing_with_service_names(spark: SparkSession, source: str) -> DataFrame:
    """Join billing rows to their service names, using one name per service id."""
    billing, services = _read_exports(spark, source, BILLING, SERVICES)
    parsed = billing.select(
        "id_service",
        "id_utilisateur",
        "id_date",
        amount(billing, "total_brut").alias("total_brut"),
    )
    return join_lookup_unique(parsed, services, SERVICE.key, SERVICE.label)


def active_user_versions(spark: SparkSession, source: str) -> DataFrame:
    """List the user versions that are flagged as current."""
    active_versions = filter_active_rows(
        read_export(spark, source, USERS), COUNTRY.active_flag
    )
    return active_versions.select(
        "id_utilisateur", "secteur_activite", "pays_utilisateur", "date_debut"
    )


def active_user_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Return each active user's total gross revenue and country."""
    return revenue.active_user_subtotals(*_read_exports(spark, source, BILLING, USERS))


def active_user_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Measure revenue concentration among the top active users."""
    return revenue.active_user_revenue_share(
        *_read_exports(spark, source, BILLING, USERS)
    )


def top_services_per_country(
    spark: SparkSession, source: str, *, k: int = 3
) -> DataFrame:
    """Find the top `k` services in each country by revenue from active users."""
    return revenue.top_services_per_country(
        *_read_exports(spark, source, BILLING, USERS, SERVICES), k
    )


def service_margin_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute each service's monthly margin from billed revenue and asset costs."""
    return revenue.service_margin_by_month(
        *_read_exports(spark, source, BILLING, ASSETS, SERVICES, CALENDAR)
    )


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll billing up from month and category to year and grand total, with distinct users at every level."""
    return revenue.revenue_rollup(
        *_read_exports(spark, source, BILLING, SERVICES, CALENDAR)
    )


def revenue_by_country_as_billed(spark: SparkSession, source: str) -> DataFrame:
    """Attribute monthly revenue to each user's country as of the usage date."""
    return revenue.revenue_by_country_as_billed(
        *_read_exports(spark, source, BILLING, USERS, CALENDAR)
    )


def approx_distinct_users_by_service(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct user count of each service, per month and overall."""
    return revenue.approx_distinct_users_by_service(
        *_read_exports(spark, source, BILLING, SERVICES, CALENDAR)
    )


def cost_breakdown_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Split each availability zone's costs into electricity, maintenance, hardware and staff."""
    return costs.cost_breakdown_by_zone(
        *_read_exports(spark, source, ASSETS, LOCATIONS)
    )


def resource_cost_overruns(
    spark: SparkSession, source: str, *, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days on which a resource exceeded its theoretical maximum cost."""
    return costs.resource_cost_overruns(
        *_read_exports(spark, source, ASSETS, CALENDAR), min_days
    )


def zone_cost_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit a cost trend for each availability zone and forecast the next 30 days."""
    return costs.zone_cost_forecast(
        *_read_exports(spark, source, ASSETS, LOCATIONS, CALENDAR)
    )


def resource_usage_and_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each resource's CPU utilization and incidents from the raw monitoring and incident exports."""
    return operations.resource_usage_and_incidents(
        _read_matching_lines(spark, source, "monitoring", "incident")
    )


def incident_cost_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Rank availability zones by total incident cost, using the raw incident exports."""
    reader = ExportReader(spark, source)
    return operations.incident_cost_by_zone(
        reader.delivered_rows("incident"), reader.rows(LOCATIONS)
    )


def idle_resource_costs(
    spark: SparkSession, source: str, *, idle_below: int = 20
) -> DataFrame:
    """Estimate the cost each resource incurred while idle, according to the raw monitoring exports."""
    reader = ExportReader(spark, source)
    return operations.idle_resource_costs(
        reader.delivered_rows("monitoring"), reader.rows(ASSETS), idle_below
    )


def support_agent_workload(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each incident and its cost across the agents who worked on it, without double counting."""
    intervention_lines = _read_matching_lines(
        spark, source, "intervention", table=EXPORT_LINES
    )
    return operations.support_agent_workload(
        _read_matching_lines(spark, source, "incident"), intervention_lines
    )


def user_cost_chargeback(spark: SparkSession, source: str) -> DataFrame:
    """Charge each service's monthly asset costs back to its users in proportion to their usage."""
    return users.user_cost_chargeback(
        *_read_exports(spark, source, ASSETS, BILLING, CALENDAR)
    )


def user_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the billed user count and revenue per month for each monthly signup cohort."""
    signups = users.parse_signups(
        _read_matching_lines(spark, source, "utilisateurs_statique", table=EXPORT_LINES)
    )
    return users.user_cohort_retention(
        signups, *_read_exports(spark, source, BILLING, CALENDAR)
    )


def mart_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the fact rows and amounts that each ranking silently excludes."""
    table_names = (BILLING, ASSETS, SERVICES, USERS, LOCATIONS, CALENDAR)
    return audits.mart_coverage_audit(
        dict(zip(table_names, _read_exports(spark, source, *table_names)))
    )


def billing_row_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine duplicate, unparseable and unbalanced billing rows, and count validation results per daily batch."""
    with start_run(spark, output, "billing_row_audit") as run:
        billing = read_export(spark, source, BILLING, run)
        with temporary_checkpoints():
            invalid_rows = run.quarantine(audits.find_invalid_billing_rows(billing))
        return audits.billing_row_audit(billing, invalid_rows)


def lost_cents_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the revenue lost per service when the amounts in raw billing lines are truncated to integers."""
    return audits.lost_cents_audit(_read_matching_lines(spark, source, BILLING))


def _read_exports(
    spark: SparkSession, source: str, *names: str, run: Run | None = None
) -> list[DataFrame]:
    reader = ExportReader(spark, source)
    return [reader.rows(name, run) for name in names]


def _read_matching_lines(
    spark: SparkSession, source: str, *fragments: str, table: str = FILE_LINES
) -> DataFrame:
    return read_raw_lines(spark, source, WAREHOUSE_FILES, fragments, table)


def _read_totals(spark: SparkSession, path: str) -> DataFrame:
    return scan_kv_tsv(spark, path).withColumn(
        "value", col("value").cast("decimal(28,2)")
    )


def _write_user_revenue(
    billing: DataFrame, output: str | None, run_id: int | None = None
) -> str:
    return sink_kv_text(
        revenue.revenue_by_user(billing),
        "id_utilisateur",
        "total",
        output,
        "user_revenue",
        run_id,
    )


def _write_ranking(run: Run, mart: Mart, ranking: DataFrame) -> DataFrame:
    """Write a ranking both as text lines and as a table, and return that table in rank order."""
    write_lines = partial(run.write_lines, ranking, mart.dimension.label, mart.measure)
    _, table = run_concurrently(
        run.spark, [write_lines, partial(run.write_table, ranking)]
    )
    # A single file was written by one task, so it can be sorted in one partition, avoiding range sampling and a shuffle.
    return (table.coalesce(1) if len(table.inputFiles()) == 1 else table).orderBy(
        "place", *table.columns
    )


def _publish_mart(
    spark: SparkSession,
    source: str,
    output: str | None,
    mart: Mart,
    grain: Grain = "label",
    truncate: bool = False,
) -> DataFrame:
    def publish_ranking(subtotals: DataFrame) -> DataFrame:
        return _write_ranking(
            run,
            mart,
            mart.rank(subtotals, reader.rows(mart.dimension.table, run), grain),
        )

    reader = ExportReader(spark, source)
    with temporary_checkpoints(), start_run(spark, output, mart.name) as run:
        facts = reader.rows(mart.fact, run)
        keys = [mart.dimension.key]
        if mart.counts_rows:
            return publish_ranking(
                checkpoint_and_coalesce(
                    marts.compute_key_subtotals(facts, mart.fact, keys).select(
                        "key", "id", "n_rows"
                    )
                )
            )
        subtotals, unparseable = marts.compute_subtotals_and_unparseable_rows(
            with_lineage(facts), mart.fact, keys, truncate
        )
        ranking, _ = run_concurrently(
            spark,
            [partial(publish_ranking, subtotals), partial(run.quarantine, unparseable)],
        )
        return ranking
