"""Jobs that route, validate and summarize raw delivery files before loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.operators.aggregates import reaggregate_totals
from tallyhouse.operators.filters import filter_field_count
from tallyhouse.operators.ordering import rank_by_measure
from tallyhouse.plans.deliveries import intake
from tallyhouse.plans.deliveries.results import publish_ranking
from tallyhouse.sources.key_value import parse_key_values, sink_kv_text
from tallyhouse.sources.runs import start_run
from tallyhouse.sources.tables import (
    LEDGER_FILES,
    WAREHOUSE_FILES,
    read_all_deliveries,
    read_raw_lines,
)


def route_files_by_name(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    routes: Sequence[str] = intake.ROUTES,
    defaults: Mapping[str, str] = intake.FOLDER_DEFAULTS,
) -> DataFrame:
    """Route lines to source tables by file name, write them partitioned by source, and return the file manifest."""
    routed = intake.route_lines(read_all_deliveries(spark, source), routes, defaults)
    with start_run(spark, output, "route_files_by_name") as run:
        run.write_table(
            routed.filter(col("source").isNotNull()), "lines", partition_by=["source"]
        )
        return run.write_table(intake.manifest(routed), "manifest")


def reject_wrong_width_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate warehouse field counts, write the lines partitioned by outcome, and return the rejected lines."""
    validated = intake.validate_field_counts(
        read_raw_lines(spark, source, WAREHOUSE_FILES)
    )
    outcome = when(col("reason").isNull(), "kept").otherwise("rejected")
    with start_run(spark, output, "reject_wrong_width_lines") as run:
        written = run.write_table(
            validated.withColumn("outcome", outcome), "lines", partition_by=["outcome"]
        )
    return written.filter(col("outcome") == "rejected").drop("outcome")


def reaggregate_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reaggregate the `label TAB number` output of upstream jobs by label and write the ranking."""
    subtotals = parse_key_values(read_raw_lines(spark, source, LEDGER_FILES)).toDF(
        "label", "total"
    )
    ranking = rank_by_measure(reaggregate_totals(subtotals, "label"), "total", "label")
    sink_kv_text(ranking, "label", "total", output, "reaggregate_ledger")
    return ranking


def rank_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank upstream `label TAB number` lines, in decimal or scientific notation, and write the ranking."""
    return publish_ranking(
        read_raw_lines(spark, source, LEDGER_FILES), output, "rank_results"
    )


def two_field_ledger_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the ledger lines with exactly two tab-separated fields."""
    return filter_field_count(
        read_raw_lines(spark, source, LEDGER_FILES), "\t", minimum=2, maximum=2
    )
