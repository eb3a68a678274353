"""Operational analyses of resource utilization, based on monitoring samples, and of incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.numbers import (
    comma_decimal,
    sum_counts,
    identifier,
    parse_unsigned_int,
    safe_divide,
    total,
    sum_or_zero,
)
from tallyhouse.functions.text import first_matching_substring
from tallyhouse.operators.aggregates import count_by, greatest_per_key
from tallyhouse.operators.ordering import rank_by_measure
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.warehouse.model import ZONE, with_parsed_amounts
from tallyhouse.session import durable
from tallyhouse.sources.screening import LINEAGE_COLUMNS, is_first_line


def resource_usage_and_incidents(lines: DataFrame) -> DataFrame:
    """Compute each resource's sample count, CPU utilization and distinct incident count from raw export lines."""
    export_type = first_matching_substring("file_name", ["monitoring", "incident"])
    fields = col("fields")
    split_lines = with_columns_no_pushdown(
        lines.filter(~is_first_line() & export_type.isNotNull()),
        fields=split_fields("line", ","),
    )
    is_sample = (export_type == "monitoring") & (size(fields) == 15)
    is_incident = (export_type == "incident") & size(fields).between(12, 15)
    events = with_columns_no_pushdown(
        split_lines,
        id_ressource=identifier(get(fields, when(is_sample, 1).when(is_incident, 4))),
        cpu=when(is_sample, parse_unsigned_int(get(fields, 6), digits=3)),
        id_incident=when(is_incident, identifier(get(fields, 0))),
    )
    valid_events = events.filter(
        col("id_ressource").isNotNull() & coalesce("cpu", "id_incident").isNotNull()
    )
    return valid_events.groupBy("id_ressource").agg(
        count("cpu").alias("n_samples"),
        avg("cpu").alias("avg_cpu"),
        F.max("cpu").alias("max_cpu"),
        count_distinct("id_incident").alias("n_incidents"),
    )


def incident_cost_by_zone(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank zones by the staff, refund and customer costs of their incidents, and count the affected users.

    Incidents are deduplicated to their latest delivered record. An incident missing any of the three amounts is
    excluded from `cost` and counted in `n_unpriced`, so a zone with unparseable lines isn't mistaken for a cheap one.
    """
    latest_incidents = greatest_per_key(
        incidents.filter(col("id_incident").isNotNull()),
        ["id_incident"],
        LINEAGE_COLUMNS,
    )
    cost = (
        col("cout_agent") + col("cout_remboursement_estime") + col("cout_client_estime")
    )
    location_totals = latest_incidents.groupBy("id_localisation").agg(
        count("*").alias("n_incidents"),
        count_if(cost.isNull()).alias("n_unpriced"),
        F.sum("nb_utilisateurs_impactes").alias("n_users_hit"),
        total(cost).alias("cost"),
    )
    count_aggs = [
        sum_counts(name).alias(name)
        for name in ("n_incidents", "n_unpriced", "n_users_hit")
    ]
    labelled = location_totals.join(ZONE.labels(locations), "id_localisation")
    return rank_by_measure(
        labelled.groupBy("nom_az").agg(*count_aggs, sum_or_zero("cost").alias("cost")),
        "cost",
        "nom_az",
    )


def idle_resource_costs(
    samples: DataFrame, assets: DataFrame, idle_below: int = 20
) -> DataFrame:
    """Estimate each resource's idle cost as its total cost times the share of samples under `idle_below` percent CPU.

    Only resources with both CPU samples and costs are included.
    """
    cpu = col("cpu_utilisation")
    utilization = samples.groupBy("id_ressource").agg(
        count(cpu).alias("n_samples"),
        safe_divide(count_if(cpu < idle_below), count(cpu)).alias("idle_share"),
    )
    costs = (
        with_parsed_amounts(assets, "cout_total")
        .groupBy("id_ressource")
        .agg(total("cout_total").alias("cost"))
    )
    return (
        utilization.join(costs, "id_ressource")
        .dropna()
        .withColumn("idle_cost", col("cost") * col("idle_share"))
    )


def support_agent_workload(
    incident_lines: DataFrame, intervention_lines: DataFrame
) -> DataFrame:
    """Compute each agent's total and unpriced incident counts, and their allocated workload and staff cost.

    Incidents are deduplicated to their latest delivered record, then split equally among the distinct agents who
    worked on them. Incidents with no agent are allocated to a null `id_agent`, so the workloads sum to the incident
    count. Cost is only parsed from lines with all 15 fields, because it is ambiguous on shorter lines.
    """
    fields = col("fields")

    def parse_lines(lines: DataFrame, min_fields: int, max_fields: int) -> DataFrame:
        split_lines = with_columns_no_pushdown(
            lines.filter(~is_first_line()), fields=split_fields("line", ",")
        )
        return split_lines.filter(size(fields).between(min_fields, max_fields))

    cost = when(
        size(fields) == 15,
        comma_decimal(concat_ws(",", get(fields, 8), get(fields, 9))),
    )
    first_id = identifier(get(fields, 0))
    second_id = identifier(get(fields, 1))
    parsed_incidents = parse_lines(incident_lines, 12, 15).select(
        first_id.alias("id_incident"), *LINEAGE_COLUMNS, cost.alias("cost")
    )
    latest_incidents = (
        greatest_per_key(parsed_incidents, ["id_incident"], LINEAGE_COLUMNS)
        .filter(isnotnull("id_incident"))
        .drop(*LINEAGE_COLUMNS)
    )
    assignments = parse_lines(intervention_lines, 3, 3).select(
        first_id.alias("id_agent"), second_id.alias("id_incident")
    )
    assignments = durable(assignments.distinct().dropna())
    incidents = durable(
        latest_incidents.join(
            count_by(assignments, "id_incident", name="n_agents"), "id_incident", "left"
        )
    )
    unassigned = incidents.filter(isnull("n_agents"))
    allocations = join_lookup(assignments, incidents, ["id_incident"]).unionByName(
        unassigned, allowMissingColumns=True
    )
    agent_share = 1 / coalesce("n_agents", lit(1))
    return allocations.groupBy("id_agent").agg(
        count("*").alias("n_incidents"),
        count_if(isnull("cost")).alias("n_unpriced"),
        F.sum(agent_share).alias("workload"),
        coalesce(F.sum(agent_share * col("cost")), lit(0.0)).alias("cost"),
    )
