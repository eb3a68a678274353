"""Cloud user analyses: cost chargeback and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, size, when

from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.numbers import identifier, safe_divide, total, sum_or_zero
from tallyhouse.functions.text import is_full_match
from tallyhouse.functions.times import truncate_to_month, strict_timestamp
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.warehouse.model import amount, calendar_days
from tallyhouse.session import durable
from tallyhouse.sources.screening import is_first_line

_COST_POOL_KEY = ["id_service", "month"]


def user_cost_chargeback(
    assets: DataFrame, billing: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Allocate monthly asset costs to users, returning (id_utilisateur, month, n_services, cost).

    Each service's monthly cost is split proportionally among users with positive usage. Costs with no usage are
    assigned to a null user id, so each month's allocations sum to its total cost.
    """
    months = calendar_days(calendar).select("id_date", "month")

    def sum_by_month(
        facts: DataFrame, measure: str, scale: int, *id_columns: str
    ) -> DataFrame:
        parsed = facts.select(
            *id_columns, "id_date", amount(facts, measure, scale=scale).alias(measure)
        ).dropna(subset=id_columns)
        totals = (
            join_lookup(parsed, months, ["id_date"])
            .groupBy(*id_columns, "month")
            .agg(total(measure, scale).alias(measure))
        )
        return totals.dropna(subset=[measure])

    quantity = col("quantite_consommee")
    user_usage = durable(
        sum_by_month(
            billing, "quantite_consommee", 3, "id_utilisateur", "id_service"
        ).filter(quantity > 0)
    )
    service_usage = user_usage.groupBy(*_COST_POOL_KEY).agg(
        F.sum(quantity).alias("consumed")
    )
    cost_pools = durable(
        sum_by_month(assets, "cout_total", 2, "id_service").join(
            service_usage, _COST_POOL_KEY, "left"
        )
    )
    allocations = join_lookup(user_usage, cost_pools, _COST_POOL_KEY).unionByName(
        cost_pools.filter("consumed IS NULL"), allowMissingColumns=True
    )
    cost = col("cout_total").cast("double") * coalesce(
        safe_divide(quantity, "consumed"), lit(1.0)
    )
    return allocations.groupBy("id_utilisateur", "month").agg(
        count("*").alias("n_services"), F.sum(cost).alias("cost")
    )


def parse_signups(lines: DataFrame) -> DataFrame:
    """Parse (id_utilisateur, signed_up) from raw lines of the static user export. Other fields are not validated."""
    fields = col("fields")
    complete_rows = with_columns_no_pushdown(
        lines.filter(~is_first_line()), fields=split_fields("line", ",")
    ).filter(size(fields) == 9)
    signup_timestamp = when(
        is_full_match(get(fields, 8), ".{10} .{8}"), strict_timestamp(get(fields, 8))
    )
    return complete_rows.select(
        identifier(get(fields, 0)).alias("id_utilisateur"),
        signup_timestamp.alias("signed_up"),
    )


def user_cohort_retention(
    signups: DataFrame, billing: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute cohort size, billed user count, retention rate and revenue per cohort and billing month.

    A user's cohort is the month of their earliest sign-up. Any billing row marks a user as billed, regardless of amount.
    """
    first_signups = signups.groupBy("id_utilisateur").agg(
        truncate_to_month(F.min("signed_up")).alias("cohort")
    )
    cohorts = durable(first_signups.dropna())
    charges = billing.select(
        "id_utilisateur", "id_date", amount(billing, "total_brut").alias("revenue")
    )
    cohort_activity = (
        join_lookup(charges, calendar_days(calendar), ["id_date"])
        .groupBy("id_utilisateur", "month")
        .agg(total("revenue").alias("revenue"))
        .join(cohorts, "id_utilisateur")
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_billed"), sum_or_zero("revenue").alias("revenue"))
    )
    with_cohort_size = cohort_activity.join(
        count_by(cohorts, "cohort", name="cohort_size"), "cohort"
    )
    retention = safe_divide("n_billed", "cohort_size").alias("retention")
    return with_cohort_size.select(
        "cohort", "month", "cohort_size", "n_billed", retention, "revenue"
    )
