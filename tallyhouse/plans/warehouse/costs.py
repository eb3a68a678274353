"""Analyses of asset costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    regr_intercept,
    regr_slope,
    row_number,
    unix_date,
)

from tallyhouse.functions.numbers import safe_divide, total, sum_or_zero
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.warehouse.model import (
    ZONE,
    amount,
    calendar_days,
    with_parsed_amounts,
)
from tallyhouse.sources.exports import COST_COMPONENTS

FORECAST_DAYS = 30


def cost_breakdown_by_zone(assets: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the cost and share of the four cost components, with one row per zone and component.

    An unparseable amount is excluded from its own component only; the row's other components still count.
    """
    parsed = assets.withColumns(
        {
            component: amount(assets, f"cout_{component}")
            for component in COST_COMPONENTS
        }
    )
    location_costs = parsed.groupBy("id_localisation").agg(
        *[total(component).alias(component) for component in COST_COMPONENTS]
    )
    zone_costs = (
        location_costs.join(ZONE.labels(locations), "id_localisation")
        .groupBy("nom_az")
        .agg(
            *[sum_or_zero(component).alias(component) for component in COST_COMPONENTS]
        )
        .withColumn("all_components", sum(map(col, COST_COMPONENTS)))
    )
    unpivoted = zone_costs.unpivot(
        ["nom_az", "all_components"], list(COST_COMPONENTS), "component", "cost"
    )
    return unpivoted.select(
        "nom_az",
        "component",
        "cost",
        safe_divide("cost", "all_components").alias("share"),
    )


def resource_cost_overruns(
    assets: DataFrame, calendar: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a resource exceeded its theoretical maximum cost.

    The daily excess is the maximum over that day's rows, so each window partition has at most one row per day.
    """
    excess = amount(assets, "cout_total") - amount(assets, "cout_theorique_max")
    overruns = assets.select("id_ressource", "id_date", excess.alias("excess"))
    overruns = overruns.filter(col("id_ressource").isNotNull() & (col("excess") > 0))
    dated_overruns = join_lookup(overruns, calendar_days(calendar), ["id_date"])
    daily_overruns = dated_overruns.groupBy("id_ressource", "day").agg(
        F.max("excess").alias("excess")
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("id_ressource").orderBy("day")
    )
    streaks = (
        daily_overruns.withColumn("stretch", streak_id)
        .groupBy("id_ressource", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            total("excess").alias("excess"),
        )
    )
    return streaks.filter(col("n_days") >= min_days).drop("stretch")


def zone_cost_forecast(
    assets: DataFrame, locations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Fit a least-squares trend to each zone's daily cost and sum it over the 30 days after the last calendar date."""
    days = calendar_days(calendar)
    day_offsets = days.select(
        "id_date", datediff("day", days.agg(F.max("day")).scalar()).alias("offset")
    )
    parsed = with_parsed_amounts(assets, "cout_total")
    location_costs = parsed.groupBy("id_localisation", "id_date").agg(
        total("cout_total").alias("cost")
    )
    daily_zone_costs = (
        location_costs.filter(col("cost").isNotNull())
        .join(ZONE.labels(locations), "id_localisation")
        .join(day_offsets, "id_date")
        .groupBy("nom_az", "offset")
        .agg(F.sum("cost").cast("double").alias("cost"))
    )
    slope = regr_slope("cost", "offset")
    mean_daily_forecast = (
        regr_intercept("cost", "offset") + slope * (FORECAST_DAYS + 1) / 2
    )
    trends = daily_zone_costs.groupBy("nom_az").agg(
        count("*").alias("n_days"),
        slope.alias("slope"),
        (mean_daily_forecast * FORECAST_DAYS).alias(f"next_{FORECAST_DAYS}_days"),
    )
    return trends.filter(col("n_days") >= 2)
