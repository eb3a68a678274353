"""Billing analyses. Unless noted otherwise, all rows with a parseable `total_brut` count, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    struct,
    unix_date,
    year,
)

from tallyhouse.functions.numbers import safe_divide, total, sum_or_zero
from tallyhouse.functions.text import null_if_empty
from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators import joins
from tallyhouse.operators.aggregates import subtotals_with_distinct_count
from tallyhouse.operators.filters import having_nonzero
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.operators.skew import Lookup, join_lookup, join_lookups
from tallyhouse.operators.topk import top_k_per_group
from tallyhouse.plans.warehouse.model import (
    CATEGORY,
    COUNTRY,
    SERVICE,
    ZONE,
    amount,
    calendar_days,
    with_parsed_amounts,
)
from tallyhouse.session import durable

# Bin size, in days, for the range join between user versions and billing days.
DAYS_PER_BLOCK = 128
# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
USER_SKETCH_BITS = 13


def denormalize_billing(
    billing: DataFrame,
    users: DataFrame,
    services: DataFrame,
    locations: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Inner join billing rows to their country, service, zone and day. Unparseable amounts become null."""
    id_columns = ["id_utilisateur", "id_service", "id_localisation"]
    facts = billing.select(
        *id_columns, "id_date", amount(billing, "total_brut").alias("total_brut")
    )
    dimensions = [
        (users.filter(COUNTRY.is_active()), COUNTRY.key, COUNTRY.label),
        (services, SERVICE.key, SERVICE.label),
        (locations, ZONE.key, ZONE.label),
        (
            calendar.withColumn("day", to_calendar_date("date_complete")),
            "id_date",
            "day",
        ),
    ]
    denormalized = joins.join_star(facts, dimensions)
    return denormalized.select(
        *id_columns, "day", COUNTRY.label, SERVICE.label, ZONE.label, "total_brut"
    )


def revenue_by_user(billing: DataFrame) -> DataFrame:
    """Return (id_utilisateur, total) for each billed user with a nonzero total, including unknown users."""
    by_user = (
        with_parsed_amounts(billing, "total_brut")
        .filter(col("id_utilisateur").isNotNull())
        .groupBy("id_utilisateur")
    )
    return having_nonzero(by_user.agg(total("total_brut").alias("total")), "total")


def active_user_subtotals(billing: DataFrame, users: DataFrame) -> DataFrame:
    """Return (id_utilisateur, pays_utilisateur, total) for each active user with a nonzero total."""
    charges = with_parsed_amounts(billing, "total_brut")
    return joins.join_filtered_dimension(
        charges, users, COUNTRY.key, COUNTRY.label, "total_brut", COUNTRY.is_active()
    )


def active_user_revenue_share(billing: DataFrame, users: DataFrame) -> DataFrame:
    """Return `active_user_subtotals` with rank and cumulative revenue share, by descending total and including ties."""
    subtotals = durable(active_user_subtotals(billing, users))
    by_total = subtotals.groupBy("total").agg(
        count("*").alias("n"), F.sum("total").alias("revenue")
    )
    ranks = with_running_totals(by_total, [desc("total")], ["n", "revenue"]).select(
        "total",
        (col("running_n") - col("n") + 1).alias("place"),
        safe_divide("running_revenue", "overall_revenue").alias("cumulative_share"),
    )
    return join_lookup(subtotals, durable(ranks), ["total"]).select(
        *subtotals.columns, "place", "cumulative_share"
    )


def top_services_per_country(
    billing: DataFrame, users: DataFrame, services: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top k services in each country by revenue from active users."""
    charges = billing.select(
        "id_utilisateur", "id_service", amount(billing, "total_brut").alias("revenue")
    )
    with_country = join_lookup(charges, COUNTRY.labels(users), ["id_utilisateur"])
    by_service_id = with_country.groupBy("pays_utilisateur", "id_service").agg(
        total("revenue").alias("revenue")
    )
    labelled = by_service_id.join(SERVICE.labels(services), "id_service")
    totals = labelled.groupBy("pays_utilisateur", "nom_service").agg(
        total("revenue").alias("revenue")
    )
    order_by = [desc("revenue"), "nom_service"]
    return top_k_per_group(
        having_nonzero(totals, "revenue"), k, ["pays_utilisateur"], order_by
    )


def service_margin_by_month(
    billing: DataFrame, assets: DataFrame, services: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute revenue, cost and margin per service and month. The fact tables are unioned to avoid join fan-out."""
    revenues = billing.select(
        "id_service", "id_date", amount(billing, "total_brut").alias("revenue")
    )
    costs = assets.select(
        "id_service", "id_date", amount(assets, "cout_total").alias("cost")
    )
    daily = (
        revenues.unionByName(costs, allowMissingColumns=True)
        .groupBy("id_service", "id_date")
        .agg(total("revenue").alias("revenue"), total("cost").alias("cost"))
        .filter(coalesce("revenue", "cost").isNotNull())
    )
    monthly = (
        daily.join(SERVICE.labels(services), "id_service")
        .join(calendar_days(calendar), "id_date")
        .groupBy("nom_service", "month")
        .agg(sum_or_zero("revenue").alias("revenue"), sum_or_zero("cost").alias("cost"))
    )
    return monthly.withColumn(
        "margin", (col("revenue") - col("cost")).cast("decimal(28,2)")
    )


def monthly_service_revenue(
    billing: DataFrame, services: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return (nom_service, month, n_rows, revenue) for each service and month."""
    daily = (
        _select_valid_charges(billing, "id_service", "id_date")
        .groupBy("id_service", "id_date")
        .agg(*_revenue_aggregates())
    )
    labelled = daily.join(SERVICE.labels(services), "id_service").join(
        calendar_days(calendar), "id_date"
    )
    return sum_revenue_subtotals(labelled, "nom_service", "month")


def sum_revenue_subtotals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Sum `n_rows` and `revenue` per group."""
    return subtotals.groupBy(*keys).agg(*_subtotal_aggregates())


def revenue_rollup(
    billing: DataFrame, services: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Roll up row count, revenue and distinct users from year, month and category (level 3) to the grand total (0)."""
    rollup_columns = ["year", "month", "categorie"]
    months = calendar_days(calendar).select(
        "id_date", year("day").alias("year"), month("day").alias("month")
    )
    lookups = [
        Lookup(months, ["id_date"]),
        Lookup(CATEGORY.labels(services), ["id_service"], "left"),
    ]
    charges = join_lookups(
        _select_valid_charges(billing, "id_utilisateur", "id_service", "id_date"),
        lookups,
    )
    subtotals = subtotals_with_distinct_count(
        charges,
        "rollup",
        rollup_columns,
        _revenue_aggregates(),
        "id_utilisateur",
        "n_users",
    )
    return subtotals.select(
        (len(rollup_columns) - bit_count("grouping_id")).alias("level"),
        *rollup_columns,
        "n_rows",
        "revenue",
        "n_users",
    )


def approx_distinct_users_by_service(
    billing: DataFrame, services: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count rows and estimate distinct users per service and month. A null month marks the total over all months.

    Every row with a user id counts, regardless of its amounts. Only fixed-size sketches are shuffled, never user ids.
    """
    billed = billing.filter(col("id_utilisateur").isNotNull()).select(
        "id_utilisateur", "id_service", "id_date"
    )
    sketches = (
        join_lookup(billed, calendar_days(calendar), ["id_date"])
        .groupBy("id_service", "month")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id_utilisateur", USER_SKETCH_BITS).alias("users"),
        )
    )
    return (
        sketches.join(SERVICE.labels(services), "id_service")
        .groupingSets(
            [["nom_service", "month"], ["nom_service"]], "nom_service", "month"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def revenue_by_country_as_billed(
    billing: DataFrame, users: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute row count and revenue by month and the user's country as of the start of the usage day (null if none).

    Overlapping versions are resolved by latest start, then greatest country. Billing is pre-aggregated per user and
    day, and versions are split into blocks of whole days, so each join key has a bounded number of rows on both sides
    regardless of how many charges or versions a user has.
    """
    days = calendar_days(calendar).select(
        "id_date", "month", unix_date("day").alias("day")
    )
    days = days.withColumn("block", floor(col("day") / DAYS_PER_BLOCK))
    # Safe to collect to the driver: only about three block ids per calendar year.
    block_ids = days.agg(collect_set("block")).first()[0]
    join_keys = ["id_utilisateur", "block"]
    charges = join_lookup(
        _select_valid_charges(billing, "id_utilisateur", "id_date"), days, ["id_date"]
    )
    daily = (
        charges.groupBy(*join_keys, "day", "month")
        .agg(*_revenue_aggregates())
        .alias("daily")
    )
    spans = _version_spans(users, block_ids).alias("span")
    join_conditions = [col(f"daily.{key}") == col(f"span.{key}") for key in join_keys]
    join_conditions.append(col("day").between(col("first_day"), col("last_day")))
    with_country = (
        daily.join(spans, join_conditions, "left")
        .groupBy(*[f"daily.{column}" for column in daily.columns])
        .agg(
            null_if_empty(F.max("version")["pays_utilisateur"]).alias(
                "pays_utilisateur"
            )
        )
    )
    return sum_revenue_subtotals(with_country, "pays_utilisateur", "month")


def _version_spans(users: DataFrame, block_ids: list[int]) -> DataFrame:
    """Return the latest version for each user, block, and day range within that block."""

    def ceil_to_epoch_day(column: str) -> Column:
        day = to_calendar_date(column)
        return unix_date(day) + (col(column) > day.cast("timestamp_ntz")).cast("int")

    block_start = col("block") * DAYS_PER_BLOCK
    spans = (
        users.filter(col("date_debut").isNotNull())
        .withColumn("block", explode(lit(block_ids).cast("array<bigint>")))
        .withColumn("first_day", greatest(ceil_to_epoch_day("date_debut"), block_start))
        .withColumn(
            "last_day",
            least(ceil_to_epoch_day("date_fin"), block_start + DAYS_PER_BLOCK) - 1,
        )
        .filter(col("first_day") <= col("last_day"))
    )
    latest_version = F.max(struct("date_debut", "pays_utilisateur")).alias("version")
    return spans.groupBy("id_utilisateur", "block", "first_day", "last_day").agg(
        latest_version
    )


def _select_valid_charges(billing: DataFrame, *id_columns: str) -> DataFrame:
    charges = with_columns_no_pushdown(billing, revenue=amount(billing, "total_brut"))
    return charges.filter(col("revenue").isNotNull()).select(*id_columns, "revenue")


def _revenue_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), total("revenue").alias("revenue")]


def _subtotal_aggregates() -> list[Column]:
    return [F.sum("n_rows").alias("n_rows"), total("revenue").alias("revenue")]
