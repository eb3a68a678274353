"""Ranked data marts. Each aggregates one fact table by a dimension's label and drops zero totals."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from tallyhouse.functions.numbers import total
from tallyhouse.operators.filters import having_nonzero
from tallyhouse.operators.ordering import rank_by_measure, checkpoint_and_coalesce
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.warehouse.model import (
    ASSETS,
    BILLING,
    COUNTRY,
    MAIN_AMOUNT,
    MONTH_NAME,
    SERVICE,
    ZONE,
    Dimension,
    amount,
    find_unparseable_rows,
)
from tallyhouse.sources.screening import LINEAGE_COLUMNS

Grain = Literal["label", "key"]

SUBTOTALS_SCHEMA = (
    "key string, id bigint, n_rows bigint, n_readable bigint, amount decimal(28,2)"
)


@dataclass(frozen=True)
class Mart:
    """A ranking of a dimension's labels by `measure`.

    The measure is the sum of the fact table's main amount, or its row count if `counts_rows` is set.
    """

    name: str
    fact: str
    dimension: Dimension
    measure: str
    counts_rows: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema of the ranking at `label` grain."""
        measure_type = "bigint" if self.counts_rows else "decimal(28,2)"
        return f"{self.dimension.label} string, {self.measure} {measure_type}, place bigint"

    def __call__(
        self,
        facts: DataFrame,
        dimension_rows: DataFrame,
        grain: Grain = "label",
        truncate: bool = False,
    ) -> DataFrame:
        """Return (label, measure, place) rows in descending order of the measure.

        At `key` grain, the key column is included and ids that share a label are ranked separately.
        """
        return self.rank(
            compute_key_subtotals(facts, self.fact, [self.dimension.key], truncate),
            dimension_rows,
            grain,
        )

    def rank(
        self, subtotals: DataFrame, dimension_rows: DataFrame, grain: Grain = "label"
    ) -> DataFrame:
        """Build the ranking from `compute_key_subtotals` output, which must include this mart's key."""
        if grain not in ("label", "key"):
            raise ValueError(f"grain must be 'label' or 'key', not {grain!r}")
        key = self.dimension.key
        label = self.dimension.label
        group_cols = [label] if grain == "label" else [label, key]
        key_subtotals = subtotals.filter(col("key") == key).withColumnRenamed("id", key)
        measure = F.sum("n_rows") if self.counts_rows else total("amount")
        totals = (
            key_subtotals.join(self.dimension.labels(dimension_rows), key)
            .groupBy(*group_cols)
            .agg(measure.alias(self.measure))
        )
        return rank_by_measure(
            having_nonzero(totals, self.measure), self.measure, *group_cols
        )


revenue_by_service = Mart(
    "revenue_by_service", BILLING, SERVICE, "chiffre_affaire_total"
)
revenue_by_country = Mart(
    "revenue_by_country", BILLING, COUNTRY, "chiffre_affaire_total"
)
billing_rows_by_service = Mart(
    "billing_rows_by_service", BILLING, SERVICE, "n_rows", counts_rows=True
)
cost_by_zone = Mart("cost_by_zone", ASSETS, ZONE, "cout_operationnel_total")
cost_by_month = Mart("cost_by_month", ASSETS, MONTH_NAME, "cout_total_mensuel")

MARTS = (
    revenue_by_service,
    revenue_by_country,
    billing_rows_by_service,
    cost_by_zone,
    cost_by_month,
)


def compute_key_subtotals(
    facts: DataFrame, fact_table: str, keys: Sequence[str], truncate: bool = False
) -> DataFrame:
    """Aggregate the facts by each column in `keys` in a single pass, returning `SUBTOTALS_SCHEMA` rows.

    Joining these subtotals instead of the facts avoids skew, since a hot key is reduced to one row before the join.
    """
    parsed = facts.select(
        *keys, amount(facts, MAIN_AMOUNT[fact_table], truncate).alias("amount")
    )
    return _sum_per_id(parsed, keys)


def compute_subtotals_and_unparseable_rows(
    facts: DataFrame, fact_table: str, keys: Sequence[str], truncate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `compute_key_subtotals` and `find_unparseable_rows` from a single pass over the facts.

    Each unparseable row forms its own group in the aggregation, so it can be recovered without a second scan.
    """
    amount_col = MAIN_AMOUNT[fact_table]
    flag_cols = [column for column in facts.columns if column == "is_ambiguous"]
    error_record = when(
        col("amount").isNull(), struct(*LINEAGE_COLUMNS, *keys, amount_col, *flag_cols)
    ).alias("unreadable")
    parsed = facts.withColumn("amount", amount(facts, amount_col, truncate)).select(
        *keys, "amount", error_record
    )
    aggregated = checkpoint_and_coalesce(_sum_per_id(parsed, keys, "unreadable"))
    subtotals = aggregated.groupBy("key", "id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_readable").alias("n_readable"),
        total("amount").alias("amount"),
    )
    unparseable = aggregated.filter(
        (col("key") == keys[0]) & col("unreadable").isNotNull()
    ).select("unreadable.*")
    return subtotals, find_unparseable_rows(unparseable, amount_col)


def get_mart_keys(fact_table: str) -> list[str]:
    """Return the dimension keys by which the marts group this fact table."""
    return sorted({mart.dimension.key for mart in MARTS if mart.fact == fact_table})


def distinct_users_by_service(billing: DataFrame, services: DataFrame) -> DataFrame:
    """Rank services by their exact count of distinct billed users.

    A user billed under several service ids that share a label counts once.
    """
    service_users = billing.filter(col("id_utilisateur").isNotNull()).select(
        "id_service", "id_utilisateur"
    )
    labelled = join_lookup(service_users, SERVICE.labels(services), ["id_service"])
    user_counts = labelled.groupBy("nom_service").agg(
        count_distinct("id_utilisateur").alias("nombre_utilisateurs")
    )
    return rank_by_measure(user_counts, "nombre_utilisateurs", "nom_service")


def _sum_per_id(
    df: DataFrame, keys: Sequence[str], *extra_group_cols: str
) -> DataFrame:
    return (
        df.unpivot(["amount", *extra_group_cols], list(keys), "key", "id")
        .groupBy("key", "id", *extra_group_cols)
        .agg(
            count("*").alias("n_rows"),
            count("amount").alias("n_readable"),
            total("amount").alias("amount"),
        )
    )
