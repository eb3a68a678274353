"""Reconciliation audits for the rows and amounts excluded from reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.numbers import (
    comma_decimal,
    sum_counts,
    identifier,
    total,
    sum_or_zero,
    truncate_to_integer,
)
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.projections import with_columns_no_pushdown
from tallyhouse.operators.repeats import (
    distinct_with_copies,
    filter_duplicate_candidates,
    with_dedup_status,
)
from tallyhouse.plans.warehouse.marts import (
    MARTS,
    Mart,
    compute_key_subtotals,
    get_mart_keys,
)
from tallyhouse.plans.warehouse.model import MAIN_AMOUNT, amount
from tallyhouse.sources.exports import NET_TOLERANCE
from tallyhouse.sources.screening import LINEAGE_COLUMNS, is_first_line

BILLING_FAULTS = ("repeat", "unreadable", "unbalanced")


def mart_coverage_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and amounts per monetary mart and outcome (`counted` or the first exclusion reason)."""
    marts = [mart for mart in MARTS if not mart.counts_rows]
    subtotals = reduce(
        DataFrame.union,
        (
            compute_key_subtotals(tables[fact], fact, get_mart_keys(fact))
            for fact in MAIN_AMOUNT
        ),
    )
    dim_ids = reduce(
        DataFrame.union,
        (
            _summarize_dimension_ids(mart, tables[mart.dimension.table])
            for mart in marts
        ),
    )
    validity_counts = array(
        struct(lit(True).alias("is_readable"), col("n_readable").alias("n")),
        struct(
            lit(False).alias("is_readable"),
            (col("n_rows") - col("n_readable")).alias("n"),
        ),
    )
    joined = (
        subtotals.join(dim_ids, ["key", "id"], "left")
        .select("*", inline(validity_counts))
        .filter(col("n") > 0)
    )
    report = first_matching_label(
        {mart.name: col("key") == mart.dimension.key for mart in marts}
    )
    exclusion_rules = {
        "null_id": col("id").isNull(),
        "unknown_id": col("n_active").isNull(),
        "inactive": col("n_active") == 0,
        "no_label": col("n_labels") == 0,
        "bad_amount": ~col("is_readable"),
    }
    return joined.groupBy(
        report.alias("report"),
        first_matching_label(exclusion_rules, "counted").alias("outcome"),
    ).agg(
        F.sum("n").alias("n_rows"),
        sum_or_zero(when(col("is_readable"), col("amount"))).alias("amount"),
    )


def find_invalid_billing_rows(billing: DataFrame) -> DataFrame:
    """Return distinct billing rows that are duplicated, unparseable or unbalanced, with `verdict` and `n_copies`."""
    gross, tax, discount, net = (
        amount(billing, name)
        for name in ("total_brut", "total_taxe", "remise", "total_net")
    )
    net_diff = F.abs(gross + tax - discount - net)
    candidates = filter_duplicate_candidates(
        billing.drop(*LINEAGE_COLUMNS),
        keep=coalesce(net_diff > NET_TOLERANCE, lit(True)),
    )
    deduped = distinct_with_copies(candidates).withColumn("gap", net_diff)
    violations = {
        "unreadable": col("gap").isNull(),
        "unbalanced": col("gap") > NET_TOLERANCE,
    }
    return (
        with_dedup_status(deduped, first_matching_label(violations))
        .filter(col("verdict").isNotNull())
        .drop("gap")
    )


def billing_row_audit(billing: DataFrame, faulty: DataFrame) -> DataFrame:
    """Count rows per export date for each verdict from `find_invalid_billing_rows`; the rest count as valid."""
    export_counts = count_by(billing, "date_export", name="n_delivered")
    combined = faulty.select("date_export", "verdict", "n_copies").unionByName(
        export_counts, allowMissingColumns=True
    )
    verdict_counts = {
        verdict: when(col("verdict") == verdict, col("n_copies"))
        for verdict in BILLING_FAULTS
    }
    return combined.groupBy("date_export").agg(
        *[sum_counts(n).alias(f"n_{verdict}") for verdict, n in verdict_counts.items()],
        (sum_counts("n_delivered") - sum_counts("n_copies")).alias("n_sound"),
    )


def lost_cents_audit(lines: DataFrame) -> DataFrame:
    """Compare exact and integer-truncated gross revenue per service, using billing lines with exactly 17 fields.

    Only the service ID and gross amount must be parseable, so lines rejected during loading may still be included.
    """
    fields = col("fields")
    complete_rows = with_columns_no_pushdown(
        lines.filter(~is_first_line()), fields=split_fields("line", ",")
    ).filter(size(fields) == 17)
    gross = comma_decimal(concat_ws(",", get(fields, 5), get(fields, 6)))
    charges = complete_rows.select(
        identifier(get(fields, 1)).alias("id_service"), gross.alias("gross")
    )
    service_totals = charges.groupBy("id_service").agg(
        count("gross").alias("n_rows"),
        total("gross").alias("total_exact"),
        total(truncate_to_integer("gross")).alias("total_truncated"),
    )
    lost_amount = (col("total_exact") - col("total_truncated")).cast("decimal(28,2)")
    return service_totals.filter(
        col("id_service").isNotNull() & (col("n_rows") > 0)
    ).withColumn("lost", lost_amount)


def compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (key, old_total, new_total, status) for keys whose totals differ between two (key, value) reports."""
    joined = old.toDF("key", "old_total").join(
        new.toDF("key", "new_total"), "key", "full"
    )
    status_rules = {
        "added": col("old_total").isNull(),
        "removed": col("new_total").isNull(),
    }
    mismatches = joined.filter(~col("old_total").eqNullSafe(col("new_total")))
    return mismatches.withColumn(
        "status", first_matching_label(status_rules, "changed")
    )


def _summarize_dimension_ids(mart: Mart, dim_df: DataFrame) -> DataFrame:
    dimension = mart.dimension
    return dim_df.groupBy(
        lit(dimension.key).alias("key"), col(dimension.key).alias("id")
    ).agg(
        count_if(dimension.is_active()).alias("n_active"),
        count_if(dimension.is_active() & (col(dimension.label) != "")).alias(
            "n_labels"
        ),
    )
