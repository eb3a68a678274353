"""Load all sixteen exports into typed tables in one resumable run, and validate their primary and foreign keys."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.numbers import comma_decimal, sum_counts
from tallyhouse.operators.aggregates import count_by
from tallyhouse.session import durable, temporary_checkpoints
from tallyhouse.sources.exports import parse_export
from tallyhouse.sources.loading import (
    LOADED,
    QUARANTINE_SCHEMA,
    QUARANTINED,
    write_load,
)
from tallyhouse.sources.runs import Run, resume_run
from tallyhouse.sources.schemas import WAREHOUSE_SCHEMAS

# Maps each id column to the table where it is the primary key. In any other table, it is a foreign key to that one.
KEY_TO_PARENT_TABLE = {
    "id_service": "services",
    "id_utilisateur": "utilisateurs_statique",
    "id_localisation": "localisation",
    "id_date": "calendrier",
    "id_heure": "heure",
    "id_mode_facturation": "mode_facturation",
    "id_ressource": "ressource",
    "id_processus": "processus",
    "id_agent": "agent",
    "id_statut": "statut",
    "id_incident": "incident",
}
ID_ALIASES = {"id_utilisateur_responsable": "id_utilisateur"}

CHECK_RESULTS_SCHEMA = "table_name string, check string, column_name string, n_checked bigint, n_failed bigint"


def load_warehouse(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    output: str | None,
    input_paths: Sequence[str],
) -> DataFrame:
    """Load the raw lines in `exports` and copy the structured `tables`, each into a subfolder of one run.

    An interrupted run resumes if the files under `input_paths` are unchanged, skipping its completed tables.
    Returns the data quality results, also stored under `findings`, with one row per table, column and applicable check:

    - `not_delivered`: the export is missing, so foreign keys that reference it weren't checked;
    - `fits_schema`: checks data lines; quarantined lines fail;
    - `amounts_settled`: checks loaded rows; short lines with ambiguous amounts fail;
    - `unique_key`: checks all rows; null primary keys and duplicates after the first occurrence fail;
    - `known_key`: checks non-null foreign keys if the parent table was loaded; keys missing from it fail.
    """
    if not exports and not tables:
        raise FileNotFoundError("the source holds no warehouse export")
    writers = {name: partial(_copy_table, name, rows) for name, rows in tables.items()}
    writers |= {
        name: partial(_load_export, name, lines) for name, lines in exports.items()
    }
    with temporary_checkpoints(), resume_run(
        spark, output, "load_whole_warehouse", {}, input_paths
    ) as run:
        load_steps = run.steps(writers)
        run.steps(
            {
                "findings": lambda step: step.write_table(
                    _build_check_results(load_steps).hint("rebalance")
                )
            }
        )
    return run.step("findings").read_table(schema=CHECK_RESULTS_SCHEMA)


def check_key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the `unique_key` and `known_key` checks. Ids are pre-aggregated before the join to avoid skew."""
    ids = reduce(
        DataFrame.union, (_unpivot_ids(name, rows) for name, rows in tables.items())
    )
    id_counts = durable(count_by(ids, *ids.columns))
    is_primary_key = col("owner") == col("table_name")
    n_rows = col("n")
    primary_keys = id_counts.filter(is_primary_key).select(
        "owner", "id", lit(True).alias("found")
    )
    ids_to_check = id_counts.filter(
        col("owner").isin(list(tables)) & (is_primary_key | col("id").isNotNull())
    )
    n_failed = when(col("found").isNull(), n_rows).when(is_primary_key, n_rows - 1)
    check_name = (
        when(is_primary_key, "unique_key").otherwise("known_key").alias("check")
    )
    return (
        ids_to_check.join(primary_keys, ["owner", "id"], "left")
        .groupBy("table_name", check_name, "column_name")
        .agg(F.sum(n_rows).alias("n_checked"), sum_counts(n_failed).alias("n_failed"))
    )


def _load_export(name: str, lines: DataFrame, step: Run) -> None:
    schema = write_load(step, lines, partial(parse_export, name=name))
    step.notes["schema"] = schema.jsonValue()


def _copy_table(name: str, rows: DataFrame, step: Run) -> None:
    decimal_fields = [
        field
        for field in StructType.fromDDL(WAREHOUSE_SCHEMAS[name])
        if isinstance(field.dataType, DecimalType)
    ]
    parsed = rows.withColumns(
        {
            field.name: comma_decimal(field.name, field.dataType.scale)
            for field in decimal_fields
        }
    )
    step.notes = {"schema": step.write_table(parsed, LOADED).schema.jsonValue()}


def _build_check_results(steps: Mapping[str, Run]) -> DataFrame:
    tables, row_checks = {}, []
    for name, step in steps.items():
        metadata = step.saved_notes()
        tables[name] = rows = step.read_table(
            LOADED, StructType.fromJson(metadata["schema"])
        )
        row_checks.append(_build_check_rows(rows, name, "fits_schema", lit(False)))
        if metadata.get("n_rejected"):
            row_checks.append(
                _build_check_rows(
                    step.read_table(QUARANTINED, QUARANTINE_SCHEMA),
                    name,
                    "fits_schema",
                    lit(True),
                )
            )
        if "is_ambiguous" in rows.columns:
            row_checks.append(
                _build_check_rows(rows, name, "amounts_settled", col("is_ambiguous"))
            )
        if "is_resolved" in rows.columns:
            row_checks.append(
                _build_check_rows(rows, name, "amounts_settled", ~col("is_resolved"))
            )
    check_counts = (
        reduce(DataFrame.union, row_checks)
        .groupBy("table_name", "check")
        .agg(count("*").alias("n_checked"), count_if("failed").alias("n_failed"))
    )
    missing_table_name = explode(
        lit([name for name in WAREHOUSE_SCHEMAS if name not in tables]).cast(
            "array<string>"
        )
    )
    missing_tables = check_counts.sparkSession.range(1).select(
        missing_table_name, lit("not_delivered"), lit(1), lit(1)
    )
    return check_key_integrity(tables).unionByName(
        check_counts.union(missing_tables), allowMissingColumns=True
    )


def _build_check_rows(
    rows: DataFrame, name: str, check_name: str, has_failed: Column
) -> DataFrame:
    return rows.select(lit(name), lit(check_name), has_failed).toDF(
        "table_name", "check", "failed"
    )


def _unpivot_ids(name: str, rows: DataFrame) -> DataFrame:
    id_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(parent_table).alias("owner"),
            col(column).alias("id"),
        )
        for column in rows.columns
        if (parent_table := KEY_TO_PARENT_TABLE.get(ID_ALIASES.get(column, column)))
    ]
    return rows.select(lit(name).alias("table_name"), inline(array(*id_structs)))
