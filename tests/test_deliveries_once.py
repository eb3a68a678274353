"""Test exactly-once ingestion of delivered rows, using synthetic export files."""

import os
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.plans.warehouse import jobs, sql, upkeep
from tallyhouse.sources.runs import Run
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    stopped_at,
    write_files,
    write_table,
)

DAY = date(2025, 8, 2)


def write_billing_export(
    directory, name: str, *gross_amounts: int, day: date = DAY
) -> str:
    write_files(
        directory,
        {
            name: [
                "HEADER",
                *(f"1,1,1,1,1,{gross},00" + ",1,0" * 5 for gross in gross_amounts),
            ]
        },
    )
    os.utime(
        directory / name, (datetime(day.year, day.month, day.day, 12).timestamp(),) * 2
    )
    return str(directory)


def revenue(spark, source, output) -> tuple:
    return tuple(
        jobs.refresh_daily_revenue(spark, source, output)
        .select("n_rows", "total_brut")
        .first()
    )


def test_ingests_same_day_and_late_arriving_files(spark, source, output):
    assert revenue(
        spark, write_billing_export(source, "facturation_1.csv", 10), output
    ) == (1, 10)
    write_billing_export(source, "facturation_2.csv", 5)
    assert revenue(
        spark,
        write_billing_export(source, "facturation_3.csv", 7, day=date(2024, 8, 1)),
        output,
    ) == (3, 22)


def test_skips_touched_or_copied_files_but_ingests_same_name_with_new_content(
    spark, tmp_path, source, output
):
    assert revenue(
        spark, write_billing_export(source, "facturation.csv", 10), output
    ) == (1, 10)
    (source / "facturation.csv").touch()
    assert revenue(spark, shutil.copytree(source, tmp_path / "copy"), output) == (1, 10)
    assert revenue(
        spark, write_billing_export(tmp_path / "next", "facturation.csv", 5), output
    ) == (2, 15)
    assert revenue(spark, source, output) == (2, 15)


def test_ingests_only_newly_appended_lines(spark, source, output):
    for gross_amounts in ([], [1], [1, 1, 2], [1, 1, 2, 4], [1, 1, 2]):
        jobs.refresh_daily_revenue(
            spark,
            write_billing_export(source, "facturation.csv", *gross_amounts),
            output,
        )
    assert revenue(spark, source, output) == (4, 8)


def test_interrupted_refresh_resumes_with_new_files_and_different_cutoffs(
    spark, source, output
):
    rows = odd_tables()["facturation"]
    write_table(source, "facturation", rows[::2])
    with stopped_at(
        Run, "write_json", lambda run, metadata, _: metadata["delivery"] == "2025-06-30"
    ):
        jobs.refresh_daily_revenue(spark, source, output)
    write_table(source, "facturation", rows[1::2], part=1)
    revenue_df = jobs.refresh_daily_revenue(
        spark, source, output, cutoffs=[date(2024, 7, 1)]
    )
    assert_matches_sql(revenue_df, sql.REFRESH_DAILY_REVENUE, source)


def test_user_history_merge_is_idempotent_and_order_independent(
    spark, odd_source, tmp_path, output
):
    rows = odd_tables()["utilisateurs_dynamique"]
    for year in (2025, 2024, 2025):
        batch_rows = [row for row in rows if row["date_export"].year == year]
        write_table(tmp_path / str(year), "utilisateurs_dynamique", batch_rows)
        history_df = jobs.merge_user_versions(spark, tmp_path / str(year), output)
    assert_matches_sql(history_df, sql.MERGE_USER_VERSIONS, odd_source)
    assert upkeep.get_user_history_table(spark, output).quarantined().count() == sum(
        not row["date_debut"] for row in rows
    )


@pytest.mark.parametrize(
    "job, name, lines, column",
    [
        (
            "load_billing_export",
            "facturation.csv",
            ["HEADER", "1,1,1,1,1,{},0" + ",1,0" * 5],
            "total_brut",
        ),
        (
            "load_asset_export",
            "actifs.csv",
            ["HEADER", "1,1,1,1,{},0" + ",1,0" * 5],
            "cout_total",
        ),
        ("load_store_csv", "superstore.csv", ["HEADER", "," * 20 + "{}"], "profit"),
        ("load_customers_tbl", "customers.tbl", ["1|||||{}|||"], "c_acctbal"),
    ],
)
def test_load_deduplicates_files_with_same_name_and_size_by_content(
    spark, tmp_path, output, job, name, lines, column
):
    for dir_name, amount in (("first", 10), ("second", 20), ("copy", 10)):
        loaded_df = JOBS[job](
            spark,
            write_files(
                tmp_path / dir_name, {name: [line.format(amount) for line in lines]}
            ),
            output,
        )
    assert_rows_equal(loaded_df.select(column), [(Decimal(10),), (Decimal(20),)])
