"""Tests for warehouse job output and restart behavior. The exports, including malformed records, are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.operators.skew import BROADCAST_LIMIT_CONF_KEY
from tallyhouse.plans.warehouse import audits, jobs, marts, sql, upkeep
from tallyhouse.sources.loading import LOADED
from tallyhouse.sources.runs import Run, list_completed_runs, get_latest_run
from tallyhouse.sources.schemas import WAREHOUSE_SCHEMAS
from tallyhouse.sources.tables import read_export
from tallyhouse.storage import Location
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    snapshot_files,
    get_single_run_dir,
    get_query_plan,
    collect_rows,
    get_sample_dir,
    settings,
    stopped_at,
    write_files,
    write_table,
    read_output_lines,
)

OTHER_AMOUNT_FIELDS = ",1,0" * 5
CSV_EXPORTS = {
    "facturation": [
        f"1,1,1,1,1,10,75{OTHER_AMOUNT_FIELDS}",
        f"1,2,1,2,1,5,5{OTHER_AMOUNT_FIELDS}",
        f"2,3,1,1,1,20,01{OTHER_AMOUNT_FIELDS}",
        f"2,9,1,1,1,n/a{OTHER_AMOUNT_FIELDS}",
        "2,3,1",
    ],
    "actifs": ["1,1,1,1,10,5,1,2,3,4,5,12", "1,1,1,2,100,10,20,30,40,120"],
    "incident": ["1,1,1,1,1,1,1,1,9,5,8,25,7,0,40", "1,7,1,1,1,1,1,,9,5,8,7,0,40"],
    "monitoring": ["1,1,1,1,1,1,50,0,,,Y,3600,-4,,"],
    "intervention": ["1,1,1", "1,2,1"],
    "services": ["1,S1,Store,,,", "2,S2,Store,,,", "3,S3,Queue,,,"],
    "utilisateurs_dynamique": [
        "1,,,,NORD,2024-01-01 08:00:00,9999-01-01 00:00:00,Y",
        "2,,,,SUD,2024-01-01,,N",
    ],
    "utilisateurs_statique": ["1,,,,,1980-01-01 00:00:00,,,", "2,,,,,,,,"],
    "localisation": ["1,,,,,,,,Quay"],
    "calendrier": [
        "1,2024-05-01 09:00:00,,,,Mai      ,,,,,,",
        "2,2025-05-01 09:00:00,,,,Mai      ,,,,,,",
    ],
    "heure": ["1,00:00:00,,0,0,0,,"],
    "mode_facturation": ["1,,,,"],
    "ressource": ["1,,,,,,,,,"],
    "processus": ["1,,,,1.0,"],
    "agent": ["1,,,,,,,,,,,2"],
    "statut": ["1,Résolu", ",no id"],
}
EXPECTED_RANKINGS = {
    "revenue_by_service": ["Queue\t20.01", "Store\t16.25"],
    "revenue_by_country": ["NORD\t16.25"],
    "billing_rows_by_service": ["Store\t2", "Queue\t1"],
    "cost_by_zone": ["Quay\t110.50"],
    "cost_by_month": ["Mai      \t110.50"],
}


@pytest.fixture
def exports(source) -> str:
    return write_files(
        source,
        {f"{name}.csv": ["HEADER", *lines] for name, lines in CSV_EXPORTS.items()},
    )


def make_billing_record(export_date: date, gross: str, user_id: int = 1) -> dict:
    return {
        "id_utilisateur": user_id,
        "id_service": 1,
        "id_date": 1,
        "total_brut": gross,
        "date_export": export_date,
    }


def make_valid_billing_record(export_date: date, user_id: int = 1) -> dict:
    return make_billing_record(export_date, "5", user_id) | {
        "total_taxe": "1",
        "remise": "0",
        "total_net": "6",
    }


@pytest.mark.parametrize("name", EXPECTED_RANKINGS)
def test_marts_write_rankings_from_raw_exports(spark, exports, output, name):
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    checkpoints_before = set(checkpoint_dir.names())
    ranking_df = getattr(jobs, name)(spark, exports, output)
    assert (
        read_output_lines(get_single_run_dir(output) / "report")
        == EXPECTED_RANKINGS[name]
    )
    assert [
        f"{label}\t{total}" for label, total, _ in ranking_df.collect()
    ] == EXPECTED_RANKINGS[name]
    assert set(checkpoint_dir.names()) <= checkpoints_before
    assert not [path for path in output.rglob("_*") if path.is_dir()]


def test_mart_reports_unparseable_amounts_and_rejected_lines(spark, exports, output):
    jobs.revenue_by_service(spark, exports, output)
    run = get_latest_run(spark, output, "revenue_by_service")
    assert_rows_equal(
        run.read_table("rejected").select("line_no", "id_service", "reason"),
        [(5, 9, "bad_total_brut")],
    )
    assert_rows_equal(
        run.read_table("rejected_facturation_lines"),
        [("facturation.csv", 6, "short", "2,3,1")],
    )


def test_rejected_table_rows_include_duplicates_and_source_positions(
    spark, exports, source, output
):
    write_table(
        source,
        "facturation",
        [
            make_billing_record(date(2025, 1, 1), gross)
            for gross in ("1.5", "2", "1.5", None)
        ],
    )
    jobs.run_all_marts(spark, source, output)
    run = get_latest_run(spark, output, "run_all_marts")
    rejected_df = run.read_table("facturation/rejected").filter(
        "file_name LIKE '%/part-0.parquet'"
    )
    assert_rows_equal(
        rejected_df.select("line_no", "total_brut"), [(1, "1.5"), (3, "1.5"), (4, None)]
    )
    assert read_output_lines(Path(run.path("billing_rows_by_service/report"))) == [
        "Store\t4"
    ]


def test_mart_supports_key_grain_and_truncated_amounts(spark, exports):
    ranking_df = jobs.revenue_by_service(spark, exports, grain="key", truncate=True)
    assert collect_rows(ranking_df) == [
        ("Queue", 3, 20, 1),
        ("Store", 1, 10, 2),
        ("Store", 2, 5, 3),
    ]


def test_mart_accepts_loaded_dataframes(spark, exports):
    billing_df = jobs.load_billing_export(spark, exports)
    services_df = read_export(spark, exports, "services")
    expected = [("Queue", Decimal("20.01"), 1), ("Store", Decimal("16.25"), 2)]
    assert collect_rows(marts.revenue_by_service(billing_df, services_df)) == expected


def test_user_is_counted_once_across_services_with_same_label(spark, exports, output):
    jobs.distinct_users_by_service(spark, exports, output)
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "Queue\t1",
        "Store\t1",
    ]


def test_restart_builds_only_incomplete_marts(spark, odd_source, output):
    with stopped_at(
        Run, "write_table", lambda run, *_: str(run.folder).endswith("cost_by_zone")
    ):
        jobs.run_all_marts(spark, odd_source, output)
    run_dir = get_single_run_dir(output)
    assert not (run_dir / "cost_by_zone").exists() and not list_completed_runs(
        spark, output, "run_all_marts"
    )
    completed_files = snapshot_files(run_dir / "revenue_by_service")
    assert_matches_sql(
        jobs.run_all_marts(spark, odd_source, output), sql.RUN_ALL_MARTS, odd_source
    )
    assert (
        completed_files
        and snapshot_files(get_single_run_dir(output) / "revenue_by_service")
        == completed_files
    )
    subdirs = {path.name for path in run_dir.iterdir() if path.is_dir()}
    assert subdirs == {*EXPECTED_RANKINGS, "facturation", "actifs"}
    zone_costs = (
        connect_duckdb(odd_source)
        .sql(f"{sql.COST_BY_ZONE} ORDER BY place, nom_az")
        .fetchall()
    )
    assert read_output_lines(run_dir / "cost_by_zone" / "report") == [
        f"{zone}\t{cost}" for zone, cost, _ in zone_costs
    ]


def test_interrupted_run_is_not_resumed_when_input_changes(
    spark, exports, source, output
):
    with stopped_at(
        Run, "write_table", lambda run, *_: str(run.folder).endswith("cost_by_month")
    ):
        jobs.run_all_marts(spark, exports, output)
    write_files(
        source, {"actifs_2.csv": ["HEADER", "1,1,1,1,1000,100,200,300,400,1200"]}
    )
    costs_df = jobs.run_all_marts(spark, exports, output).filter("report LIKE 'cost%'")
    assert_rows_equal(costs_df.select("total"), [(Decimal("1110.50"),)] * 2)


def test_daily_revenue_refresh_is_resumable_and_idempotent(spark, odd_source, output):
    with stopped_at(
        Run, "write_json", lambda run, metadata, _: metadata["delivery"] == "2025-06-30"
    ):
        jobs.refresh_daily_revenue(spark, odd_source, output)
    assert upkeep.get_daily_revenue_table(spark, output).deliveries() == ["2024-12-31"]
    for _ in range(2):
        assert_matches_sql(
            jobs.refresh_daily_revenue(spark, odd_source, output),
            sql.REFRESH_DAILY_REVENUE,
            odd_source,
        )
    assert upkeep.get_daily_revenue_table(spark, output).deliveries() == [
        "2024-12-31",
        "2025-06-30",
        "2025-07-01",
    ]


def test_incremental_refresh_requires_only_the_new_batch(spark, tmp_path, output):
    for export_date, gross in ((date(2025, 8, 1), "1,5"), (date(2025, 8, 2), "2")):
        write_table(
            tmp_path / str(export_date),
            "facturation",
            [make_billing_record(export_date, gross)],
        )
        revenue_df = jobs.refresh_daily_revenue(
            spark, tmp_path / str(export_date), output
        )
    assert_rows_equal(revenue_df, [(1, 1, 2, Decimal("3.5"), date(2025, 8, 2))])


def test_scd2_merge_is_atomic_and_handles_late_arriving_versions(spark, source, output):
    first, middle, last = (datetime(year, 1, 1) for year in (2021, 2022, 2023))
    export_year_by_start = {first: 2024, last: 2024, middle: 2025, None: 2025}
    rows = [
        {
            "id_utilisateur": 1,
            "date_debut": start,
            "est_actif": "Y",
            "date_export": date(year, 1, 1),
        }
        for start, year in export_year_by_start.items()
    ]
    write_table(source, "utilisateurs_dynamique", rows)
    columns = ("date_debut", "valid_until", "est_actif")
    with stopped_at(
        Run, "write_json", lambda run, metadata, _: metadata["delivery"] == "2025-01-01"
    ):
        jobs.merge_user_versions(spark, source, output)
    assert_rows_equal(
        upkeep.get_user_history_table(spark, output).read().select(*columns),
        [(first, last, "N"), (last, None, "Y")],
    )
    merged_df = jobs.merge_user_versions(spark, source, output)
    assert_rows_equal(
        merged_df.select(*columns),
        [(first, middle, "N"), (middle, last, "N"), (last, None, "Y")],
    )
    assert_rows_equal(
        upkeep.get_user_history_table(spark, output).quarantined().select("reason"),
        [("no_date_debut",)],
    )


def test_new_report_is_compared_with_saved_baseline(spark, source, output):
    export_date = date(2025, 8, 1)
    write_table(
        source,
        "facturation",
        [make_billing_record(export_date, "5", user_id) for user_id in (1, 2, 3)],
    )
    jobs.publish_user_revenue(spark, source, output)
    baseline_path = get_latest_run(spark, output, "user_revenue").path("report")
    assert (
        jobs.compare_report_runs(spark, source, output, earlier=baseline_path).count()
        == 0
    )
    write_table(
        source,
        "facturation",
        [
            make_billing_record(export_date, "-5", 1),
            make_billing_record(export_date, "1", 2),
            make_billing_record(export_date, "7", 4),
        ],
        part=1,
    )
    expected_changes = [
        (1, 5, None, "removed"),
        (2, 5, 6, "changed"),
        (4, None, 7, "added"),
    ]
    assert_rows_equal(
        jobs.compare_report_runs(spark, source, output, earlier=baseline_path),
        expected_changes,
    )
    assert sorted(read_output_lines(Path(baseline_path))) == [
        "1\t5.00",
        "2\t5.00",
        "3\t5.00",
    ]


def test_invalid_billing_rows_are_quarantined_with_rejection_reason(
    spark, source, output
):
    export_date = date(2025, 1, 1)
    valid_record = make_billing_record(export_date, "5") | {
        "total_taxe": "1",
        "remise": ",5",
        "total_net": "5,51",
    }
    write_table(
        source,
        "facturation",
        [valid_record] * 3
        + [valid_record | {"total_net": net} for net in ("5,52", "?")],
    )
    assert_rows_equal(
        jobs.billing_row_audit(spark, source, output), [(export_date, 2, 1, 1, 1)]
    )
    rejected_df = get_latest_run(spark, output, "billing_row_audit").read_table(
        "rejected"
    )
    expected = [
        ("5,51", "repeat", 2),
        ("5,52", "unbalanced", 1),
        ("?", "unreadable", 1),
    ]
    assert_rows_equal(rejected_df.select("total_net", "verdict", "n_copies"), expected)


def test_audit_shuffles_full_rows_only_for_duplicate_and_invalid_records(spark, source):
    export_date = date(2025, 1, 1)
    write_table(
        source,
        "facturation",
        [make_valid_billing_record(export_date, user_id) for user_id in range(100)],
    )
    write_table(
        source,
        "facturation",
        [make_valid_billing_record(export_date), make_billing_record(export_date, "?")],
        part=1,
    )
    with mock.patch.object(
        audits, "distinct_with_copies", wraps=audits.distinct_with_copies
    ) as dedup_spy:
        invalid_df = audits.find_invalid_billing_rows(
            read_export(spark, source, "facturation")
        )
    assert_rows_equal(
        invalid_df.select("verdict", "n_copies"), [("repeat", 1), ("unreadable", 1)]
    )
    assert dedup_spy.call_args.args[0].count() == 3


@pytest.mark.parametrize("n_repeated, is_broadcast", [(10, True), (100, False)])
def test_duplicate_hashes_are_broadcast_only_within_the_limit(
    spark, source, n_repeated, is_broadcast
):
    write_table(
        source,
        "facturation",
        [
            make_valid_billing_record(date(2025, 1, 1), user_id)
            for user_id in range(n_repeated)
        ]
        * 2,
    )
    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: "1000"}), mock.patch.object(
        F, "broadcast", wraps=broadcast
    ) as broadcast_spy:
        invalid_df = audits.find_invalid_billing_rows(
            read_export(spark, source, "facturation")
        )
    assert (broadcast_spy.called, invalid_df.count()) == (is_broadcast, n_repeated)
    assert "Join" not in get_query_plan(
        invalid_df
    ), "a task that groups rows must not also hold the broadcast"


def test_billing_rows_are_duplicates_only_when_all_columns_match(
    spark, source, either_size
):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    valid_record = make_valid_billing_record(first_date)
    # Hashing skips nulls, so the first two overrides produce a hash collision.
    overrides = [
        {"id_service": None},
        {"id_date": None},
        {"prix_unitaire": ""},
        {"total_net": "6,0"},
        {},
    ]
    duplicates = [
        make_valid_billing_record(second_date),
        make_valid_billing_record(second_date) | {"remise": "1"},
        {"date_export": second_date},
        {},
    ]
    write_table(
        source,
        "facturation",
        [*(valid_record | override for override in overrides), *duplicates],
    )
    write_table(source, "facturation", duplicates, part=1)
    assert_rows_equal(
        jobs.billing_row_audit(spark, source),
        [(first_date, 0, 0, 0, 5), (second_date, 3, 1, 1, 1), (None, 1, 1, 0, 0)],
    )


def test_audit_finds_duplicates_across_raw_exports(spark, source):
    lines = [
        "HEADER",
        *(f"{user_id},1,1,1,1,5,0,1,0,0,0,6,0,1,0,1,0" for user_id in (1, 2)),
    ]
    write_files(source, {"facturation_1.csv": lines, "facturation_2.csv": lines[:2]})
    assert_rows_equal(
        jobs.billing_row_audit(spark, source).drop("date_export"), [(1, 0, 0, 2)]
    )


def test_full_load_ingests_and_validates_all_exports_after_restart(
    spark, exports, output
):
    with stopped_at(
        Run, "write_json", lambda run, *_: str(run.folder).endswith("incident")
    ):
        jobs.load_whole_warehouse(spark, exports, output)
    completed_files = snapshot_files(get_single_run_dir(output) / "facturation")
    checks_df = jobs.load_whole_warehouse(spark, exports, output)
    assert (
        completed_files
        and snapshot_files(get_single_run_dir(output) / "facturation")
        == completed_files
    )
    line_counts_df = checks_df.filter("check = 'fits_schema'").select(
        "table_name", "n_checked"
    )
    assert_rows_equal(
        line_counts_df, [(name, len(CSV_EXPORTS[name])) for name in WAREHOUSE_SCHEMAS]
    )
    expected_failures = [
        ("facturation", "fits_schema", None, 5, 1),
        ("facturation", "amounts_settled", None, 4, 1),
        ("facturation", "known_key", "id_service", 4, 1),
        ("incident", "amounts_settled", None, 2, 1),
        ("incident", "unique_key", "id_incident", 2, 1),
        ("incident", "known_key", "id_utilisateur_responsable", 2, 1),
        ("intervention", "known_key", "id_incident", 2, 1),
        ("statut", "fits_schema", None, 2, 1),
    ]
    assert_rows_equal(checks_df.filter("n_failed > 0"), expected_failures)
    run = get_latest_run(spark, output, "load_whole_warehouse")
    incidents_df = run.read_table(f"incident/{LOADED}").select(
        "cout_remboursement_estime", "nb_utilisateurs_impactes"
    )
    assert_rows_equal(incidents_df, [(Decimal("8.25"), 40), (None, 40)])
    assert_rows_equal(
        run.read_table(f"monitoring/{LOADED}").select("temperature"), [(-4,)]
    )


def test_full_load_falls_back_to_tables_when_raw_files_are_missing(spark, odd_source):
    check_results = jobs.load_whole_warehouse(spark, odd_source).collect()
    n_loaded = {
        row.table_name: row.n_checked - row.n_failed
        for row in check_results
        if row.check == "fits_schema"
    }
    missing_tables = {
        row.table_name for row in check_results if row.check == "not_delivered"
    }
    assert missing_tables == {
        "agent",
        "heure",
        "mode_facturation",
        "processus",
        "ressource",
        "statut",
    }
    reference_queries = {
        "facturation": sql.LOAD_BILLING_EXPORT,
        "actifs": sql.LOAD_ASSET_EXPORT,
        "services": "FROM services",
    }
    for name, query in reference_queries.items():
        assert n_loaded[name] == len(connect_duckdb(odd_source).sql(query).fetchall())


def test_approx_distinct_users_is_within_tolerance(
    spark, source, odd_source, empty_source
):
    export_date = date(2025, 1, 1)
    write_table(
        source,
        "facturation",
        [
            make_billing_record(export_date, "", n % 50_000) | {"id_date": n % 3}
            for n in range(90_000)
        ],
    )
    write_table(source, "services", [{"id_service": 1, "nom_service": "busy"}])
    write_table(
        source,
        "calendrier",
        [{"id_date": n, "date_complete": datetime(2025, n + 1, 9)} for n in range(3)],
    )
    for source_dir in (source, get_sample_dir("sf0.1"), odd_source, empty_source):
        exact_counts = {
            row[:2]: row[2:]
            for row in connect_duckdb(source_dir)
            .sql(sql.MONTHLY_USERS_BY_SERVICE)
            .fetchall()
        }
        estimates = {
            row[:2]: row[2:]
            for row in jobs.approx_distinct_users_by_service(
                spark, source_dir
            ).collect()
        }
        assert estimates.keys() == exact_counts.keys()
        for key, (n_rows, n_users) in exact_counts.items():
            assert estimates[key][0] == n_rows and abs(
                estimates[key][1] - n_users
            ) <= max(2, 0.05 * n_users)
