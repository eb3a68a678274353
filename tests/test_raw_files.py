"""Test that raw-file jobs never guess amounts, account for every line and read only their own files. Malformed data is synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from tallyhouse.cli import JOBS
from tallyhouse.sources.delimited import HeaderMismatchError
from tallyhouse.sources.key_value import scan_kv_tsv
from tallyhouse.sources.loading import QUARANTINED
from tallyhouse.sources.receipts import IncomingFiles
from tallyhouse.sources.runs import FILES, get_latest_run
from tallyhouse.sources.schemas import PASSAGES_SCHEMA, TAXI_TRIPS_SCHEMA
from tallyhouse.sources.tables import raw_lines
from tallyhouse.storage import Location
from tests.support import (
    assert_rows_equal,
    get_single_run_dir,
    collect_rows,
    get_sample_dir,
    write_files,
    write_table,
    read_output_lines,
)

DIMENSIONS = {
    "service.csv": ["HEADER", "1,,Store,,,", "2,,Queue,,,"],
    "localisation.csv": ["HEADER", "1,,,,,,,,Quay"],
    "date_1.csv": ["HEADER", "1,2024-05-01 09:00:00,,,,Mai,,,,,,"],
}


def map_headers_to_columns(schema: str, headers: str) -> dict[str, str]:
    return dict(zip(headers.split(), re.findall(r"(\w+) \w", schema), strict=True))


TRIP_COLUMNS = map_headers_to_columns(
    TAXI_TRIPS_SCHEMA, "from to n miles a b pay fare tip"
)
TIMETABLE_COLUMNS = map_headers_to_columns(
    PASSAGES_SCHEMA, "arret ligne type heure course sens"
)


def read_quarantined_rows(spark, caplog) -> list[tuple]:
    (path,) = {
        record.args[1] for record in caplog.records if "rejected line" in record.msg
    }
    return sorted(collect_rows(spark.read.parquet(path).select("line_no", "reason")))


def test_invalid_cost_component_does_not_affect_other_costs_in_reports(spark, source):
    asset_lines = [
        "HEADER",
        "1,1,1,1,100,0,20,0,30,0,25,0,25,0,120,0",
        "1,1,1,1,500,0,20,0,x,0,25,0,25,0,600,0",
    ]
    write_files(source, {**DIMENSIONS, "actifs.csv": asset_lines})
    assert_rows_equal(JOBS["cost_by_zone"](spark, source), [("Quay", 600, 1)])
    assert_rows_equal(JOBS["cost_by_month"](spark, source), [("Mai", 600, 1)])
    breakdown_df = JOBS["cost_breakdown_by_zone"](spark, source).select(
        "component", "cost"
    )
    assert_rows_equal(
        breakdown_df,
        [("electricite", 40), ("maintenance", 30), ("materiel", 50), ("personnel", 50)],
    )
    assert_rows_equal(
        JOBS["load_asset_export"](spark, source).select("cout_total"), [(100,), (None,)]
    )


def test_short_billing_lines_match_table_ranking_and_unresolved_amounts_are_rejected(
    spark, source, output
):
    charges = [
        (1, "100", "15,5", "0", "115,5", "1,0", "2,0"),
        (1, "7,25", "1", ",25", "8", "", "3,5"),
        (2, "-3", "x", "0", "9", "1", "1"),
        (2, "40,5", "1,234", "0,0", "9,9", "1,0", "1,0"),
        (2, "", "1", "0", "1", "1", "1"),
    ]
    lines = [
        f"1,{service_id},1,1,1,{','.join(amounts)}" for service_id, *amounts in charges
    ]
    write_files(
        source,
        {
            **DIMENSIONS,
            "facturation.csv": ["HEADER", *lines, "1,1,1,1,1,100,15,5,0,999,1,2"],
        },
    )
    expected = [("Store", Decimal("107.25"), 1), ("Queue", Decimal("37.5"), 2)]
    assert_rows_equal(JOBS["revenue_by_service"](spark, source, output), expected)
    rejected_df = (
        get_latest_run(spark, output, "revenue_by_service")
        .read_table("rejected")
        .select("line_no", "reason")
    )
    assert_rows_equal(rejected_df, [(6, "bad_total_brut"), (7, "ambiguous_total_brut")])
    write_table(
        source,
        "facturation",
        [
            {"id_service": service_id, "total_brut": gross}
            for service_id, gross, *_ in charges
        ],
    )
    assert_rows_equal(JOBS["revenue_by_service"](spark, source), expected)


def test_report_validates_only_fields_it_uses_and_quarantines_rejects(
    spark, source, output, caplog
):
    line_template = "1,o,{},,,{},Ann" + "," * 14 + "{}"
    lines = [
        line_template.format("2/30/2024", "best", 900),
        line_template.format("", "other", 5),
        line_template.format("", "other", "x"),
        "cut",
    ]
    write_files(source, {"a.csv": [",".join(["NAME"] * 21), *lines]})
    top_customers_df = JOBS["topk_customers_by_profit"](spark, source)
    assert_rows_equal(
        top_customers_df, [(1, "best", "Ann", 900), (2, "other", "Ann", 5)]
    )
    assert read_quarantined_rows(spark, caplog) == [
        (4, "bad_profit"),
        (5, "wrong_width"),
    ]
    assert_rows_equal(
        JOBS["stream_distinct_customers"](spark, source, output),
        [("best", "Ann"), ("other", "Ann")],
    )
    assert_rows_equal(
        get_latest_run(spark, output / "table", "version")
        .read_table("rejected")
        .select("line"),
        [("cut",)],
    )


def test_malformed_trip_lines_are_quarantined(spark, source, caplog):
    header = ",".join(reversed(TRIP_COLUMNS.values()))
    write_files(
        source,
        {
            "taxi_trips_1.csv": [
                header,
                ",,,,,,2,,",
                "end of file",
                ",".join(["n/a"] * 9),
            ]
        },
    )
    assert_rows_equal(
        JOBS["taxi_two_passenger_share"](spark, source), [(1, 1, 1.0, True)]
    )
    assert read_quarantined_rows(spark, caplog) == [
        (3, "wrong_width"),
        (4, "bad_pickup_ts"),
    ]


def test_trip_columns_are_resolved_from_each_file_header(spark, source, output):
    first_file_lines = [
        "vendor,from,to,n,miles,a,b,pay,fare,tip",
        '"x,y",2018-03-11 02:30:00.5,,2,.50,-1,7,1,-4.5,',
        "",
        ",,,1.5,,,,,,",
    ]
    write_files(
        source,
        {
            "1.csv": first_file_lines,
            "2.csv": [
                "tip,fare,pay,b,a,miles,n,to,from",
                *["1,,,,,,,,"] * 2,
                "1.005,,,,,,,,",
            ],
        },
    )
    expected_trip = (
        datetime(2018, 3, 11, 2, 30, 0, 500_000),
        None,
        2,
        Decimal("0.5"),
        -1,
        7,
        1,
        Decimal("-4.5"),
        None,
    )
    assert_rows_equal(
        JOBS["load_trip_files"](spark, source, output, columns=TRIP_COLUMNS),
        [expected_trip, *[(*[None] * 8, 1)] * 2],
    )
    run = get_latest_run(spark, output, "load_trip_files")
    assert run.saved_notes() == {
        "n_lines": 8,
        "n_headers": 2,
        "n_loaded": 3,
        "n_rejected": 3,
    }
    expected_rejects = [
        ("1.csv", 3, "wrong_width"),
        ("1.csv", 4, "bad_passenger_count"),
        ("2.csv", 4, "bad_tip_amount"),
    ]
    assert_rows_equal(
        run.read_table(QUARANTINED).select("file_name", "line_no", "reason"),
        expected_rejects,
    )
    assert_rows_equal(JOBS["taxi_avg_distance"](spark, output), [(1, 0.5)])


def test_load_collects_file_manifest_headers_and_counts_in_one_scan(
    spark, source, output
):
    write_files(source, {"1.csv": [",".join(TRIP_COLUMNS), ",,,,,,,,1"]})
    n_scans = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_scans(line_no):
        n_scans.add(int(line_no == 1))
        return True

    lines_df = raw_lines(spark, str(source)).filter(
        count_scans.asNondeterministic()("line_no")
    )
    with mock.patch("tallyhouse.plans.taxi.jobs.raw_lines", return_value=lines_df):
        # A second scan writes the rows. Subsequent runs need a third to count the new lines.
        for expected_scans in (2, 3):
            n_scans.value = 0
            assert (
                JOBS["load_trip_files"](
                    spark, source, output, columns=TRIP_COLUMNS
                ).count()
                == 1
            )
            assert n_scans.value == expected_scans


def test_incremental_load_counts_empty_duplicate_and_appended_trip_lines(
    spark, source, output, either_size
):
    expected_manifest = set()

    def load_and_verify(expected_tips: list, **expected_counts: int) -> None:
        assert_rows_equal(
            JOBS["load_trip_files"](spark, source, output, columns=TRIP_COLUMNS).select(
                "tip_amount"
            ),
            zip(expected_tips),
        )
        run = get_latest_run(spark, output, "load_trip_files")
        assert run.saved_notes() == expected_counts
        expected_manifest.update(
            IncomingFiles(raw_lines(spark, str(source)), ["line"]).files().collect()
        )
        assert_rows_equal(run.read_table(FILES), expected_manifest)

    lines = [",".join(reversed(TRIP_COLUMNS)), "1,,,,,,,,", "1,,,,,,,,", ",,,,,,,,", ""]
    write_files(
        source,
        {"empty.csv": [], "header.csv": [",".join(TRIP_COLUMNS)], "trips.csv": lines},
    )
    load_and_verify([1, 1, None], n_lines=6, n_headers=2, n_loaded=3, n_rejected=1)
    write_files(source, {"trips.csv": [*lines, "2,,,,,,,,", lines[0]]})
    load_and_verify([1, 1, None, 2], n_lines=2, n_headers=0, n_loaded=1, n_rejected=1)


def test_empty_input_file_loads_no_rows(spark, source, output):
    assert (
        JOBS["load_trip_files"](
            spark, write_files(source, {"empty.csv": []}), output
        ).collect()
        == []
    )
    assert set(
        get_latest_run(spark, output, "load_trip_files").saved_notes().values()
    ) == {0}


@pytest.mark.parametrize(
    "ending, fault", [("", "lacks 'tip'"), (",tip,fare", "repeats 'fare'")]
)
def test_load_raises_on_header_mismatch(spark, source, ending, fault):
    write_files(
        source,
        {
            "good.csv": [",".join(TRIP_COLUMNS)],
            "bad.csv": [f"from,to,n,miles,a,b,pay,fare{ending}"],
        },
    )
    with pytest.raises(HeaderMismatchError, match=f"bad.csv {fault}"):
        JOBS["load_trip_files"](spark, source, columns=TRIP_COLUMNS)


def test_departures_past_midnight_roll_over_and_invalid_lines_are_quarantined(
    spark, source, output
):
    header = "heure;arret;ligne;type;course;sens"
    invalid_times = ["", "7:60:00", "07:00"]
    lines = [
        header,
        '26:30:00;"Quay; ""north""";4;tram;;0',
        '04:00:00;"";;bus;;',
        *(f"{time};;;;;" for time in invalid_times),
    ]
    write_files(
        source,
        {
            "offre_20250308.csv": [*lines, "07:00:00;;x;;;", "07:00:00;"],
            "undated.csv": lines[:2],
        },
    )
    expected_departures = [
        (
            date(2025, 3, 8),
            'Quay; "north"',
            4,
            "tram",
            datetime(2025, 3, 9, 2, 30),
            None,
            0,
        ),
        (date(2025, 3, 8), None, None, "bus", datetime(2025, 3, 8, 4), None, None),
    ]
    assert_rows_equal(
        JOBS["load_timetable_files"](spark, source, output, columns=TIMETABLE_COLUMNS),
        expected_departures,
    )
    reasons_df = (
        get_latest_run(spark, output, "load_timetable_files")
        .read_table(QUARANTINED)
        .select("reason")
    )
    assert_rows_equal(
        reasons_df,
        zip(
            [
                "no_time",
                "bad_time",
                "bad_time",
                "bad_line_id",
                "wrong_width",
                "no_service_day",
            ]
        ),
    )
    assert_rows_equal(
        JOBS["transit_top_stops"](spark, output), [(1, 'Quay; "north"', 1)]
    )


@pytest.mark.parametrize(
    "job, own",
    [
        ("load_billing_export", {"facturation"}),
        ("load_asset_export", {"actifs"}),
        ("load_customers_tbl", {"customers"}),
        ("resource_usage_and_incidents", {"monitoring", "incident"}),
        ("incident_cost_by_zone", {"incident", "localisation"}),
        ("idle_resource_costs", {"monitoring", "actifs"}),
        ("cost_by_zone", {"actifs", "localisation"}),
    ],
)
def test_job_lists_source_directory_once_and_reads_only_required_files(
    spark, source, job, own
):
    names = [
        "facturation",
        "actifs",
        "customers",
        "monitoring",
        "incident",
        "localisation",
        "service",
    ]
    write_files(source, {f"{name}.csv": ["HEADER"] for name in names})
    with (
        mock.patch.object(
            DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
        ) as read_spy,
        mock.patch.object(
            Location, "names", autospec=True, side_effect=Location.names
        ) as list_spy,
    ):
        JOBS[job](spark, source)
    assert {
        re.sub(r".*/|\.csv", "", path)
        for call in read_spy.call_args_list
        for path in call.args[1]
    } == own
    assert [str(call.args[0]) for call in list_spy.call_args_list].count(
        str(source)
    ) == 1


@pytest.mark.parametrize(
    "job", ["profit_by_customer", "revenue_by_service", "word_count_filtered"]
)
def test_report_round_trips_through_tsv(spark, output, job):
    report_df = JOBS[job](spark, get_sample_dir("sf0.001"), output)
    expected = [(row[0] or "", row[1]) for row in report_df.collect()]
    assert_rows_equal(
        scan_kv_tsv(spark, str(get_single_run_dir(output) / "report")), expected
    )


def test_totals_parse_in_any_notation_without_silent_rounding(spark, source, output):
    write_files(
        source,
        {
            "a.tsv": [
                "a\t1.0E7",
                "b\t +.125 \tmore",
                "\t-5.",
                "c\t1250000000000000000e-19",
                "d\tNaN",
            ]
        },
    )
    expected_totals = [
        ("a", 10**7),
        ("b", Decimal("0.125")),
        ("", -5),
        ("c", Decimal("0.125")),
    ]
    assert_rows_equal(scan_kv_tsv(spark, str(source)), expected_totals)
    write_files(source, {"b.tsv": ["e\t0.30000000000000004", "f\t1e999"]})
    with pytest.raises(Exception, match="doesn't fit"):
        scan_kv_tsv(spark, str(source)).collect()
    assert [
        rank for *_, rank in JOBS["rank_results"](spark, source, output).collect()
    ] == [1, 2, 3, 3, 5]
    expected_lines = [
        "a\t1.0E7",
        "e\t0.30000000000000004",
        "b\t0.125",
        "c\t0.125",
        "\t-5.0",
    ]
    assert read_output_lines(get_single_run_dir(output) / "report") == expected_lines
