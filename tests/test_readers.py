"""Test the raw file readers. The malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.sources import delimited, exports, lines, tables
from tallyhouse.sources.key_value import scan_kv_tsv, sink_kv_text
from tallyhouse.sources.screening import accepted, rejected
from tests.support import (
    assert_rows_equal,
    make_df,
    make_numbered_lines_df,
    settings,
    write_files,
    write_table,
)


def test_line_numbers_are_consecutive_across_file_splits(spark, source, either_size):
    files = {
        "big file+1.txt": [f"line {n}" * (n % 4) for n in range(900)],
        "100%é.txt": ["only"],
        "empty.txt": [],
    }
    write_files(source, files)
    (source / "packed.txt.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["packed.txt.gz"] = ["one", "two"]
    expected = [
        ("source", name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        assert_rows_equal(
            lines.scan_numbered_lines(spark, str(source)).drop("date_export"), expected
        )


def test_routing_uses_first_matching_route(spark, source):
    write_files(
        source, {"orders_of_customers": ["a"], "orders": ["b"], "Orders": ["c"]}
    )
    routes = ["customers", "orders"]
    expected = [("customers", "a"), ("orders", "b")]
    assert_rows_equal(lines.scan_route_by_file(spark, str(source), routes), expected)
    assert_rows_equal(
        lines.scan_route_by_file(spark, str(source), routes, default="other"),
        [*expected, ("other", "c")],
    )


def test_csv_scan_skips_each_header_and_parses_quoted_fields(spark, source):
    write_files(
        source, {"a.csv": ["N,TEXT", '1,"a,""b"""'], "b.csv": ["N,TEXT", "x, c"]}
    )
    assert_rows_equal(
        delimited.scan_csv_header(spark, str(source), "n int, text string"),
        [(1, 'a,"b"'), (None, " c")],
    )


def test_csv_rejection_reason_is_first_failed_check(spark):
    csv_lines = [
        "N,DAY,TEXT",
        '1,2024-01-02," a,b"',
        ',"",',
        'x,,a"b',
        "x,",
        "",
        "x,never,",
        "1,2024-02-30,",
    ]
    parsed_df = delimited.parse_csv_lines(
        make_numbered_lines_df(spark, *csv_lines), "n bigint, day date, text string"
    )
    assert_rows_equal(
        accepted(parsed_df),
        [("file", 2, 1, date(2024, 1, 2), " a,b"), ("file", 3, None, None, None)],
    )
    expected_reasons = {
        4: "bad_quoting",
        5: "wrong_width",
        6: "wrong_width",
        7: "bad_n",
        8: "bad_day",
    }
    assert_rows_equal(
        rejected(parsed_df),
        [
            ("file", line_no, reason, csv_lines[line_no - 1])
            for line_no, reason in expected_reasons.items()
        ],
    )


def test_pipe_delimited_scan_skips_first_line_only_when_header_is_enabled(
    spark, source
):
    write_files(source, {"a.tbl": ['1| "a,b|', "2||", "3|c", "4|d||", "|e|"]})
    schema = "key bigint not null, text string"
    assert_rows_equal(
        delimited.scan_pipe_tbl(spark, str(source), schema), [(1, ' "a,b'), (2, None)]
    )
    assert_rows_equal(
        delimited.scan_pipe_tbl(spark, str(source), schema, header=True), [(2, None)]
    )


def test_decimal_comma_scan_preserves_cents_and_flags_short_lines(spark, source):
    write_files(
        source,
        {
            "a.csv": [
                "ID,A,B,N",
                "1,12,05,,5,9",
                "2,7,5,3,8",
                "3,1,234,-,5,7",
                "4,1",
                "5,1,1,1,1,1,1",
            ]
        },
    )
    schema = "id bigint, a decimal(18,2), b decimal(18,2), n int"
    expected_exact = [
        (1, Decimal("12.05"), Decimal("0.5"), 9, False),
        (2, Decimal("7.5"), None, 8, True),
        (3, None, Decimal("-0.5"), 7, False),
    ]
    assert_rows_equal(
        exports.scan_decimal_comma(spark, str(source), schema), expected_exact
    )
    expected_truncated = [
        (1, 12, 0, 9, False),
        (2, 7, None, 8, True),
        (3, None, 0, 7, False),
    ]
    assert_rows_equal(
        exports.scan_decimal_comma(spark, str(source), schema, truncate=True),
        expected_truncated,
    )


@pytest.mark.parametrize(
    "fields, amounts",
    [
        pytest.param(
            "9,9,1,1,1,1,1,1,1,1,,5",
            "9.9 1.1 1.1 1.1 1.1 .5",
            id="full width needn't add up",
        ),
        pytest.param("100,10,20,30,40,120", "100 10 20 30 40 120", id="all whole"),
        pytest.param(
            "100,52,10,20,5,30,40,120",
            "100.52 10 20.5 30 40 120",
            id="within two cents",
        ),
        pytest.param("100,53,10,20,5,30,40,120", None, id="three cents off"),
        pytest.param("0,0,0,0,0,0,5", None, id="several readings"),
        pytest.param("9,9,1,1,1,1,1,1,1,1,x,5", None, id="unreadable"),
    ],
)
def test_asset_amounts_are_disambiguated_by_reconciling_components_with_total(
    spark, fields, amounts
):
    (row,) = accepted(
        exports.parse_export(
            make_numbered_lines_df(spark, "HEADER", f"1,2,,4,{fields}"), "actifs"
        )
    ).collect()
    expected = (
        (*map(Decimal, amounts.split()), True) if amounts else (*[None] * 6, False)
    )
    assert row[2:] == (1, 2, None, 4, *expected)


def test_file_names_match_most_specific_export_name(spark):
    expected = {
        "facturation_07.csv": "facturation",
        "mode_facturation.csv": "mode_facturation",
        "service.csv": "services",
        "utilisateurs_statique.csv": "utilisateurs_statique",
        "notes.txt": None,
    }
    assert {name: exports.match_export_name(name) for name in expected} == expected
    file_names_df = make_df(spark, [(name,) for name in expected], "file_name string")
    assert (
        dict(file_names_df.select("file_name", exports.export_name_column()).collect())
        == expected
    )


def test_totals_round_trip_through_tsv(spark, output):
    rows = [
        ("Mai      ", Decimal("-0.05")),
        (' "a,b"', Decimal("9" * 26 + ".99")),
        ("", Decimal(1)),
    ]
    path = sink_kv_text(
        make_df(spark, rows, "label string, total decimal(28,2)"),
        "label",
        "total",
        output,
        "totals",
    )
    assert_rows_equal(scan_kv_tsv(spark, path), rows)


def test_tsv_scan_drops_only_lines_with_missing_or_non_numeric_totals(spark, source):
    write_files(source, {"a.tsv": ["a\t1\t\t", "b", "c\t", "d\tx", "e\t1\t2", ""]})
    assert_rows_equal(scan_kv_tsv(spark, str(source)), [("a", 1), ("e", 1)])


def test_missing_table_raises_instead_of_reading_other_tables_as_text(spark, source):
    write_table(source, "taxi_zones", [])
    for reader in (
        tables.read_text_lines,
        tables.read_sales,
        tables.read_all_deliveries,
    ):
        with pytest.raises(FileNotFoundError):
            reader(spark, str(source))
    with pytest.raises(FileNotFoundError, match="actifs"):
        tables.read_export(spark, str(source), "actifs")
