import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.fields import (
    csv_fields,
    split_fields_drop_trailing_empty,
    split_fields,
)
from tallyhouse.functions.numbers import (
    comma_decimal,
    identifier,
    parse_point_decimal,
    truncate_to_integer,
)
from tallyhouse.functions.text import concat_null_as_empty, tokens, words
from tallyhouse.functions.times import (
    hour_start,
    seconds_between,
    parse_date_strict,
    strict_timestamp,
)
from tests.support import make_df, settings


def assert_parses(spark, parser, valid_cases: dict, bad=()):
    expected = valid_cases | dict.fromkeys(bad)
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parser(col("text"))).collect()) == expected


def test_identifiers_are_ascii_digits_only(spark):
    valid_cases = {"7": 7, "007": 7, "9" * 18: 10**18 - 1}
    assert_parses(
        spark,
        identifier,
        valid_cases,
        bad=[None, "", "-1", "+1", " 1", "1\n", "1.0", "9" * 19, "١"],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_point_decimals_are_never_rounded_or_trimmed(spark, ansi):
    valid_cases = {
        "-12.5": Decimal("-12.5"),
        "3": 3,
        "999999999999.99": Decimal("999999999999.99"),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        invalid_inputs = ["", ".5", "5.", "1.234", "1e2", " 5", "NaN", "1" * 13]
        assert_parses(
            spark,
            lambda text: parse_point_decimal(text, 2),
            valid_cases,
            invalid_inputs,
        )


def test_comma_decimals_allow_missing_integer_or_fractional_part(spark):
    valid_cases = {
        "12,05": Decimal("12.05"),
        "12": 12,
        ",07": Decimal("0.07"),
        "-,5": Decimal("-0.5"),
    }
    assert_parses(
        spark,
        comma_decimal,
        valid_cases,
        bad=["", ",", "-", "5,", "1.5", "1,234", "1,2,3", "5\n", "1" * 13],
    )


def test_truncate_to_integer_rounds_toward_zero(spark):
    assert_parses(
        spark,
        lambda text: truncate_to_integer(comma_decimal(text)),
        {"12,99": 12, "-12,99": -12, "-,5": 0},
        ["x"],
    )


def test_dates_must_be_valid_and_match_the_format(spark):
    valid_cases = {"2/29/2024": date(2024, 2, 29), "01/02/2024": date(2024, 1, 2)}
    invalid_inputs = [
        "2/29/2023",
        "13/1/2024",
        "1/2/24",
        "001/2/2024",
        "1/1/0000",
        "1/2/2024 ",
        "2024-01-02",
    ]
    assert_parses(
        spark,
        lambda text: parse_date_strict(text, "M/d/yyyy"),
        valid_cases,
        invalid_inputs,
    )
    assert_parses(
        spark,
        lambda text: parse_date_strict(text, "dd.MM.yyyy"),
        {"02.01.2024": date(2024, 1, 2)},
        ["2.1.2024"],
    )
    with pytest.raises(ValueError, match="MMM"):
        parse_date_strict("text", "d MMM yyyy")


def test_timestamps_support_year_9999(spark):
    valid_cases = {
        "9999-01-01 00:00:00": datetime(9999, 1, 1),
        "2024-05-12": datetime(2024, 5, 12),
    }
    assert_parses(
        spark, strict_timestamp, valid_cases, bad=["2024", "2024-05-12 25:00:00", "now"]
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_ts = "2025-03-09 02:30:00.25"
    midnight = lit("2025-03-09").cast("timestamp_ntz")
    assert_parses(
        spark,
        lambda text: hour_start(strict_timestamp(text)),
        {dst_gap_ts: datetime(2025, 3, 9, 2)},
    )
    assert_parses(
        spark,
        lambda text: seconds_between(midnight, strict_timestamp(text)),
        {dst_gap_ts: Decimal("9000.25")},
    )


def test_tokens_split_on_ascii_whitespace_only(spark):
    assert_parses(
        spark,
        tokens,
        {"": [], " \t": [], "  A,\x0bb\x0cc\xa0d ": ["A,", "b", "c\xa0d"]},
    )


def test_words_ignore_case_and_punctuation_but_keep_symbols(spark):
    valid_cases = {
        "Open-Source «ÉTÉ»…": ["open", "source", "été"],
        "C++ $5 a_b": ["c++", "$5", "a", "b"],
        "ΟΔΟΣ": ["οδος"],
    }
    assert_parses(spark, words, valid_cases)


def test_words_do_not_depend_on_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert_parses(spark, words, {"ÉPI": ["épi"]})
    finally:
        locale_class.setDefault(original_locale)


def test_concat_treats_null_as_empty_string(spark):
    assert_parses(
        spark,
        lambda text: concat_null_as_empty("-", text, lit(1)),
        {"a ": "a -1", None: "-1"},
    )


def test_split_variants_keep_or_drop_trailing_empty_fields(spark):
    assert_parses(
        spark,
        lambda line: split_fields(line, "|"),
        {"": [""], "|a||": ["", "a", "", ""]},
    )
    assert_parses(
        spark,
        lambda line: split_fields_drop_trailing_empty(line, "|"),
        {"": [], "||": [], "|a||": ["", "a"], "a| ": ["a", " "]},
    )


def reference_parse_csv(line: str) -> list[str] | None:
    fields, state = [[]], "start"
    for char in line:
        match state, char:
            case "quoted", '"':
                state = "closed"
            case ("quoted", _) | ("closed", '"'):
                state = "quoted"
                fields[-1].append(char)
            case _, ",":
                state = "start"
                fields.append([])
            case "start", '"':
                state = "quoted"
            case ("closed", _) | ("plain", '"'):
                return None
            case _:
                state = "plain"
                fields[-1].append(char)
    return None if state == "quoted" else ["".join(chars) for chars in fields]


def test_csv_fields_matches_reference_parser(spark):
    rng = random.Random(4)
    lines = {
        "".join(rng.choices('"",,a 𝔵\\', k=rng.randrange(12))) for _ in range(20_000)
    }
    assert_parses(
        spark, csv_fields, {line: reference_parse_csv(line) for line in lines}
    )


def test_csv_fields_handles_very_long_lines(spark):
    lines = [
        '1,"' + 'a"",' * 100_000 + '",3',
        '"a",' * 100_000,
        '1,"' + 'a"",' * 100_000,
    ]
    assert_parses(
        spark, csv_fields, {line: reference_parse_csv(line) for line in lines}
    )
