from datetime import UTC, date, datetime
from decimal import Decimal
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import array, col, lit

from courtbook.functions import cells, dates, display, text, urls
from tests.support.frames import at, make_df, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert a column function's outputs with ANSI mode on and off, in a non-UTC time zone."""

    def assert_outputs(column_fn, expected: dict, data_type: str = "string"):
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert (
            dict(collect_tuples(input_df.withColumn("result", column_fn(col("value")))))
            == expected
        )

    spark_conf = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with settings(spark, spark_conf):
        yield assert_outputs


def nulls(*inputs) -> dict:
    return dict.fromkeys([None, *inputs])


def test_as_integer_strips_commas_and_truncates_decimals(check):
    valid_cases = {
        "1,234": 1234,
        "12.9": 12,
        "-3.7": -3,
        "1e1": 10,
        "+5": 5,
        "\xa07 ": 7,
        ".5": 0,
        "5.": 5,
    }
    check(
        cells.as_integer,
        valid_cases
        | nulls("", "-", "DNP", "5f", "inf", "5%", "٣", "2147483648", "1e999"),
    )


def test_as_real_strips_percent_sign_without_rescaling(check):
    valid_cases = {
        "45.5%": 45.5,
        "45.5\xa0%": 45.5,
        ".750": 0.75,
        "-1E-2": -0.01,
        "1e308": 1e308,
    }
    check(
        cells.as_real,
        valid_cases
        | nulls("1,234.5", "-", ".", "nan", "1d", "0x10", "1e999", "-1e999"),
    )


def test_parse_int_pair_requires_full_match(check):
    valid_cases = {
        "95-269": [95, 269],
        " 41 \xa0- 97 ": [41, 97],
        "99999999999-1": [None, 1],
    }
    invalid_cases = dict.fromkeys(
        ["80-71 OT", "-1-2", "1-2-3", "1–2", "", None], [None, None]
    )
    check(
        lambda value: array(*cells.parse_int_pair(value)), valid_cases | invalid_cases
    )


def test_height_parsing_and_formatting(check):
    check(
        cells.as_height, {"6-1": 73, "6-13": 85, "0-0": 0} | nulls("6'1", "999999999-1")
    )
    check(
        display.format_height,
        {73: "6-1", 11: "0-11", 0: "—", -5: "—", None: "—"},
        "int",
    )
    check(
        lambda inches: cells.as_height(display.format_height(inches)),
        {n: n for n in range(1, 99)},
        "int",
    )


def test_url_param_returns_first_non_empty_value(check):
    present_cases = {
        "?Team=North+Tech": "North Tech",
        "t.php?x=1&Team=North Tech": "North Tech",
        "https://a.example/?Team=&Team=b&Team=c#x": "b",
        "?Team=A%26T%C3%a9": "A&Té",
        "?Team=100%+%2": "100% %2",
        "?Team=%E9x": "\ufffdx",
        "?Team=a=b?c": "a=b?c",
    }
    missing_cases = nulls(
        "?team=b",
        "?MyTeam=b",
        "Team=b",
        "#?Team=b",
        "?x=1#&Team=b",
        "?x=?Team=b",
        "?Team=",
    )
    check(lambda href: urls.url_param(href, "Team"), present_cases | missing_cases)


def test_form_encode_matches_quote_plus_and_round_trips(check):
    values = ["A&T", "a b+c", "*~_.-", "é😀", "%7E", "".join(map(chr, range(32, 127)))]
    check(urls.form_encode, {value: quote_plus(value) for value in values})
    check(
        lambda v: urls.url_param(urls.build_url("p", A=v, B=v), "B"),
        {v: v for v in values},
    )


def test_parse_game_date_requires_weekday_prefix(check):
    valid_cases = dict.fromkeys(
        ["Fri Nov 7, 2025", "XYZ \xa0NOV 07, 2025"], date(2025, 11, 7)
    )
    invalid_cases = nulls(
        "Nov 7, 2025",
        "Fri, Nov 7, 2025",
        "TBA",
        "Mon Feb 30, 2026",
        "Fri Nov 7, 2025 ",
        "Fri Nov 7, 25",
    )
    check(dates.parse_game_date, valid_cases | invalid_cases)


def test_parse_instant_requires_utc_offset(check):
    equivalent_inputs = [
        "2026-02-03T06:00:00Z",
        "2026-02-03T01:00:00-05:00",
        "2026-02-03T11:30:00.000+0530",
    ]
    subsecond_cases = {"2026-02-03T06:00:00.25Z": at(3).replace(microsecond=250_000)}
    invalid_cases = nulls(
        "2026-02-03T06:00:00",
        "2026-02-03",
        "2026-02-30T06:00:00Z",
        "2026-02-03T25:00:00Z",
        "now",
    )
    check(
        dates.parse_instant,
        dict.fromkeys(equivalent_inputs, at(3)) | subsecond_cases | invalid_cases,
    )


def test_utc_date_and_hour_ignore_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    expected_dates = {
        at(3, 23, 59): date(2026, 2, 3),
        at(4, 0): date(2026, 2, 4),
        before_epoch: date(1969, 12, 31),
    }
    check(dates.utc_date, expected_dates, "timestamp")
    check(dates.utc_hour, {at(3, 23, 59): at(3, 23), at(3, 7): at(3, 7)}, "timestamp")


def test_numbers_are_formatted_with_fixed_decimals(check):
    expected = {
        Decimal("0.45"): "0.5",
        Decimal("-2.25"): "-2.3",
        Decimal("999.99"): "1000.0",
        Decimal(0): "0.0",
    }
    check(display.format_stat, expected | {None: "—"}, "decimal(5,2)")
    check(
        lambda value: display.format_stat(value, 2),
        {2.675: "2.68", 1234.0: "1234.00"},
        "double",
    )
    check(
        lambda wins: display.format_pair(wins, lit(4)),
        {18: "18-4", 0: "0-4", None: "—-4"},
        "int",
    )


def test_normalizes_case_whitespace_and_accents_in_names(check):
    check(text.comparable_name, {" ÉLAN \xa0\tTech\u2003": "élan tech", "\xa0": ""})
    check(text.without_accents, {"Névlilöv Šárka": "Nevlilov Sarka"})
    check(text.strip, {"\xa0\n a b\u3000": "a b"})
