"""Tests for the SQL expression builders."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import SKIPPED_HOUR
from tests.support import make_single_column_df, collect_column
from txrisk.functions import parsing
from txrisk.functions.numeric import clip, ratio
from txrisk.functions.sql import literal
from txrisk.functions.times import elapsed_days, start_of_hour


def evaluate(spark, expression):
    return spark.range(1).selectExpr(expression).first()[0]


def parse_all(spark, parser, texts):
    return collect_column(
        make_single_column_df(spark, texts, "string").selectExpr(f"{parser('x')} AS x")
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text()), st.lists(st.floats(allow_nan=False)))
def test_literals_round_trip(spark, texts, numbers):
    texts = [*texts, "it's", "back\\slash", "${spark.master}"]
    assert tuple(evaluate(spark, literal({"texts": texts, "numbers": numbers}))) == (
        texts,
        numbers,
    )


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1), 0),
        (datetime(2024, 1, 2, 1), datetime(2024, 1, 1, 23), -1),
        (datetime(2024, 1, 3), datetime(2024, 1, 1), -2),
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12), 1),
        (datetime(2024, 1, 1, 0, 0, 0, 1), datetime(2024, 1, 2), 0),
    ],
)
def test_elapsed_days_are_floored(spark, start, end, days):
    assert evaluate(spark, elapsed_days(literal(start), literal(end))) == days


def test_start_of_hour_ignores_session_time_zone(spark):
    assert evaluate(
        spark, start_of_hour(literal(SKIPPED_HOUR))
    ) == SKIPPED_HOUR.replace(minute=0)


def test_clip_preserves_null_and_ratio_defaults_on_zero_denominator(spark):
    clipped_df = make_single_column_df(spark, [-5.0, 0.5, 5.0, None]).selectExpr(
        f"{clip('x', 0.0, 1.0)} AS x"
    )
    assert collect_column(clipped_df) == [0, 0.5, 1, None]
    assert evaluate(spark, ratio("1", "0", default=7)) == 7


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    cases = {" 12 ": 12, "+.5": 0.5, "2.5e3": 2500, "7.": 7}
    cases |= dict.fromkeys(
        ["1,250.00", "--3", "1d", "0x1p3", "1e999", "Infinity", "NaN", "", "."]
    )
    cases |= dict.fromkeys(["1\x00", "\x011", " \t1", "1\n ", "1F "])
    assert parse_all(spark, parsing.parse_number, cases) == list(cases.values())


def test_parse_whole_number_accepts_integral_decimals(spark):
    cases = {"1.0": 1, "1e1": 10, "0.5": None, "1e12": None, "no": None}
    assert parse_all(spark, parsing.parse_whole_number, cases) == list(cases.values())


def test_parse_time_rejects_invalid_or_incomplete_timestamps(spark):
    invalid = [
        "2024-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00",
        "2024-1-1T10:00:00Z",
        "2024-01-01",
    ]
    assert parse_all(spark, parsing.parse_time, ["2024-03-10T02:30:00Z", *invalid]) == [
        SKIPPED_HOUR,
        *[None] * len(invalid),
    ]


def test_alternate_timestamp_formats_preserve_wall_clock_time(spark):
    cases = {
        "2024-03-10T02:30:00.000120Z": SKIPPED_HOUR.replace(microsecond=120),
        "2024-03-10 02:30:00+05:30": SKIPPED_HOUR,
        "3/10/2024 2:30": SKIPPED_HOUR,
        "2024-03-10": datetime(2024, 3, 10),
        **dict.fromkeys(["13/10/2024", "2024-03", "2024-03-10 later"]),
    }
    assert parse_all(
        spark, lambda x: parsing.parse_time(x, ["iso", "month_first"]), cases
    ) == list(cases.values())
    assert evaluate(
        spark, parsing.parse_time("'10/03/2024'", ["day_first"])
    ) == datetime(2024, 3, 10)


def test_split_csv_line_keeps_long_quoted_field_intact(spark):
    long_field = 'x,""' * 50_000
    assert parse_all(spark, parsing.split_csv_line, [f'a,"{long_field}",']) == [
        ["a", f'"{long_field}"', ""]
    ]
