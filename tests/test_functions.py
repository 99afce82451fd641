from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caretally.functions import exact, parsing
from caretally.functions.visits import START, is_night, visit_day
from caretally.operators.rows import create_small_df


def apply_to_texts(spark, func, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", func(col("text"))).collect())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**6)),
        min_size=1,
        max_size=200,
    )
)
@example([(201, 200), (-201, 200), (1, 200), (-1, 201), (2675, 1000), (0, 7)])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, ratios):
    df = create_small_df(spark, ratios, "a bigint, b bigint")
    for a, b, rounded in df.select(
        "a", "b", exact.rounded_ratio(col("a"), col("b"))
    ).collect():
        hundredths = math.floor(abs(Fraction(a, b)) * 100 + Fraction(1, 2))
        assert repr(rounded) == repr((hundredths if a > 0 else -hundredths) / 100)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=1, max_size=200))
@example(
    [
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 5, 30, 0, 1)),
        (datetime.max, datetime.min),
    ]
)
def test_elapsed_micros_is_exact_and_ignores_dst(spark, pairs):
    df = create_small_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
    assert [row[0] for row in df.select(exact.elapsed_micros("a", "b")).collect()] == [
        (b - a) // timedelta(microseconds=1) for a, b in pairs
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=1, max_size=200))
@example(
    [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.min,
        datetime.max,
    ]
)
def test_date_and_night_flag_match_python_datetime(spark, timestamps):
    df = create_small_df(spark, list(zip(timestamps)), f"{START} timestamp_ntz")
    actual = df.select(
        exact.micros_to_date(exact.epoch_micros(START)), visit_day(), is_night()
    ).collect()
    assert actual == [
        (ts.date(), ts.date(), not 6 <= ts.hour <= 22) for ts in timestamps
    ]


def test_exact_sum_avoids_int64_overflow(spark):
    values = [2**62 + 1] * 9 + [-1_500_001, None]
    df = create_small_df(spark, [(value,) for value in values], "micros bigint")
    assert df.agg(exact.exact_sum("micros")).first()[0] == Decimal(
        sum(filter(None, values))
    )


def test_parse_flag(spark):
    strict = {
        "True": True,
        "False": False,
        "true": None,
        "FALSE": None,
        " True": None,
        "1": None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, parsing.parse_flag, strict) == strict
    any_case = strict | {
        "true": True,
        "FALSE": False,
        "fal\N{LATIN SMALL LETTER LONG S}e": None,
        "true\n": None,
    }
    assert (
        apply_to_texts(
            spark, lambda text: parsing.parse_flag(text, any_case=True), any_case
        )
        == any_case
    )


def test_parse_integer(spark):
    valid = {
        "0": 0,
        "9": 9,
        "3.9": 3,
        " 12abc": 12,
        "+5": 5,
        "-0": 0,
        "1e3": 1,
        "0x1A": 0,
    }
    valid |= {"0" * 30 + "7": 7, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        [
            "2147483648",
            "9" * 40,
            "None",
            " ",
            "",
            "- 1",
            ".5",
            "\N{FULLWIDTH DIGIT ONE}",
            None,
        ]
    )
    assert (
        apply_to_texts(spark, parsing.parse_integer, valid | invalid) == valid | invalid
    )


def test_parse_timestamp(spark):
    valid = {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05 10:00": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00Z": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00:00+02:00": datetime(2024, 1, 5, 8),
        "1990-05-01T23:30-00:45": datetime(1990, 5, 2, 0, 15),
        "2024-01-05T10:00:00.5+18:00": datetime(2024, 1, 4, 16, 0, 0, 500_000),
        "2024-02-29T10:00:00.123999999Z": datetime(2024, 2, 29, 10, 0, 0, 123_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = dict.fromkeys(
        [
            *(
                "2023-02-29",
                "0000-01-01",
                "2024-13-01",
                "2024-1-5",
                "01/05/2024",
                "10:00:00",
                "now",
                "2024-01-05T",
            ),
            *(
                "2024-01-05 24:00",
                "2024-01-05 10:00:60",
                "2024-01-05 10",
                "2024-01-05 10:00.5",
                "2024-01-05+02:00",
            ),
            *(
                "2024-01-05T10:00+18:01",
                "2024-01-05T10:00+0200",
                "2024-01-05T10:00:00.1234567890",
                "2024-01-05\n",
            ),
        ]
    )
    assert (
        apply_to_texts(spark, parsing.parse_timestamp, valid | invalid)
        == valid | invalid
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata"])
def test_ambiguous_and_nonexistent_local_times_use_offset_before_dst_transition(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    expected = {
        "2024-11-03 01:30": datetime(2024, 11, 3, 5, 30),
        "2025-03-09 02:30": datetime(2025, 3, 9, 7, 30),
        "2025-03-09 03:30": datetime(2025, 3, 9, 7, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: parsing.parse_timestamp(text, "America/New_York"),
            expected,
        )
        == expected
    )
