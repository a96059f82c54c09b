"""Test column expressions against synthetic edge cases."""

import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array

from placewise.functions.columns import change_flag, parse_decimal_comma
from placewise.functions.geo import haversine_km, has_finite_coordinates
from placewise.functions.times import (
    parse_event_timestamp,
    processing_time,
    to_local_time,
    utc_date,
    week_label,
)
from tests.builders import make_df
from tests.comparison import collect_rows


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in collect_rows(make_df(spark, rows, schema).select(expression))
    ]


def test_haversine(spark):
    rows = [
        (0, 0, 0, 1),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (100, 0, 80, 180),
        (None, 0, 0, 0),
        (0, 0, 0, None),
    ]
    distances = evaluate(
        spark,
        haversine_km("a", "b", "c", "d"),
        rows,
        "a double, b double, c double, d double",
    )
    assert distances[:4] == pytest.approx([111.195, 20015.087, 111.195, 0], abs=1e-3)
    assert distances[4:] == [None, None]


def test_has_finite_coordinates_requires_finite_lat_and_lon(spark):
    rows = [
        (0, 0),
        (500, -500),
        (None, 1),
        (1, None),
        (math.nan, 1),
        (1, math.inf),
        (-math.inf, 1),
    ]
    assert (
        evaluate(spark, has_finite_coordinates(), rows, "lat double, lon double")
        == [True] * 2 + [False] * 5
    )


def test_parse_decimal_comma(spark):
    valid_cases = {"-33,875": -33.875, " 1.5 ": 1.5, "+7": 7.0, ",5": 0.5}
    invalid_inputs = [None, "", "-", "n/a", "NaN", "Infinity", "1d", "1,2,3", "28°30'S"]
    parsed = evaluate(
        spark,
        parse_decimal_comma("text"),
        [(text,) for text in [*valid_cases, *invalid_inputs]],
        "text string",
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_event_timestamp_uses_first_non_null_value(spark):
    first = "2022-03-01 10:00:00"
    second = "2022-03-02 11:00:00.25"
    rows = [(first, second), (None, second), ("", second), (None, None)]
    timestamps = evaluate(
        spark, parse_event_timestamp("a", "b"), rows, "a string, b string"
    )
    assert timestamps == [
        datetime(2022, 3, 1, 10),
        datetime(2022, 3, 2, 11, 0, 0, 250_000),
        None,
        None,
    ]


def test_parse_event_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "now",
        "2022",
        "2022-03-01",
        "2022-03-01T10:00:00",
        "2022-03-01 10:00:00\n",
        "2022-03-01 10:00:00+02:00",
    ]
    invalid_inputs += [
        "2022-02-30 10:00:00",
        "2022-03-01 24:00:00",
        "0000-00-00 00:00:00",
    ]
    assert set(
        evaluate(
            spark,
            parse_event_timestamp("a", "a"),
            [(text,) for text in invalid_inputs],
            "a string",
        )
    ) == {None}


def test_local_time_follows_daylight_saving(spark):
    rows = [
        (f"2022-04-02 {hour}:30:00", tz)
        for tz in ("Australia/Sydney", None)
        for hour in (15, 16)
    ]
    timestamp_col = parse_event_timestamp("text", "text")
    schema = "text string, zone string"
    ambiguous_time = datetime(2022, 4, 3, 2, 30)
    assert evaluate(spark, to_local_time(timestamp_col, "zone"), rows, schema) == [
        ambiguous_time,
        ambiguous_time,
        None,
        None,
    ]
    assert evaluate(spark, to_local_time(timestamp_col, "zone", "UTC"), rows, schema)[
        2
    ] == datetime(2022, 4, 2, 15, 30)


def test_utc_date_ignores_session_time_zone(spark):
    rows = [("2022-03-01 00:00:00",), ("1969-12-31 23:59:59",)]
    dates = evaluate(spark, utc_date(parse_event_timestamp("a", "a")), rows, "a string")
    assert dates == [date(2022, 3, 1), date(1969, 12, 31)]


def test_week_labels_at_year_boundary(spark):
    labels = array(week_label("day"), week_label("day", iso_year=True))
    rows = [(date(2022, 1, 1),), (date(2022, 12, 26),), (date(2022, 1, 31),), (None,)]
    expected = [
        ["2022-W52", "2021-W52"],
        ["2022-W52"] * 2,
        ["2022-W05"] * 2,
        [None] * 2,
    ]
    assert evaluate(spark, labels, rows, "day date") == expected


def test_change_flag(spark):
    rows = [("a", "b"), ("a", "a"), ("a", None), (None, "a")]
    assert evaluate(
        spark, change_flag("now", "before"), rows, "now string, before string"
    ) == [1, 0, 0, 0]


def test_processing_time():
    expected_utc = datetime(2022, 3, 1, 2, tzinfo=UTC)
    assert processing_time(datetime(2022, 3, 1, 2)) == expected_utc
    assert (
        processing_time(datetime(2022, 3, 1, 5, tzinfo=timezone(timedelta(hours=3))))
        == expected_utc
    )
    assert abs(processing_time() - datetime.now(UTC)) < timedelta(minutes=1)
