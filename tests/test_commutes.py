"""Tests for home and work location inference, with manually calculated expected rows."""

from placewise.queries.users import user_commutes
from tests.builders import (
    OUTPOST,
    PERTH,
    SYDNEY,
    make_message,
    make_reaction,
    write_source,
)
from tests.comparison import assert_same_rows, haversine_km

OFFICE = (-33.8, 151.2)
CAFE = (-33.7, 151.2)
FLAT = (-33.95, 151.1)
GYM = (-33.9, 151.0)


def test_commute_locations_use_local_time_and_distinct_day_counts(spark, tmp_path):
    events = [
        # Sydney is UTC+11 in January and UTC+10 in July, so these are Monday 09:00 and Friday 16:59:59 local time.
        make_message(1, 1, "2022-01-09 22:00:00", OFFICE),
        make_reaction("1", "2022-07-08 06:59:59", OFFICE),
        # The cafe has more events than the office, but all on a single working day.
        *[make_reaction("1", "2022-01-11 01:00:00", CAFE)] * 3,
        # Monday 17:00 and Saturday noon tie for the home location; the tie-breaker picks the southern cell.
        make_message(2, 1, "2022-01-10 06:00:00", FLAT),
        make_message(3, 1, "2022-01-15 01:00:00", GYM),
        # Events outside the home city are ignored.
        *(make_reaction("1", f"2022-03-0{day} 15:00:00", PERTH) for day in (1, 2, 3)),
        make_message(4, 2, "2022-01-15 01:00:00", SYDNEY),
        # Messages from a city without a time zone or with a null sender are excluded.
        make_message(5, 3, "2022-01-15 01:00:00", OUTPOST),
        make_message(6, None, "2022-01-15 01:00:00", SYDNEY),
    ]
    assert_same_rows(
        user_commutes(spark, write_source(tmp_path, events)),
        [
            ("1", *FLAT, 1, *OFFICE, 2, round(1000 * haversine_km(FLAT, OFFICE))),
            ("2", *SYDNEY, 1, None, None, 0, None),
        ],
    )
