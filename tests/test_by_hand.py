"""Edge-case tests that run queries on small synthetic event logs and check manually calculated results.

Cities A, B and C lie on the equator at longitudes 0, 10 and 20, so distance is proportional to the longitude difference.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count
from typing import NamedTuple

import pytest

from placewise.queries.catalog import QUERIES
from tests.builders import (
    NULL_POSITION,
    make_delivery,
    make_message,
    make_reaction,
    make_subscription,
    write_source,
)
from tests.comparison import assert_same_rows

A, B, C = (0.0, 0.0), (0.0, 10.0), (0.0, 20.0)
CITIES = [(1, "A", "0", "0"), (2, "B", "0", "10"), (3, "C", "0", "20")]
TIMEZONES = [("A", "Australia/Sydney"), ("B", "Australia/Adelaide")]
DEGREE_KM = 6371 * math.pi / 180

_ids = count(1000)


class Case(NamedTuple):
    log: list[dict]
    expected: list[tuple]
    deliveries: list[dict] = []


def day(day_number: int) -> date:
    """Return the date for a day number in 2022.

    Day 1 is Saturday, 1 January; February starts on day 32, March on day 60 and April on day 91.
    """
    return date(2021, 12, 31) + timedelta(day_number)


def format_noon_timestamp(day_number: int) -> str:
    return f"{day(day_number)} 12:00:00"


def make_messages(user_id, at, *days: int, to=None) -> list[dict]:
    """Build messages with increasing IDs, so same-day messages sort in the order they are listed."""
    return [
        make_message(next(_ids), user_id, format_noon_timestamp(day_number), at, to)
        for day_number in days
    ]


def make_direct_messages(*pairs: tuple[int, int]) -> list[dict]:
    return [
        row
        for sender, recipient in pairs
        for row in make_messages(sender, NULL_POSITION, 1, to=recipient)
    ]


def make_subscriptions(user_id, *channel_ids: int, at=NULL_POSITION) -> list[dict]:
    return [
        make_subscription(str(user_id), channel_id, format_noon_timestamp(1), at)
        for channel_id in channel_ids
    ]


def make_position_east(km: float) -> tuple[float, float]:
    return 0.0, km / DEGREE_KM


CASES = {
    "city_flows": Case(
        make_messages(1, A, 1, 3)
        + make_messages(1, B, 2, 4)
        + make_messages(2, A, 30, 32)
        + make_messages(2, C, 31),
        [
            ("2022-01", "A", "B", 2, 1, 2 / 3, 1),
            ("2022-01", "A", "C", 1, 1, 1 / 3, 1),
            ("2022-01", "B", "A", 1, 1, 1.0, -1),
            ("2022-02", "C", "A", 1, 1, 1.0, 1),
        ],
    ),
    "frequent_routes": Case(
        make_messages(1, A, 1, 3, 5)
        + make_messages(1, B, 2, 4)
        + make_messages(2, A, 1, 3)
        + make_messages(2, B, 2, 4)
        + make_messages(2, C, 5),
        [
            ("A", "B", "A", None, 2, 3),
            ("B", "A", "B", None, 2, 2),
            ("A", "B", "A", "B", 2, 2),
        ],
    ),
    "trips_from_home": Case(
        make_messages(1, B, 1)
        + make_messages(1, A, 2, 30)
        + make_messages(1, B, 31, 32, 34)
        + make_messages(1, C, 33)
        + make_messages(2, A, 1),
        [
            ("1", 0, "A", day(1), day(1), ["B"], 1, day(2), False),
            ("1", 2, "A", day(31), day(34), ["B", "C", "B"], 4, None, True),
        ],
    ),
    "home_history": Case(
        make_messages(1, A, 1, 29)
        + make_messages(1, C, 30, 57)
        + make_messages(1, A, 58, 86)
        + make_messages(1, B, 87, 115)
        + make_messages(2, A, 1, 28),
        [("1", 1, "A", None, day(1), day(87), 2), ("1", 2, "B", "A", day(87), None, 1)],
    ),
    "home_city_streak": Case(
        make_messages(1, A, *range(1, 28))
        + make_messages(1, B, *range(28, 54))
        + make_messages(2, A, *range(1, 27), 28)
        + make_messages(3, A, *range(1, 28))
        + make_messages(3, B, 27),
        [
            ("1", "A", day(1), day(27), 27),
            ("2", None, None, None, None),
            ("3", None, None, None, None),
        ],
    ),
    "home_city_rules": Case(
        make_messages(1, C, 1, 1, 40, 40)
        + make_messages(1, A, 2, 2, 2)
        + make_messages(1, B, 3, 30)
        + make_messages(2, B, 1, 29)
        + make_messages(2, A, 30, 30, 30),
        [("1", None, "A", "B", "C", False), ("2", "B", "B", "B", "B", True)],
    ),
    # Travelling ten degrees at 1,000 km/h takes 4,003.02 seconds.
    "impossible_travel": Case(
        [
            make_message(1, 1, "2022-01-01 00:00:00", make_position_east(99.9)),
            make_message(2, 1, "2022-01-01 00:00:00", A),
            make_message(3, 1, "2022-01-01 00:00:00", B),
            make_message(4, 1, "2022-01-01 01:06:43", C),
            make_message(5, 1, "2022-01-01 02:13:27", B),
        ],
        [
            ("1", 3, 2, datetime(2022, 1, 1), 1, 2, 10 * DEGREE_KM, 0.0),
            ("1", 4, 3, datetime(2022, 1, 1, 1, 6, 43), 2, 3, 10 * DEGREE_KM, 4003.0),
        ],
    ),
    "user_travel_range": Case(
        make_messages(1, B, 1)
        + make_messages(1, A, 2)
        + make_messages(1, C, 3)
        + make_messages(2, A, 1),
        [
            (
                "1",
                3,
                3,
                *(
                    round(degrees * DEGREE_KM, 3)
                    for degrees in (30, 20, math.sqrt(200 / 3))
                ),
            ),
            ("2", 1, 1, 0.0, 0.0, 0.0),
        ],
    ),
    "user_mart_snapshots": Case(
        make_messages(1, A, 1, 2, 3)
        + make_messages(1, B, 4, 31, 32)
        + [make_reaction("9", format_noon_timestamp(60))],
        [
            ("1", "2022-01", "B", "A", 2),
            ("1", "2022-02", "B", "B", 2),
            ("1", "2022-03", "B", "B", 2),
        ],
    ),
    "zone_activity_rollup": Case(
        make_messages(1, A, 1) + [make_reaction("1", format_noon_timestamp(3), B)],
        [
            *(("day", "2022-01-01", zone_id, 1, 0, 0, 1, 1) for zone_id in (1, None)),
            *(("week", "2021-W52", zone_id, 1, 0, 0, 1, 1) for zone_id in (1, None)),
            *(("day", "2022-01-03", zone_id, 0, 1, 0, 0, 1) for zone_id in (2, None)),
            *(("week", "2022-W01", zone_id, 0, 1, 0, 0, 1) for zone_id in (2, None)),
            *(
                (*period, *counts)
                for period in (("month", "2022-01"), ("all", "all"))
                for counts in (
                    (1, 1, 0, 0, 1, 1),
                    (2, 0, 1, 0, 0, 1),
                    (None, 1, 1, 0, 1, 1),
                )
            ),
        ],
    ),
    # Zone 1 has exactly three times its baseline, zone 2 has one more event, and zone 3 is below the minimum event count.
    "zone_activity_spikes": Case(
        [
            row
            for at in (A, B)
            for row in make_messages(
                1, at, *list(range(1, 29)) * 3, *list(range(1, 15)) * 2, *[29] * 12
            )
        ]
        + make_messages(2, B, 29)
        + make_messages(1, C, *[28] * 20, *[29] * 9),
        [(day(29), 2, 13, 4.0, 2, 12)],
    ),
    "zone_retention": Case(
        make_messages(1, A, 31)
        + make_messages(1, B, 60)
        + make_messages(2, A, 1)
        + make_messages(3, B, 60),
        [
            ("2022-01", 1, 0, 2, 2, 2, 1.0),
            ("2022-01", 1, 1, 2, 0, 0, 0.0),
            ("2022-01", 1, 2, 2, 1, 0, 0.5),
            ("2022-03", 2, 0, 1, 1, 1, 1.0),
        ],
    ),
    "zone_rolling_users": Case(
        make_messages(1, A, 1, 1) + make_messages(2, A, 30),
        [
            *((day(day_number), 1, 1, 1, 1, 1.0) for day_number in (1, 30)),
            *((day(day_number), 1, 0, 1, 1, 0.0) for day_number in range(2, 8)),
            *((day(day_number), 1, 0, 0, 1, 0.0) for day_number in range(8, 29)),
            (day(29), 1, 0, 0, 0, None),
        ],
    ),
    "zone_daily_population": Case(
        make_messages(1, A, 1)
        + make_messages(1, C, 3)
        + make_messages(1, B, 3)
        + make_messages(2, A, 3),
        [
            *((day(1), 1, 1, 1, 0), (day(2), 1, 1, 0, 0), (day(3), 1, 1, 1, 1)),
            *((day(1), 2, 0, 0, 0), (day(2), 2, 0, 0, 0), (day(3), 2, 1, 1, 0)),
            *((day(day_number), 3, 0, 0, 0) for day_number in (1, 2, 3)),
        ],
    ),
    "zone_top_channels": Case(
        make_subscriptions(1, 2, 2, 3, 4, 5, 9, 10, at=A)
        + make_subscriptions(2, 9, at=A)
        + make_subscriptions(2, 9, at=B)
        + make_subscriptions(3, 9, at=B)
        + make_subscriptions(4, 9),
        [
            ("2022-01", 1, 1, "9", 2, 2 / 3),
            *(
                ("2022-01", 1, rank, channel_id, 1, 1.0)
                for rank, channel_id in ((2, "10"), (3, "2"), (4, "3"), (5, "4"))
            ),
            ("2022-01", 2, 1, "9", 2, 2 / 3),
        ],
    ),
    # Daylight saving time ended in Sydney at 16:00 UTC on Saturday, 2 April.
    "zone_local_hours": Case(
        [
            make_message(1, 1, "2022-04-02 15:30:00", A),
            make_reaction("1", "2022-04-02 16:30:00", A),
            make_subscription("1", 1, "2022-04-02 17:00:00", A),
            make_message(2, 1, "2022-07-03 14:30:00", B),
            make_message(3, 1, "2022-07-03 23:59:59", C),
        ],
        [
            (1, 7, 2, 1, 1, 0, 2 / 3),
            (1, 7, 3, 0, 0, 1, 1 / 3),
            (2, 1, 0, 1, 0, 0, 1.0),
            (3, 7, 23, 1, 0, 0, 1.0),
        ],
    ),
    "zone_new_users": Case(
        make_messages(1, A, 2)
        + make_messages(1, B, 3)
        + make_messages(2, A, 3)
        + make_messages(3, A, 9)
        + make_messages(None, C, 1),
        [(date(2021, 12, 27), 1, 1, 1), (day(3), 1, 2, 3)],
    ),
    "zone_residents_visitors": Case(
        make_messages(1, A, 1, 2)
        + make_messages(2, C, 1, 2, 3)
        + make_messages(2, A, 4, 5)
        + make_messages(3, A, 1)
        + make_messages(3, B, 32, 33),
        [
            ("2022-01", 1, 1, 2, 2, 3, "B"),
            ("2022-01", 3, 1, 0, 3, 0, None),
            ("2022-02", 2, 1, 0, 2, 0, None),
        ],
    ),
    "zone_message_flows": Case(
        make_messages(1, A, 1, 2, 3, 9, to=2)
        + make_messages(2, C, 2)
        + make_messages(2, B, 2)
        + make_messages(2, A, 9, to=2),
        [
            ("2022-01", 1, None, 1, 1, 1),
            ("2022-01", 1, 2, 2, 1, 1),
            ("2022-01", 1, 1, 1, 1, 1),
        ],
    ),
    "activity_heatmap": Case(
        make_messages(1, (-0.01, 0.125), 1)
        + make_messages(None, (-0.01, 0.124), 1)
        + make_messages(2, (91.0, 0.0), 1),
        [
            (1, -1, 0, 2, 1, 1),
            (8, -1, 0, 1, 0, 1),
            (8, -1, 1, 1, 1, 1),
            (64, -1, 7, 1, 0, 1),
            (64, -1, 8, 1, 1, 1),
        ],
    ),
    "message_reach": Case(
        [
            make_message(message_id, 1, format_noon_timestamp(5), A)
            for message_id in (1, 2, 3, None)
        ]
        + [
            make_reaction(user_id, format_noon_timestamp(1), at, 1)
            for user_id, at in (("2", C), ("2", C), ("02", A), (None, NULL_POSITION))
        ]
        + [
            make_reaction("2", format_noon_timestamp(6), NULL_POSITION, message_id)
            for message_id in (2, 99, None)
        ],
        [
            (1, "1", 1, 4, 2, 2, 2, round(20 * DEGREE_KM, 3)),
            (2, "1", 1, 1, 1, 0, 0, None),
        ],
    ),
    "recommendation_funnel": Case(
        [
            row
            for user_id, km in ((1, 0), (2, 0.249), (3, 0.501), (4, 1.002))
            for row in make_messages(user_id, make_position_east(km), 2)
        ]
        + make_messages(5, B, 2)
        + [row for user_id in (1, 2, 3, 5) for row in make_subscriptions(user_id, 7)]
        + make_direct_messages((2, 1)),
        [
            *(
                (1, 250, 4, 1, 1, 0, 0),
                (1, 1000, 4, 5, 3, 2, 3),
                (1, 500, 4, 2, 2, 1, 2),
            ),
            *((2, radius_m, 1, 0, 0, 0, 0) for radius_m in (250, 500, 1000)),
        ],
    ),
    # Day 274 is 1 October, the start of the holdout period.
    "recommendation_backtest": Case(
        [row for user_id in (1, 2, 3, 4) for row in make_messages(user_id, A, 273)]
        + [row for user_id in (1, 2, 3) for row in make_subscriptions(user_id, 7)]
        + [make_subscription("4", 7, format_noon_timestamp(274))]
        + make_direct_messages((1, 2))
        + make_messages(3, B, 274, 275, to=1)
        + make_messages(4, NULL_POSITION, 274, to=1)
        + make_messages(2, NULL_POSITION, 274, to=1),
        [(1, True, 2, 1, 0.5), (1, False, 3, 1, 1 / 3)],
    ),
    "ranked_friend_recommendations": Case(
        [
            row
            for user_id, km in ((1, 0), (2, 0.9), (3, 0.5), (9, 0.1), (10, -0.1))
            for row in make_messages(user_id, make_position_east(km), 2)
        ]
        + [
            *make_subscriptions(1, 1, 2, 3, 4, 5),
            *make_subscriptions(2, 1),
            *make_subscriptions(3, 2, 3),
            *make_subscriptions(9, 4),
            *make_subscriptions(10, 5),
        ]
        + make_direct_messages((1, 4), (4, 2), (3, 5), (9, 5)),
        [
            *(
                ("1", 1, "2", 1, 1, 900),
                ("1", 2, "3", 0, 2, 500),
                ("1", 3, "10", 0, 1, 100),
                ("1", 4, "9", 0, 1, 100),
            ),
            *(
                ("2", 1, "1", 1, 1, 900),
                ("3", 1, "1", 0, 2, 500),
                ("10", 1, "1", 0, 1, 100),
                ("9", 1, "1", 0, 1, 100),
            ),
        ],
    ),
    "friend_recommendation_changes": Case(
        [row for user_id in range(1, 8) for row in make_messages(user_id, A, 1)]
        + make_messages(8, B, 1)
        + [
            row
            for user_id in (1, 2, 3, 4, 5, 7, 8)
            for row in make_subscriptions(user_id, (user_id + 1) // 2)
        ],
        [
            *(
                ("1", "2", "withdrawn", "contact", 1),
                ("3", "4", "withdrawn", "location", 1),
            ),
            *(("5", "6", "added", "channel", 1), ("7", "8", "added", "location", 2)),
        ],
        make_delivery(
            "2022-12-30",
            *make_messages(2, C, 2, to=1),
            *make_messages(4, make_position_east(1.001), 2),
            *make_subscriptions(6, 3),
            *make_messages(7, B, 2),
        ),
    ),
    "contact_triangles": Case(
        make_direct_messages((1, 2), (2, 1), (2, 3), (3, 1), (1, 4), (4, 4)),
        [("1", 3, 1, 1 / 3), ("2", 2, 1, 1.0), ("3", 2, 1, 1.0), ("4", 1, 0, 0.0)],
    ),
    "contact_distances": Case(
        [
            make_messages(user_id, make_position_east(km), 2)[0]
            for user_id, km in enumerate((0, 0.999, 1.001, 9.999, 100.001, 1000.001), 1)
        ]
        + make_direct_messages(*((1, recipient) for recipient in range(2, 8)), (3, 1))
        + [
            *make_subscriptions(1, 7, 8),
            *make_subscriptions(4, 7, 8),
            *make_subscriptions(7, 7),
        ],
        [
            *(("0-1", 1, 0, 0, 1), ("1-10", 2, 1, 1, 3), ("100-1000", 1, 0, 0, 1)),
            *(("1000+", 1, 0, 0, 1), ("unknown", 1, 0, 1, 1)),
        ],
    ),
    "similar_subscribers": Case(
        [
            *make_subscriptions(9, 1, 2, 3, 4, 5, 6),
            *make_subscriptions(10, 3, 4, 5, 6, 7, 8),
            *make_subscriptions(11, 1, 2, 3, 4, 20, 21, 22),
        ]
        + [
            *make_subscriptions(1, *range(30, 35)),
            *make_subscriptions(2, *range(30, 35)),
            *make_subscriptions(3, *range(30, 34)),
        ],
        [("10", "9", 4, 0.5), ("1", "2", 5, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""

    def assert_query_result(name, source_dir):
        source = write_source(
            source_dir, CASES[name].log, CASES[name].deliveries, CITIES, TIMEZONES
        )
        assert_same_rows(
            QUERIES[name](spark.newSession(), source), CASES[name].expected
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_by_hand
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_query_result, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_by_hand(comparisons, name):
    comparisons[name].result()
