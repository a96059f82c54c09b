"""Seeded synthetic event log for testing data quality edge cases. Its text is intentionally malformed."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    CITIES,
    TIMEZONES,
    make_delivery,
    make_message,
    make_reaction,
    make_subscription,
    write_source,
)

HOT_USER = 77
USERS = [*range(1, 41), 2**53 + 1, 2**53 + 2]

EDGE_CASE_CITIES = [
    *CITIES,
    (5, "Sydney", "-33,885", " 151,262"),
    (6, "Twin ", "-32.0", "115,875"),
    (7, 'Écluse; "Nord"', "89,9", "10"),
    (8, "Dateline", "-16,8", "179,99"),
    (9, "Broken", "n/a", "130"),
    (10, "Swapped", "139,0", "-28,2"),
    (11, "Blank", None, "130"),
]
CITY_REVISION = [
    "2;Perth;-32,3;116,0",
    "3;New Adelaide;-35,0;138,625",
    "1;Sydney;-33.875;151.250",
    "9;Broken;-20,004;135,003",
    '12;"Harbour; Lower";-33,871;151,246',
    "13;First;-10;140",
    "13;Second;-16,801;-179,995",
    "",
    "14;Short;-21,5",
    "15;Long;-22,5;131,5;7",
    "5x;Lettered;-23,5;132,5",
    "99999999999999999999;Huge;-23,5;132,5",
    "16;;-26,5;126,5",
    "4;Outpost;135;-20",
]

_CLUSTER_CENTRES = [
    (-33.88, 151.256),
    (-33.88, 151.256),
    (-32.0, 115.875),
    (-35.0, 138.625),
    (-20.0, 135.0),
    (-16.8, 180.0),
]
_EDGE_CASE_POSITIONS = [
    (None, None),
    (None, None),
    (None, 151.0),
    (-33.0, None),
    (math.nan, 151.0),
    (-33.0, math.inf),
    (0.0, 0.0),
    (151.25, -33.875),
    (89.999, 12.0),
    (89.998, -170.0),
    (-33.875, 151.25),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2022-02-30 10:15:00",
    "2022-06-11 25:61:00",
    "2022-06-11",
    "1970-01-01 00:10:00",
]
_DAYS = [date(2021, 12, 30) + timedelta(days) for days in range(40)]
_DAYS += [
    date(2022, month, day)
    for month, day in ((4, 2), (6, 1), (9, 30), (10, 1), (10, 3), (12, 26), (12, 28))
]


def generate_edge_case_events(
    count: int, days: list[date], rng: random.Random, first_id: int = 0
) -> list[dict]:
    """Generate skewed edge-case events, with about a third coming from a single user."""
    events = []
    for event_id in range(first_id, first_id + count):
        user_id = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        day = rng.choice(days)
        partition_date = (day + timedelta(rng.choice([0] * 30 + [1]))).isoformat()
        timestamp = _generate_timestamp(day, rng)
        position = _generate_position(user_id, day, rng)
        raw_user_id = rng.choice(
            [str(user_id)] * 12 + [f" {user_id}", f"0{user_id}", "", None]
        )
        event_type_sample = rng.random()
        if event_type_sample < 0.65:
            recipient = rng.choice(
                [None] * 5
                + [user_id, user_id % 40 + 1, user_id % 40 - 1, rng.randrange(38, 46)]
            )
            sender = rng.choice([user_id] * 60 + [None])
            message_id = rng.choice([event_id] * 60 + [None, 7])
            row = make_message(
                message_id,
                sender,
                timestamp,
                position,
                recipient,
                partition_date,
                message=f"é\n{event_id}",
            )
        elif event_type_sample < 0.85 and events:
            target_event = rng.choice(events)["event"]
            row = make_reaction(
                raw_user_id,
                rng.choice([timestamp, target_event["datetime"]]),
                position,
                target_event.get("message_id"),
                partition_date,
            )
        else:
            row = make_subscription(
                raw_user_id,
                rng.choice([1, 1, 2, 9, 10, 11, None, rng.randrange(40)]),
                timestamp,
                position,
                partition_date,
            )
        if rng.random() < 0.3:
            row["event"].update(
                datetime=rng.choice([None, None, timestamp]),
                message_ts=f"{day} 15:30:00.25",
            )
        events.append(row)
    return events + [_corrupt_row(rng.choice(events), rng) for _ in range(count // 8)]


def write_edge_case_source(folder: Path, seed: int = 1) -> str:
    """Write the event log, four deliveries, the edge-case city list, its revision and sample places."""
    rng = random.Random(seed)
    events = generate_edge_case_events(1500, _DAYS, rng)
    events += [
        make_message(5000 + n, 50, f"{day} 08:00:00", _CLUSTER_CENTRES[2])
        for n, day in enumerate(_DAYS[:30])
    ]
    deliveries = []
    for delivery_number, load_date in enumerate(
        ["2022-12-30", "2022-12-31", "2023-01-01", "2023-01-02"], 1
    ):
        days = [
            date.fromisoformat(load_date) - timedelta(lag_days)
            for lag_days in (1, 1, 1, 3, 4, 90, 350)
        ]
        redelivered_events = [
            _corrupt_row(rng.choice(events + deliveries), rng) for _ in range(40)
        ]
        deliveries += make_delivery(
            load_date,
            *generate_edge_case_events(
                80, days, rng, first_id=delivery_number * 10_000
            ),
            *redelivered_events,
        )
    positions = [
        _generate_position(rng.randrange(99), _DAYS[0], rng) for _ in range(150)
    ]
    positions += positions[:9]
    places = [
        (900 - n, rng.choice(["Inn", None]), *map(_format_decimal_comma, position))
        for n, position in enumerate(positions)
    ]
    return write_source(
        folder,
        events,
        deliveries,
        EDGE_CASE_CITIES,
        [*TIMEZONES, ("Twin", "UTC")],
        places,
        CITY_REVISION,
    )


def _generate_timestamp(day: date, rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return str(
        datetime(
            day.year,
            day.month,
            day.day,
            rng.choice([0, 15, 16, 23]),
            rng.choice([0, 15, 30, 45]),
        )
    )


def _generate_position(user_id: int, day: date, rng: random.Random) -> tuple:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_POSITIONS[: 6 if user_id % 3 == 0 else None])
    cluster_offset = (
        rng.randrange(3) if user_id % 3 == 2 else day.month // 3 * (user_id % 3)
    )
    lat, lon = _CLUSTER_CENTRES[(user_id + cluster_offset) % len(_CLUSTER_CENTRES)]
    digits = rng.choice([2, 6, 6, 6])
    return round(rng.gauss(lat, 0.003), digits), round(
        (rng.gauss(lon, 0.003) + 180) % 360 - 180, digits
    )


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    lat, lon = rng.choice(_CLUSTER_CENTRES)
    overrides = [
        {},
        {},
        {"lat": lat, "lon": lon},
        {"lat": lat, "lon": lon},
        {"date": row["date"] + timedelta(1)},
    ]
    overrides += [
        {"event": None},
        {"event_type": rng.choice([None, "", "Message", "reaction ", "view"])},
    ]
    return {**row, **rng.choice(overrides)}


def _format_decimal_comma(value: float | None) -> str | None:
    return (
        None
        if value is None
        else str(value).replace(".", ",") if math.isfinite(value) else "n/a"
    )
