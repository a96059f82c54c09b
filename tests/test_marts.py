"""Test the three marts and the daily refresh on an event log small enough to verify by hand."""

import logging
from datetime import datetime

import pytest

from placewise import cli
from placewise.jobs import marts, refresh
from placewise.queries.source import Source
from placewise.sources.lake import user_mart_table
from tests.builders import (
    ADELAIDE,
    NULL_POSITION,
    OUTPOST,
    PERTH,
    SYDNEY,
    make_message,
    make_reaction,
    make_subscription,
    write_source,
)
from tests.comparison import assert_same_rows
from tests.crashes import crash_at_move

HALF_KM_SOUTH = (-33.88, 151.25)
JUST_OVER_1_KM_SOUTH = (-33.8841, 151.25)
PROCESSED_AT = datetime(2022, 3, 1)

EVENT_LOG = [
    # User 1 spends 28 days in Sydney, which makes it their home city, and is in two cities on one day.
    make_message(1, 1, "2022-01-01 10:00:00", SYDNEY),
    make_message(2, 1, "2022-01-29 10:00:00", SYDNEY),
    make_message(3, 1, "2022-01-31 10:00:00", PERTH),
    make_message(4, 1, "2022-02-01 01:00:00", PERTH),
    make_message(5, 1, "2022-02-01 14:00:00", SYDNEY),
    # User 2 spends exactly 27 days in Adelaide, too few for a home city, and messages user 1 without coordinates.
    make_message(6, 2, "2022-01-01 10:00:00", ADELAIDE),
    make_message(7, 2, "2022-01-28 10:00:00", ADELAIDE),
    make_message(8, 2, "2022-01-31 10:00:00", HALF_KM_SOUTH),
    make_message(9, 2, "2022-02-01 10:00:00", HALF_KM_SOUTH),
    make_message(10, 2, "2022-02-02 10:00:00", NULL_POSITION, to=1),
    make_message(11, 9, "2022-02-01 10:00:00", JUST_OVER_1_KM_SOUTH),
    make_message(12, 10, "2022-02-01 10:00:00", HALF_KM_SOUTH),
    make_message(13, 3, "2022-02-01 10:00:00", OUTPOST),
    make_message(14, 4, "2022-02-01 10:00:00", OUTPOST),
    make_message(15, 5, "2022-02-01 10:00:00", SYDNEY),
    make_subscription("1", 100, "2022-01-29 10:00:00", SYDNEY),
    *(
        make_subscription(user_id, 100, "2022-01-29 10:00:00")
        for user_id in ("2", "9", "10")
    ),
    make_subscription("3", 200, "2022-02-01 10:00:00", OUTPOST),
    make_subscription("4", 200, "2022-02-01 10:00:00"),
    make_subscription("5", 300, "2022-02-01 10:00:00"),
    make_reaction("1", "2022-01-10 10:00:00", PERTH),
    make_reaction("7", "2022-02-01 10:00:00", SYDNEY),
]
CONTROL_TOTALS = [
    ("geo_events", 18, 8),
    ("user_mart", 7, 10),
    ("zone_mart", 7, 14),
    ("friend_recommendations", 5, 6),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the paths of the date-partitioned event log and the city file."""
    source = Source(spark, write_source(tmp_path_factory.mktemp("golden"), EVENT_LOG))
    return source.date_folders, source.city_file


def test_user_mart(spark, inputs, tmp_path, caplog):
    sydney_fields = ("Sydney", "Australia/Sydney", "Sydney")
    sydney_local_time = datetime(2022, 2, 1, 21)
    with caplog.at_level(logging.INFO, "placewise"):
        mart_df = marts.publish_user_mart(spark, *inputs, str(tmp_path / "mart"))
    expected = [
        (
            "1",
            *sydney_fields,
            3,
            ["Sydney", "Perth", "Sydney"],
            datetime(2022, 2, 2, 1),
        ),
        ("2", *sydney_fields, 2, ["Adelaide", "Sydney"], sydney_local_time),
        *(
            (user_id, "Outpost", None, "Outpost", 1, ["Outpost"], None)
            for user_id in ("3", "4")
        ),
        *(
            (user_id, *sydney_fields, 1, ["Sydney"], sydney_local_time)
            for user_id in ("5", "9", "10")
        ),
    ]
    assert_same_rows(mart_df, expected)
    assert "3 | Outpost | NULL | Outpost | 1 | [Outpost] | NULL" in caplog.text


@pytest.mark.parametrize("rule", [{"more_than_days": 26}, {"fallback": "longest_stay"}])
def test_home_city_rule_is_configurable(spark, inputs, tmp_path, rule):
    mart_df = marts.publish_user_mart(spark, *inputs, str(tmp_path / "mart"), **rule)
    assert mart_df.filter("user_id = '2'").first().home_city == "Adelaide"


@pytest.mark.parametrize(
    ("iso_weeks", "new_year"), [(False, "2022-W52"), (True, "2021-W52")]
)
def test_zone_mart(spark, inputs, tmp_path, iso_weeks, new_year):
    expected = [
        ("2022-W04", 1, 1, 0, 1, 1, "2022-01", 3, 0, 1, 2),
        ("2022-W04", 3, 1, 0, 0, 1, "2022-01", 2, 0, 0, 1),
        ("2022-W05", 1, 6, 1, 0, 5, "2022-01", 3, 0, 1, 2),
        ("2022-W05", 2, 2, 0, 0, 1, "2022-01", 1, 1, 0, 1),
        ("2022-W05", 4, 2, 0, 1, 2, "2022-01", 0, 0, 0, 0),
        (new_year, 1, 1, 0, 0, 1, "2022-01", 3, 0, 1, 2),
        (new_year, 3, 1, 0, 0, 1, "2022-01", 2, 0, 0, 1),
    ]
    assert_same_rows(
        marts.publish_zone_mart(spark, *inputs, str(tmp_path / "mart"), iso_weeks),
        expected,
    )


@pytest.mark.parametrize(("radius_km", "more"), [(1, []), (1.02, [("1", "9")])])
def test_friend_mart(spark, inputs, tmp_path, radius_km, more):
    sydney_pairs = [("1", "10"), ("10", "2"), ("10", "9"), ("2", "9"), *more]
    expected = [
        (*pair, PROCESSED_AT, 1, datetime(2022, 3, 1, 11)) for pair in sydney_pairs
    ] + [("3", "4", PROCESSED_AT, 4, PROCESSED_AT)]
    mart_df = marts.publish_friend_recommendations(
        spark, *inputs, str(tmp_path / "mart"), None, radius_km, PROCESSED_AT
    )
    assert_same_rows(mart_df, expected)


def test_refresh_fails_after_max_retries_and_resumes_on_restart(
    spark, inputs, tmp_path, monkeypatch
):
    attempts = []

    def fail(*_):
        attempts.append(1)
        raise RuntimeError("no capacity")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="no capacity"
    ):
        patch.setattr(refresh, "zone_mart", fail)
        refresh.refresh_marts(
            spark, *inputs, str(tmp_path), PROCESSED_AT, retry_delay_seconds=0
        )
    assert len(attempts) == 3
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == [
        "geo_events",
        "user_mart",
    ]

    for completed_step in ("geo_events", "user_mart"):
        monkeypatch.setattr(refresh, completed_step, fail)
    assert_same_rows(
        refresh.refresh_marts(spark, *inputs, str(tmp_path), PROCESSED_AT, retries=0),
        CONTROL_TOTALS,
    )


def test_next_refresh_overwrites_outputs_despite_interrupted_swap(
    spark, inputs, tmp_path
):
    refresh.refresh_marts(spark, *inputs, str(tmp_path), datetime(2022, 2, 28))
    with crash_at_move(3, into="user_mart"):
        refresh.refresh_marts(spark, *inputs, str(tmp_path), PROCESSED_AT, retries=0)
    assert user_mart_table(spark, str(tmp_path / "user_mart")).read().count() > 0
    assert_same_rows(
        refresh.refresh_marts(spark, *inputs, str(tmp_path), PROCESSED_AT),
        CONTROL_TOTALS,
    )
    timestamps_df = (
        spark.read.parquet(str(tmp_path / "friend_recommendations"))
        .select("processed_dttm")
        .distinct()
    )
    assert_same_rows(timestamps_df, [(PROCESSED_AT,)])


def test_log_preview_does_not_truncate_values(spark, caplog):
    with caplog.at_level("INFO", "placewise"):
        marts.log_preview(
            "routes",
            spark.range(1).selectExpr("id", "repeat('Perth ', 100) AS route"),
            ["id"],
        )
    assert "Perth " * 100 in caplog.text


def test_cli_publishes_mart(spark, inputs, tmp_path):
    path_args = [
        "--events",
        inputs[0],
        "--cities",
        inputs[1],
        "--output",
        str(tmp_path / "mart"),
    ]
    job, options = cli.parse_command_line(
        [
            "publish-friend-recommendations",
            *path_args,
            "--radius-km=0.1",
            "--processed-at=2022-03-01",
        ]
    )
    assert_same_rows(
        job(spark, **options).drop("zone_id", "local_time"),
        [("10", "2", PROCESSED_AT), ("3", "4", PROCESSED_AT)],
    )
