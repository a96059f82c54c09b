"""Tests that sketch-based estimates are within tolerance of the exact results."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from placewise.plans import sketches
from placewise.queries import zones
from tests.comparison import run_specification


@pytest.fixture(scope="module", params=["odd", "generated"])
def folder(request, odd_source, tables):
    return odd_source if request.param == "odd" else tables("0.01")


def group_by_month_and_zone(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[f"{row['date']:%Y-%m}", row["zone_id"]].append(row[column])
    return groups


def test_distinct_senders(spark, folder):
    senders = defaultdict(list)
    for row in run_specification(folder, "sent_messages"):
        periods = {
            "week": f"{row['date']:%G-W%V}",
            "month": f"{row['date']:%Y-%m}",
            "all": "all",
        }
        for period, zone in itertools.product(periods.items(), (row["zone_id"], None)):
            senders[(*period, zone)].append(row["user_id"])
    rows = zones.zone_users_approx(spark, folder).collect()
    assert len(rows) == len(senders)
    for *key, message_count, estimate in rows:
        assert message_count == len(senders[tuple(key)])
        assert estimate == pytest.approx(len(set(senders[tuple(key)])), rel=0.05)


def test_zone_overlap(spark, folder):
    users_by_zone = defaultdict(set)
    for row in run_specification(folder, "geo_events"):
        if row["user_id"] is not None:
            users_by_zone[row["zone_id"]].add(row["user_id"])
    rows = sorted(zones.zone_overlap_approx(spark, folder).collect())
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(users_by_zone), 2)
    )
    for left, right, union_size, intersection_size in rows:
        exact = (
            len(users_by_zone[left] | users_by_zone[right]),
            len(users_by_zone[left] & users_by_zone[right]),
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.02 * exact[0]
        )


def test_distance_quantiles(spark, folder):
    groups = group_by_month_and_zone(
        run_specification(folder, "log_events"), "distance_km"
    )
    rows = zones.zone_distance_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for month, zone, count, *quantiles, max_distance in rows:
        distances = sorted(groups[month, zone])
        assert (count, max_distance) == pytest.approx((len(distances), distances[-1]))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count + 1)
            assert (
                distances[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= distances[min(max_rank, count) - 1] + 1e-9
            )


def test_heavy_senders(spark, folder):
    heavy_hitters = {
        row[:3]: row[3:] for row in zones.heavy_senders_approx(spark, folder).collect()
    }
    for key, senders in group_by_month_and_zone(
        run_specification(folder, "sent_messages"), "user_id"
    ).items():
        for user, message_count in Counter(senders).items():
            if (*key, user) in heavy_hitters:
                estimate, total = heavy_hitters.pop((*key, user))
                assert (
                    total == len(senders)
                    and abs(estimate - message_count) <= total / 200 <= message_count
                )
            else:
                assert message_count * 100 < len(senders)
    assert not heavy_hitters


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    """Check two zones of about 200,000 users each, with 50% overlap and one user sending exactly 1% of each zone's messages."""
    messages_df = spark.range(400_000).selectExpr(
        "DATE '2022-01-03' + int(id % 7) AS date",
        "id DIV 200000 AS zone_id",
        "string(if(id % 100 = 0, -1, id - id DIV 200000 * 100000)) AS user_id",
    )
    totals = (
        sketches.senders_by_period(sketches.daily_sender_sketches(messages_df))
        .filter("zone_id IS NULL")
        .collect()
    )
    assert [row.approx_senders for row in totals] == pytest.approx(
        [297_000] * 3, rel=0.03
    )
    assert sketches.zone_overlap(messages_df).first()[2:] == pytest.approx(
        (297_000, 99_000), abs=4000
    )
    heavy_hitters = sketches.heavy_senders(messages_df).collect()
    assert [row.user_id for row in heavy_hitters] == ["-1"] * 2
    assert [row.approx_messages for row in heavy_hitters] == pytest.approx(
        [2000] * 2, abs=200
    )
