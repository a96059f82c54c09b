"""Compare spatial operators with brute-force results near a city, the antimeridian and a pole."""

import itertools
import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from placewise.operators import crowds, median, nearest
from placewise.operators.density import find_density_clusters
from placewise.operators.median import geometric_medians
from placewise.operators.proximity import (
    pairs_involving,
    find_pairs_within_radius,
    find_spatiotemporal_pairs,
)
from placewise.operators.zones import Zones
from placewise.plans.centres import refit_zone_centres
from placewise.plans.friends import nearby_counts, nearest_users
from placewise.sources import schemas
from tests.builders import make_df
from tests.comparison import assert_same_rows, haversine_km

POINT_SCHEMA = "user_id string, lat double, lon double"


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    rng = random.Random(11)

    def make_cluster(lat, lon, stddev, size):
        return [
            (rng.gauss(lat, stddev), (rng.gauss(lon, stddev) + 180) % 360 - 180)
            for _ in range(size)
        ]

    points = (
        make_cluster(-33.9, 151.2, 0.008, 150)
        + make_cluster(0, 180, 0.005, 50)
        + make_cluster(90, 0, 0.005, 30)
    )
    points += (
        make_cluster(-20, 135, 1e-6, 60)
        + [(-33.9, 151.2)] * 12
        + make_cluster(0, 0, 60, 20)
        + [(151.2, -33.9), (28.8, 146.1)]
    )
    return {str(index): point for index, point in enumerate(points)}


def make_points_df(spark, positions):
    return make_df(
        spark, [(user, *point) for user, point in positions.items()], POINT_SCHEMA
    )


@pytest.mark.parametrize("radius_km", [0.25, 1, 9000])
def test_pairs_within_radius(spark, positions, radius_km):
    pairs = itertools.combinations(sorted(positions), 2)
    actual = find_pairs_within_radius(
        make_points_df(spark, positions), "user_id", radius_km
    ).select("user_id_left", "user_id_right")
    assert_same_rows(
        actual,
        [
            (a, b)
            for a, b in pairs
            if haversine_km(positions[a], positions[b]) <= radius_km
        ],
    )


def test_finds_all_pairs_in_dense_cluster_across_tiles(spark):
    points_df = spark.range(2500).selectExpr(
        "id", "-33.9 + id * 1e-8 AS lat", "151.2d AS lon"
    )
    assert find_pairs_within_radius(points_df, "id", 1).filter(
        "id_left < id_right"
    ).count() == math.comb(2500, 2)


def test_spatiotemporal_pairs_time_limit_is_inclusive(spark, positions):
    start = datetime(2022, 3, 1, 23, tzinfo=UTC)
    rows = [
        (n, n % 7 if n % 2 else 77, *point, start + timedelta(minutes=5 * (n * n % 29)))
        for n, point in enumerate(positions.values())
    ]
    points_df = make_df(
        spark, rows, "id int, owner int, lat double, lon double, time timestamp"
    )
    expected = [
        (a[0], b[0])
        for a, b in itertools.permutations(rows, 2)
        if a[1] < b[1]
        and abs(a[4] - b[4]) <= timedelta(minutes=15)
        and haversine_km(a[2:4], b[2:4]) <= 0.5
    ]
    assert_same_rows(
        find_spatiotemporal_pairs(points_df, "owner", 0.5, "time", 900).select(
            "id_left", "id_right"
        ),
        expected,
    )


def test_nearest_users(spark, positions):
    expected = []
    for user, point in positions.items():
        distances = {
            other: round(1000 * haversine_km(point, coords))
            for other, coords in positions.items()
        }
        neighbours = sorted(
            (metres, other) for other, metres in distances.items() if other != user
        )
        expected += [
            (user, rank, other, metres)
            for rank, (metres, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(nearest_users(make_points_df(spark, positions)), expected)


def test_nearest_users_across_multiple_levels_and_shards(spark, positions, monkeypatch):
    monkeypatch.setattr(nearest, "_FEW_TARGETS", 70)
    monkeypatch.setattr(nearest, "_SHARD_POINTS", 16)
    monkeypatch.setattr(nearest, "_PRODUCTS_PER_BLOCK", 200)
    test_nearest_users(spark, positions)


def test_candidates_include_only_nearest_target(spark, positions):
    targets = {
        int(user): point for user, point in positions.items() if int(user) % 3 == 0
    }
    schema = "target_id long, target_lat double, target_lon double"
    targets_df = make_df(
        spark, [(target, *coords) for target, coords in targets.items()], schema
    )
    expected = [
        (
            user,
            *min(
                (round(1000 * haversine_km(point, coords)), target)
                for target, coords in targets.items()
            ),
        )
        for user, point in positions.items()
    ]
    actual = nearest.find_nearest_candidates(
        make_points_df(spark, positions), targets_df, 1
    )
    assert_same_rows(actual.select("user_id", "distance", "target_id"), expected)


@pytest.mark.parametrize(
    "limits", [(64, 100), (0, 100), (0, 0)], ids=["compiled", "matrix", "join"]
)
def test_zone_assignment_strategies_match_brute_force(spark, positions, limits):
    centres = {
        9: (10.0, 19.0),
        8: (10.0, 21.0),
        7: (-33.9, 151.21),
        6: (-33.9, 151.19),
        5: (-33.9, 151.21),
    }
    centres |= {
        4: (0.0, -179.99),
        3: (89.0, 0.0),
        2: (-40.0, 134.0),
        12: (-40.0, 136.0),
    }
    centres |= {20: (-27.0, 153.0), 21: (-27.0, 153.000002), 22: (-27.0, 153.0000021)}
    points = {
        **positions,
        "tie": (10.0, 20.0),
        "another tie": (-41.0, 135.0),
        "a step apart": centres[21],
    }
    expected = []
    for user, point in points.items():
        first, second, *_ = sorted(
            centres,
            key=lambda city: (round(haversine_km(point, centres[city]), 9), city),
        )
        expected.append(
            (
                user,
                *point,
                first,
                second,
                haversine_km(point, centres[first]),
                f"'{first}\\",
                None,
            )
        )
    zones = Zones(
        make_df(
            spark,
            [(n, f"'{n}\\", *coords, None) for n, coords in centres.items()],
            schemas.CITIES,
        ),
        *limits,
    )
    assert_same_rows(
        zones.describe(zones.measure(zones.assign_two(make_points_df(spark, points)))),
        expected,
    )


def test_rejects_duplicate_city_ids(spark):
    with pytest.raises(ValueError, match=r"repeats the ids \[1\]"):
        Zones(
            make_df(
                spark,
                [(1, "a", 0.0, 0.0, None), (1, "b", 1.0, 1.0, None)],
                schemas.CITIES,
            )
        )


def test_pairs_involving_subset_of_points(spark, positions):
    subset = {user: point for user, point in positions.items() if int(user) % 5 == 0}
    others = {user: point for user, point in positions.items() if user not in subset}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(sorted(positions), 2)
        if a in subset or b in subset
    ]
    actual = pairs_involving(
        make_points_df(spark, subset), make_points_df(spark, others), "user_id", 1
    )
    expected = [
        (a, b) for a, b in pairs if haversine_km(positions[a], positions[b]) <= 1
    ]
    assert_same_rows(actual.select("user_id_left", "user_id_right"), expected)


def test_nearby_pair_counts_across_multiple_levels(spark, positions, monkeypatch):
    monkeypatch.setattr(crowds, "_FEW_COMPARISONS", 2)
    expected = []
    for zone, radius_km in itertools.product((0, 1), (0.25, 1.0)):
        points = [point for user, point in positions.items() if int(user) % 2 == zone]
        pair_count = sum(
            haversine_km(*pair) <= radius_km
            for pair in itertools.combinations(points, 2)
        )
        expected.append((zone, radius_km, len(points), pair_count))
    points_df = make_points_df(spark, positions).selectExpr(
        "*", "int(user_id) % 2 AS zone_id"
    )
    assert_same_rows(nearby_counts(points_df, [0.25, 1]), expected)


def test_counts_dense_cluster_pairs_without_enumerating_them(spark):
    points_df = spark.range(100_000).selectExpr(
        "1 AS zone_id", "-33.9 + id * 1e-8 AS lat", "151.2d AS lon"
    )
    assert_same_rows(
        nearby_counts(points_df), [(1, 1.0, 100_000, math.comb(100_000, 2))]
    )


def test_geometric_median_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(median, "_ATTEMPTS", [(1 / 32, 1)])
    points_df = make_df(
        spark,
        [("hard", 0.0, 0.0)] * 3 + [("hard", 0.0, 40.0), ("easy", 1.0, 1.0)],
        POINT_SCHEMA,
    )
    with pytest.raises(median.MedianConvergenceError, match=r"\['hard'\]"):
        geometric_medians(points_df, "user_id")


def test_density_clusters(spark, positions):
    chain = {f"chain {step}": (10 + step // 2 * 0.002, 10.0) for step in range(120)}
    points = positions | chain
    adjacency = {
        a: {b for b in points if a != b and haversine_km(points[a], points[b]) <= 0.3}
        for a in points
    }
    cores = {user for user in points if len(adjacency[user]) >= 4}
    labels = {}
    for seed in sorted(cores):
        frontier = [] if seed in labels else [seed]
        while frontier:
            labels |= dict.fromkeys(frontier, seed)
            frontier = {
                other
                for user in frontier
                for other in adjacency[user] & cores
                if other not in labels
            }
    expected = [
        (
            user,
            len(neighbours),
            user in cores,
            min(map(labels.get, (neighbours | {user}) & cores), default=None),
        )
        for user, neighbours in adjacency.items()
    ]
    assert_same_rows(
        find_density_clusters(make_points_df(spark, points), "user_id", 0.3, 4),
        expected,
    )


def find_min_mean_distance_km(points) -> float:
    """Estimate the minimum mean distance to the points using a pattern search that starts at their medoid."""

    def mean_km(centre):
        return sum(haversine_km(centre, point) for point in points) / len(points)

    best, step = min(points, key=mean_km), 10.0
    while step > 1e-8:
        candidates = [
            (best[0] + step * math.sin(angle), best[1] + step * math.cos(angle))
            for angle in range(12)
        ]
        candidate = min(candidates, key=mean_km)
        best, step = (
            (candidate, step)
            if mean_km(candidate) < mean_km(best) - 1e-7
            else (best, step / 2)
        )
    return mean_km(best)


def test_geometric_medians(spark, positions):
    points = list(positions.values())
    groups = {
        "alone": [(151.2, -33.9)],
        "two": [(0.0, 0.0), (-33.0, 151.0)],
        "opposite": [(0.0, 0.0), (0.0, 180.0)],
        "majority": [(-33.9, 151.2)] * 3 + [(0.0, 0.0), (151.2, -33.9)],
        "narrow majority": [(-33.9, 151.2)] * 51 + [(-33.0, 150.0)] * 50,
        "triangle": [(0.0, 0.0), (0.0, 40.0), (35.0, 20.0)],
        "spread": [(0.0, 0.0), (-35.0, 118.0), (118.0, -35.0)],
        "city": [*points[:150], (0.0, 0.0)],
        "dateline": points[150:200],
    }
    points_df = make_df(
        spark,
        [(name, *point) for name, group in groups.items() for point in group],
        POINT_SCHEMA,
    )
    medians = geometric_medians(points_df, "user_id").collect()
    assert sorted(row.user_id for row in medians) == sorted(groups)
    for name, count, lat, lon, mean_km in medians:
        assert count == len(groups[name]) and abs(lat) <= 90 and abs(lon) <= 180
        assert mean_km == pytest.approx(
            np.mean([haversine_km((lat, lon), point) for point in groups[name]]),
            abs=2e-4,
        )
        assert mean_km <= 1.01 * find_min_mean_distance_km(groups[name]) + 0.001, name


def test_refit_zone_centres(spark, positions):
    initial_centres = {
        1: (-33.0, 151.0),
        2: (-33.0, 151.0),
        3: (5.0, 170.0),
        4: (60.0, 0.0),
        5: (-89.0, -70.0),
    }
    centres = dict(initial_centres)
    for _ in range(3):
        members = {city: [] for city in centres}
        for point in positions.values():
            members[
                min(centres, key=lambda city: haversine_km(point, centres[city]))
            ].append(point)
        for city in filter(members.get, members):
            lat, lon = np.radians(members[city]).T
            x = (np.cos(lat) * np.cos(lon)).sum()
            y = (np.cos(lat) * np.sin(lon)).sum()
            z = np.sin(lat).sum()
            centres[city] = (
                math.degrees(math.atan2(z, math.hypot(x, y))),
                math.degrees(math.atan2(y, x)),
            )
    expected = [
        (
            n,
            *coords,
            len(members[n]),
            round(haversine_km(initial_centres[n], coords), 3),
        )
        for n, coords in centres.items()
    ]
    cities = make_df(
        spark,
        [(n, "name", *coords, None) for n, coords in initial_centres.items()],
        schemas.CITIES,
    )
    assert_same_rows(
        refit_zone_centres(make_points_df(spark, positions), cities, iterations=3),
        expected,
    )
