"""Distance-based self-joins.

Space is partitioned into a grid of cubes. Each point has one *home* cube and is *replicated* to every
cube within its search radius, so two nearby points are always colocated in the home cube of either.
Replicating only to cubes with a higher id than the home cube avoids duplicate pairs. Candidates come
from an equi-join on the cube, tiled to handle skew in dense cubes, and are filtered by exact distance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from placewise.functions.geo import (
    AXES,
    CHORD_MARGIN,
    km_to_chord,
    haversine_km,
    unit_vector,
)
from placewise.functions.times import MICROS_PER_SECOND
from placewise.operators.joins import lookup_join, tiled_join, with_suffix
from placewise.sources.scratch import materialize

# Cube width as a multiple of the search radius. Wider cubes mean fewer replicas per point but more pairs to reject.
# With time as a fourth axis, or a join key that few neighbours share, cubes are nearly empty and replication dominates the cost.
_SPACE_CUBE_WIDTH = 2
_SPARSE_CUBE_WIDTH = 6


def find_pairs_within_radius(
    points: DataFrame,
    owner: str,
    radius_km: float,
    same: Sequence[str] = (),
    is_sparse: bool = False,
) -> DataFrame:
    """Return all pairs of points at most ``radius_km`` apart that have different owners and match on the ``same`` columns.

    ``points`` has ``lat`` and ``lon``, and few rows per ``owner`` and value of ``same``. The result
    has ``same``, ``distance_km``, and every other column as ``<name>_left`` and ``<name>_right``,
    with the smaller owner on the left. ``is_sparse`` hints that few neighbours match on ``same``,
    which changes the query plan but not the result.
    """
    width = _SPARSE_CUBE_WIDTH if is_sparse else _SPACE_CUBE_WIDTH
    replicas = _visits(materialize(points), _search_radius_by_axis(radius_km), width)
    join_keys = [*same, "_cube"]
    candidates = tiled_join(
        with_suffix(replicas, "_a", join_keys),
        with_suffix(replicas.filter("_at_home"), "_b", join_keys),
        join_keys,
    )
    payload_cols = [name for name in points.columns if name not in same]
    return _filter_close_pairs(candidates, owner, radius_km, payload_cols, same)


def pairs_involving(
    points: DataFrame,
    others: DataFrame,
    owner: str,
    radius_km: float,
    same: Sequence[str] = (),
) -> DataFrame:
    """Like ``find_pairs_within_radius`` on both tables, excluding pairs within ``others``. Only ``points`` is replicated."""
    points, radii = materialize(points), _search_radius_by_axis(radius_km)
    probes = _visits(points, radii, _SPACE_CUBE_WIDTH, everywhere=True).drop("_at_home")
    all_points = points.withColumn("_visits_back", lit(True)).unionByName(
        materialize(others).withColumn("_visits_back", lit(False))
    )
    indexed_points = all_points.withColumns(unit_vector()).withColumn(
        "_cube", _home(radii, _SPACE_CUBE_WIDTH)
    )
    join_keys = [*same, "_cube"]
    candidates = tiled_join(
        with_suffix(probes, "_a", join_keys),
        with_suffix(indexed_points, "_b", join_keys),
        join_keys,
    )
    payload_cols = [name for name in points.columns if name not in same]
    return _filter_close_pairs(
        candidates, owner, radius_km, payload_cols, same, meet_twice="_visits_back_b"
    )


def prefilter_nearby_points(
    centres: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return the ``points`` in the cubes around ``centres``: all within the radius, plus some nearby false positives."""
    radii = _search_radius_by_axis(radius_km)
    cubes = materialize(
        _visits(centres, radii, _SPACE_CUBE_WIDTH, everywhere=True)
        .select("_cube")
        .distinct()
    )
    indexed_points = points.withColumns(unit_vector()).withColumn(
        "_cube", _home(radii, _SPACE_CUBE_WIDTH)
    )
    return lookup_join(indexed_points, cubes, ["_cube"], "left_semi").select(
        *points.columns
    )


def find_spatiotemporal_pairs(
    points: DataFrame, owner: str, radius_km: float, time_col: str, max_seconds: float
) -> DataFrame:
    """Return all pairs of points with different owners that are at most ``radius_km`` and ``max_seconds`` apart.

    An owner may have any number of points. The output schema follows ``find_pairs_within_radius``.
    """
    max_micros = round(max_seconds * MICROS_PER_SECOND)
    radii = {
        **_search_radius_by_axis(radius_km),
        "_micros": max_micros + MICROS_PER_SECOND,
    }
    points_with_micros = materialize(points).withColumn(
        "_micros", unix_micros(time_col)
    )
    replicas = materialize(
        _filter_multi_owner_cubes(
            _visits(points_with_micros, radii, _SPARSE_CUBE_WIDTH), owner
        )
    )

    # Join each cube's most frequent owner only to other owners, so its points are never compared with each other.
    join_keys = ["_cube", "_is_busiest"]
    flags_to_match = when(col("_is_busiest"), lit([False])).otherwise(
        lit([False, True])
    )
    probes = with_suffix(
        replicas.withColumn("_is_busiest", explode(flags_to_match)), "_a", join_keys
    )
    candidates = tiled_join(
        probes, with_suffix(replicas.filter("_at_home"), "_b", join_keys), join_keys
    )
    close_in_time = candidates.filter(
        F.abs(col("_micros_a") - col("_micros_b")) <= max_micros
    )
    return _filter_close_pairs(close_in_time, owner, radius_km, points.columns, same=())


def is_within_radius(radius_km: float, suffix: str, other_suffix: str) -> Column:
    """Check whether two positions, each given in degrees and as a unit vector, are at most ``radius_km`` apart.

    Uses the cheaper chord distance, falling back to haversine near the threshold, where the two could disagree.
    """
    chord_squared = expr(
        " + ".join(f"pow({axis}{suffix} - {axis}{other_suffix}, 2)" for axis in AXES)
    )
    lower_bound, upper_bound = (
        max(km_to_chord(radius_km) + margin, 0) ** 2
        for margin in (-CHORD_MARGIN, CHORD_MARGIN)
    )
    distance = haversine_km(
        f"lat{suffix}", f"lon{suffix}", f"lat{other_suffix}", f"lon{other_suffix}"
    )
    return (chord_squared <= upper_bound) & (
        (chord_squared < lower_bound) | (distance <= radius_km)
    )


def _search_radius_by_axis(radius_km: float) -> dict[str, float]:
    if not radius_km >= 0:
        raise ValueError(f"the radius must not be negative, got {radius_km}")
    return dict.fromkeys(AXES, km_to_chord(radius_km) + CHORD_MARGIN)


def _visits(
    points: DataFrame, radii: Mapping[str, float], width: int, everywhere: bool = False
) -> DataFrame:
    """Replicate points to nearby cubes: one row per point and ``_cube``, with its unit vector and an ``_at_home`` flag."""
    replicas = points.withColumns(unit_vector())
    columns = replicas.columns
    for axis, radius in radii.items():
        first, last = (
            floor((col(axis) + offset) / (width * radius))
            for offset in (-radius, radius)
        )
        replicas = replicas.withColumn(f"_step_{axis}", explode(sequence(first, last)))
    cube = xxhash64(*(f"_step_{axis}" for axis in radii))
    home_cube = _home(radii, width)
    selected = replicas if everywhere else replicas.filter(cube >= home_cube)
    return selected.select(
        *columns, cube.alias("_cube"), (cube == home_cube).alias("_at_home")
    )


def _home(radii: Mapping[str, float], width: int) -> Column:
    return xxhash64(
        *(floor(col(axis) / (width * radius)) for axis, radius in radii.items())
    )


def _filter_multi_owner_cubes(replicas: DataFrame, owner: str) -> DataFrame:
    """Keep replicas in cubes that can pair two different owners, and flag those of each cube's most frequent owner."""
    multi_owner_cubes = (
        replicas.groupBy("_cube", owner)
        .agg(count("*").alias("_visits"), F.max("_at_home").alias("_at_home"))
        .groupBy("_cube")
        .agg(
            F.max(struct("_visits", owner))[owner].alias("_busiest"),
            ((count("*") > 1) & F.max("_at_home")).alias("_has_company"),
        )
        .filter("_has_company")
    )
    return lookup_join(replicas, multi_owner_cubes, ["_cube"]).select(
        *replicas.columns, (col(owner) == col("_busiest")).alias("_is_busiest")
    )


def _filter_close_pairs(
    candidates: DataFrame,
    owner: str,
    radius_km: float,
    payload_cols: Sequence[str],
    same: Sequence[str],
    meet_twice: str = "_at_home_a",
) -> DataFrame:
    """Filter pairs of a probe ``_a`` and its match ``_b`` by distance, deduplicating those flagged by ``meet_twice``."""
    owner_a = col(f"{owner}_a")
    owner_b = col(f"{owner}_b")
    is_ordered = owner_a < owner_b
    is_unique_pair = is_ordered | (~col(meet_twice) & (owner_a > owner_b))
    pair_cols = [
        when(is_ordered, col(name + first))
        .otherwise(col(name + second))
        .alias(name + side)
        for side, first, second in (("_left", "_a", "_b"), ("_right", "_b", "_a"))
        for name in payload_cols
    ]
    distance = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    close_pairs = candidates.filter(
        is_unique_pair & is_within_radius(radius_km, "_a", "_b")
    )
    return close_pairs.select(*same, *pair_cols, distance.alias("distance_km"))
