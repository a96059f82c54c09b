"""Geospatial expressions using a spherical Earth model.

Coordinates are in degrees and are not range-checked here: a latitude of 140 is treated as a point
50 degrees past the pole. Spatial searches use Cartesian vectors, which need no special handling for
out-of-range coordinates, the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    degrees,
    expr,
    floor,
    hypot,
    least,
    lit,
    sqrt,
)

from placewise.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Tolerance on the unit sphere: well above floating-point error, but only a few micrometres on the Earth's surface.
CHORD_MARGIN = 1e-12


def has_finite_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are both non-null and finite. The result is never null.

    Spark orders NaN above infinity, so plain comparisons suffice and allow Parquet predicate pushdown.
    """
    finite_sql = (
        "{0} IS NOT NULL AND {0} > double('-infinity') AND {0} < double('infinity')"
    )
    return expr(f"{finite_sql.format('lat')} AND {finite_sql.format('lon')}")


def is_in_coordinate_range(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check that the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute great-circle distance from named columns. Null if any input is null; never NaN for finite inputs."""
    return expr(haversine_sql(lat1, lon1, lat2, lon2))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the haversine distance in kilometres as a SQL string, for use inside a SQL lambda."""
    dlat = f"radians({lat2} - {lat1})"
    dlon = f"radians({lon2} - {lon1})"
    haversine = f"pow(sin({dlat} / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin({dlon} / 2), 2)"
    distance = f"asin(least(sqrt(abs({haversine})), 1d)) * {2 * EARTH_RADIUS_KM}d"
    return f"if({dlat} + {dlon} IS NULL, NULL, {distance})"


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return asin(least(chord / 2, lit(1.0))) * (2 * EARTH_RADIUS_KM)


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def km_to_rounded_metres(distance_km: ColumnOrName) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(as_column(distance_km) * 1000 + 0.5)


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return unit vector columns ``x``, ``y`` and ``z`` for ``withColumns``, with null components set to 0.

    Non-nullable columns avoid null checks in generated code and prevent Spark from duplicating the
    trigonometric expressions in the null filters it infers for joins.
    """
    lat_rad = f"radians({lat})"
    lon_rad = f"radians({lon})"
    components = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    return {
        axis: expr(f"coalesce({component}, 0d)")
        for axis, component in zip(AXES, components)
    }


def vector_to_lat_lon(
    x: ColumnOrName = "x", y: ColumnOrName = "y", z: ColumnOrName = "z"
) -> tuple[Column, Column]:
    """Convert a Cartesian vector to latitude and longitude. The vector need not be normalized."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def bounding_box(prefix: str = "") -> list[Column]:
    """Return the aggregates ``<prefix>x_min`` through ``<prefix>z_max`` that bound a group's unit vectors."""
    return [
        expr(f"{agg}({axis}) AS {prefix}{axis}_{agg}")
        for axis in AXES
        for agg in ("min", "max")
    ]


def chord_bounds(left_prefix: str, right_prefix: str) -> tuple[Column, Column]:
    """Return chord length bounds between points in two bounding boxes, padded for floating-point error."""
    min_terms, max_terms = [], []
    for axis in AXES:
        left = left_prefix + axis
        right = right_prefix + axis
        min_terms.append(
            f"pow(greatest({left}_min - {right}_max, {right}_min - {left}_max, 0d), 2)"
        )
        max_terms.append(
            f"pow(greatest({left}_max - {right}_min, {right}_max - {left}_min), 2)"
        )
    min_chord, max_chord = (
        sqrt(expr(" + ".join(terms))) for terms in (min_terms, max_terms)
    )
    return min_chord - CHORD_MARGIN, max_chord + CHORD_MARGIN
