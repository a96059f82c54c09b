"""Refit zone centres to measure how well the city list matches observed message locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from placewise.functions.columns import coalesce_zero
from placewise.functions.geo import (
    AXES,
    CHORD_MARGIN,
    vector_to_lat_lon,
    haversine_km,
    unit_vector,
)
from placewise.operators.zones import Zones
from placewise.sources.scratch import materialize


def refit_zone_centres(
    messages: DataFrame, cities: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run spherical k-means seeded with the cities; return each centre's final position, message count and shift."""
    positions = materialize(messages.select("lat", "lon"))
    centres = Zones(
        cities.select("id", "lat", "lng", lit(0).cast("long").alias("messages"))
    )
    for _ in range(iterations):
        centres = Zones(_update_centroids(centres, positions))

    initial_centres = cities.select(
        "id", col("lat").alias("first_lat"), col("lng").alias("first_lng")
    )
    shift = F.round(haversine_km("first_lat", "first_lng", "lat", "lng"), 3)
    refitted = centres.cities.join(initial_centres, "id")
    return refitted.select(
        col("id").alias("zone_id"), "lat", "lng", "messages", shift.alias("shift_km")
    )


def _update_centroids(centres: Zones, positions: DataFrame) -> DataFrame:
    means = (
        centres.assign(positions)
        .groupBy(col("zone_id").alias("id"))
        .agg(
            *(avg(value).alias(axis) for axis, value in unit_vector().items()),
            count("*").alias("assigned")
        )
    )
    has_direction = greatest(*map(F.abs, AXES)) > CHORD_MARGIN
    centroid = dict(zip(("lat", "lng"), vector_to_lat_lon()))
    updated = (
        when(has_direction, value).otherwise(col(name)).alias(name)
        for name, value in centroid.items()
    )
    return centres.cities.join(means, "id", "left").select(
        "id", *updated, coalesce_zero("assigned").alias("messages")
    )
