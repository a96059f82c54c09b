"""Infer users' home and work locations within their home city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    floor,
    hour,
    struct,
    weekday,
    when,
)

from placewise.functions.columns import coalesce_zero
from placewise.functions.geo import (
    haversine_km,
    is_in_coordinate_range,
    km_to_rounded_metres,
)
from placewise.functions.times import to_local_time
from placewise.operators.joins import lookup_join
from placewise.plans.events import MESSAGE, filter_event_type
from placewise.plans.stays import find_stays, home_cities, with_sender
from placewise.sources.scratch import materialize

CELLS_PER_DEGREE = 64
WORK_DAYS = 5
FIRST_WORK_HOUR, LAST_WORK_HOUR = 9, 16


def user_commutes(geo_events: DataFrame) -> DataFrame:
    """Return each user's home and work locations in their home city, and the distance between them.

    The work period is Monday to Friday, 09:00 to 17:00 (exclusive) local time; the home period is all other times.
    A period's location is the mean position in the grid cell with the most active days, so a burst of events cannot
    skew it. Ties go to the southernmost cell, then the westernmost. An empty period has 0 days and a null location.
    """
    events = materialize(with_sender(geo_events).drop("zone_id"))
    homes = materialize(home_cities(find_stays(filter_event_type(events, MESSAGE))))
    valid_events = events.filter(is_in_coordinate_range()).dropna(
        subset=["event_datetime", "city_timezone"]
    )
    cells = _aggregate_visited_cells(
        lookup_join(valid_events, homes, ["user_id"]).filter("city = home_city")
    )

    at_work = col("at_work")
    locations = cells.groupBy("user_id").agg(
        *_usual_location_columns("home", ~at_work),
        *_usual_location_columns("work", at_work),
    )
    return locations.withColumn(
        "commute_m",
        km_to_rounded_metres(
            haversine_km("home_lat", "home_lon", "work_lat", "work_lon")
        ),
    )


def _aggregate_visited_cells(events: DataFrame) -> DataFrame:
    """Count distinct local ``days`` and compute the mean position per user, period and grid cell."""
    local_time = col("clock")
    return (
        events.withColumn("clock", to_local_time("event_datetime", "city_timezone"))
        .groupBy(
            "user_id",
            (
                (weekday(local_time) < WORK_DAYS)
                & hour(local_time).between(FIRST_WORK_HOUR, LAST_WORK_HOUR)
            ).alias("at_work"),
            *(
                floor(col(axis) * CELLS_PER_DEGREE).alias(f"cell_{axis}")
                for axis in ("lat", "lon")
            ),
        )
        .agg(
            count_distinct(local_time.cast("date")).alias("days"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
    )


def _usual_location_columns(period: str, in_period: Column) -> list[Column]:
    sort_key = struct(
        (-col("days")).alias("rarity"), "cell_lat", "cell_lon", "lat", "lon", "days"
    )
    top_cell = F.min(when(in_period, sort_key))
    location = {
        "lat": top_cell["lat"],
        "lon": top_cell["lon"],
        "days": coalesce_zero(top_cell["days"]),
    }
    return [value.alias(f"{period}_{name}") for name, value in location.items()]
