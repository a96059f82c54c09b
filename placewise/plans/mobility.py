"""User mobility metrics: flows, routes, trips and distances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    sqrt,
    when,
)

from placewise.functions.columns import coalesce_zero
from placewise.functions.geo import AXES, vector_to_lat_lon, haversine_km, unit_vector
from placewise.functions.times import month_label, seconds_between, utc_date
from placewise.operators.joins import lookup_join
from placewise.operators.timeline import period_of, with_previous, with_running_total
from placewise.plans.friends import RECENCY_ORDER
from placewise.plans.stays import (
    MESSAGE_ORDER,
    home_cities,
    travel_route,
    with_earlier_cities,
    with_sender,
)
from placewise.sources.scratch import materialize


def city_flows(stays: DataFrame) -> DataFrame:
    """Count monthly moves per origin-destination pair, with their share of the origin's outflow and the net flow."""
    flows = (
        stays.filter(col("previous_city").isNotNull())
        .select(month_label("trip_start"), "previous_city", "city", "user_id")
        .toDF("month", "from_city", "to_city", "user_id")
        .groupBy("month", "from_city", "to_city")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("travellers"))
    )
    outflow = F.sum("moves").over(Window.partitionBy("month", "from_city"))
    city_pair_window = Window.partitionBy(
        "month", least("from_city", "to_city"), greatest("from_city", "to_city")
    )
    reverse_moves = F.sum("moves").over(city_pair_window) - col("moves")
    return flows.withColumns(
        {"share": col("moves") / outflow, "net_moves": col("moves") - reverse_moves}
    )


def frequent_routes(stays: DataFrame, min_users: int = 2) -> DataFrame:
    """Find sequences of three or four consecutive stays shared by at least ``min_users`` users."""
    city_cols = ["city_1", "city_2", "city_3", "city_4"]
    route_ngrams = expr(
        "stack(2, back_3, back_2, back_1, city, back_2, back_1, city, NULL)"
    ).alias(*city_cols)
    return (
        with_earlier_cities(stays, depth=3)
        .select("user_id", route_ngrams)
        .filter(col("city_1").isNotNull())
        .groupBy(*city_cols)
        .agg(count_distinct("user_id").alias("users"), count("*").alias("occurrences"))
        .filter(col("users") >= min_users)
    )


def trips_from_home(stays: DataFrame) -> DataFrame:
    """Group consecutive stays outside the user's home city into trips.

    The count of preceding home stays is the group key, which a trip shares with the return stay that ends it.
    """
    stays = materialize(stays)
    is_away = col("city") != col("home_city")
    home_flag = (~is_away).cast("int")
    stays_with_home = lookup_join(stays, home_cities(stays), ["user_id"])
    with_return_counts = with_running_total(
        stays_with_home, ["user_id"], ["trip_id"], "returns", home_flag
    )
    return (
        with_return_counts.groupBy(
            "user_id",
            "home_city",
            (col("returns") - home_flag).alias("home_stays_before"),
        )
        .agg(
            F.min(when(is_away, col("trip_id"))).alias("first_trip_id"),
            F.min("trip_start").alias("start_date"),
            F.max(when(is_away, col("trip_end"))).alias("end_date"),
            travel_route(included=is_away).alias("stops"),
            F.sum(when(is_away, col("msg_count"))).alias("msg_count"),
            F.min(when(~is_away, col("trip_start"))).alias("return_date"),
        )
        .filter(col("first_trip_id").isNotNull())
        .select(
            "user_id",
            "first_trip_id",
            "home_city",
            "start_date",
            "end_date",
            "stops",
            "msg_count",
            "return_date",
            (col("home_stays_before") > 0).alias("left_from_home"),
        )
    )


def compute_hops(messages: DataFrame) -> DataFrame:
    """Return timestamped messages with the user's ``previous`` one and the ``distance_km`` and ``seconds`` from it."""
    timestamped = messages.dropna(subset=["user_id", "event_datetime"])
    period = period_of(utc_date("event_datetime"))
    return with_previous(
        timestamped,
        ["user_id"],
        RECENCY_ORDER,
        [*RECENCY_ORDER, "lat", "lon", "zone_id"],
        period,
    ).withColumns(
        {
            "distance_km": _hop_km(),
            "seconds": seconds_between("previous.event_datetime", "event_datetime"),
        }
    )


def is_impossible_hop(min_km: float = 100, max_km_per_hour: float = 1000) -> Column:
    """Return a predicate for hops too long to be location noise and too fast to be a flight."""
    return (col("distance_km") > min_km) & (
        col("distance_km") * 3600 > col("seconds") * max_km_per_hour
    )


def impossible_travel(messages: DataFrame) -> DataFrame:
    """Find hops between a user's consecutive messages that imply travel faster than a flight."""
    return (
        compute_hops(messages)
        .filter(is_impossible_hop())
        .select(
            "user_id",
            "message_id",
            col("previous.message_id").alias("from_message_id"),
            "event_datetime",
            col("previous.zone_id").alias("from_zone_id"),
            "zone_id",
            "distance_km",
            "seconds",
        )
    )


def user_travel_range(messages: DataFrame) -> DataFrame:
    """Compute each user's path length, longest hop and radius of gyration (RMS distance from the message centroid)."""
    user_messages = materialize(
        with_sender(messages).select("user_id", *MESSAGE_ORDER, "lat", "lon", "zone_id")
    )
    centre_lat, centre_lon = vector_to_lat_lon(*(F.sum(axis) for axis in AXES))
    centroids = (
        user_messages.withColumns(unit_vector())
        .groupBy("user_id")
        .agg(
            centre_lat.alias("centre_lat"),
            centre_lon.alias("centre_lon"),
            count_distinct("zone_id").alias("zones"),
        )
    )
    lagged = with_previous(
        user_messages, ["user_id"], MESSAGE_ORDER, ["lat", "lon"], period_of("date")
    )
    hops = lookup_join(lagged, centroids, ["user_id"]).select(
        "user_id",
        "zones",
        coalesce_zero(_hop_km()).alias("hop_km"),
        haversine_km("lat", "lon", "centre_lat", "centre_lon").alias("offset_km"),
    )
    return hops.groupBy("user_id").agg(
        count("*").alias("messages"),
        F.max("zones").alias("zones"),
        F.round(F.sum("hop_km"), 3).alias("path_km"),
        F.round(F.max("hop_km"), 3).alias("longest_hop_km"),
        F.round(sqrt(avg(F.pow("offset_km", 2))), 3).alias("gyration_km"),
    )


def _hop_km() -> Column:
    return haversine_km("previous.lat", "previous.lon", "lat", "lon")
