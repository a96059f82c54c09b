"""User hotspots, encounters and typical locations, independent of zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least

from placewise.functions.times import utc_date
from placewise.operators.density import find_density_clusters
from placewise.operators.joins import lookup_join
from placewise.operators.median import geometric_medians
from placewise.operators.proximity import find_spatiotemporal_pairs
from placewise.plans.social import PAIR_KEYS
from placewise.plans.stays import MESSAGE_ORDER, find_stays, home_cities, with_sender
from placewise.sources.scratch import materialize


def user_encounters(
    messages: DataFrame, radius_km: float = 0.2, minutes: float = 15
) -> DataFrame:
    """Find users who sent messages within ``radius_km`` and ``minutes`` of each other, with counts and time range."""
    observations = (
        messages.dropna(subset=["user_id", "event_datetime"])
        .groupBy(
            col("user_id").alias("user"),
            col("event_datetime").alias("time"),
            "lat",
            "lon",
        )
        .count()
    )
    encounter_time = least("time_left", "time_right")
    return (
        find_spatiotemporal_pairs(observations, "user", radius_km, "time", minutes * 60)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(col("count_left") * col("count_right")).alias("encounters"),
            count_distinct(utc_date(encounter_time)).alias("encounter_days"),
            F.min(encounter_time).alias("first_met"),
            F.max(encounter_time).alias("last_met"),
        )
    )


def user_hotspots(
    locations: DataFrame, radius_km: float = 0.3, min_neighbours: int = 4
) -> DataFrame:
    """Find hotspots by density-based clustering of users' latest locations."""
    return find_density_clusters(
        locations, "user_id", radius_km, min_neighbours
    ).withColumnRenamed("cluster", "hotspot_id")


def usual_location(messages: DataFrame) -> DataFrame:
    """Compute the geometric median of each user's message locations in their home city."""
    user_messages = materialize(
        with_sender(messages).select("user_id", *MESSAGE_ORDER, "city", "lat", "lon")
    )
    homes = materialize(home_cities(find_stays(user_messages)))
    home_messages = lookup_join(user_messages, homes, ["user_id"]).filter(
        "city = home_city"
    )
    medians = geometric_medians(home_messages, "user_id").join(homes, "user_id")
    return medians.select(
        "user_id", "home_city", col("points").alias("messages"), "lat", "lon", "mean_km"
    )
