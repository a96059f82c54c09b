"""Queries for friend recommendation variants and their evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.plans import friends
from placewise.plans.friends import RADIUS_KM
from placewise.plans.geocoding import deduplicate_zoned_messages
from placewise.queries.source import CUTOFF, PROCESSED_AT, Source


def nearby_pairs(
    spark: SparkSession, folder: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return all user pairs whose latest locations are in the same zone and within ``radius_km``."""
    return friends.nearby_pairs(Source(spark, folder).locations, radius_km)


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's five nearest neighbours, with no distance limit so that isolated users are covered."""
    return friends.nearest_users(Source(spark, folder).locations)


def friend_recommendations_cross_zone(
    spark: SparkSession, folder: str, processed_at: datetime = PROCESSED_AT
) -> DataFrame:
    """Build friend recommendations without the same-zone rule, to include nearby users across zone boundaries."""
    source = Source(spark, folder)
    pairs = friends.recommended_pairs(source.events, source.locations, same_zone=False)
    return friends.build_friend_mart(pairs, processed_at, more=["right_zone_id"])


def ranked_friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten recommendations with their supporting signals."""
    source = Source(spark, folder)
    return friends.ranked_recommendations(source.events, source.locations)


def recommendation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs per zone that pass each recommendation rule at three radii, for tuning the radius."""
    source = Source(spark, folder)
    return friends.recommendation_funnel(source.events, source.locations)


def recommendation_backtest(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare the subsequent contact rate of pairs recommended before ``cutoff`` with that of other nearby pairs."""
    source = Source(spark, folder)
    past_messages = deduplicate_zoned_messages(
        source.events.filter(col("date") < cutoff), source.zones
    )
    return friends.recommendation_backtest(
        source.events, friends.get_latest_locations(past_messages), cutoff
    )
