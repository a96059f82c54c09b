"""User location, home city and mobility queries."""

from pyspark.sql import DataFrame, SparkSession

from placewise.plans import commutes, mobility, stays, whereabouts
from placewise.queries.source import Source


def last_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest location, zone and local time."""
    return Source(spark, folder).locations


def user_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's city stays in chronological order, with dates, duration and previous city."""
    return stays.sort_stays(
        Source(spark, folder).stays.withColumn("is_long", stays.is_long_stay())
    )


def home_city_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each user's home city under three fallback rules to show where they disagree."""
    return stays.home_city_rules(Source(spark, folder).stays)


def home_city_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's home city under the strict rule: messages from one city on 27 consecutive days."""
    return stays.home_city_streak(Source(spark, folder).messages)


def home_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's home city history with effective dates, for tracking relocations."""
    return stays.home_history(Source(spark, folder).stays)


def trips_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip away from a user's home city, with its stops and return date."""
    return mobility.trips_from_home(Source(spark, folder).stays)


def city_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly origin-destination matrix of moves between cities."""
    return mobility.city_flows(Source(spark, folder).stays)


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes of three or four cities travelled by multiple users."""
    return mobility.frequent_routes(Source(spark, folder).stays)


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Detect faster-than-flight moves between consecutive messages; such bad locations distort stays and home cities."""
    return mobility.impossible_travel(Source(spark, folder).messages)


def user_travel_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's total path length, longest hop and radius of gyration."""
    return mobility.user_travel_range(Source(spark, folder).messages)


def usual_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each user's typical location in their home city, which is more stable than their latest location."""
    return whereabouts.usual_location(Source(spark, folder).messages)


def user_commutes(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each user's home and work locations within their home city, and the commute distance."""
    return commutes.user_commutes(Source(spark, folder).geo_events)


def user_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs observed within 200 metres and 15 minutes of each other."""
    return whereabouts.user_encounters(Source(spark, folder).messages)


def user_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Group users' latest locations into hotspots using density-based clustering."""
    return whereabouts.user_hotspots(Source(spark, folder).locations)
