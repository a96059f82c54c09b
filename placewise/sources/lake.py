"""Data lake tables published by the batch jobs."""

from pyspark.sql import SparkSession

from placewise.sources import schemas
from placewise.sources.tables import Table, partition_by_column

# Subdirectories that the daily run writes under its output path.
LAYER = "geo_events"
USER_MART = "user_mart"
ZONE_MART = "zone_mart"
FRIEND_MART = "friend_recommendations"


def get_raw_table(spark: SparkSession, path: str) -> Table:
    """Return the raw events table, with its original nested schema, partitioned by date."""
    return Table(spark, path, schemas.EVENTS, partition_by_column("date"))


def city_table(spark: SparkSession, path: str) -> Table:
    """Return the city dimension table, with numeric coordinates and time zones."""
    return Table(spark, path, schemas.CITIES)


def get_geo_table(spark: SparkSession, path: str) -> Table:
    """Return the geocoded events table, partitioned by date."""
    return Table(spark, path, schemas.GEO_EVENTS, partition_by_column("date"))


def user_mart_table(spark: SparkSession, path: str) -> Table:
    """Return the user mart table, with one row per user."""
    return Table(spark, path, schemas.USER_MART, keys=["user_id"])


def zone_mart_table(spark: SparkSession, path: str) -> Table:
    """Return the zone mart table, with one row per week and zone."""
    return Table(spark, path, schemas.ZONE_MART)


def friend_mart_table(spark: SparkSession, path: str) -> Table:
    """Return the friend mart table, with one row per recommended user pair."""
    return Table(spark, path, schemas.FRIEND_MART)


def get_mart_tables(spark: SparkSession, lake_path: str) -> dict[str, Table]:
    """Return the daily run's three mart tables, keyed by directory name."""
    table_factories = {
        USER_MART: user_mart_table,
        ZONE_MART: zone_mart_table,
        FRIEND_MART: friend_mart_table,
    }
    return {
        name: factory(spark, f"{lake_path}/{name}")
        for name, factory in table_factories.items()
    }
