"""Queries that load, geocode, validate and maintain the data lake layers upstream of the marts."""

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs import cities, landing, marts, quality, rezone
from placewise.plans import geocoding
from placewise.plans.events import flatten_events
from placewise.plans.sampling import FRACTION, SEED, events_per_user
from placewise.queries.source import Source


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid cities with typed columns and time zones. All other queries use them as zone centres."""
    source = Source(spark, folder)
    return cities.load_cities(spark, source.city_file, source.timezones_path)


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw log partitioned by date and return it flattened, with values unchanged."""
    source = Source(spark, folder)
    return flatten_events(
        landing.land_events(spark, source.events_path, source.output("events"))
    )


def geocode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate messages that have coordinates and add the nearest city and its time zone."""
    source = Source(spark, folder)
    return geocoding.geocode_messages(source.events, source.zones)


def geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analytics layer of geocoded messages, reactions and subscriptions with their zones."""
    source = Source(spark, folder)
    output_path = source.output("geo_events")
    return marts.publish_geo_events(
        spark, source.date_folders, source.city_file, output_path, source.timezones_path
    )


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Add the two nearest cities to each row with coordinates, to identify remote events and zone boundaries."""
    source = Source(spark, folder)
    points = source.events.select(
        "event_type", "event.message_id", "date", "lat", "lon"
    )
    return geocoding.with_two_nearest_cities(points, source.zones)


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Match each message to the nearest place in a large reference table."""
    source = Source(spark, folder)
    return geocoding.nearest_place(source.messages, source.places)


def locate_unlocated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Impute locations for events without coordinates from the user's last known message location."""
    source = Source(spark, folder)
    return geocoding.impute_missing_locations(source.events, source.messages)


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that the marts would drop or misinterpret, and report them by date and rule."""
    source = Source(spark, folder)
    return quality.validate_events(
        spark, source.events_path, source.output("clean"), source.output("quarantine")
    )


def reconcile_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw events against the stored geocoded layer, by date and event type."""
    source = Source(spark, folder)
    layer_path, _ = source.store_geo_layer()
    return quality.reconcile_geo_events(
        spark, source.events_path, source.city_file, layer_path
    )


def merge_city_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the revised city file into the city table and return the table with each city's change type."""
    source = Source(spark, folder)
    return _revise_cities(source, source.output("city_table"))


def rezone_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the geocoded layer using the revised cities and report the events that kept or changed their zone."""
    source = Source(spark, folder)
    city_table_path = source.output("city_table")
    _revise_cities(source, city_table_path)
    layer_path, _ = source.store_geo_layer()
    return rezone.rezone_geo_events(
        spark, city_table_path, layer_path, backfill_name="city-revision"
    )


def merge_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries, including late and duplicate events, into the geocoded layer and return the layer."""
    source = Source(spark, folder)
    layer_path, _ = source.store_geo_layer()
    return source.merge_deliveries_into(layer_path)


def sample_events(
    spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Write a seeded sample of raw events for trial runs and return it flattened."""
    source = Source(spark, folder)
    return flatten_events(
        landing.sample_events(
            spark, source.events_path, source.output("sample"), fraction, seed
        )
    )


def sample_users(
    spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Write a seeded sample of full user histories and return each user's event count and date range."""
    source = Source(spark, folder)
    return events_per_user(
        landing.sample_users(
            spark, source.events_path, source.output("sample"), fraction, seed
        )
    )


def _revise_cities(source: Source, table_path: str) -> DataFrame:
    cities.publish_cities(
        source.spark, source.city_file, table_path, source.timezones_path
    )
    quarantine_path = source.output("rejected_lines")
    return cities.merge_city_revision(
        source.spark,
        source.revision_path,
        table_path,
        quarantine_path,
        source.timezones_path,
    )
