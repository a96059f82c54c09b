"""Full builds, incremental updates and historical snapshots of the three marts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs import (
    cities,
    deliveries,
    friend_updates,
    landing,
    marts,
    refresh,
    restatement,
    retention,
)
from placewise.plans import user_mart as user_plan
from placewise.plans import zone_mart as zone_plan
from placewise.plans.events import MESSAGE, filter_event_type
from placewise.plans.friend_history import History, compute_recommendation_changes
from placewise.plans.friends import RADIUS_KM
from placewise.plans.retention import DORMANT_DAYS
from placewise.plans.stays import LONG_STAY_DAYS
from placewise.queries.source import PROCESSED_AT, UPDATED_AT, Source
from placewise.sources.lake import (
    FRIEND_MART,
    friend_mart_table,
    user_mart_table,
    zone_mart_table,
)
from placewise.sources.scratch import create_scratch_folder


def user_mart(
    spark: SparkSession, folder: str, more_than_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Publish and return each user's current city, home city, travel route and local time."""
    source = Source(spark, folder)
    paths = (
        source.date_folders,
        source.city_file,
        source.output("user_mart"),
        source.timezones_path,
    )
    return marts.publish_user_mart(spark, *paths, more_than_days=more_than_days)


def zone_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return weekly and monthly counts of messages, reactions, subscriptions and senders per zone."""
    source = Source(spark, folder)
    return marts.publish_zone_mart(
        spark, source.date_folders, source.city_file, source.output("zone_mart")
    )


def friend_recommendations(
    spark: SparkSession,
    folder: str,
    radius_km: float = RADIUS_KM,
    processed_at: datetime = PROCESSED_AT,
) -> DataFrame:
    """Publish and return pairs of nearby users who share a channel and have never messaged each other."""
    source = Source(spark, folder)
    paths = (
        source.date_folders,
        source.city_file,
        source.output("friend_mart"),
        source.timezones_path,
    )
    return marts.publish_friend_recommendations(
        spark, *paths, radius_km=radius_km, processed_at=processed_at
    )


def refresh_marts(
    spark: SparkSession, folder: str, processed_at: datetime = PROCESSED_AT
) -> DataFrame:
    """Run the daily refresh of the geocoded layer and all three marts, and return row counts and control totals."""
    source = Source(spark, folder)
    return _refresh(source, source.date_folders, source.output("lake"), processed_at)


def upsert_user_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the users affected by the deliveries and return the user mart with each row's change type."""
    source = Source(spark, folder)
    (layer_path, layer), mart_path = source.store_geo_layer(), source.output(
        "user_mart"
    )
    user_mart_table(spark, mart_path).replace(
        user_plan.user_mart(filter_event_type(layer, MESSAGE))
    )
    source.merge_deliveries_into(layer_path)
    return deliveries.upsert_user_mart(spark, layer_path, mart_path)


def update_zone_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the periods affected by the deliveries and return the zone mart with each row's change type."""
    source = Source(spark, folder)
    (layer_path, layer), mart_path = source.store_geo_layer(), source.output(
        "zone_mart"
    )
    zone_mart_table(spark, mart_path).replace(zone_plan.zone_mart(layer))
    source.merge_deliveries_into(layer_path)
    return deliveries.update_zone_mart(spark, layer_path, mart_path)


def update_friend_mart(
    spark: SparkSession, folder: str, processed_at: datetime = UPDATED_AT
) -> DataFrame:
    """Recompute pairs for users affected by the deliveries and return the friend mart with each row's change type."""
    source = Source(spark, folder)
    (layer_path, layer), mart_path = source.store_geo_layer(), source.output(
        "friend_mart"
    )
    build_mart = refresh.get_mart_builders(source.events, layer, PROCESSED_AT)[
        FRIEND_MART
    ]
    friend_mart_table(spark, mart_path).replace(build_mart())
    source.merge_deliveries_into(layer_path)
    paths = (source.events_path, layer_path, mart_path)
    return friend_updates.update_friend_mart(spark, *paths, processed_at=processed_at)


def restate_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the revised city list to all three marts and report the changed rows."""
    source = Source(spark, folder)
    lake_path = source.output("lake")
    cities_path = source.output("city_table")
    cities.publish_cities(spark, source.city_file, cities_path, source.timezones_path)
    _refresh(source, source.events_path, lake_path)
    paths = (source.events_path, source.revision_path, cities_path, lake_path)
    return restatement.restate_marts(
        spark, *paths, "city-revision", PROCESSED_AT, source.timezones_path
    )


def erase_dormant_users(
    spark: SparkSession,
    folder: str,
    run_date: date = PROCESSED_AT.date(),
    dormant_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Erase dormant users from a copy of the log and its marts, and report deleted and retained data per date.

    This query owns the copy, so it also deletes the files superseded by the erasure.
    """
    source = Source(spark, folder)
    scratch_dir = create_scratch_folder(spark, "retention")
    log_path = (scratch_dir / "events").uri
    lake_path = (scratch_dir / "lake").uri
    landing.land_events(spark, source.events_path, log_path)
    _refresh(source, log_path, lake_path)
    paths = (log_path, source.city_file, lake_path)
    report = retention.erase_dormant_users(
        spark, *paths, run_date, dormant_days, source.timezones_path, PROCESSED_AT
    )
    for superseded in retention.find_superseded_copies(spark, log_path, lake_path):
        scratch_dir.remove_part(superseded)
    return report


def friend_recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendations to add or remove after the deliveries, with the reason for each change."""
    source = Source(spark, folder)
    return compute_recommendation_changes(
        History.of(source.events, source.zones), source.deliveries, source.zones
    )


def user_mart_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return month-end snapshots of each user's current city, home city and stay count."""
    source = Source(spark, folder)
    return marts.publish_user_snapshots(
        spark, source.events_path, source.city_file, source.output("snapshots")
    )


def _refresh(
    source: Source,
    events_path: str,
    lake_path: str,
    processed_at: datetime = PROCESSED_AT,
) -> DataFrame:
    paths = (events_path, source.city_file, lake_path)
    return refresh.refresh_marts(
        source.spark, *paths, processed_at, source.timezones_path, retry_delay_seconds=1
    )
