"""Full rebuilds of the geocoded layer and each mart from raw events."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from placewise.functions.times import CALENDAR_WEEK, ISO_WEEK
from placewise.jobs.cities import load_zones
from placewise.operators.ranking import preview
from placewise.plans.friends import (
    RADIUS_KM,
    build_friend_mart,
    get_latest_locations,
    recommended_pairs,
)
from placewise.plans.geocoding import geo_events, deduplicate_zoned_messages
from placewise.plans.sketches import daily_sender_sketches
from placewise.plans.social import PAIR_KEYS
from placewise.plans.stays import LONG_STAY_DAYS, Fallback
from placewise.plans.user_mart import month_end_snapshots, user_mart
from placewise.plans.zone_mart import zone_mart
from placewise.sources.events import read_events
from placewise.sources.lake import (
    friend_mart_table,
    get_geo_table,
    user_mart_table,
    zone_mart_table,
)
from placewise.sources.tables import Table, partition_by_column

log = logging.getLogger(__name__)


def publish_geo_events(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    timezones_path: str | None = None,
) -> DataFrame:
    """Rebuild the geocoded layer: geotagged messages, reactions and subscriptions with zones, partitioned by date."""
    zones = load_zones(spark, cities_path, timezones_path)
    return get_geo_table(spark, output_path).replace(
        geo_events(read_events(spark, events_path), zones)
    )


def publish_user_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    timezones_path: str | None = None,
    more_than_days: int = LONG_STAY_DAYS,
    fallback: Fallback = "most_messages",
) -> DataFrame:
    """Rebuild the user mart: each user's current city, home city, travel route and local time."""
    messages = deduplicate_zoned_messages(
        read_events(spark, events_path), load_zones(spark, cities_path, timezones_path)
    )
    published_df = user_mart_table(spark, output_path).replace(
        user_mart(messages, more_than_days, fallback)
    )
    log_preview(output_path, published_df, ["user_id"])
    return published_df


def publish_zone_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    iso_weeks: bool = False,
) -> DataFrame:
    """Rebuild the zone mart: weekly and monthly counts of events and senders per zone."""
    geocoded_events = geo_events(
        read_events(spark, events_path), load_zones(spark, cities_path)
    )
    published_df = zone_mart_table(spark, output_path).replace(
        zone_mart(geocoded_events, ISO_WEEK if iso_weeks else CALENDAR_WEEK)
    )
    log_preview(output_path, published_df, ["week", "zone_id"])
    return published_df


def publish_friend_recommendations(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    timezones_path: str | None = None,
    radius_km: float = RADIUS_KM,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the friend mart: pairs of nearby users who share a channel and have never messaged each other."""
    events = read_events(spark, events_path)
    locations = get_latest_locations(
        deduplicate_zoned_messages(
            events, load_zones(spark, cities_path, timezones_path)
        )
    )
    mart = build_friend_mart(
        recommended_pairs(events, locations, radius_km), processed_at
    )
    published_df = friend_mart_table(spark, output_path).replace(mart)
    log_preview(output_path, published_df, PAIR_KEYS)
    return published_df


def publish_user_snapshots(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    more_than_days: int = LONG_STAY_DAYS,
) -> DataFrame:
    """Rebuild the month-end snapshots of the user mart, partitioned by month."""
    events = read_events(spark, events_path)
    (last_date,) = events.agg(F.max("date")).first()
    snapshots = month_end_snapshots(
        deduplicate_zoned_messages(events, load_zones(spark, cities_path)),
        last_date,
        more_than_days,
    )
    return Table(
        spark, output_path, snapshots.schema, partition_by_column("month")
    ).replace(snapshots)


def publish_sender_sketches(
    spark: SparkSession, events_path: str, cities_path: str, output_path: str
) -> DataFrame:
    """Rebuild the daily sketches used to estimate distinct sender counts for any period."""
    sketches = daily_sender_sketches(
        deduplicate_zoned_messages(
            read_events(spark, events_path), load_zones(spark, cities_path)
        )
    )
    return Table(spark, output_path, sketches.schema).replace(sketches)


def log_preview(title: str, published_df: DataFrame, order: Sequence[str]) -> None:
    """Log the first 20 rows. They are read back from storage, so the preview matches the written data."""
    string_cols = (
        coalesce(col(name).cast("string"), lit("NULL")) for name in published_df.columns
    )
    line_expr = concat_ws(" | ", *string_cols)
    lines = [
        text for (text,) in preview(published_df, order).select(line_expr).collect()
    ]
    log.info("%s\n%s", title, "\n".join([" | ".join(published_df.columns), *lines]))
