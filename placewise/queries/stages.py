"""Intermediate mart stages as standalone queries, for tracing an unexpected metric back to its source rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placewise.functions import columns, times
from placewise.operators import ranking
from placewise.operators.joins import join_attributes
from placewise.plans import cities, events, friends, social, stays, user_mart, zone_mart
from placewise.queries.source import PROCESSED_AT, Source
from placewise.sources import schemas
from placewise.sources.lake import user_mart_table
from placewise.sources.scratch import materialize
from placewise.sources.tables import project_to_schema


def filter_event_type(
    spark: SparkSession, folder: str, kind: str = events.MESSAGE
) -> DataFrame:
    """Return flattened raw events of the given type."""
    return events.flatten_events(
        events.filter_event_type(Source(spark, folder).events, kind)
    )


def filter_located(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened raw events with a finite latitude and longitude."""
    return events.flatten_events(events.filter_located(Source(spark, folder).events))


def with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened raw events with a row ID that distinguishes exact duplicates."""
    return events.with_row_id(events.flatten_events(Source(spark, folder).events))


def id_as_string(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each raw event's numeric user and channel IDs to the string keys used by the marts."""
    id_columns = ("message_from", "message_to", "subscription_channel")
    return Source(spark, folder).events.select(
        *(columns.id_as_string(f"event.{name}").alias(name) for name in id_columns)
    )


def event_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event's two time fields and the timestamp parsed from them."""
    parsed_timestamp = events.event_time().alias("event_datetime")
    return Source(spark, folder).events.select(
        "event.datetime", "event.message_ts", parsed_timestamp
    )


def project_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages with coordinates, before geocoding and deduplication."""
    extra_columns = ("event.message_from", "event.message_to", "event.message")
    return events.project_messages(Source(spark, folder).events, *extra_columns)


def project_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return reactions with coordinates, before geocoding."""
    return events.project_reactions(Source(spark, folder).events)


def project_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriptions with coordinates, before geocoding."""
    return events.project_subscriptions(Source(spark, folder).events)


def project_direct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all direct messages, including duplicates and those without coordinates."""
    return events.project_direct_messages(Source(spark, folder).events)


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each place's coordinates as numbers, using null for malformed values."""
    parsed_coordinates = {
        name: columns.parse_decimal_comma(name) for name in ("lat", "lng")
    }
    return Source(spark, folder).places.withColumns(parsed_coordinates)


def project_zone_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zone, city and time zone assigned to each message."""
    return Source(spark, folder).messages.select(
        "message_id", "zone_id", "city", "city_timezone"
    )


def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    """Return the great-circle distance from each message to its zone's centre."""
    return Source(spark, folder).messages.select("message_id", "zone_id", "distance_km")


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each message's timestamp to its city's local time."""
    local_time = times.to_local_time("event_datetime", "city_timezone").alias(
        "local_time"
    )
    return Source(spark, folder).messages.select(
        "message_id", "event_datetime", "city_timezone", local_time
    )


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first message."""
    return ranking.first_per_key(
        _read_user_messages(spark, folder), ["user_id"], stays.MESSAGE_ORDER
    )


def current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city and time zone of each user's latest message."""
    return user_mart.current_city(Source(spark, folder).messages).drop("local_time")


def last_message_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local time of each user's latest message."""
    return user_mart.current_city(Source(spark, folder).messages).select(
        "user_id", "local_time"
    )


def previous_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message with the city of its sender's previous message."""
    return stays.with_previous_city(_read_user_messages(spark, folder)).drop(
        "city_changed"
    )


def city_change_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each message with 1 if its sender changed city since the previous message, otherwise 0."""
    return stays.with_previous_city(_read_user_messages(spark, folder)).drop(
        "previous_city"
    )


def number_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each message the sequence number of its stay."""
    return stays.number_stays(_read_user_messages(spark, folder)).drop(
        "previous_city", "city_changed"
    )


def summarize_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate messages into a date range and message count per stay."""
    return stays.summarize_stays(stays.number_stays(_read_user_messages(spark, folder)))


def sort_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Sort stays by user, then chronologically."""
    return stays.sort_stays(
        Source(spark, folder).stays.select("user_id", "trip_start", "trip_id", "city")
    )


def stay_duration_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's duration in days (end date minus start date)."""
    return Source(spark, folder).stays.select(
        "user_id", "trip_id", "trip_start", "trip_end", "trip_duration_days"
    )


def city_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stay to its city's time zone, which is null if there is no match."""
    source = Source(spark, folder)
    return cities.with_timezone(
        source.stays.select("user_id", "trip_id", "city"), source.timezones
    )


def filter_long_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return stays that meet the minimum duration for a home city."""
    return Source(spark, folder).stays.filter(stays.is_long_stay())


def latest_long_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city of each user's latest long stay, or null if there is none."""
    return (
        Source(spark, folder)
        .stays.groupBy("user_id")
        .agg(stays.latest_long_stay().alias("city"))
    )


def fallback_stay(
    spark: SparkSession, folder: str, fallback: stays.Fallback = "most_messages"
) -> DataFrame:
    """Return each user's fallback home city, used when they have no long stay."""
    return (
        Source(spark, folder)
        .stays.groupBy("user_id")
        .agg(stays.fallback_stay(fallback).alias("city"))
    )


def resolve_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each user's home city from their latest long stay, or the fallback if there is none."""
    return stays.home_cities(Source(spark, folder).stays)


def travel_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count stays per user. A user who never changed city has a count of 1."""
    return (
        Source(spark, folder)
        .stays.groupBy("user_id")
        .agg(F.count("*").alias("travel_count"))
    )


def travel_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's visited cities in chronological order, including repeat visits."""
    return (
        Source(spark, folder)
        .stays.groupBy("user_id")
        .agg(stays.travel_route().alias("travel_array"))
    )


def join_user_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each user's current city, home city and channel count."""
    source = Source(spark, folder)
    channel_counts_df = social.user_channel_sets(source.events).drop("channels")
    home_cities_df = stays.home_cities(source.stays)
    return join_attributes(
        user_mart.current_city(source.messages),
        "user_id",
        home_cities_df,
        channel_counts_df,
    )


def write_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user mart directly from the source tables, write it and read it back."""
    source = Source(spark, folder)
    return user_mart_table(spark, source.output("user_mart")).replace(
        user_mart.user_mart(source.messages)
    )


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 rows of the user mart."""
    return ranking.preview(
        user_mart.user_mart(Source(spark, folder).messages), ["user_id"]
    )


def week_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zone mart week label and the ISO 8601 week label for each raw event."""
    labels = [
        times.week_label("date").alias("week"),
        times.week_label("date", iso_year=True).alias("iso_week"),
    ]
    return Source(spark, folder).events.select("event_type", "date", *labels)


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month label for each raw event."""
    return Source(spark, folder).events.select(
        "event_type", "date", times.month_label("date").alias("month")
    )


def zone_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per zone by week and by month."""
    return _get_period_counts(spark, folder, "messages")


def zone_reaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions per zone by week and by month, including weeks absent from the mart."""
    return _get_period_counts(spark, folder, "reactions")


def zone_subscription_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscriptions per zone by week and by month, including weeks absent from the mart."""
    return _get_period_counts(spark, folder, "subscriptions")


def zone_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct senders per zone by week and by month."""
    return _get_period_counts(spark, folder, "senders")


def week_to_month(spark: SparkSession, folder: str) -> DataFrame:
    """Map each week to its single reporting month in the zone mart."""
    return zone_mart.map_weeks_to_months(
        zone_mart.aggregate_weeks_and_months(Source(spark, folder).geo_events)
    )


def week_zone_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone mart's week-zone spine, with each row's month and weekly counts."""
    return zone_mart.build_week_zone_spine(_build_zone_activity(spark, folder))


def join_period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join monthly counts to the week-zone spine, leaving nulls where a zone had no events that month."""
    activity_df = _build_zone_activity(spark, folder)
    return zone_mart.join_month_counts(
        zone_mart.build_week_zone_spine(activity_df), activity_df
    )


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zone mart's monthly counts with nulls replaced by 0."""
    filled_df = join_period_metrics(spark, folder).withColumns(
        columns.zero_fill(*zone_mart.MONTH_COLUMNS)
    )
    return filled_df.drop(*zone_mart.WEEK_COLUMNS)


def project_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Project the zone mart to its published schema without writing it."""
    return project_to_schema(
        zone_mart.zone_mart(Source(spark, folder).geo_events), schemas.ZONE_MART
    )


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate subscriptions into distinct user-channel pairs."""
    return social.user_channels(Source(spark, folder).events)


def channels_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return all nearby user pairs, flagging those that share a channel."""
    source = Source(spark, folder)
    return friends.with_channel_overlap(
        source.locations, social.user_channel_sets(source.events)
    )


def pairs_sharing_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return nearby user pairs that share a channel, including existing contacts."""
    source = Source(spark, folder)
    pairs_df = friends.pairs_sharing_channel(
        source.locations, social.user_channels(source.events)
    )
    return pairs_df.select(*social.PAIR_KEYS, "zone_id", "shared_channels")


def exclude_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return nearby user pairs that have never messaged each other, regardless of shared channels."""
    source = Source(spark, folder)
    return friends.exclude_contacts(
        friends.nearby_pairs(source.locations), social.contact_pairs(source.events)
    )


def processing_time(
    spark: SparkSession, folder: str, processed_at: datetime = PROCESSED_AT
) -> DataFrame:
    """Return the processing timestamp and the corresponding local time at each user's latest location."""
    return friends.with_processing_time(
        Source(spark, folder).locations, processed_at
    ).select("user_id", "processed_dttm", "local_time")


def _read_user_messages(spark: SparkSession, folder: str) -> DataFrame:
    return stays.with_sender(Source(spark, folder).messages).select(
        "user_id", *stays.MESSAGE_ORDER, "city"
    )


def _build_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        zone_mart.aggregate_weeks_and_months(Source(spark, folder).geo_events)
    )


def _get_period_counts(spark: SparkSession, folder: str, count: str) -> DataFrame:
    activity_df = zone_mart.aggregate_weeks_and_months(Source(spark, folder).geo_events)
    return activity_df.select("grain", "period", "zone_id", count).filter(
        col(count) > 0
    )
