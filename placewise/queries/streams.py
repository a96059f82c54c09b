"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from placewise.queries.source import Source
from placewise.streaming.announcements import FriendAnnouncements
from placewise.streaming.counts import DailyClosing, HourlyZoneActivity
from placewise.streaming.layer import LiveGeoEvents
from placewise.streaming.messages import MessageReactions, UniqueMessages
from placewise.streaming.positions import CityChanges, LastLocations
from placewise.streaming.sessions import UserSessions


def stream_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode delivered events on arrival and append them to the live layer exactly once."""
    source = Source(spark, folder)
    return LiveGeoEvents(spark, source.output("stream"), source.zones).catch_up(
        source.deliveries_path
    )


def stream_unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the message stream, dropping redelivered messages."""
    source = Source(spark, folder)
    return UniqueMessages(spark, source.output("stream")).catch_up(
        source.deliveries_path
    )


def stream_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute streaming hourly counts of messages, reactions, subscriptions and senders per zone."""
    source = Source(spark, folder)
    return HourlyZoneActivity(spark, source.output("stream"), source.zones).catch_up(
        source.events_path
    )


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily zone counts, finalized after three days, and report late-arriving events separately."""
    source = Source(spark, folder)
    return DailyClosing(spark, source.output("stream"), source.zones).catch_up(
        source.deliveries_path
    )


def stream_last_location(spark: SparkSession, folder: str) -> DataFrame:
    """Track each user's latest location and zone from the event stream."""
    source = Source(spark, folder)
    return LastLocations(spark, source.output("stream"), source.zones).catch_up(
        source.events_path
    )


def stream_city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a notification whenever a delivery changes a user's current city."""
    source = Source(spark, folder)
    job = CityChanges(spark, source.output("stream"), source.zones)
    job.load_history(source.events)
    return job.catch_up(source.deliveries_path)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's streamed events using a 30-minute inactivity gap."""
    source = Source(spark, folder)
    return UserSessions(spark, source.output("stream")).catch_up(source.events_path)


def stream_message_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join streamed reactions to their messages within a one-day window, for author notifications."""
    source = Source(spark, folder)
    return MessageReactions(spark, source.output("stream")).catch_up(source.events_path)


def stream_friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each new friend recommendation once, with the delivery that triggered it."""
    source = Source(spark, folder)
    job = FriendAnnouncements(spark, source.output("stream"), source.zones)
    job.load_history(source.events)
    return job.catch_up(source.deliveries_path)
