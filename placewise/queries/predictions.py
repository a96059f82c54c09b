"""Queries that run the models. Predictive models are evaluated on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.models import (
    automation,
    channel_suggestions,
    forecast,
    new_contacts,
    next_city,
    segments,
)
from placewise.plans.geocoding import geo_events
from placewise.plans.zone_mart import zone_mart
from placewise.queries.source import CUTOFF, Source
from placewise.sources.scratch import materialize


def predict_new_contacts(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that nearby non-contacts start messaging after ``cutoff``, with the actual outcome."""
    source = Source(spark, folder)
    return new_contacts.predict_new_contacts(source.events, source.zones, cutoff)


def recommend_channels(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten channels per user, using a model trained on subscriptions before ``cutoff``."""
    return channel_suggestions.recommend_channels(
        Source(spark, folder).events.filter(col("date") < cutoff)
    )


def predict_next_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual destination of each traveller's held-out last move."""
    return next_city.predict_held_out_moves(Source(spark, folder).stays)


def forecast_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each zone's daily message counts for the last four weeks from the preceding weeks."""
    return forecast.forecast_held_out_days(Source(spark, folder).messages)


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments by their local hours of activity, for scheduling notifications."""
    return segments.segment_users(Source(spark, folder).geo_events)


def detect_automated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sender for automation or location spoofing, based on timing, movement and unanswered messages."""
    source = Source(spark, folder)
    return automation.score_accounts(source.events, source.messages)


def zone_mart_without_automated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone mart, excluding events from accounts flagged as automated."""
    source = Source(spark, folder)
    accounts = materialize(automation.score_accounts(source.events, source.messages))
    return zone_mart(
        geo_events(
            automation.exclude_flagged_accounts(source.events, accounts), source.zones
        )
    )
