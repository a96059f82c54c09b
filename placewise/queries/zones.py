"""Zone activity and population queries."""

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.marts import publish_sender_sketches
from placewise.plans import activity, centres, population, sketches
from placewise.plans.geocoding import deduplicate_zoned_messages
from placewise.queries.source import Source


def zone_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up event and user counts by day, ISO 8601 week, month and all time, per zone and overall."""
    return activity.zone_activity_rollup(Source(spark, folder).geo_events)


def zone_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each zone's activity by local weekday and hour."""
    return activity.zone_local_hours(Source(spark, folder).geo_events)


def zone_activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily activity spikes per zone and whether a single account caused them."""
    return activity.zone_activity_spikes(Source(spark, folder).geo_events)


def zone_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five channels by new subscribers per zone and month, with each channel's local concentration."""
    source = Source(spark, folder)
    return activity.zone_top_channels(source.events, source.zones)


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and users at three grid resolutions, all finer than zones."""
    return activity.activity_heatmap(Source(spark, folder).geo_events)


def zone_message_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly direct messages between zones, using each recipient's latest location as of the send time."""
    source = Source(spark, folder)
    return activity.zone_message_flows(
        deduplicate_zoned_messages(source.events, source.zones, "event.message_to")
    )


def message_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions per message and measure their distance from the message's origin."""
    source = Source(spark, folder)
    return activity.message_reach(source.events, source.messages, source.zones)


def zone_daily_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users in each zone at the end of every day, including days without activity."""
    source = Source(spark, folder)
    return population.zone_daily_population(source.messages, source.zones.cities)


def zone_residents_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Split each zone's monthly senders into residents and visitors, with the visitors' most common home city."""
    return population.zone_residents_visitors(Source(spark, folder).messages)


def zone_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-time senders per zone and week, with a running total."""
    return population.zone_new_users(Source(spark, folder).messages)


def zone_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overall and same-zone retention for each zone's monthly cohorts of new senders."""
    return population.zone_retention(Source(spark, folder).messages)


def zone_rolling_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts per zone and day."""
    return population.zone_rolling_users(Source(spark, folder).geo_events)


def refit_zone_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Refit zone centres to observed message locations to assess how well the city list fits the data."""
    source = Source(spark, folder)
    return centres.refit_zone_centres(source.messages, source.zones.cities)


def zone_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct senders per zone and period from stored daily sketches."""
    source = Source(spark, folder)
    sketches_df = publish_sender_sketches(
        spark, source.events_path, source.city_file, source.output("sender_sketches")
    )
    return sketches.senders_by_period(sketches_df)


def zone_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users shared by each pair of zones."""
    return sketches.zone_overlap(Source(spark, folder).geo_events)


def zone_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of event distance from the zone centre, per zone and month."""
    source = Source(spark, folder)
    return sketches.zone_distance_quantiles(source.geo_events, source.zones)


def heavy_senders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: senders with at least 1% of a zone's monthly messages."""
    return sketches.heavy_senders(Source(spark, folder).messages)
