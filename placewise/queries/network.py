"""Queries over the contact graph and channel subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from placewise.plans import channels, network, social
from placewise.plans.stays import home_cities
from placewise.queries.source import Source


def user_channel_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the set of channels each user has ever subscribed to."""
    return social.user_channel_sets(Source(spark, folder).events)


def channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between channels that share at least three subscribers."""
    return channels.channel_overlap(Source(spark, folder).events)


def similar_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with similar subscriptions, regardless of location."""
    return channels.similar_subscribers(Source(spark, folder).events)


def symmetric_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct-message graph as a symmetric edge list with message counts and a ``two_way`` flag."""
    return social.symmetric_contacts(Source(spark, folder).events)


def friends_of_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten non-contacts by number of mutual friends."""
    return network.friends_of_friends(Source(spark, folder).events)


def contact_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distance and shared-channel rate among existing contacts, to check the recommendation assumptions."""
    source = Source(spark, folder)
    return network.contact_distances(source.events, source.locations)


def contact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Measure local clustering among each user's contacts, to distinguish friend groups from mass senders."""
    return network.contact_triangles(Source(spark, folder).events)


def contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the two-way contact graph."""
    return network.contact_components(Source(spark, folder).events)


def contact_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return network.contact_communities(Source(spark, folder).events)


def contact_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's PageRank in the directed message graph."""
    return network.contact_influence(Source(spark, folder).events)


def contact_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's k-core number in the contact graph, to distinguish peripheral from core users."""
    return network.contact_cores(Source(spark, folder).events)


def contact_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users reachable from each user within two and three hops."""
    return network.contact_reach(Source(spark, folder).events)


def spread_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a home city for users with no geocoded messages from their friends' home cities."""
    source = Source(spark, folder)
    return network.spread_home_city(source.events, home_cities(source.stays))
