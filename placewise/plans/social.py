"""Channel subscriptions and the direct-message contact graph.

Both are derived from the raw log rather than the geocoded layer, so subscriptions and direct messages
without coordinates are included. User IDs are compared as exact strings, so ``'10'`` sorts before ``'9'``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    greatest,
    inline,
    least,
    size,
    sort_array,
    struct,
    when,
)

from placewise.functions.columns import id_as_string
from placewise.plans.events import (
    SUBSCRIPTION,
    filter_event_type,
    project_direct_messages,
)

PAIR_KEYS = ("user_left", "user_right")


def subscriptions(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``user_id`` and ``channel_id`` from subscriptions where both are non-null, keeping duplicates."""
    subscription_events = filter_event_type(events, SUBSCRIPTION).filter(
        "event.user IS NOT NULL"
    )
    return subscription_events.filter("event.subscription_channel IS NOT NULL").select(
        col("event.user").alias("user_id"),
        id_as_string("event.subscription_channel").alias("channel_id"),
        *extra_cols,
    )


def user_channels(events: DataFrame) -> DataFrame:
    """Return distinct user-channel pairs. Subscriptions are treated as permanent."""
    return subscriptions(events).distinct()


def user_channel_sets(events: DataFrame) -> DataFrame:
    """Collect each subscriber's distinct channels into a sorted array, which is empty if all are null."""
    channels = sort_array(collect_set(id_as_string("event.subscription_channel")))
    return (
        filter_event_type(events, SUBSCRIPTION)
        .filter("event.user IS NOT NULL")
        .groupBy(col("event.user").alias("user_id"))
        .agg(channels.alias("channels"), size(channels).alias("channel_count"))
    )


def canonical_pair(first_col: str, second_col: str) -> list[Column]:
    """Order two user ID columns lexicographically as ``user_left`` and ``user_right``."""
    return [
        least(first_col, second_col).alias("user_left"),
        greatest(first_col, second_col).alias("user_right"),
    ]


def symmetrize_pairs(
    pairs: DataFrame, src_col: str, dst_col: str, *shared_cols: str
) -> DataFrame:
    """Expand each pair into two rows, one per direction."""
    edges = (
        struct(col(src).alias(src_col), col(dst).alias(dst_col))
        for src, dst in (PAIR_KEYS, PAIR_KEYS[::-1])
    )
    return pairs.select(inline(array(*edges)), *shared_cols)


def contact_pairs(events: DataFrame) -> DataFrame:
    """Return one row per pair with a direct message in either direction, with its date range and ``two_way`` flag."""
    left_to_right = col("sender") < col("recipient")
    return (
        project_direct_messages(events)
        .groupBy(*canonical_pair("sender", "recipient"))
        .agg(
            (bool_or(left_to_right) & bool_or(~left_to_right)).alias("two_way"),
            *_date_range("date", "date"),
        )
    )


def social_ties(events: DataFrame) -> DataFrame:
    """Union user channels and contact pairs into one DataFrame.

    Each row has either a ``channel_id`` or a ``contact_id``. Contact pairs are keyed by the smaller user ID.
    """
    contacts = contact_pairs(events).select(*PAIR_KEYS).toDF("user_id", "contact_id")
    return user_channels(events).unionByName(contacts, allowMissingColumns=True)


def extract_user_channels(ties: DataFrame) -> DataFrame:
    """Extract the user-channel pairs from the output of ``social_ties``."""
    return ties.filter("channel_id IS NOT NULL").select("user_id", "channel_id")


def extract_contact_pairs(ties: DataFrame) -> DataFrame:
    """Extract the contact pairs from the output of ``social_ties``."""
    return (
        ties.filter("contact_id IS NOT NULL")
        .select("user_id", "contact_id")
        .toDF(*PAIR_KEYS)
    )


def friend_pairs(events: DataFrame) -> DataFrame:
    """Return the contact pairs with messages in both directions."""
    return contact_pairs(events).filter("two_way").select(*PAIR_KEYS)


def conversations(events: DataFrame) -> DataFrame:
    """Count the distinct message IDs ``sent`` and ``received`` by the left user of each contact pair."""
    raw_messages = project_direct_messages(events)
    messages = raw_messages.groupBy("sender", "recipient", "message_id").agg(
        *_date_range("date", "date")
    )
    sent = count_if(col("sender") < col("recipient"))
    received = count_if(col("sender") > col("recipient"))
    return messages.groupBy(*canonical_pair("sender", "recipient")).agg(
        sent.alias("sent"),
        received.alias("received"),
        ((sent > 0) & (received > 0)).alias("two_way"),
        *_date_range("first_date", "last_date"),
    )


def symmetric_contacts(events: DataFrame) -> DataFrame:
    """Return the contact graph as a symmetric edge list with message counts."""
    shared_cols = ["two_way", "first_date", "last_date"]
    is_left = col("user_id") < col("contact_id")
    return symmetrize_pairs(
        conversations(events), "user_id", "contact_id", "sent", "received", *shared_cols
    ).select(
        "user_id",
        "contact_id",
        when(is_left, col("sent")).otherwise(col("received")).alias("sent"),
        when(is_left, col("received")).otherwise(col("sent")).alias("received"),
        *shared_cols,
    )


def _date_range(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]
