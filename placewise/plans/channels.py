"""Subscriber overlap between channels and subscription similarity between users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from placewise.operators.joins import lookup_join
from placewise.operators.sets import find_overlapping_sets, find_similar_sets
from placewise.plans.social import PAIR_KEYS, user_channels
from placewise.sources.scratch import materialize


def channel_overlap(events: DataFrame, min_common: int = 3) -> DataFrame:
    """Return channel pairs sharing at least ``min_common`` users, with their Jaccard similarity and lift."""
    subscribers = materialize(user_channels(events).select("channel_id", "user_id"))
    channel_sizes = subscribers.groupBy("channel_id").count()
    pairs = find_overlapping_sets(subscribers, min_common).toDF(
        "channel_left", "channel_right", "common_users"
    )
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            channel_sizes.toDF(f"channel_{side}", f"{side}_users"),
            [f"channel_{side}"],
        )

    left, right, common = (col(f"{name}_users") for name in ("left", "right", "common"))
    total_users = subscribers.select(count_distinct("user_id")).scalar()
    return pairs.select(
        "channel_left",
        "channel_right",
        left,
        right,
        common,
        (common / (left + right - common)).alias("jaccard"),
        (common.cast("double") * total_users / (left.cast("double") * right)).alias(
            "lift"
        ),
    )


def similar_subscribers(
    events: DataFrame, min_jaccard: float = 0.5, min_channels: int = 5
) -> DataFrame:
    """Return user pairs, in any location, whose channel sets have a Jaccard similarity of at least ``min_jaccard``."""
    return find_similar_sets(user_channels(events), min_jaccard, min_channels).toDF(
        *PAIR_KEYS, "shared_channels", "jaccard"
    )
