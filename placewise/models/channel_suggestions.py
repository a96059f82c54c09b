"""Channel recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004).

The model stores each channel's neighbors (the ``companion`` column): channels that share its subscribers.
A candidate's score for a user is its maximum affinity with any of their channels, plus a small popularity term.
Because only the maximum counts, candidates can be limited to the top neighbors of each subscribed
channel and the most popular channels, which avoids scoring users against the full catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from placewise.operators.joins import lookup_join
from placewise.operators.ranking import join_top_n, top_per_key
from placewise.operators.sets import find_overlapping_sets
from placewise.plans.social import user_channels
from placewise.sources.scratch import materialize

# Smoothing terms, subtracted from the overlap and added to the audience size, to down-weight chance co-occurrences.
_DISCOUNTED_USERS = 1
_PRIOR_USERS = 20
_POPULARITY_WEIGHT = 0.05


def recommend_channels(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each subscriber's ``top_n`` channels among those they don't subscribe to, or all if there are fewer."""
    subscriptions = materialize(user_channels(events))
    audiences = materialize(
        subscriptions.groupBy("channel_id").agg(count("*").alias("audience"))
    )
    max_audience = audiences.select(F.max("audience")).scalar()
    audiences = audiences.withColumn(
        "popularity", col("audience") / max_audience * _POPULARITY_WEIGHT
    )
    # Over-fetch so each ranking still has ``top_n`` after excluding subscriptions. Lower ranks cannot outscore those.
    limits = subscriptions.groupBy("user_id").agg((count("*") + top_n).alias("needed"))
    neighbors = _take_top_channels(
        lookup_join(subscriptions, limits, ["user_id"]),
        compute_channel_affinity(subscriptions, audiences),
        ["channel_id"],
    )
    popular = _take_top_channels(
        limits,
        audiences.selectExpr("channel_id AS companion", "popularity AS score"),
        [],
    )
    scores = (
        neighbors.union(popular)
        .groupBy("user_id", "channel_id")
        .agg(F.max("score").alias("score"))
        .join(subscriptions, ["user_id", "channel_id"], "left_anti")
    )
    recommendations = top_per_key(
        scores, ["user_id"], [desc("score"), "channel_id"], top_n
    )
    return recommendations.select("user_id", "rank", "channel_id", "score")


def compute_channel_affinity(
    subscriptions: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Score neighbors with positive affinity (the smoothed share of a channel's audience in common), plus popularity."""
    overlaps = find_overlapping_sets(
        subscriptions.select("channel_id", "user_id"), _DISCOUNTED_USERS + 1
    )
    symmetric_pairs = "stack(2, owner_left, owner_right, owner_right, owner_left) AS (channel_id, companion)"
    directed = lookup_join(
        overlaps.selectExpr(symmetric_pairs, "common"),
        audiences.drop("popularity"),
        ["channel_id"],
    )
    enriched = lookup_join(
        directed,
        audiences.selectExpr("channel_id AS companion", "popularity"),
        ["companion"],
    )
    affinity = (col("common") - _DISCOUNTED_USERS) / (col("audience") + _PRIOR_USERS)
    return enriched.select(
        "channel_id", "companion", (affinity + col("popularity")).alias("score")
    )


def _take_top_channels(
    limits: DataFrame, candidates: DataFrame, join_keys: list[str]
) -> DataFrame:
    with_sort_key = candidates.withColumn("best_first", -col("score"))
    top_channels = join_top_n(
        materialize(limits), with_sort_key, join_keys, ["best_first", "companion"]
    )
    return top_channels.selectExpr("user_id", "companion AS channel_id", "score")
