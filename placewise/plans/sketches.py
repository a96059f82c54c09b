"""Approximate aggregations using mergeable, bounded-size sketches.

Each task pre-aggregates its rows into one sketch per group, so a shuffle moves kilobytes regardless
of the number of users, and a large zone costs no more than a small one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from placewise.functions.times import ALL_TIME, ISO_WEEK, MONTH, month_label
from placewise.operators.zones import Zones
from placewise.plans.stays import with_sender
from placewise.plans.zone_mart import explode_by_grain, period_labels
from placewise.sources.scratch import materialize

# 16 KB per sketch at most, with a standard error of 0.8%.
_HLL_BITS = 14
# 512 KB per sketch at most, with a standard error of 0.4% of the union.
_THETA_BITS = 16
# Bounds the quantile rank error at 0.1%.
_QUANTILE_ACCURACY = 1000
# Bounds the message count error at 0.1% of the group's messages.
_TRACKED_SENDERS = 3000


def daily_sender_sketches(messages: DataFrame) -> DataFrame:
    """Compute the exact ``messages`` count and a HyperLogLog sketch of ``senders`` per date and zone."""
    by_day = with_sender(messages).groupBy("date", "zone_id")
    return by_day.agg(
        count("*").alias("messages"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("senders"),
    )


def senders_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct senders by ISO week, month and all time, per zone and overall."""
    grains = [ISO_WEEK, MONTH, ALL_TIME]
    return (
        explode_by_grain(sketches, grains, overall=True)
        .groupBy("grain_no", "period_key", "zone_id")
        .agg(
            F.min("date").alias("date"),
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("approx_senders"),
        )
        .select(*period_labels(grains), "zone_id", "messages", "approx_senders")
    )


def zone_overlap(geo_events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of users for each zone pair, using one theta sketch per zone.

    Only sketches are joined, so the join scales with the number of cities rather than events.
    """
    user_sketch = theta_sketch_agg(xxhash64("user_id"), _THETA_BITS)
    sketches = materialize(
        with_sender(geo_events).groupBy("zone_id").agg(user_sketch.alias("audience"))
    )
    zone_pairs = (
        sketches.agg(sort_array(collect_list("zone_id")).alias("zones"))
        .select("zones", posexplode("zones").alias("index", "zone_left"))
        .select(
            "zone_left",
            explode(F.slice("zones", col("index") + 2, size("zones"))).alias(
                "zone_right"
            ),
        )
    )
    union_size = theta_sketch_estimate(theta_union("left", "right", _THETA_BITS))
    overlap_size = theta_sketch_estimate(theta_intersection("left", "right"))
    return (
        zone_pairs.join(sketches.toDF("zone_left", "left"), "zone_left")
        .join(sketches.toDF("zone_right", "right"), "zone_right")
        .withColumn("approx_union", union_size)
        .select(
            "zone_left",
            "zone_right",
            "approx_union",
            least(overlap_size, "approx_union").alias("approx_common"),
        )
    )


def zone_distance_quantiles(geo_events: DataFrame, zones: Zones) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum distance to the zone centre, per zone and month."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "distance_km", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        zones.measure(geo_events)
        .groupBy(trunc("date", "month").alias("month"), "zone_id")
        .agg(
            count("*").alias("events"),
            *(
                quantiles[index].alias(f"p{percent}_km")
                for index, percent in enumerate(percents)
            ),
            F.max("distance_km").alias("max_km"),
        )
        .withColumn("month", month_label("month"))
    )


def heavy_senders(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find senders with at least ``min_share`` of a zone's monthly messages, using a frequent-items sketch.

    The sketch never underestimates the count of a sender it reports, so no sender above the threshold is missed.
    """
    top_senders = expr(
        f"approx_top_k(user_id, {int(2 / min_share)}, {max(_TRACKED_SENDERS, int(30 / min_share))})"
    )
    return (
        with_sender(messages)
        .groupBy(trunc("date", "month").alias("month"), "zone_id")
        .agg(top_senders.alias("frequent"), count("*").alias("zone_messages"))
        .select(
            month_label("month").alias("month"),
            "zone_id",
            inline("frequent").alias("user_id", "approx_messages"),
            "zone_messages",
        )
        .filter(col("approx_messages") / col("zone_messages") >= min_share)
    )
