"""Zone activity metrics by time, location and channel, and interactions between zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    get,
    hour,
    lit,
    min_by,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
)

from placewise.functions.columns import id_as_string, coalesce_zero
from placewise.functions.geo import (
    haversine_km,
    has_finite_coordinates,
    is_in_coordinate_range,
)
from placewise.functions.times import (
    ALL_TIME,
    DAY,
    ISO_WEEK,
    MONTH,
    month_label,
    to_local_time,
)
from placewise.operators.joins import lookup_join
from placewise.operators.ranking import top_per_key
from placewise.operators.timeline import as_of_join
from placewise.operators.zones import Zones
from placewise.plans.events import (
    REACTION,
    count_by_event_type,
    filter_event_type,
    filter_located,
)
from placewise.plans.social import subscriptions
from placewise.plans.zone_mart import aggregate_period_activity
from placewise.sources.scratch import materialize


def zone_activity_rollup(geo_events: DataFrame) -> DataFrame:
    """Count events and users by day, ISO week, month and all time, per zone and across all zones."""
    return aggregate_period_activity(
        geo_events, [DAY, ISO_WEEK, MONTH, ALL_TIME], overall=True
    ).drop("first_message_date")


def zone_local_hours(geo_events: DataFrame) -> DataFrame:
    """Count each zone's events by local weekday and hour, falling back to UTC if it has no time zone."""
    local_time = to_local_time(
        "event_datetime", "city_timezone", default_timezone="UTC"
    )
    hourly = (
        geo_events.filter(col("event_datetime").isNotNull())
        .withColumn("clock", local_time)
        .groupBy(
            "zone_id",
            (weekday("clock") + 1).alias("weekday"),
            hour("clock").alias("local_hour"),
        )
        .agg(*count_by_event_type(), count("*").alias("events"))
    )
    share = col("events") / F.sum("events").over(Window.partitionBy("zone_id"))
    return hourly.withColumn("share", share).drop("events")


def zone_activity_spikes(
    geo_events: DataFrame,
    baseline_days: int = 28,
    factor: float = 3,
    min_events: int = 10,
) -> DataFrame:
    """Find days when a zone's event count exceeds ``factor`` times its median over the previous ``baseline_days``."""
    daily = materialize(
        geo_events.groupBy("date", "zone_id", "user_id")
        .count()
        .groupBy("date", "zone_id")
        .agg(
            F.sum("count").alias("events"),
            count("user_id").alias("users"),
            F.max(when(col("user_id").isNotNull(), col("count")).otherwise(0)).alias(
                "top_user_events"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Days without events have no row. Sorting descending puts them past the end of the array, where they count as 0.
    counts_desc = sort_array(collect_list("events").over(baseline_window), asc=False)
    upper, lower = (
        coalesce_zero(get("earlier", index))
        for index in ((baseline_days - 1) // 2, baseline_days // 2)
    )
    first_date = daily.select(F.min("date")).scalar()
    return (
        daily.withColumn("earlier", counts_desc)
        .select(
            "date",
            "zone_id",
            "events",
            ((upper + lower) / 2).alias("baseline"),
            "users",
            "top_user_events",
        )
        .filter(datediff("date", first_date) >= baseline_days)
        .filter(
            (col("events") >= min_events) & (col("events") > factor * col("baseline"))
        )
    )


def zone_top_channels(events: DataFrame, zones: Zones, top_n: int = 5) -> DataFrame:
    """Return the top channels by new subscribers per zone and month, with the zone's share of each."""
    located = filter_located(subscriptions(events, "lat", "lon", "date"))
    monthly = located.withColumn("month", month_label("date")).drop("date")
    subscribers = materialize(zones.assign(monthly).drop("lat", "lon").distinct())
    zone_counts = subscribers.groupBy("month", "zone_id", "channel_id").agg(
        count("*").alias("subscribers")
    )
    total_counts = subscribers.groupBy("month", "channel_id").agg(
        count_distinct("user_id").alias("everywhere")
    )
    top_channels = top_per_key(
        zone_counts, ["month", "zone_id"], [desc("subscribers"), "channel_id"], top_n
    )
    local_share = col("subscribers") / col("everywhere")
    return top_channels.join(total_counts, ["month", "channel_id"]).select(
        "month",
        "zone_id",
        "rank",
        "channel_id",
        "subscribers",
        local_share.alias("local_share"),
    )


def activity_heatmap(
    geo_events: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return the event count, user count and main zone per non-empty grid cell at each resolution (cells per degree).

    Grouping sets count each event once by zone and once by user, so both aggregates take a single pass.
    """
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    binned = (
        geo_events.filter(is_in_coordinate_range())
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .withColumn("cell_y", floor(col("lat") * col("cells_per_degree")).cast("int"))
        .withColumn("cell_x", floor(col("lon") * col("cells_per_degree")).cast("int"))
    )
    counts = binned.groupingSets(
        [[*cell_keys, "zone_id"], [*cell_keys, "user_id"]],
        *cell_keys,
        "zone_id",
        "user_id"
    ).count()
    is_zone_count = col("zone_id").isNotNull()
    return counts.groupBy(*cell_keys).agg(
        F.sum(when(is_zone_count, col("count"))).alias("events"),
        count("user_id").alias("users"),
        min_by("zone_id", when(is_zone_count, struct(-col("count"), "zone_id"))).alias(
            "main_zone_id"
        ),
    )


def zone_message_flows(messages: DataFrame) -> DataFrame:
    """Count direct messages per month by the sender's zone and the zone of the recipient's latest message at the time.

    ``messages`` must have zones assigned and include ``message_to``.
    """
    recipient = id_as_string("message_to").alias("recipient")
    materialized = materialize(
        messages.select(
            "user_id", recipient, "event_datetime", "message_id", "zone_id", "date"
        )
    )
    direct_messages = materialized.filter("user_id <> recipient").drop("message_id")
    recipient_zones = materialized.select(
        col("user_id").alias("recipient"), "event_datetime", "message_id", "zone_id"
    )
    return (
        as_of_join(direct_messages, recipient_zones, "recipient", "event_datetime")
        .groupBy(
            month_label("date").alias("month"),
            col("zone_id").alias("from_zone_id"),
            col("latest.zone_id").alias("to_zone_id"),
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("user_id").alias("senders"),
            count_distinct("recipient").alias("recipients"),
        )
    )


def message_reach(events: DataFrame, messages: DataFrame, zones: Zones) -> DataFrame:
    """Return reaction, user and zone counts and the maximum reaction distance for each message with reactions."""
    reactions = filter_event_type(events, REACTION).filter(
        "event.message_id IS NOT NULL"
    )
    reactions = reactions.select(
        "event.message_id", "event.reaction_from", "lat", "lon"
    )
    located = filter_located(reactions)
    unlocated = reactions.filter(~has_finite_coordinates())
    zoned_reactions = zones.assign(located).unionByName(
        unlocated, allowMissingColumns=True
    )
    origins = messages.select(
        "message_id", struct("user_id", "zone_id", "lat", "lon").alias("origin")
    )
    distance = when(
        has_finite_coordinates(), haversine_km("origin.lat", "origin.lon", "lat", "lon")
    )
    return (
        lookup_join(zoned_reactions, origins, ["message_id"])
        .withColumnRenamed("zone_id", "reached")
        .groupBy("message_id", "origin.user_id", "origin.zone_id")
        .agg(
            count("*").alias("reactions"),
            count_distinct("reaction_from").alias("reactors"),
            count_distinct("reached").alias("zones_reached"),
            count_if(col("reached") != col("origin.zone_id")).alias(
                "outside_reactions"
            ),
            F.round(F.max(distance), 3).alias("farthest_km"),
        )
    )
