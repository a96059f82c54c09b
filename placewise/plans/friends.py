"""Friend recommendations: nearby users who share a channel and have never messaged each other."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    stack,
    try_divide,
)

from placewise.functions.columns import coalesce_zero, zero_fill
from placewise.functions.geo import haversine_km, km_to_rounded_metres
from placewise.functions.times import processing_time, to_local_time
from placewise.operators.crowds import aggregate_sites, sum_weights_within_radii
from placewise.operators.joins import lookup_join, with_suffix
from placewise.operators.nearest import find_nearest_candidates
from placewise.operators.proximity import pairs_involving, find_pairs_within_radius
from placewise.operators.ranking import last_per_key, top_per_key
from placewise.plans.social import (
    PAIR_KEYS,
    symmetrize_pairs,
    contact_pairs,
    extract_user_channels,
    extract_contact_pairs,
    user_channels,
)
from placewise.plans.stays import with_sender
from placewise.session import DISABLE_BROADCAST_SETTINGS, settings
from placewise.sources import schemas
from placewise.sources.scratch import materialize

RADIUS_KM = 1.0
RECENCY_ORDER = ("event_datetime", "message_id")


def get_latest_locations(messages: DataFrame) -> DataFrame:
    """Return each user's latest geocoded message by event time, regardless of age. Null timestamps sort as oldest."""
    columns = [
        "user_id",
        "message_id",
        "event_datetime",
        "lat",
        "lon",
        "zone_id",
        "city",
        "city_timezone",
    ]
    latest = last_per_key(
        with_sender(messages).select(*columns), ["user_id"], RECENCY_ORDER
    )
    return latest.select(
        *columns, to_local_time("event_datetime", "city_timezone").alias("local_time")
    )


def nearby_pairs(locations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Return all pairs of users in the same zone and at most ``radius_km`` apart."""
    users = locations.select(col("user_id").alias("user"), "lat", "lon", "zone_id")
    return find_pairs_within_radius(users, "user", radius_km, same=["zone_id"]).select(
        *PAIR_KEYS, "zone_id", "distance_km"
    )


def nearby_counts(
    locations: DataFrame, radii_km: Sequence[float] = (RADIUS_KM,)
) -> DataFrame:
    """Count ``users`` and ``nearby`` pairs per zone and ``radius_km``, without enumerating the pairs."""
    sites = materialize(aggregate_sites(locations, by=["zone_id"]))
    user_counts = sites.groupBy("zone_id").agg(F.sum("weight").alias("users"))
    nearby_weights = sum_weights_within_radii(sites, sites, "zone_id", radii_km).filter(
        "zone_id = source_group"
    )
    ordered_pair_counts = nearby_weights.groupBy("zone_id", "radius_km").agg(
        expr("sum(weight * source_weight) AS with_self")
    )
    counts = lookup_join(ordered_pair_counts, user_counts, ["zone_id"])
    with settings(locations.sparkSession, DISABLE_BROADCAST_SETTINGS):
        return materialize(
            counts.selectExpr(
                "zone_id", "radius_km", "users", "(with_self - users) DIV 2 AS nearby"
            )
        )


def with_channel_overlap(
    locations: DataFrame, channel_sets: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return all nearby pairs with a ``share_channel`` flag. The pairs are neither materialized nor shuffled."""
    users = locations.join(channel_sets, "user_id", "left").withColumnRenamed(
        "user_id", "user"
    )
    pairs = find_pairs_within_radius(
        users.select("user", "lat", "lon", "zone_id", "channels"),
        "user",
        radius_km,
        ["zone_id"],
    )
    has_overlap = coalesce(
        arrays_overlap("channels_left", "channels_right"), lit(False)
    )
    return pairs.select(*PAIR_KEYS, has_overlap.alias("share_channel"))


def pairs_sharing_channel(
    locations: DataFrame,
    channels: DataFrame,
    radius_km: float = RADIUS_KM,
    same_zone: bool = True,
) -> DataFrame:
    """Return nearby pairs that share a channel, with their ``shared_channels`` count.

    The channel is part of the join key, so pairs without a shared channel are never generated.
    ``zone_id`` and ``city_timezone`` come from the left user.
    """
    subscribers = lookup_join(
        channels,
        locations.select("user_id", "lat", "lon", "zone_id", "city_timezone"),
        ["user_id"],
    )
    points = subscribers.withColumnRenamed("user_id", "user")
    matches = find_pairs_within_radius(
        points, "user", radius_km, same=["channel_id"], is_sparse=True
    )
    if same_zone:
        matches = matches.filter(col("zone_id_left") == col("zone_id_right"))
    # Partition by the pair keys only, so downstream joins on them can avoid reshuffling the result.
    return (
        matches.repartition(*PAIR_KEYS)
        .groupBy(*PAIR_KEYS, col("city_timezone_left").alias("city_timezone"))
        .agg(
            F.min("zone_id_left").alias("zone_id"),
            F.min("zone_id_right").alias("right_zone_id"),
            F.min("distance_km").alias("distance_km"),
            F.count("*").alias("shared_channels"),
        )
    )


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Drop pairs in which either user has ever messaged the other."""
    return pairs.join(contacts.select(*PAIR_KEYS), list(PAIR_KEYS), "left_anti")


def recommended_pairs(
    events: DataFrame,
    locations: DataFrame,
    radius_km: float = RADIUS_KM,
    same_zone: bool = True,
) -> DataFrame:
    """Return the pairs that pass every recommendation rule, with the schema of ``pairs_sharing_channel``."""
    channel_pairs = pairs_sharing_channel(
        locations, user_channels(events), radius_km, same_zone
    )
    return exclude_contacts(channel_pairs, contact_pairs(events))


def recommended_for(
    seekers: DataFrame, others: DataFrame, ties: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return recommended pairs involving ``seekers``, with their zone. Pairs within ``others`` are never compared."""
    subscriber_dfs = (
        lookup_join(
            extract_user_channels(ties),
            users.select("user_id", "lat", "lon", "zone_id"),
            ["user_id"],
        )
        for users in (seekers, others)
    )
    point_dfs = (df.withColumnRenamed("user_id", "user") for df in subscriber_dfs)
    matches = pairs_involving(
        *point_dfs, "user", radius_km, same=["channel_id", "zone_id"]
    )
    return exclude_contacts(
        matches.groupBy(*PAIR_KEYS).agg(F.min("zone_id").alias("zone_id")),
        extract_contact_pairs(ties),
    )


def with_processing_time(
    rows: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the processing time as ``processed_dttm``, and as ``local_time`` in ``city_timezone`` (default UTC)."""
    processed_ts = lit(processing_time(processed_at))
    local_time = to_local_time(processed_ts, "city_timezone", default_timezone="UTC")
    return rows.withColumns({"processed_dttm": processed_ts, "local_time": local_time})


def build_friend_mart(
    pairs: DataFrame, processed_at: datetime | None = None, more: Sequence[str] = ()
) -> DataFrame:
    """Project recommended pairs to the friend mart schema, plus the extra columns in ``more``."""
    return with_processing_time(pairs, processed_at).select(
        *schemas.FRIEND_MART.names, *more
    )


def with_pair_positions(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``zone_id_left``, ``zone_id_right`` and ``distance_km``; null where a user has no position."""
    positions = locations.select(col("user_id").alias("user"), "lat", "lon", "zone_id")
    enriched = pairs
    for suffix in ("_left", "_right"):
        enriched = lookup_join(
            enriched, with_suffix(positions, suffix), [f"user{suffix}"], "left"
        )
    distance = haversine_km("lat_left", "lon_left", "lat_right", "lon_right")
    return enriched.select(
        *pairs.columns, "zone_id_left", "zone_id_right", distance.alias("distance_km")
    )


def are_neighbours(radius_km: float = RADIUS_KM) -> Column:
    """Return a predicate for pairs whose positions are in the same zone and at most ``radius_km`` apart."""
    return (col("zone_id_left") == col("zone_id_right")) & (
        col("distance_km") <= radius_km
    )


def ranked_recommendations(
    events: DataFrame, locations: DataFrame, count: int = 10
) -> DataFrame:
    """Return each user's top candidates, ranked by common contacts, then shared channels, then distance.

    The spatial join emits one row per pair and shared channel or contact, so one aggregation counts both.
    """
    contacts = materialize(contact_pairs(events).select(*PAIR_KEYS))
    channels = user_channels(events).selectExpr(
        "user_id", "true AS is_channel", "channel_id AS tie"
    )
    ties = channels.union(
        symmetrize_pairs(contacts, "user_id", "tie").select(
            "user_id", lit(False), "tie"
        )
    )
    located_ties = lookup_join(
        ties, locations.select("user_id", "lat", "lon", "zone_id"), ["user_id"]
    )
    join_keys = ["zone_id", "is_channel", "tie"]
    matches = find_pairs_within_radius(
        located_ties.withColumnRenamed("user_id", "user"), "user", RADIUS_KM, join_keys
    )
    pairs = matches.groupBy(*PAIR_KEYS).agg(
        count_if(~col("is_channel")).alias("common_contacts"),
        count_if("is_channel").alias("shared_channels"),
        km_to_rounded_metres(F.min("distance_km")).alias("distance_m"),
    )
    candidates = exclude_contacts(pairs.filter("shared_channels > 0"), contacts)
    metric_cols = ["common_contacts", "shared_channels", "distance_m"]
    rank_order = [
        desc("common_contacts"),
        desc("shared_channels"),
        "distance_m",
        "candidate_id",
    ]
    ranked = top_per_key(
        symmetrize_pairs(candidates, "user_id", "candidate_id", *metric_cols),
        ["user_id"],
        rank_order,
        count,
    )
    return ranked.select("user_id", "rank", "candidate_id", *metric_cols)


def recommendation_funnel(
    events: DataFrame, locations: DataFrame, radii_m: Sequence[int] = (250, 500, 1000)
) -> DataFrame:
    """Count the pairs remaining after each rule, per zone and radius. Only pairs sharing a channel are enumerated."""
    locations = materialize(locations)
    with settings(locations.sparkSession, DISABLE_BROADCAST_SETTINGS):
        return materialize(_build_funnel(events, locations, radii_m))


def _build_funnel(
    events: DataFrame, locations: DataFrame, radii_m: Sequence[int]
) -> DataFrame:
    max_radius_km = max(radii_m) / 1000
    group_keys = ["zone_id", "radius_m"]

    def explode_by_radius(df: DataFrame) -> DataFrame:
        return df.withColumn("radius_m", explode(lit(list(radii_m)))).filter(
            "distance_km <= radius_m / 1000"
        )

    counts = nearby_counts(locations, [radius_m / 1000 for radius_m in radii_m])
    nearby_totals = counts.select(
        "zone_id",
        km_to_rounded_metres("radius_km").cast("int").alias("radius_m"),
        "users",
        "nearby",
    )

    channel_pairs = pairs_sharing_channel(
        locations, user_channels(events), max_radius_km
    )
    flagged = channel_pairs.join(
        contact_pairs(events), list(PAIR_KEYS), "left"
    ).withColumn("is_new", col("two_way").isNull())
    directed_pairs = symmetrize_pairs(
        flagged, "user_id", "partner_id", "zone_id", "distance_km", "is_new"
    )
    by_user = explode_by_radius(directed_pairs).groupBy(*group_keys, "user_id")
    stage_counts = (
        by_user.agg(
            F.count("*").alias("sharing"), count_if("is_new").alias("recommended")
        )
        .groupBy(*group_keys)
        .agg(
            *(
                expr(f"sum({name}) DIV 2").alias(name)
                for name in ("sharing", "recommended")
            ),
            count_if(col("recommended") > 0).alias("users_served"),
        )
    )
    funnel = nearby_totals.join(stage_counts, group_keys, "left")
    return funnel.withColumns(
        zero_fill("nearby", "sharing", "recommended", "users_served")
    )


def recommendation_backtest(
    events: DataFrame, past_locations: DataFrame, cutoff: date
) -> DataFrame:
    """Compute per-zone first-contact rates from ``cutoff`` onwards for recommended and other nearby pairs.

    Pairs already in contact are excluded. Non-recommended pairs are by far the largest group, so all
    nearby pairs are counted without being enumerated, and the smaller groups are subtracted.
    """
    locations = materialize(past_locations)
    contacts = materialize(contact_pairs(events))
    is_new_contact = col("first_date") >= cutoff
    nearby_totals = nearby_counts(locations)
    contact_counts = (
        with_pair_positions(contacts, locations)
        .filter(are_neighbours())
        .groupBy(col("zone_id_left").alias("zone_id"))
        .agg(
            count_if(~is_new_contact).alias("acquainted"),
            count_if(is_new_contact).alias("all_connected"),
        )
    )
    recommendation_counts = (
        pairs_sharing_channel(
            locations, user_channels(events.filter(col("date") < cutoff))
        )
        .join(contacts, list(PAIR_KEYS), "left")
        .filter(col("first_date").isNull() | is_new_contact)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("suggested"),
            count_if(is_new_contact).alias("suggested_connected"),
        )
    )
    num_hits = coalesce_zero("suggested_connected")
    num_recommended = coalesce_zero("suggested")
    num_not_recommended = col("nearby") - coalesce_zero("acquainted") - num_recommended
    groups = stack(
        lit(2),
        lit(True),
        num_recommended,
        num_hits,
        lit(False),
        num_not_recommended,
        coalesce_zero("all_connected") - num_hits,
    )
    return (
        nearby_totals.join(contact_counts, "zone_id", "left")
        .join(recommendation_counts, "zone_id", "left")
        .select("zone_id", groups.alias("recommended", "pairs", "connected"))
        .filter(col("pairs") > 0)
        .withColumn("connect_rate", try_divide("connected", "pairs"))
    )


def nearest_users(locations: DataFrame, count: int = 5) -> DataFrame:
    """Find each user's nearest neighbours by rounded metres, with no distance limit. Break ties by lowest id."""
    users = materialize(locations.select("user_id", "lat", "lon"))
    # Request one extra candidate to account for the self-match.
    candidates = find_nearest_candidates(
        users, users.toDF("target_id", "target_lat", "target_lon"), count + 1
    )
    neighbours = candidates.filter("user_id <> target_id").select(
        "user_id", "target_id", "distance"
    )
    ranked = top_per_key(neighbours, ["user_id"], ["distance", "target_id"], count)
    return ranked.selectExpr(
        "user_id", "rank", "target_id AS neighbour_id", "distance AS distance_m"
    )
