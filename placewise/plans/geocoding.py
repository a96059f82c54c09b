"""Assign events to zones: the first stage of every mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, posexplode, struct, when

from placewise.functions.geo import has_finite_coordinates
from placewise.operators.joins import lookup_join
from placewise.operators.nearest import find_nearest_candidates
from placewise.operators.ranking import first_per_key
from placewise.operators.timeline import as_of_join
from placewise.operators.zones import Zones
from placewise.plans.cities import filter_valid_sites
from placewise.plans.events import (
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    filter_event_type,
    filter_located,
    is_event_type,
    project_activity,
    project_messages,
)
from placewise.sources import schemas

# Sort order for deduplication: the first row per message id is kept.
COPY_PRECEDENCE = (
    "distance_km",
    "zone_id",
    "date",
    "event_datetime",
    "user_id",
    "lat",
    "lon",
)


def geocode_activity(events: DataFrame, zones: Zones, *extra_cols: str) -> DataFrame:
    """Assign a ``zone_id`` to every message, reaction and subscription with coordinates, keeping duplicates."""
    return zones.assign(project_activity(filter_located(events), *extra_cols))


def geocode_message_copies(
    events: DataFrame, zones: Zones, *extra_cols: str
) -> DataFrame:
    """Add ``zone_id`` and ``distance_km`` from the zone centre to messages with coordinates, keeping duplicates."""
    return zones.measure(
        zones.assign(project_messages(events, *extra_cols).drop("event_type"))
    )


def deduplicate_zoned_messages(
    events: DataFrame, zones: Zones, *extra_cols: str
) -> DataFrame:
    """Deduplicate messages by id, keeping the row closest to its city. Null ids are treated as a single key.

    Only the raw fields named in ``extra_cols`` are shuffled, and they act as the final tie-breakers.
    City names are added after deduplication.
    """
    return zones.describe(
        first_per_key(
            geocode_message_copies(events, zones, *extra_cols),
            ["message_id"],
            COPY_PRECEDENCE,
        )
    )


def geocode_messages(events: DataFrame, zones: Zones) -> DataFrame:
    """Return deduplicated, geocoded messages including sender, recipient and text."""
    return deduplicate_zoned_messages(
        events, zones, "event.message_to", "event.message", "event.message_from"
    ).select(
        "message_id",
        "user_id",
        "message_from",
        "message_to",
        "event_datetime",
        "message",
        lit(MESSAGE).alias("event_type"),
        "lat",
        "lon",
        "date",
        "zone_id",
        "city",
        "city_timezone",
    )


def geocode_reactions_and_subscriptions(events: DataFrame, zones: Zones) -> DataFrame:
    """Convert reactions and subscriptions with coordinates to geocoded layer rows, keeping duplicates."""
    return zones.describe(
        zones.assign(
            project_activity(filter_located(events), kinds=(REACTION, SUBSCRIPTION))
        )
    )


def geo_events(events: DataFrame, zones: Zones) -> DataFrame:
    """Build the geocoded layer: deduplicated messages plus all reactions and subscriptions with coordinates."""
    messages = deduplicate_zoned_messages(events, zones).withColumn(
        "event_type", lit(MESSAGE)
    )
    return messages.select(*schemas.GEO_EVENTS.names).unionByName(
        geocode_reactions_and_subscriptions(events, zones)
    )


def compute_message_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` messages that are new or take precedence, plus the replaced rows flagged ``is_removed``.

    Both inputs must have one row per id and the ``COPY_PRECEDENCE`` columns. ``existing`` is scanned once.
    """
    precedence_key = struct(*COPY_PRECEDENCE)
    matched = lookup_join(
        existing, incoming.select("message_id"), ["message_id"], "left_semi"
    )
    old_versions = matched.select("message_id", precedence_key.alias("old"))
    version_pairs = lookup_join(
        incoming.select("message_id", precedence_key.alias("new")),
        old_versions,
        ["message_id"],
        "left",
    )
    return (
        version_pairs.filter("old IS NULL OR new < old")
        .select("message_id", posexplode(array("new", "old")).alias("side", "copy"))
        .filter(col("copy").isNotNull())
        .select("message_id", "copy.*", (col("side") == 1).alias("is_removed"))
    )


def compute_layer_changes(
    layer: DataFrame, incoming: DataFrame, zones: Zones
) -> DataFrame:
    """Compute the layer's inserts and deletes (flagged ``is_removed``) for incoming geocoded events.

    Messages are upserted by id according to precedence; reactions and subscriptions are always appended.
    """
    message_changes = compute_message_changes(
        *(zones.measure(filter_event_type(df, MESSAGE)) for df in (layer, incoming))
    )
    messages = (
        zones.describe(message_changes)
        .drop("distance_km")
        .withColumn("event_type", lit(MESSAGE))
    )
    return (
        incoming.filter(~is_event_type(MESSAGE))
        .withColumn("is_removed", lit(False))
        .unionByName(messages)
    )


def reassign_zones(layer: DataFrame, zones: Zones) -> DataFrame:
    """Reassign geocoded events using a new city list, keeping the previous zone as ``old_zone_id``."""
    unzoned = layer.withColumnRenamed("zone_id", "old_zone_id").drop(
        "city", "city_timezone"
    )
    return zones.describe(zones.assign(unzoned))


def with_two_nearest_cities(points: DataFrame, zones: Zones) -> DataFrame:
    """Add the nearest and second-nearest cities and their distances to each row with coordinates."""
    ranked = zones.measure(zones.assign_two(filter_located(points)))
    with_distances = zones.measure(ranked, "next_zone_id", "next_km")
    # When the two cities are equidistant, floating-point error must not make the second one appear closer.
    next_distance = when(col("next_km").isNotNull(), greatest("distance_km", "next_km"))
    return with_distances.select(
        *points.columns,
        "zone_id",
        "distance_km",
        "next_zone_id",
        next_distance.alias("next_distance_km"),
    )


def nearest_place(messages: DataFrame, places: DataFrame) -> DataFrame:
    """Match each geocoded message to the nearest valid place by rounded metres. Break ties by lowest id."""
    passthrough_cols = ["message_id", "user_id", "zone_id"]
    targets = filter_valid_sites(places).withColumnsRenamed(
        {"id": "target_id", "lat": "target_lat", "lng": "target_lon"}
    )
    if targets.isEmpty():
        nearest = messages.selectExpr(
            "*", "bigint(NULL) target_id", "string(NULL) place", "bigint(NULL) distance"
        )
    else:
        candidates = find_nearest_candidates(
            messages.select(*passthrough_cols, "lat", "lon"), targets, count=1
        )
        matches = candidates.select(*passthrough_cols, "distance", "target_id", "place")
        nearest = first_per_key(matches, ["message_id"], ["distance", "target_id"])
    return nearest.select(
        *passthrough_cols,
        col("target_id").alias("place_id"),
        "place",
        col("distance").alias("distance_m"),
    )


def impute_missing_locations(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Impute missing event coordinates from the user's latest message at or before the event time."""
    unlocated = project_activity(events.filter(~has_finite_coordinates())).select(
        "event_type", "user_id", "event_datetime", "date"
    )
    history = messages.select(
        "user_id", "event_datetime", "message_id", "lat", "lon", "zone_id"
    )
    return as_of_join(unlocated, history, "user_id", "event_datetime").select(
        *unlocated.columns,
        col("latest.message_id").alias("source_message_id"),
        col("latest.event_datetime").alias("source_datetime"),
        "latest.lat",
        "latest.lon",
        "latest.zone_id",
    )
