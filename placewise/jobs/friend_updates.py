"""Incremental updates of the friend mart from the layer's merge log, without recomputing all pairs.

Two state tables in the mart's directory store user positions and relationships (subscriptions and contacts). Each
applies merges independently and tags the rows that actually changed with a change ID. The mart is updated last,
recomputing pairs only for the tagged users. A rebuilt mart starts without these state tables.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from placewise.functions.times import processing_time
from placewise.jobs.deliveries import (
    MergeRecord,
    read_changed_rows,
    read_delivered_relationships,
    open_layer,
    list_merges,
    get_pending_merges,
)
from placewise.jobs.mart_history import save_before_images, with_change_type
from placewise.operators.joins import lookup_join
from placewise.operators.proximity import prefilter_nearby_points
from placewise.plans.events import MESSAGE, filter_event_type
from placewise.plans.friends import (
    RADIUS_KM,
    build_friend_mart,
    get_latest_locations,
    recommended_for,
)
from placewise.plans.social import PAIR_KEYS, social_ties, extract_contact_pairs
from placewise.plans.stays import with_sender
from placewise.sources import schemas
from placewise.sources.events import read_events
from placewise.sources.lake import friend_mart_table
from placewise.sources.schemas import DOUBLE, LONG, STRING
from placewise.sources.scratch import materialize, scratch_scope
from placewise.sources.tables import Table

_POSITIONS_SCHEMA = schemas.struct(
    user_id=STRING, lat=DOUBLE, lon=DOUBLE, zone_id=LONG, city_timezone=STRING
)
_START = "start"


def update_friend_mart(
    spark: SparkSession,
    events_path: str,
    layer_path: str,
    mart_path: str,
    radius_km: float = RADIUS_KM,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Recompute friend recommendations for users who moved or subscribed to a channel in pending merges.

    Pairs who have since been in contact are removed. ``events_path`` is the event log the mart was built from and is
    read only on the first update. Every row gets this run's timestamp, which defaults to now. Returns the full mart
    with a ``change`` column for changes to each pair or its zone in this run and any interrupted run it resumes.
    """
    processed_at = processing_time(processed_at)
    layer = open_layer(spark, layer_path)
    mart = friend_mart_table(spark, mart_path)
    change_ids = mart.unfinished()
    merges = list_merges(layer)
    pending_ids = [merge.name for merge in get_pending_merges(mart.reopen(), merges)]

    with scratch_scope(spark):
        positions = _refresh_positions(mart, layer, merges).read()
        relationships = _refresh_relationships(mart, layer, merges, events_path)
        timezones = materialize(positions.select("zone_id", "city_timezone").distinct())

        def build_mart_rows(pairs: DataFrame) -> DataFrame:
            return build_friend_mart(
                lookup_join(
                    pairs.select(*PAIR_KEYS, "zone_id"), timezones, ["zone_id"]
                ),
                processed_at,
            )

        if pending_ids:
            is_pending = col("change").isin(pending_ids)
            new_subscribers = (
                relationships.read()
                .filter(is_pending & col("channel_id").isNotNull())
                .select("user_id")
            )
            affected_users = materialize(
                positions.filter(is_pending)
                .select("user_id")
                .union(new_subscribers)
                .distinct()
            )
            flagged_pairs = _flag_outdated_pairs(
                mart.read(),
                affected_users,
                materialize(
                    extract_contact_pairs(relationships.read().filter(is_pending))
                ),
            )
            outdated_rows = materialize(
                flagged_pairs.filter("is_outdated").drop("is_outdated")
            )
            new_rows = materialize(
                build_mart_rows(
                    _recommend_pairs_for_users(
                        affected_users, positions, relationships, radius_km
                    )
                )
            )
            change_ids.append(pending_ids[-1])
            save_before_images(mart, change_ids[-1], PAIR_KEYS, outdated_rows, new_rows)
            mart.rewrite(
                change_ids[-1],
                build_mart_rows(flagged_pairs.filter("NOT is_outdated")).union(
                    new_rows
                ),
                partitions=None,
            )
        elif not mart.read().filter(col("processed_dttm") != processed_at).isEmpty():
            mart.rewrite(
                f"stamp-{uuid4().hex}", build_mart_rows(mart.read()), partitions=None
            )
    return with_change_type(mart, change_ids, PAIR_KEYS, compared=["zone_id"])


def _state(mart: Table, name: str, schema: StructType) -> Table:
    """Return a state table in the mart's directory. Its ``change`` column identifies the update that wrote each row."""
    path = (mart.folder / f"_state/{name}").uri
    return Table(
        mart.spark, path, schemas.struct(schema, change=STRING), keys=["user_id"]
    )


def _refresh_positions(mart: Table, layer: Table, merges: list[MergeRecord]) -> Table:
    """Apply pending merges to the positions state table, which has one row per user.

    A user whose only message was removed keeps a tombstone row with a null position and the change ID.
    """
    positions = _state(mart, "positions", _POSITIONS_SCHEMA)
    messages = filter_event_type(layer.read(), MESSAGE)
    if not positions.has(_START):
        baseline_messages = (
            _revert_changes(messages, read_changed_rows(layer, merges))
            if merges
            else messages
        )
        positions.append(
            _START,
            get_latest_locations(baseline_messages).withColumn("change", lit(_START)),
        )
    if pending_merges := get_pending_merges(positions.reopen(), merges):
        senders = with_sender(
            filter_event_type(read_changed_rows(layer, pending_merges), MESSAGE)
        )
        users = materialize(senders.select("user_id").distinct())
        latest_positions = users.join(
            get_latest_locations(
                lookup_join(messages, users, ["user_id"], "left_semi")
            ),
            "user_id",
            "left",
        )
        updates = lookup_join(
            latest_positions,
            positions.rows_with(users),
            _POSITIONS_SCHEMA.names,
            "left_anti",
        )
        updates = materialize(
            updates.select(
                *_POSITIONS_SCHEMA.names, lit(pending_merges[-1].name).alias("change")
            )
        )
        positions.update(
            pending_merges[-1].name, added=updates, removed=updates.select("user_id")
        )
    return positions


def _refresh_relationships(
    mart: Table, layer: Table, merges: list[MergeRecord], events_path: str
) -> Table:
    relationships = _state(mart, "ties", schemas.USER_RELATIONSHIPS)
    if not relationships.has(_START):
        relationships.append(
            _START,
            social_ties(read_events(mart.spark, events_path)).withColumn(
                "change", lit(_START)
            ),
        )
    if pending_merges := [
        merge
        for merge in get_pending_merges(relationships.reopen(), merges)
        if merge.files
    ]:
        incoming = read_delivered_relationships(layer, pending_merges).distinct()
        new_rows = lookup_join(
            incoming,
            relationships.rows_with(incoming),
            schemas.USER_RELATIONSHIPS.names,
            "left_anti",
        )
        relationships.append(
            pending_merges[-1].name,
            new_rows.withColumn("change", lit(pending_merges[-1].name)),
        )
    return relationships


def _revert_changes(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the layer's messages with the given changes reverted."""
    changes = filter_event_type(changes, MESSAGE)
    added, removed = (
        changes.filter(f"is_removed = {is_removed}").drop("is_removed")
        for is_removed in (False, True)
    )
    message_ids = materialize(changes.select("message_id").distinct())
    affected, unaffected = (
        lookup_join(messages, message_ids, ["message_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return unaffected.union(affected.union(removed).exceptAll(added))


def _flag_outdated_pairs(
    pairs: DataFrame, users: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add an ``is_outdated`` flag, true for pairs that include one of ``users`` or appear in ``contacts``."""
    lookups = {
        "left_changed": users.toDF("user_left"),
        "right_changed": users.toDF("user_right"),
        "met": contacts,
    }
    flagged_pairs = pairs
    for flag_col, lookup in lookups.items():
        flagged_pairs = lookup_join(
            flagged_pairs,
            lookup.withColumn(flag_col, lit(True)),
            lookup.columns,
            "left",
        )
    return flagged_pairs.select(
        *pairs.columns, coalesce(*lookups, lit(False)).alias("is_outdated")
    )


def _recommend_pairs_for_users(
    users: DataFrame, positions: DataFrame, relationships: Table, radius_km: float
) -> DataFrame:
    """Return recommended pairs involving ``users``, reading relationships only for them and their neighbours."""
    zoned_positions = positions.filter("zone_id IS NOT NULL")
    target_users = materialize(
        lookup_join(zoned_positions, users, ["user_id"], "left_semi")
    )
    neighbours = materialize(
        lookup_join(
            prefilter_nearby_points(target_users, zoned_positions, radius_km),
            users,
            ["user_id"],
            "left_anti",
        )
    )
    user_relationships = materialize(
        relationships.rows_with(
            target_users.select("user_id").union(neighbours.select("user_id"))
        )
    )
    return recommended_for(target_users, neighbours, user_relationships, radius_km)
