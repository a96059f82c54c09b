"""Erase the location history of dormant users from the event log, the geocoded layer and the marts.

An erasure first persists its target users and affected records, since they cannot be derived from the log afterwards.
It is then applied idempotently to each table, keyed by erasure name, so the next run can resume after an interruption.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from placewise.functions.columns import zero_fill
from placewise.functions.times import processing_time
from placewise.jobs.cities import load_zones
from placewise.jobs.deliveries import open_layer, list_merges
from placewise.jobs.refresh import get_mart_builders, replace_once
from placewise.operators.joins import join_attributes, lookup_join
from placewise.operators.zones import Zones
from placewise.plans.events import MESSAGE, filter_event_type, project_messages
from placewise.plans.friends import build_friend_mart
from placewise.plans.geocoding import (
    deduplicate_zoned_messages,
    geocode_reactions_and_subscriptions,
)
from placewise.plans.retention import (
    DORMANT_DAYS,
    find_dormant_owners,
    apply_erasure_to_friend_pairs,
    summarize_erasure_by_date,
    exclude_owners,
    filter_by_owners,
    apply_erasure_to_user_mart,
)
from placewise.plans.social import subscriptions
from placewise.sources import schemas
from placewise.sources.events import date_folders, read_events
from placewise.sources.files import Location, resolve_location
from placewise.sources.lake import (
    FRIEND_MART,
    LAYER,
    USER_MART,
    get_geo_table,
    get_mart_tables,
    get_raw_table,
)
from placewise.sources.schemas import BOOLEAN, DATE, LONG, STRING
from placewise.sources.scratch import materialize, scratch_scope
from placewise.sources.tables import Table, partition_by_column, project_to_schema

log = logging.getLogger(__name__)

_ERASURES, _STORED = "_erasures", "stored"
_ERASURE_STATS_SCHEMA = schemas.struct(
    date=DATE, erased_rows=LONG, erased_users=LONG, loses_activity=BOOLEAN
)

# Broadcast up to this many user or message ids, so that date partitions are filtered without a shuffle.
_MAX_BROADCAST_KEYS = 1_000_000


class _Erasure:
    """Persisted erasure state: its ``users``, their geolocated ``message_ids``, and daily statistics in ``losses``.

    ``subscribers`` holds retained users who are referenced by a subscription that an erased user owns.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.name = folder.name
        self.done = folder / "done"
        self.users = Table(
            spark, (folder / "users").uri, schemas.struct(user_id=STRING)
        )
        self.message_ids = Table(
            spark, (folder / "message_ids").uri, schemas.struct(message_id=LONG)
        )
        self.subscribers = Table(
            spark, (folder / "subscribers").uri, schemas.struct(user_id=STRING)
        )
        self.losses = Table(spark, (folder / "losses").uri, _ERASURE_STATS_SCHEMA)

    def plan(self, events: DataFrame, run_date: date, dormant_days: int) -> None:
        """Write the four state tables, skipping any that are already written."""
        self.users.append(_STORED, find_dormant_owners(events, run_date, dormant_days))
        erased_events = filter_by_owners(events, self.users.read())
        self.message_ids.append(
            _STORED, project_messages(erased_events).select("message_id").distinct()
        )
        referenced_users = (
            subscriptions(erased_events, "_owner")
            .filter("user_id <> _owner")
            .select("user_id")
            .distinct()
        )
        self.subscribers.append(
            _STORED,
            lookup_join(referenced_users, self.users.read(), ["user_id"], "left_anti"),
        )
        self.losses.append(
            _STORED, summarize_erasure_by_date(events, self.users.read())
        )


def erase_dormant_users(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    lake_path: str,
    run_date: date,
    dormant_days: int = DORMANT_DAYS,
    timezones_path: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Erase all rows of users whose latest event is more than ``dormant_days`` before ``run_date``.

    The log must be partitioned by date, with its ``refresh_marts`` output at ``lake_path``. The result matches
    a full rebuild from the remaining log; unaffected partitions are not rewritten. An interrupted erasure resumes
    with its original set of users. Returns counts of erased rows, erased users and remaining rows per date.

    Superseded files are moved aside, not deleted. Their directories are logged, and listed by
    ``find_superseded_copies``: the erasure is only complete once their owner has deleted them.
    """
    if dormant_days < 0:
        raise ValueError(f"the number of days must not be negative, got {dormant_days}")
    raw_table = _open_event_log(spark, events_path)
    layer = open_layer(spark, f"{lake_path}/{LAYER}")
    if list_merges(layer):
        raise ValueError(
            f"{layer.folder.uri} has changed since it was built from the log; refresh the marts first"
        )
    zones = load_zones(spark, cities_path, timezones_path)
    erasure = _get_or_create_erasure(spark, lake_path)

    erasure.plan(read_events(spark, events_path), run_date, dormant_days)
    if dates := raw_table.partitions_of(
        erasure.losses.read().filter("erased_rows > 0")
    ):
        _erase_from_log(raw_table, dates, erasure)
        remaining_events = read_events(spark, events_path)
        with scratch_scope(spark):
            ambiguous_ids = materialize(
                _find_ambiguous_message_ids(layer, remaining_events, erasure)
            )
            _erase_from_layer(layer, remaining_events, zones, erasure, ambiguous_ids)
            _erase_from_marts(
                get_mart_tables(spark, lake_path),
                layer,
                remaining_events,
                erasure,
                ambiguous_ids,
                processed_at,
            )
    erasure.done.make_folder()

    for folder in find_superseded_copies(spark, events_path, lake_path):
        log.info("delete %s to complete the erasure", folder.uri)
    tables_by_metric = {"kept_rows": raw_table, "layer_rows": layer}
    counts = (
        table.read().groupBy("date").agg(count("*").alias(name))
        for name, table in tables_by_metric.items()
    )
    report = join_attributes(erasure.losses.read(), "date", *counts).withColumns(
        zero_fill(*tables_by_metric)
    )
    return report.select(
        "date", "erased_rows", "kept_rows", "erased_users", "layer_rows"
    )


def find_superseded_copies(
    spark: SparkSession, events_path: str, lake_path: str
) -> list[Location]:
    """List the log, layer, mart and erasure state directories that no job needs but may hold erased users' data."""
    marts = get_mart_tables(spark, lake_path).values()
    tables = [
        get_raw_table(spark, events_path),
        get_geo_table(spark, f"{lake_path}/{LAYER}"),
        *marts,
    ]
    completed = [
        erasure for erasure in _erasures(spark, lake_path) if erasure.done.exists()
    ]
    state_dirs = [
        table.folder
        for erasure in completed
        for table in (erasure.users, erasure.message_ids, erasure.subscribers)
    ]
    return [
        *(folder for table in tables for folder in table.leftovers()),
        *filter(Location.exists, state_dirs),
    ]


def _open_event_log(spark: SparkSession, path: str) -> Table:
    """Open the event log with its stored schema, so that a rewrite preserves fields that no job reads."""
    declared_table = get_raw_table(spark, path).reopen()
    if date_folders(spark, path):
        return Table(
            spark,
            path,
            spark.read.option("mergeSchema", True).parquet(path).schema,
            partition_by_column("date"),
        )
    if not read_events(spark, path).isEmpty():
        raise ValueError(
            f"{path} does not lie in date folders; land it before erasing from it"
        )
    return declared_table


def _erasures(spark: SparkSession, lake_path: str) -> list[_Erasure]:
    folder = resolve_location(spark, lake_path) / _ERASURES
    return [_Erasure(spark, folder / name) for name in folder.names()]


def _get_or_create_erasure(spark: SparkSession, lake_path: str) -> _Erasure:
    """Return the incomplete erasure if there is one, otherwise a new one."""
    incomplete = (
        erasure for erasure in _erasures(spark, lake_path) if not erasure.done.exists()
    )
    name = f"erase-{processing_time():%Y%m%dT%H%M%S.%f}"
    return next(incomplete, None) or _Erasure(
        spark, resolve_location(spark, lake_path) / f"{_ERASURES}/{name}"
    )


def _erase_from_log(raw_table: Table, dates: list[str], erasure: _Erasure) -> None:
    users, is_broadcast = _broadcast_if_small(erasure.users.read())
    raw_table.rewrite(
        erasure.name,
        exclude_owners(raw_table.read(dates), users),
        dates,
        is_grouped=is_broadcast,
    )


def _broadcast_if_small(keys: DataFrame) -> tuple[DataFrame, bool]:
    should_broadcast = keys.count() <= _MAX_BROADCAST_KEYS
    return broadcast(keys) if should_broadcast else keys, should_broadcast


def _find_ambiguous_message_ids(
    layer: Table, remaining_events: DataFrame, erasure: _Erasure
) -> DataFrame:
    """Return erased message ids that cannot be deleted by sender alone: a duplicate remains, or the sender is null."""
    null_sender_ids = (
        filter_event_type(layer.read(), MESSAGE)
        .filter("user_id IS NULL")
        .select("message_id")
    )
    candidate_ids = (
        project_messages(remaining_events).select("message_id").union(null_sender_ids)
    )
    return lookup_join(
        erasure.message_ids.read(),
        candidate_ids.hint("merge"),
        ["message_id"],
        "left_semi",
    )


def _erase_from_layer(
    layer: Table,
    remaining_events: DataFrame,
    zones: Zones,
    erasure: _Erasure,
    ambiguous_ids: DataFrame,
) -> None:
    """Rewrite affected partitions. Only ``ambiguous_ids`` are deduplicated again, which may change their date."""
    if layer.has(erasure.name):
        return
    messages = filter_event_type(layer.read(), MESSAGE)
    (users, users_are_broadcast), (ambiguous_ids, ids_are_broadcast) = map(
        _broadcast_if_small, (erasure.users.read(), ambiguous_ids)
    )
    duplicates = lookup_join(
        remaining_events.withColumn("_id", col("event.message_id")),
        ambiguous_ids.toDF("_id"),
        ["_id"],
        "left_semi",
    )
    deduplicated = deduplicate_zoned_messages(duplicates, zones).withColumn(
        "event_type", lit(MESSAGE)
    )
    deduplicated = materialize(project_to_schema(deduplicated, layer.schema))
    existing = materialize(
        lookup_join(messages, ambiguous_ids, ["message_id"], "left_semi")
    )
    changed_dates = (
        existing.subtract(deduplicated)
        .union(deduplicated.subtract(existing))
        .select("date")
    )
    erased_message_dates = lookup_join(
        messages.select("user_id", "date"), users, ["user_id"], "left_semi"
    ).select("date")
    erased_activity_dates = (
        erasure.losses.read().filter("loses_activity").select("date")
    )
    dates = layer.partitions_of(
        changed_dates.union(erased_message_dates).union(erased_activity_dates)
    )

    unaffected_messages = lookup_join(
        lookup_join(messages, users, ["user_id"], "left_anti"),
        ambiguous_ids,
        ["message_id"],
        "left_anti",
    )
    layer_df = unaffected_messages.union(deduplicated.hint("rebalance", "date"))
    layer_df = layer_df.unionByName(
        geocode_reactions_and_subscriptions(remaining_events, zones)
    )
    is_grouped = users_are_broadcast and ids_are_broadcast and zones.are_inline
    layer.rewrite(
        erasure.name,
        layer_df.filter(col("date").cast("string").isin(dates)),
        dates,
        is_grouped,
    )


def _erase_from_marts(
    marts: dict[str, Table],
    layer: Table,
    remaining_events: DataFrame,
    erasure: _Erasure,
    ambiguous_ids: DataFrame,
    processed_at: datetime | None,
) -> None:
    """Update the marts. Among retained users, only senders of ambiguous messages, subscribers and the null user can change.

    The zone mart is fully rebuilt, as is any mart that was not built by the same run as the layer.
    """
    layer_df, erased_users, processed_at = (
        layer.read(),
        erasure.users.read(),
        processing_time(processed_at),
    )
    messages = filter_event_type(layer_df, MESSAGE)
    senders = lookup_join(messages, ambiguous_ids, ["message_id"], "left_semi").select(
        "user_id"
    )
    null_user = layer.spark.range(1).selectExpr("string(NULL) AS user_id")
    affected_users = materialize(
        senders.union(erasure.subscribers.read()).union(null_user).distinct()
    )
    full_builders = get_mart_builders(remaining_events, layer_df, processed_at)
    incremental_builders = full_builders | {
        USER_MART: lambda: apply_erasure_to_user_mart(
            marts[USER_MART].read(), messages, erased_users, affected_users
        ),
        FRIEND_MART: lambda: build_friend_mart(
            apply_erasure_to_friend_pairs(
                marts[FRIEND_MART].read(),
                remaining_events,
                messages,
                erased_users,
                affected_users,
            ),
            processed_at,
        ),
    }
    for name, mart in marts.items():
        builders = (
            incremental_builders
            if any(map(mart.has, layer.changes()))
            else full_builders
        )
        replace_once(mart, erasure.name, builders[name])
