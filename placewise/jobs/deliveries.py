"""Incremental updates of the geocoded layer and the marts from daily deliveries.

Each merge first records its source files and its added and removed rows in a write-ahead log. The
layer and each mart then apply the log independently and track their own progress. Jobs can therefore
be rerun after an interruption at any point, and the weekly zone refresh can lag behind the daily ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, xxhash64

from placewise.functions.times import CALENDAR_WEEK, ISO_WEEK
from placewise.jobs.cities import load_zones
from placewise.jobs.mart_history import save_before_images, with_change_type
from placewise.operators.joins import lookup_join
from placewise.plans.events import MESSAGE, filter_event_type
from placewise.plans.geocoding import geo_events, compute_layer_changes
from placewise.plans.social import social_ties
from placewise.plans.stays import LONG_STAY_DAYS, Fallback
from placewise.plans.user_mart import user_mart
from placewise.plans.zone_mart import restate_zone_mart
from placewise.sources import schemas
from placewise.sources.events import read_deliveries
from placewise.sources.lake import get_geo_table, user_mart_table, zone_mart_table
from placewise.sources.scratch import materialize
from placewise.sources.tables import Table, project_to_schema

_MERGE_LOG_DIR = "_merges"
_CHANGED_ROWS_SCHEMA = schemas.struct(schemas.GEO_EVENTS, is_removed=schemas.BOOLEAN)


class DeliveredFile(NamedTuple):
    """Metadata for one load date in one file. ``checksum`` is additive across files and independent of row order."""

    load_date: str
    path: str
    size: int
    checksum: int


@dataclass(frozen=True)
class MergeRecord:
    """A merge log entry. A directory of the same name stores the added and removed layer rows.

    A merge originates from either delivered ``files`` or a ``correction`` to stored rows, such as a rezoning step.
    """

    name: str
    files: list[DeliveredFile]
    correction: str | None

    @property
    def load_dates(self) -> list[date]:
        """The sorted, distinct load dates included in this merge."""
        return sorted({date.fromisoformat(file.load_date) for file in self.files})


def open_layer(spark: SparkSession, layer_path: str) -> Table:
    """Open the geocoded layer, replaying any merges that were logged but not applied."""
    layer = get_geo_table(spark, layer_path).reopen()
    for merge in get_pending_merges(layer, list_merges(layer)):
        _apply_merge(layer, merge)
    return layer


def list_merges(layer: Table) -> list[MergeRecord]:
    """List all merges since the layer was last rebuilt, oldest first."""
    log_dir = layer.folder / _MERGE_LOG_DIR
    return [
        _read_merge(layer, name.removesuffix(".json"))
        for name in log_dir.names()
        if name.endswith(".json")
    ]


def get_pending_merges(table: Table, merges: list[MergeRecord]) -> list[MergeRecord]:
    """Return the merges after the last one applied to the table."""
    applied_count = next(
        (
            count
            for count in range(len(merges), 0, -1)
            if table.has(merges[count - 1].name)
        ),
        0,
    )
    return merges[applied_count:]


def read_changed_rows(layer: Table, merges: Sequence[MergeRecord]) -> DataFrame:
    """Read the layer rows added or removed by the given merges. ``is_removed`` flags the removals."""
    paths = ((layer.folder / f"{_MERGE_LOG_DIR}/{merge.name}").uri for merge in merges)
    return layer.spark.read.schema(_CHANGED_ROWS_SCHEMA).parquet(*paths)


def read_delivered_relationships(
    layer: Table, merges: Sequence[MergeRecord]
) -> DataFrame:
    """Read the subscriptions and contacts logged by the given delivery merges. The layer does not store these."""
    paths = (
        (layer.folder / f"{_MERGE_LOG_DIR}/{merge.name}-ties").uri for merge in merges
    )
    return layer.spark.read.schema(schemas.USER_RELATIONSHIPS).parquet(*paths)


def merge_geo_events(
    spark: SparkSession,
    deliveries_path: str,
    cities_path: str,
    layer_path: str,
    timezones_path: str | None = None,
) -> DataFrame:
    """Merge newly delivered files into the geocoded layer and return the layer.

    A delivery may span several files that arrive at different times. Previously merged data is detected by
    checksum, even under a different path. Raises ``ValueError`` if a merged file was modified in place.
    """
    layer = open_layer(spark, layer_path)
    deliveries = read_deliveries(spark, deliveries_path)
    if new_files := _find_new_files(
        deliveries, [file for merge in list_merges(layer) for file in merge.files]
    ):
        source_key = concat_ws(" ", "load_date", "_metadata.file_path")
        new_events = deliveries.filter(
            col("_metadata.file_path").isin([file.path for file in new_files])
        )
        new_events = new_events.filter(
            source_key.isin([f"{file.load_date} {file.path}" for file in new_files])
        )
        zones = load_zones(spark, cities_path, timezones_path)
        changes = compute_layer_changes(
            layer.read(), materialize(geo_events(new_events, zones)), zones
        )
        merge_changes(layer, changes, new_files, social_ties(new_events))
    return layer.read()


def merge_changes(
    layer: Table,
    changes: DataFrame,
    files: Sequence[DeliveredFile] = (),
    relationships: DataFrame | None = None,
    correction: str | None = None,
    apply: Callable[[str], None] | None = None,
) -> None:
    """Write changes to the merge log and apply them to the layer. ``is_removed`` flags the rows to delete.

    The changed rows and any delivered ``relationships`` are written first; the JSON metadata file commits the merge.
    Callers that can make the same change without matching rows may pass an ``apply`` callback, which receives the
    merge name. If the callback is interrupted, the merge is replayed from the log.
    """
    merge = MergeRecord(
        f"merge-{len(list_merges(layer)):08d}-{uuid4().hex[:8]}",
        list(files),
        correction,
    )
    changes.write.parquet((layer.folder / f"{_MERGE_LOG_DIR}/{merge.name}").uri)
    if relationships is not None:
        relationships.write.parquet(
            (layer.folder / f"{_MERGE_LOG_DIR}/{merge.name}-ties").uri
        )
    (layer.folder / f"{_MERGE_LOG_DIR}/{merge.name}.json").write_json(
        {"files": merge.files, "correction": correction}
    )
    if apply:
        apply(merge.name)
    else:
        _apply_merge(layer, merge)


def upsert_user_mart(
    spark: SparkSession,
    layer_path: str,
    mart_path: str,
    more_than_days: int = LONG_STAY_DAYS,
    fallback: Fallback = "most_messages",
) -> DataFrame:
    """Recompute user mart rows for users with messages added or removed by pending merges.

    Returns the full mart with a per-row ``change`` column covering this run and any interrupted run it resumes.
    """
    layer = open_layer(spark, layer_path)
    mart = user_mart_table(spark, mart_path)

    def recompute(changed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        affected_users = materialize(
            filter_event_type(changed_rows, MESSAGE).select("user_id").distinct()
        )
        messages = lookup_join(
            filter_event_type(layer.read(), MESSAGE),
            affected_users,
            ["user_id"],
            "left_semi",
        )
        return mart.rows_with(affected_users), user_mart(
            messages, more_than_days, fallback
        )

    return _update_mart_incrementally(mart, layer, ["user_id"], recompute)


def update_zone_mart(
    spark: SparkSession, layer_path: str, mart_path: str, iso_weeks: bool = False
) -> DataFrame:
    """Recompute zone mart rows for the weeks and months affected by pending merges.

    Returns the full mart with a per-row ``change`` column covering this run and any interrupted run it resumes.
    """
    layer = open_layer(spark, layer_path)
    mart = zone_mart_table(spark, mart_path)
    week_grain = ISO_WEEK if iso_weeks else CALENDAR_WEEK
    return _update_mart_incrementally(
        mart,
        layer,
        ["week", "zone_id"],
        lambda df: restate_zone_mart(mart.read(), layer.read(), df, week_grain),
    )


def _find_new_files(
    deliveries: DataFrame, merged_files: list[DeliveredFile]
) -> list[DeliveredFile]:
    """Return the delivered files that have not been merged yet.

    Files whose path and size are already logged are not opened. For the rest, one row per file and load date is
    collected to the driver.
    """
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    candidate_rows = deliveries.filter(
        ~concat_ws(" ", path, size).isin(
            [f"{file.path} {file.size}" for file in merged_files]
        )
    )
    checksum = F.sum(xxhash64(*schemas.EVENTS.names).cast("decimal(20)"))
    file_stats = (
        candidate_rows.groupBy(col("load_date").cast("string"), path, size)
        .agg(checksum)
        .collect()
    )
    candidates = sorted(DeliveredFile(*row[:-1], int(row[-1])) for row in file_stats)
    new_files = []
    for load_date in sorted({file.load_date for file in candidates}):
        known_checksums = {
            file.path: file.checksum
            for file in merged_files
            if file.load_date == load_date
        }
        files = [
            file
            for file in candidates
            if file.load_date == load_date
            and file.checksum not in known_checksums.values()
        ]
        if known_checksums and sum(file.checksum for file in files) == sum(
            known_checksums.values()
        ):
            continue
        if modified_paths := [
            file.path for file in files if file.path in known_checksums
        ]:
            raise ValueError(
                f"the delivery of {load_date} has changed in {modified_paths[0]} since it was merged"
            )
        new_files += files
    return new_files


def _read_merge(layer: Table, name: str) -> MergeRecord:
    record = (layer.folder / f"{_MERGE_LOG_DIR}/{name}.json").read_json()
    return MergeRecord(
        name, [DeliveredFile(*file) for file in record["files"]], record["correction"]
    )


def _apply_merge(layer: Table, merge: MergeRecord) -> None:
    changed_rows = read_changed_rows(layer, [merge])
    merge_keys = (
        schemas.GEO_EVENTS.names
        if merge.correction
        else ["date", "event_type", "message_id"]
    )
    removed_keys = changed_rows.filter("is_removed").select(*merge_keys)
    layer.update(
        merge.name, added=changed_rows.filter("NOT is_removed"), removed=removed_keys
    )


def _update_mart_incrementally(
    mart: Table,
    layer: Table,
    keys: list[str],
    recompute: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Replace outdated rows with new rows, both returned by ``recompute``. Keys with no replacement are deleted."""
    change_ids = mart.unfinished()
    if pending_merges := get_pending_merges(mart.reopen(), list_merges(layer)):
        change_ids.append(pending_merges[-1].name)
        recomputed = recompute(read_changed_rows(layer, pending_merges))
        outdated_rows, new_rows = (
            materialize(project_to_schema(df, mart.schema)) for df in recomputed
        )
        save_before_images(mart, change_ids[-1], keys, outdated_rows, new_rows)
        mart.update(change_ids[-1], added=new_rows, removed=outdated_rows.select(*keys))
    return with_change_type(mart, change_ids, keys)
