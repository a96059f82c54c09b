"""Backfill the geocoded layer after a change to the city list."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    grouping,
    posexplode,
    struct,
    when,
)

from placewise.jobs.cities import load_zones
from placewise.jobs.deliveries import (
    MergeRecord,
    merge_changes,
    open_layer,
    list_merges,
)
from placewise.operators.zones import Zones
from placewise.plans.geocoding import reassign_zones
from placewise.sources import schemas
from placewise.sources.tables import Table

_ZONE_ASSIGNMENT_COLUMNS = ("zone_id", "city", "city_timezone")


def rezone_geo_events(
    spark: SparkSession,
    cities_path: str,
    layer_path: str,
    backfill_name: str,
    timezones_path: str | None = None,
    dates_per_step: int = 200,
) -> DataFrame:
    """Reassign every stored event to its nearest city in the new list, and report the zone changes.

    Only changed date partitions are rewritten, in batches. Each step is recorded as a merge,
    which the marts apply on their next update. A rerun with the same
    ``backfill_name`` resumes after the last completed step. The report is written before the
    first step, since the backfill overwrites the old zone assignments.
    """
    zones = load_zones(spark, cities_path, timezones_path)
    layer = open_layer(spark, layer_path)
    if zones.cities.isEmpty():
        raise ValueError(
            f"{cities_path} holds no usable city, so rezoning would empty the layer"
        )

    zone_changes = _summarize_zone_changes(layer.read(), zones)
    report = Table(
        spark, f"{layer_path}/_rezoning/{backfill_name}", zone_changes.schema
    )
    report.append("report", zone_changes)

    dates = layer.partitions_of(
        report.read().select(explode("changed_dates").alias("date"))
    )
    completed_steps = {merge.correction for merge in list_merges(layer)}
    for start in range(0, len(dates), dates_per_step):
        step_dates = dates[start : start + dates_per_step]
        if (
            step_name := f"rezone-{backfill_name}-{step_dates[0]}-{step_dates[-1]}"
        ) not in completed_steps:
            events = layer.read(step_dates)
            rewrite = partial(
                layer.rewrite,
                rows=reassign_zones(events, zones),
                partitions=step_dates,
                is_grouped=zones.are_inline,
            )
            merge_changes(
                layer,
                _find_zone_reassignments(events, zones),
                correction=step_name,
                apply=rewrite,
            )
    return report.read().drop("changed_dates")


def is_backfill_step(backfill_name: str, merge: MergeRecord) -> bool:
    """Return whether a merge is a step of the named rezoning backfill."""
    return bool(
        re.fullmatch(
            rf"rezone-{re.escape(backfill_name)}(-\d+-\d\d-\d\d){{2}}",
            merge.correction or "",
        )
    )


def _find_zone_reassignments(layer: DataFrame, zones: Zones) -> DataFrame:
    """Return the new and old (``is_removed``) versions of each row whose zone, city or time zone changes."""
    assignment = struct(*_ZONE_ASSIGNMENT_COLUMNS)
    reassigned = reassign_zones(
        layer.withColumn("old_placement", assignment), zones
    ).filter(col("old_placement") != assignment)
    row_versions = reassigned.select(
        "*", posexplode(array(assignment, "old_placement")).alias("side", "placed")
    )
    changes = row_versions.drop(*_ZONE_ASSIGNMENT_COLUMNS).select("*", "placed.*")
    return changes.select(
        *schemas.GEO_EVENTS.names, (col("side") == 1).alias("is_removed")
    )


def _summarize_zone_changes(layer: DataFrame, zones: Zones) -> DataFrame:
    """Summarize events per old and new zone. Grouping sets by user and by date avoid the sort that date sets need."""
    assignment = struct(*_ZONE_ASSIGNMENT_COLUMNS)
    zone_keys = ["old_zone_id", "zone_id"]
    is_date_group = col("is_day")
    return (
        reassign_zones(layer.withColumn("old_placement", assignment), zones)
        .select(
            *zone_keys,
            "user_id",
            "date",
            (col("old_placement") != assignment).alias("is_changed"),
        )
        .groupingSets(
            [[*zone_keys, "user_id"], [*zone_keys, "date"]],
            *zone_keys,
            "user_id",
            "date",
        )
        .agg(
            (grouping("date") == 0).alias("is_day"),
            count("*").alias("events"),
            F.max("is_changed").alias("is_changed"),
        )
        .groupBy("old_zone_id", col("zone_id").alias("new_zone_id"))
        .agg(
            F.sum(when(is_date_group, col("events"))).alias("events"),
            count("user_id").alias("users"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            collect_set(when(col("is_changed"), col("date"))).alias("changed_dates"),
        )
    )
