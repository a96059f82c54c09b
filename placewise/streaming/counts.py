"""Streaming event counts per zone."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when, window

from placewise.functions.geo import has_finite_coordinates
from placewise.operators.zones import Zones
from placewise.plans.events import (
    EVENT_COUNT_COLUMNS,
    KINDS,
    MESSAGE,
    count_by_event_type,
    is_event_type,
)
from placewise.plans.geocoding import geocode_activity
from placewise.plans.stays import with_sender
from placewise.sources import schemas
from placewise.sources.schemas import DATE, TIMESTAMP, INT, LONG, STRING
from placewise.sources.scratch import materialize
from placewise.sources.tables import (
    Table,
    partition_by_month,
    partition_by_utc_day,
    partition_by_utc_month,
)
from placewise.streaming.job import StreamJob

HOURLY_COUNTS = schemas.struct(
    hour_start=TIMESTAMP,
    zone_id=LONG,
    **dict.fromkeys(EVENT_COUNT_COLUMNS, LONG),
    senders=LONG
)
HOURLY_SENDERS = schemas.struct(hour_start=TIMESTAMP, zone_id=LONG, user_id=STRING)
DAILY_COUNTS = schemas.struct(
    date=DATE, zone_id=LONG, on_time_events=LONG, late_events=LONG, max_delay_days=INT
)


class HourlyZoneActivity(StreamJob):
    """Maintain event counts and exact distinct sender counts per zone and UTC hour of event time.

    A state table tracks the senders already counted. Windows never close: a late event is
    counted in the hour of its event time.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        super().__init__(spark, folder)
        self.zones = zones
        self.counts = self.table(
            "hourly_counts", HOURLY_COUNTS, partition_by_utc_month("hour_start")
        )
        self.senders = self.table(
            "hourly_senders", HOURLY_SENDERS, partition_by_utc_day("hour_start")
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        sender = when(is_event_type(MESSAGE), col("user_id")).alias("user_id")
        return (
            geocode_activity(events, self.zones)
            .groupBy(window("event_datetime", "1 hour"), "zone_id", sender)
            .agg(*count_by_event_type())
            .select(
                col("window.start").alias("hour_start"),
                "zone_id",
                "user_id",
                *EVENT_COUNT_COLUMNS
            )
        )

    def merge(self, batch: DataFrame, change: str) -> None:
        if self.senders.has(change):
            return
        existing_senders = self.senders.read(self.senders.partitions_of(batch))
        batch_senders = with_sender(batch).select(*HOURLY_SENDERS.names)
        new_senders = materialize(
            batch_senders.join(existing_senders, HOURLY_SENDERS.names, "left_anti")
        )
        increments = batch.withColumn("senders", lit(0)).unionByName(
            new_senders.withColumn("senders", lit(1)), allowMissingColumns=True
        )
        aggregations = dict.fromkeys([*EVENT_COUNT_COLUMNS, "senders"], F.sum)
        _upsert_totals(
            self.counts, change, increments, ["hour_start", "zone_id"], aggregations
        )
        self.senders.append(change, new_senders)

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyClosing(StreamJob):
    """Count geolocated events per date and zone, counting those more than ``grace_days`` late separately.

    Lateness is a row's ``load_date`` minus its ``date``. Unlike a watermark, this does not depend on
    micro-batch boundaries, and late rows are stored unchanged in ``late_rows``.
    """

    source_schema = schemas.DELIVERIES

    def __init__(
        self, spark: SparkSession, folder: str, zones: Zones, grace_days: int = 3
    ):
        super().__init__(spark, folder)
        self.zones = zones
        self.grace_days = grace_days
        self.counts = self.table(
            "daily_counts", DAILY_COUNTS, partition_by_month("date")
        )
        self.late_rows = self.table("late_events", schemas.DELIVERIES)

    def reduce(self, events: DataFrame) -> DataFrame:
        return events.filter(is_event_type(*KINDS) & has_finite_coordinates())

    def merge(self, batch: DataFrame, change: str) -> None:
        delay_days = datediff("load_date", "date")
        is_late = delay_days > self.grace_days
        self.late_rows.append(change, batch.filter(is_late))

        increments = self.zones.assign(batch).withColumns(
            {
                "on_time_events": (~is_late).cast("long"),
                "late_events": is_late.cast("long"),
                "max_delay_days": delay_days,
            }
        )
        aggregations = {
            "on_time_events": F.sum,
            "late_events": F.sum,
            "max_delay_days": F.max,
        }
        _upsert_totals(
            self.counts, change, increments, ["date", "zone_id"], aggregations
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _upsert_totals(
    table: Table,
    change: str,
    increments: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[..., Column]],
) -> None:
    """Merge ``increments`` into the stored aggregates by key, rewriting only the affected partitions."""
    partitions = table.partitions_of(increments)
    grouped = (
        table.read(partitions)
        .union(increments.select(*table.schema.names))
        .groupBy(*keys)
    )
    table.rewrite(
        change,
        grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        ),
        partitions,
    )
