"""Sessionize user events by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from placewise.functions.times import MICROS_PER_SECOND, seconds_between
from placewise.operators.joins import lookup_join
from placewise.plans.events import (
    EVENT_COUNT_COLUMNS,
    count_by_event_type,
    project_activity,
    sum_event_counts,
)
from placewise.plans.stays import with_sender
from placewise.sources import schemas
from placewise.sources.schemas import TIMESTAMP, LONG, STRING
from placewise.sources.scratch import materialize
from placewise.sources.tables import partition_by_utc_month
from placewise.streaming.job import StreamJob

SESSIONS = schemas.struct(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    **dict.fromkeys(EVENT_COUNT_COLUMNS, LONG),
)


class UserSessions(StreamJob):
    """Maintain all user sessions, including open ones. A gap of more than ``gap_minutes`` starts a new session.

    Events are pre-aggregated into time buckets as long as the gap, so a bucket never spans two sessions.
    With the default gap, a continuously active user adds 48 rows a day, whereas ``session_window`` would
    sort all of that user's events in one task. Late events can extend or merge stored sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_seconds = gap_minutes * 60
        self.sessions = self.table(
            "sessions",
            SESSIONS,
            partition_by_utc_month("session_start"),
            keys=["user_id"],
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        time_bucket = floor(
            unix_micros("event_datetime") / (self.gap_seconds * MICROS_PER_SECOND)
        )
        return (
            with_sender(project_activity(events))
            .groupBy("user_id", time_bucket)
            .agg(
                F.min("event_datetime").alias("session_start"),
                F.max("event_datetime").alias("session_end"),
                *count_by_event_type(),
            )
            .dropna(subset=["session_start"])
            .select(*SESSIONS.names)
        )

    def merge(self, batch: DataFrame, change_id: str) -> None:
        if self.sessions.has(change_id):
            return
        user_bounds = batch.groupBy("user_id").agg(
            F.min("session_start").alias("first"), F.max("session_end").alias("last")
        )
        earliest, latest = user_bounds.agg(
            unix_micros(F.min("first")), unix_micros(F.max("last"))
        ).first()
        if earliest is None:
            return
        # Use literal bounds so that predicate pushdown can skip Parquet files outside the time range.
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        lower_bound, upper_bound = (
            timestamp_micros(lit(micros))
            for micros in (earliest - gap_micros, latest + gap_micros)
        )
        existing = self.sessions.rows_with(user_bounds.select("user_id"))
        existing = existing.filter(
            (col("session_end") >= lower_bound) & (col("session_start") <= upper_bound)
        )
        gap_to_batch = greatest(
            seconds_between("session_end", "first"),
            seconds_between("last", "session_start"),
        )
        affected = lookup_join(existing, user_bounds, ["user_id"]).filter(
            gap_to_batch <= self.gap_seconds
        )
        affected = materialize(affected.select(*SESSIONS.names))
        merged = self._unite(batch.union(affected))
        self.sessions.update(
            change_id, added=merged, removed=affected.select("user_id", "session_start")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _unite(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "opens",
                seconds_between(max_previous_end, "session_start") > self.gap_seconds,
            )
            .withColumn("session_no", count_if("opens").over(user_window))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sum_event_counts(),
            )
        )
