"""Streaming jobs that deduplicate messages and match them to reactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, floor, lit, unix_micros

from placewise.functions.times import MICROS_PER_SECOND
from placewise.operators.joins import tiled_join
from placewise.operators.ranking import first_per_key
from placewise.plans.events import (
    MESSAGE,
    REACTION,
    acting_user,
    event_time,
    filter_event_type,
)
from placewise.sources import schemas
from placewise.sources.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING
from placewise.sources.scratch import materialize
from placewise.sources.tables import partition_by_column
from placewise.streaming.job import StreamJob

UNIQUE_MESSAGES = schemas.struct(
    message_id=LONG,
    load_date=DATE,
    message_from=LONG,
    message_to=LONG,
    message=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    date=DATE,
)
MESSAGE_EVENTS = schemas.struct(
    event_type=STRING, message_id=LONG, user_id=STRING, time=TIMESTAMP
)
REACTION_MATCHES = schemas.struct(
    message_id=LONG,
    author_id=STRING,
    message_time=TIMESTAMP,
    reactor_id=STRING,
    reaction_time=TIMESTAMP,
)


class UniqueMessages(StreamJob):
    """Deduplicate messages by ID, keeping the record with the earliest load date.

    The output table also tracks which IDs have been seen. ``dropDuplicates`` is unsuitable because
    it keeps an arbitrary duplicate within a micro-batch rather than the earliest.
    """

    source_schema = schemas.DELIVERIES
    needs_whole_deliveries = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self.table(
            "messages",
            UNIQUE_MESSAGES,
            partition_by_column("load_date"),
            keys=["message_id"],
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        messages = (
            filter_event_type(events, MESSAGE)
            .select("*", "event.*")
            .select(*UNIQUE_MESSAGES.names)
        )
        return first_per_key(
            messages.dropna(subset=["message_id"]), ["message_id"], ["load_date"]
        )

    def merge(self, batch: DataFrame, change: str) -> None:
        existing_messages = self.messages.rows_with(batch.select("message_id"))
        self.messages.append(
            change, batch.join(existing_messages, "message_id", "left_anti")
        )

    def result(self) -> DataFrame:
        return self.messages.read()


class MessageReactions(StreamJob):
    """Join messages to reactions made within ``hours``, emitting each match once regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, hours: int = 24):
        super().__init__(spark, folder)
        self.window_micros = hours * 3600 * MICROS_PER_SECOND
        self.matches = self.table("matches", REACTION_MATCHES)
        self.seen = self.table("seen", MESSAGE_EVENTS, keys=["message_id"])

    def reduce(self, events: DataFrame) -> DataFrame:
        message_events = filter_event_type(events, MESSAGE, REACTION)
        return message_events.select(
            "event_type", "event.message_id", acting_user(), event_time()
        ).toDF(*MESSAGE_EVENTS.names)

    def merge(self, batch: DataFrame, change: str) -> None:
        if self.seen.has(change):
            return
        incoming_events = batch.dropna()
        existing_events = self.seen.rows_with(
            incoming_events.select("message_id").distinct()
        )
        unique_events = materialize(
            incoming_events.withColumn("is_new", lit(True))
            .union(existing_events.withColumn("is_new", lit(False)))
            .groupBy(*MESSAGE_EVENTS.names)
            .agg(F.min("is_new").alias("is_new"))
        )
        self.matches.append(change, self._new_matches(unique_events))
        self.seen.append(change, unique_events.filter("is_new"))

    def result(self) -> DataFrame:
        return self.matches.read()

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Find new matches by joining each message to reactions in the same or next window-sized time bucket."""
        time_bucket = floor(unix_micros("time") / self.window_micros)
        columns = ["message_id", "user_id", "time", "is_new"]
        messages = filter_event_type(events, MESSAGE).select(
            *columns, explode(array(time_bucket, time_bucket + 1))
        )
        reactions = filter_event_type(events, REACTION).select(*columns, time_bucket)
        pairs = tiled_join(
            messages.toDF(
                "message_id", "author_id", "message_time", "is_new_message", "period"
            ),
            reactions.toDF(
                "message_id", "reactor_id", "reaction_time", "is_new_reaction", "period"
            ),
            ["message_id", "period"],
        )
        delay_micros = unix_micros("reaction_time") - unix_micros("message_time")
        return pairs.filter(delay_micros.between(0, self.window_micros)).filter(
            "is_new_message OR is_new_reaction"
        )
