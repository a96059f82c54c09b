"""Streaming jobs that track users' latest positions and detect city changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placewise.operators.ranking import last_per_key
from placewise.operators.zones import Zones
from placewise.plans.events import project_messages
from placewise.plans.stays import with_sender
from placewise.session import settings
from placewise.sources import schemas
from placewise.sources.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING
from placewise.sources.scratch import materialize
from placewise.sources.tables import Table, partition_by_column
from placewise.streaming.job import StreamJob

POSITIONS = schemas.struct(
    user_id=STRING,
    message_id=LONG,
    event_datetime=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    zone_id=LONG,
    city=STRING,
)
CITY_CHANGE_NOTICES = schemas.struct(
    user_id=STRING,
    load_date=DATE,
    from_city=STRING,
    to_city=STRING,
    message_id=LONG,
    event_datetime=TIMESTAMP,
)

# A user's position comes from their last message in this sort order, regardless of arrival order.
_RECENCY_ORDER = ("event_datetime", "message_id", "lat", "lon")

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class PositionLog:
    """A merge-on-read table of users' latest positions, stored as a compacted partition plus rows appended since."""

    def __init__(self, job: StreamJob):
        self.table: Table = job.table(
            "positions",
            schemas.struct(POSITIONS, part=STRING),
            partition_by_column("part"),
            ["user_id"],
        )

    def add(self, change: str, positions: DataFrame) -> None:
        """Append positions, compacting once the appended partition is at least as large as the compacted one.

        This threshold limits write amplification.
        """
        if self.table.has(change):
            return
        if (self.table.folder / "part=appended").size() < (
            self.table.folder / "part=compacted"
        ).size():
            self.table.append(change, positions.withColumn("part", lit("appended")))
        else:
            latest_positions = _get_latest_positions(
                self.table.read().unionByName(positions, allowMissingColumns=True)
            )
            self.table.rewrite(
                change, latest_positions.withColumn("part", lit("compacted")), None
            )

    def read(self, users: DataFrame | None = None) -> DataFrame:
        """Return each user's latest position, optionally restricted to the ``user_id`` values in ``users``."""
        return _get_latest_positions(
            self.table.read()
            if users is None
            else self.table.rows_with(users.select("user_id"))
        )


class LastLocations(StreamJob):
    """Maintain each user's latest position and zone.

    A streaming aggregation keeps one message per user in state, and only users updated in a
    micro-batch are geocoded and written.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        super().__init__(spark, folder)
        self.zones = zones
        self.positions = PositionLog(self)

    def start(
        self,
        source_path: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        with settings(self.spark, _ROCKSDB_STATE_STORE_SETTINGS):
            return super().start(source_path, interval, max_files)

    def sink(self, events: DataFrame) -> DataStreamWriter:
        return super().sink(_get_latest_located_messages(events)).outputMode("update")

    def merge(self, batch: DataFrame, change: str) -> None:
        self.positions.add(change, _with_city(batch, self.zones))

    def result(self) -> DataFrame:
        return self.positions.read()


class CityChanges(StreamJob):
    """Append a notice whenever a delivery changes the city of a user's latest position."""

    source_schema = schemas.DELIVERIES
    needs_whole_deliveries = True

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        super().__init__(spark, folder)
        self.zones = zones
        self.positions = PositionLog(self)
        self.notices = self.table("notices", CITY_CHANGE_NOTICES)

    def load_history(self, events: DataFrame) -> None:
        """Bootstrap positions from the event log before the first run. Idempotent."""
        self.positions.add(
            "history", _with_city(_get_latest_located_messages(events), self.zones)
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        return _get_latest_located_messages(events, "load_date")

    def merge(self, batch: DataFrame, change: str) -> None:
        if self.positions.table.has(change):
            return
        incoming_positions = materialize(_with_city(batch, self.zones))
        position_history = incoming_positions.unionByName(
            self.positions.read(batch), allowMissingColumns=True
        )
        self.notices.append(change, _detect_city_changes(position_history))
        self.positions.add(change, _get_latest_positions(incoming_positions))

    def result(self) -> DataFrame:
        return self.notices.read()


def _get_latest_located_messages(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest geolocated message for each combination of ``user_id`` and ``extra_keys``."""
    messages = with_sender(project_messages(events, *extra_keys)).select(
        "user_id", *extra_keys, *_RECENCY_ORDER
    )
    return last_per_key(messages, ["user_id", *extra_keys], _RECENCY_ORDER)


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    return last_per_key(
        positions.select(*POSITIONS.names), ["user_id"], _RECENCY_ORDER
    ).select(*POSITIONS.names)


def _with_city(positions: DataFrame, zones: Zones) -> DataFrame:
    return zones.describe(zones.assign(positions)).drop("city_timezone")


def _detect_city_changes(position_history: DataFrame) -> DataFrame:
    """Find each user's city changes in delivery order. The stored position has a null load date, so it sorts first."""
    delivery_window = Window.partitionBy("user_id").orderBy("load_date")
    return (
        position_history.withColumn(
            "now", F.max(struct(*_RECENCY_ORDER, "city")).over(delivery_window)
        )
        .withColumns(
            {
                "from_city": lag("now.city").over(delivery_window),
                "to_city": col("now.city"),
            }
        )
        .filter("from_city <> to_city")
        .select(
            "user_id",
            "load_date",
            "from_city",
            "to_city",
            "now.message_id",
            "now.event_datetime",
        )
    )
