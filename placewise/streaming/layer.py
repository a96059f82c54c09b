"""Streaming ingestion into the geocoded event layer."""

from pyspark.sql import DataFrame, SparkSession

from placewise.operators.zones import Zones
from placewise.plans.events import filter_located, project_activity
from placewise.sources import schemas
from placewise.sources.tables import partition_by_column
from placewise.streaming.job import StreamJob

LIVE_EVENTS = schemas.struct(schemas.GEO_EVENTS, load_date=schemas.DATE)


class LiveGeoEvents(StreamJob):
    """Geocode incoming events and append them to a date-partitioned table, keeping duplicates and late events.

    Each micro-batch is geocoded as a static DataFrame, so there is no limit on the number of cities.
    """

    source_schema = schemas.DELIVERIES

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        super().__init__(spark, folder)
        self.zones = zones
        self.layer = self.table("geo_events", LIVE_EVENTS, partition_by_column("date"))

    def reduce(self, events: DataFrame) -> DataFrame:
        return project_activity(filter_located(events), "load_date")

    def merge(self, batch: DataFrame, change: str) -> None:
        self.layer.append(change, self.zones.describe(self.zones.assign(batch)))

    def result(self) -> DataFrame:
        return self.layer.read()
