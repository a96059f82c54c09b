"""Access to the source tables used by the built-in queries."""

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.deliveries import merge_geo_events
from placewise.jobs.landing import land_events
from placewise.operators.zones import Zones
from placewise.plans import geocoding
from placewise.plans.cities import city_dimension
from placewise.plans.friends import get_latest_locations
from placewise.plans.stays import find_stays, with_sender
from placewise.sources import schemas
from placewise.sources.cities import read_timezones, write_city_file
from placewise.sources.events import date_folders, read_deliveries, read_events
from placewise.sources.lake import get_geo_table
from placewise.sources.scratch import create_scratch_folder

# Fixed defaults for reproducible results: the timestamps of the nightly runs after the log's last day and
# after the last delivery, and the exclusive cutoff date for the events that backtests and models may use.
PROCESSED_AT = datetime(2022, 12, 29, 2, tzinfo=UTC)
UPDATED_AT = datetime(2023, 1, 6, 2, tzinfo=UTC)
CUTOFF = date(2022, 10, 1)


class Source:
    """Source tables and common derived DataFrames for a directory with one Parquet dataset per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.events_path = f"{folder}/social_events.parquet"
        self.deliveries_path = f"{folder}/event_deliveries.parquet"
        self.city_list_path = f"{folder}/cities.parquet"
        self.timezones_path = f"{folder}/city_timezones.parquet"
        self.revision_path = f"{folder}/city_revision_lines.parquet"
        self.places_path = f"{folder}/places.parquet"

    @cached_property
    def events(self) -> DataFrame:
        """The raw event log."""
        return read_events(self.spark, self.events_path)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The daily incremental deliveries received after the initial event log."""
        return read_deliveries(self.spark, self.deliveries_path)

    @cached_property
    def city_list(self) -> DataFrame:
        """The raw city list, with coordinates as strings."""
        return self.spark.read.schema(schemas.CITY_LIST).parquet(self.city_list_path)

    @cached_property
    def timezones(self) -> DataFrame:
        """The lookup table from city name to time zone."""
        return read_timezones(self.spark, self.timezones_path)

    @cached_property
    def places(self) -> DataFrame:
        """Named places, with coordinates as strings."""
        return self.spark.read.schema(schemas.PLACES).parquet(self.places_path)

    @cached_property
    def zones(self) -> Zones:
        """The zones built from the valid cities."""
        return Zones(city_dimension(self.city_list, self.timezones))

    @cached_property
    def messages(self) -> DataFrame:
        """Geocoded messages, deduplicated by message ID."""
        return geocoding.deduplicate_zoned_messages(self.events, self.zones)

    @cached_property
    def geo_events(self) -> DataFrame:
        """Geocoded events of all types, with their assigned zone."""
        return geocoding.geo_events(self.events, self.zones)

    @cached_property
    def stays(self) -> DataFrame:
        """Each user's stays."""
        return find_stays(with_sender(self.messages))

    @cached_property
    def locations(self) -> DataFrame:
        """Each user's latest location."""
        return get_latest_locations(self.messages)

    @cached_property
    def city_file(self) -> str:
        """The path to the city list, exported as the semicolon-delimited CSV that jobs expect."""
        return write_city_file(self.city_list, self.output("cities"))

    @cached_property
    def date_folders(self) -> str:
        """The path to the date-partitioned event log. Writes a partitioned copy only if one is needed."""
        if date_folders(self.spark, self.events_path):
            return self.events_path
        path = self.output("events")
        land_events(self.spark, self.events_path, path)
        return path

    def store_geo_layer(self) -> tuple[str, DataFrame]:
        """Write the geocoded event layer and return its path and DataFrame."""
        path = self.output("geo_events")
        return path, get_geo_table(self.spark, path).replace(self.geo_events)

    def merge_deliveries_into(self, layer_path: str) -> DataFrame:
        """Merge the deliveries into an existing geocoded layer and return the result."""
        return merge_geo_events(
            self.spark,
            self.deliveries_path,
            self.city_file,
            layer_path,
            self.timezones_path,
        )

    def output(self, name: str) -> str:
        """Return a unique temporary path on shared storage, valid until the application exits."""
        return create_scratch_folder(self.spark, name).uri
