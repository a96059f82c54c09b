"""Jobs that load and update the city dimension."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.operators.joins import label_changes
from placewise.operators.zones import Zones
from placewise.plans.cities import (
    city_dimension,
    parse_revision,
    get_revised_cities,
    with_rejection_reason,
)
from placewise.sources import schemas
from placewise.sources.cities import read_city_file, read_timezones
from placewise.sources.lake import city_table
from placewise.sources.scratch import materialize
from placewise.sources.tables import Table, read_parquet

log = logging.getLogger(__name__)

REJECTED_LINES = schemas.struct(schemas.NUMBERED_LINES, reason=schemas.STRING)


def load_cities(
    spark: SparkSession, cities_path: str, timezones_path: str | None = None
) -> DataFrame:
    """Load the valid cities from a city file. Invalid rows are logged and skipped."""
    cities = with_rejection_reason(read_city_file(spark, cities_path))
    for city in cities.filter("reason IS NOT NULL").toLocalIterator():
        log.warning(
            "left out city %s %r at (%r, %r): %s",
            city.id,
            city.city,
            city.lat,
            city.lng,
            city.reason,
        )
    return city_dimension(
        cities.filter("reason IS NULL"), read_timezones(spark, timezones_path)
    )


def load_zones(
    spark: SparkSession, cities_path: str, timezones_path: str | None = None
) -> Zones:
    """Load zones from a city file or a stored city table. The table already includes time zones and revisions."""
    table = city_table(spark, cities_path)
    if any(name.endswith(".parquet") for name in table.current_folder().names()):
        return Zones(table.read())
    return Zones(load_cities(spark, cities_path, timezones_path))


def publish_cities(
    spark: SparkSession,
    cities_path: str,
    output_path: str,
    timezones_path: str | None = None,
) -> DataFrame:
    """Overwrite the city table with the valid cities from a city file."""
    return city_table(spark, output_path).replace(
        load_cities(spark, cities_path, timezones_path)
    )


def merge_city_revision(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    quarantine_path: str,
    timezones_path: str | None = None,
) -> DataFrame:
    """Upsert valid lines from a revised city file into the city table and quarantine invalid lines.

    ``lines_path`` is a Parquet table of ``line_no`` and ``line``. Returns all cities with a ``change`` column.
    """
    parsed = materialize(
        parse_revision(read_parquet(spark, lines_path, schemas.NUMBERED_LINES))
    )
    Table(spark, quarantine_path, REJECTED_LINES).replace(
        parsed.filter(col("reason").isNotNull())
    )

    table = city_table(spark, table_path).reopen()
    existing_cities = materialize(table.read())
    updates = get_revised_cities(parsed, read_timezones(spark, timezones_path))
    merged_cities = table.replace(
        existing_cities.join(updates, "id", "left_anti").unionByName(updates)
    )
    return label_changes(merged_cities, existing_cities, ["id"])
