"""Parse and validate the city file and its revisions to build the city dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    row_number,
    trim,
    when,
)

from placewise.functions.columns import parse_decimal_comma
from placewise.functions.geo import is_in_coordinate_range
from placewise.operators.joins import lookup_join
from placewise.operators.ranking import last_per_key
from placewise.sources import schemas

_HEADER = ";".join(schemas.CITY_LIST.names)
_LINE_SCHEMA = "id string, city string, lat string, lng string, unsplit string"
_LINE_FORMAT = {"sep": ";", "escape": '"', "columnNameOfCorruptRecord": "unsplit"}


def coordinate_error() -> Column:
    """Return the validation error for the ``lat`` and ``lng`` strings, or null if they are valid."""
    lat = parse_decimal_comma("lat")
    lng = parse_decimal_comma("lng")
    parse_error = when(lat.isNull() | lng.isNull(), "unreadable_coordinates")
    return parse_error.when(
        ~is_in_coordinate_range(lat, lng), "coordinates_out_of_range"
    )


def filter_valid_sites(raw_sites: DataFrame) -> DataFrame:
    """Keep cities or places with an id and valid coordinates, parsing ``lat`` and ``lng`` as numbers."""
    parsed = raw_sites.withColumns(
        {name: parse_decimal_comma(name) for name in ("lat", "lng")}
    )
    return parsed.filter(col("id").isNotNull() & is_in_coordinate_range("lat", "lng"))


def with_rejection_reason(raw_cities: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid zone centres. Only the first valid row per id is accepted."""
    error = when(col("id").isNull(), "bad_id").otherwise(coordinate_error())
    numbered = raw_cities.withColumns(
        {"_problem": error, "_row": monotonically_increasing_id()}
    )
    is_duplicate = (
        row_number().over(Window.partitionBy("id", "_problem").orderBy("_row")) > 1
    )
    reason = coalesce("_problem", when(is_duplicate, "repeated_id"))
    return (
        numbered.withColumn("reason", reason)
        .sortWithinPartitions("_row")
        .drop("_problem", "_row")
    )


def with_timezone(rows: DataFrame, timezones: DataFrame) -> DataFrame:
    """Add ``timezone`` by exact match on the ``city`` name, or null if there is no match."""
    return lookup_join(rows, timezones, ["city"], "left")


def city_dimension(raw_cities: DataFrame, timezones: DataFrame) -> DataFrame:
    """Build the table of zone centres: every valid city with its time zone."""
    return with_timezone(filter_valid_sites(raw_cities), timezones).select(
        *schemas.CITIES.names
    )


def parse_revision(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of a city file, skipping the header. ``reason`` is null on valid lines."""
    fields = from_csv("line", _LINE_SCHEMA, _LINE_FORMAT)
    parsed = (
        lines.filter(col("line") != _HEADER)
        .withColumn("fields", fields)
        .select("line_no", "line", "fields.*")
    )
    typed = parsed.withColumn(
        "id", when(col("id").rlike(r"\A\d+\z"), col("id").try_cast("long"))
    )
    reason = (
        when(trim("line") == "", "blank_line")
        .when(col("unsplit").isNotNull(), "not_four_fields")
        .when(col("id").isNull(), "bad_id")
        .when(coalesce("city", lit("")) == "", "no_name")
        .otherwise(coordinate_error())
    )
    return typed.select(
        "line_no", "line", *schemas.CITY_LIST.names, reason.alias("reason")
    )


def get_revised_cities(parsed: DataFrame, timezones: DataFrame) -> DataFrame:
    """Return the cities in a parsed revision, keeping the last valid line per id."""
    valid = parsed.filter(col("reason").isNull()).select(
        "line_no", *schemas.CITY_LIST.names
    )
    return city_dimension(last_per_key(valid, ["id"], ["line_no"]), timezones)
