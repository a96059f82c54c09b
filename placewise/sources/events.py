"""Readers for the raw event log and its daily deliveries."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from placewise.functions.times import to_utc_ntz
from placewise.sources import schemas
from placewise.sources.files import resolve_location
from placewise.sources.tables import read_parquet

# Maps each declared type to the source types that can be cast to it.
_CASTABLE_TYPES = {
    schemas.LONG: (IntegralType, StringType),
    schemas.STRING: (StringType, IntegralType, TimestampType, TimestampNTZType),
    schemas.DOUBLE: (NumericType,),
    schemas.DATE: (DateType,),
}


class SchemaError(ValueError):
    """Raised when a required event field is missing or has an incompatible type."""


def read_events(
    spark: SparkSession, path: str, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Read a date-partitioned or unpartitioned event log, pruning partitions outside the date range."""
    if (since, until) == (date.min, date.max):
        return _read_with_schema(spark, path, schemas.EVENTS)
    partitions = [
        name
        for name in date_folders(spark, path)
        if f"date={since}" <= name <= f"date={until}"
    ]
    return _read_with_schema(spark, path, schemas.EVENTS, partitions).filter(
        f"date BETWEEN DATE '{since}' AND DATE '{until}'"
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered events, which have the event log's columns plus ``load_date`` (the arrival date)."""
    return _read_with_schema(spark, path, schemas.DELIVERIES)


def date_folders(spark: SparkSession, path: str) -> list[str]:
    """List the date partition directory names, oldest first. The list is empty for an unpartitioned log."""
    return [
        name
        for name in resolve_location(spark, path).names()
        if name.startswith("date=")
    ]


def _read_with_schema(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    partitions: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet as the declared schema, validating first because Spark silently reads missing fields as null."""
    try:
        source_schema = read_parquet(spark, path, folders=partitions).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = declared_schema
    mismatches = list(_find_schema_mismatches(source_schema, declared_schema))
    if mismatches:
        raise SchemaError(f"cannot read events from {path}: {'; '.join(mismatches)}")
    if all(
        source_schema[field.name].simpleString() == field.simpleString()
        for field in declared_schema
    ):
        return read_parquet(spark, path, declared_schema, partitions)
    cast_columns = (
        _cast_to_declared_type(
            col(f.name), source_schema[f.name].dataType, f.dataType
        ).alias(f.name)
        for f in declared_schema
    )
    return read_parquet(spark, path, source_schema, partitions).select(*cast_columns)


def _find_schema_mismatches(
    source_schema: StructType, declared_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in declared_schema:
        field_path = prefix + field.name
        if field.name not in source_schema.names:
            yield f"{field_path} is missing"
            continue
        source_type = source_schema[field.name].dataType
        if isinstance(source_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            yield from _find_schema_mismatches(
                source_type, field.dataType, f"{field_path}."
            )
        elif not isinstance(source_type, _CASTABLE_TYPES.get(field.dataType, ())):
            yield f"{field_path} is {source_type.simpleString()}, which cannot be read as {field.dataType.typeName()}"


def _cast_to_declared_type(
    column: Column, source_type: DataType, declared_type: DataType
) -> Column:
    if isinstance(declared_type, StructType):
        return struct(
            *(
                _cast_to_declared_type(
                    column[f.name], source_type[f.name].dataType, f.dataType
                ).alias(f.name)
                for f in declared_type
            )
        )
    return (
        to_utc_ntz(column) if source_type == schemas.TIMESTAMP else column
    ).try_cast(declared_type)
