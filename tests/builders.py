"""Builders for small test datasets. All users, messages and places are synthetic."""

from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.sources import schemas

SYDNEY = (-33.875, 151.25)
PERTH = (-32.0, 115.875)
ADELAIDE = (-35.0, 138.625)
OUTPOST = (-20.0, 135.0)
NULL_POSITION = (None, None)

CITIES = [
    (1, "Sydney", "-33,875", "151,25"),
    (2, "Perth", "-32,0", "115,875"),
    (3, "Adelaide", "-35,0", "138,625"),
    (4, "Outpost", "-20,0", "135,0"),
]
TIMEZONES = [
    ("Sydney", "Australia/Sydney"),
    ("Perth", "Australia/Perth"),
    ("Adelaide", "Australia/Adelaide"),
]


def event(event_type, time, at, partition_date=None, **fields) -> dict:
    """Build a raw event. ``partition_date`` defaults to the date part of ``time``."""
    day = date.fromisoformat(partition_date or time[:10])
    return {
        "event": {"datetime": time, **fields},
        "event_type": event_type,
        "lat": at[0],
        "lon": at[1],
        "date": day,
    }


def make_message(
    message_id, sender, time, at=NULL_POSITION, to=None, partition_date=None, **fields
) -> dict:
    return event(
        "message",
        time,
        at,
        partition_date,
        message_id=message_id,
        message_from=sender,
        message_to=to,
        **fields,
    )


def make_reaction(
    user, time, at=NULL_POSITION, message_id=None, partition_date=None
) -> dict:
    return event(
        "reaction", time, at, partition_date, reaction_from=user, message_id=message_id
    )


def make_subscription(
    user, channel, time, at=NULL_POSITION, partition_date=None
) -> dict:
    return event(
        "subscription",
        time,
        at,
        partition_date,
        user=user,
        subscription_channel=channel,
    )


def make_delivery(load_date: str, *events: dict) -> list[dict]:
    return [{**row, "load_date": date.fromisoformat(load_date)} for row in events]


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable, schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_source(
    folder: Path,
    events,
    deliveries=(),
    cities=CITIES,
    timezones=TIMEZONES,
    places=(),
    revision=(),
) -> str:
    """Write the source tables to ``folder`` as Parquet files and return its path."""
    revision_lines = list(enumerate(["id;city;lat;lng", *revision], 1))
    for name, rows, schema in (
        ("social_events", events, schemas.EVENTS),
        ("event_deliveries", deliveries, schemas.DELIVERIES),
        ("cities", cities, schemas.CITY_LIST),
        ("city_timezones", timezones, schemas.CITY_TIMEZONES),
        ("city_revision_lines", revision_lines, schemas.NUMBERED_LINES),
        ("places", places, schemas.PLACES),
    ):
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)
