"""Schema definitions for the inputs and published tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_PAYLOAD = struct(
    message_id=LONG,
    message_from=LONG,
    message_to=LONG,
    datetime=STRING,
    message_ts=STRING,
    message=STRING,
    reaction_from=STRING,
    user=STRING,
    subscription_channel=LONG,
)
EVENTS = struct(
    event=EVENT_PAYLOAD, event_type=STRING, lat=DOUBLE, lon=DOUBLE, date=DATE
)
DELIVERIES = struct(EVENTS, load_date=DATE)

CITY_LIST = struct(id=LONG, city=STRING, lat=STRING, lng=STRING)
CITY_TIMEZONES = struct(city=STRING, timezone=STRING)
NUMBERED_LINES = struct(line_no=LONG, line=STRING)
PLACES = struct(id=LONG, place=STRING, lat=STRING, lng=STRING)

CITIES = struct(id=LONG, city=STRING, lat=DOUBLE, lng=DOUBLE, timezone=STRING)
GEO_EVENTS = struct(
    event_type=STRING,
    user_id=STRING,
    message_id=LONG,
    event_datetime=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    zone_id=LONG,
    city=STRING,
    city_timezone=STRING,
    date=DATE,
)
USER_RELATIONSHIPS = struct(user_id=STRING, channel_id=STRING, contact_id=STRING)
USER_MART = struct(
    user_id=STRING,
    act_city=STRING,
    act_timezone=STRING,
    home_city=STRING,
    travel_count=LONG,
    travel_array=ArrayType(STRING),
    local_time=TIMESTAMP_NTZ,
)
ZONE_MART = struct(
    week=STRING,
    zone_id=LONG,
    week_message=LONG,
    week_reaction=LONG,
    week_subscription=LONG,
    week_user=LONG,
    month=STRING,
    month_message=LONG,
    month_reaction=LONG,
    month_subscription=LONG,
    month_user=LONG,
)
FRIEND_MART = struct(
    user_left=STRING,
    user_right=STRING,
    processed_dttm=TIMESTAMP,
    zone_id=LONG,
    local_time=TIMESTAMP_NTZ,
)
