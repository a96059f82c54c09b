"""Timestamp parsing, time zone conversion and calendar periods."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    datediff,
    expr,
    extract,
    format_string,
    lit,
    month,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    weekofyear,
    when,
)

from placewise.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


def parse_event_timestamp(primary: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Parse the first non-null string as UTC ``yyyy-MM-dd HH:mm:ss``, with optional fractional seconds.

    Empty, malformed or out-of-range values return null; ``fallback`` is used only when ``primary`` is null.
    """
    text = coalesce(primary, fallback)
    return when(
        text.rlike(_EVENT_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC. A plain cast would use the session time zone."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def to_local_time(
    timestamp: ColumnOrName, timezone: ColumnOrName, default_timezone: str | None = None
) -> Column:
    """Convert to DST-aware local time in the row's time zone or the default. Return null if neither is set."""
    target_tz = coalesce(timezone, lit(default_timezone))
    return convert_timezone(lit("UTC"), target_tz, to_utc_ntz(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def processing_time(processed_at: datetime | None = None) -> datetime:
    """Return the UTC timestamp shared by all rows of a run, defaulting to now. Naive datetimes are treated as UTC."""
    if processed_at is None:
        return datetime.now(UTC)
    return (
        processed_at.astimezone(UTC)
        if processed_at.tzinfo
        else processed_at.replace(tzinfo=UTC)
    )


def stay_duration_days(first_date: ColumnOrName, last_date: ColumnOrName) -> Column:
    """Return ``last_date`` minus ``first_date`` in days, which is 0 for a single-day stay."""
    return datediff(last_date, first_date)


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for calendar month arithmetic."""
    return F.year(date) * 12 + month(date) - 1


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def week_label(date: ColumnOrName, iso_year: bool = False) -> Column:
    """Format a date as the year, ``-W`` and the two-digit ISO week number.

    The zone mart uses the calendar year, so 2022-01-01 and 2022-12-26 both map to
    ``2022-W52``. With ``iso_year``, 2022-01-01 maps to ``2021-W52``.
    """
    year = _iso_year(date) if iso_year else F.year(date)
    return when(year.isNotNull(), format_string("%d-W%02d", year, weekofyear(date)))


def _iso_year(date: ColumnOrName) -> Column:
    return extract(lit("YEAROFWEEK"), date)


@dataclass(frozen=True)
class Grain:
    """A time grain for aggregating by calendar period.

    Rows are grouped by ``key``, a cheap integer derived from the date. The ``label`` is computed
    only once per group, from any date in that group.
    """

    name: str
    key: Callable[[ColumnOrName], Column]
    label: Callable[[ColumnOrName], Column]


DAY = Grain("day", unix_date, lambda date: as_column(date).cast("string"))
CALENDAR_WEEK = Grain(
    "week", lambda date: F.year(date) * 100 + weekofyear(date), week_label
)
ISO_WEEK = Grain(
    "week",
    lambda date: unix_date(trunc(date, "week")),
    lambda date: week_label(date, iso_year=True),
)
MONTH = Grain("month", month_number, month_label)
ALL_TIME = Grain("all", lambda date: lit(0), lambda date: lit("all"))
