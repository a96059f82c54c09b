"""Flat views of the nested event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, monotonically_increasing_id, when

from placewise.functions.columns import id_as_string
from placewise.functions.geo import has_finite_coordinates
from placewise.functions.times import parse_event_timestamp

MESSAGE, REACTION, SUBSCRIPTION = KINDS = ("message", "reaction", "subscription")
EVENT_COUNT_COLUMNS = ("messages", "reactions", "subscriptions")

_USER_FIELDS = {
    MESSAGE: "event.message_from",
    REACTION: "event.reaction_from",
    SUBSCRIPTION: "event.user",
}


def is_event_type(*kinds: str) -> Column:
    """Check whether ``event_type`` exactly matches one of ``kinds``, including case and whitespace."""
    return col("event_type").isin(*kinds)


def acting_user(*kinds: str) -> Column:
    """Return a raw event's sender, reactor or subscriber id as an unmodified string, or null for other event types."""
    cases = " ".join(
        f"WHEN '{kind}' THEN string({_USER_FIELDS[kind]})" for kind in kinds or KINDS
    )
    return expr(f"CASE event_type {cases} END")


def event_time() -> Column:
    """Return a raw event's timestamp from ``datetime``, falling back to ``message_ts`` when it is null."""
    return parse_event_timestamp("event.datetime", "event.message_ts")


def count_by_event_type() -> list[Column]:
    """Return aggregate expressions that count ``messages``, ``reactions`` and ``subscriptions``."""
    return [
        count_if(is_event_type(kind)).alias(name)
        for kind, name in zip(KINDS, EVENT_COUNT_COLUMNS)
    ]


def sum_event_counts() -> list[Column]:
    """Return aggregate expressions that sum the pre-aggregated event count columns."""
    return [F.sum(name).alias(name) for name in EVENT_COUNT_COLUMNS]


def filter_event_type(events: DataFrame, *kinds: str) -> DataFrame:
    """Keep events of the given types."""
    return events.filter(is_event_type(*kinds))


def filter_located(events: DataFrame) -> DataFrame:
    """Keep rows where both coordinates are finite, even if out of range."""
    return events.filter(has_finite_coordinates())


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the ``event`` struct into top-level columns, leaving values unchanged."""
    return events.select(
        "event_type", "event.*", "lat", "lon", "date"
    ).withColumnRenamed("user", "subscription_user")


def with_row_id(events: DataFrame) -> DataFrame:
    """Add a ``row_id`` to distinguish exact duplicates. It is unique within a run, but not stable across runs."""
    return events.withColumn("row_id", monotonically_increasing_id())


def project_activity(
    events: DataFrame, *extra_cols: str, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Select the common activity columns and ``extra_cols`` for the given event types, with or without coordinates."""
    return filter_event_type(events, *kinds).select(
        "event_type",
        acting_user(*kinds).alias("user_id"),
        when(is_event_type(MESSAGE), col("event.message_id")).alias("message_id"),
        event_time().alias("event_datetime"),
        "lat",
        "lon",
        "date",
        *extra_cols,
    )


def project_messages(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select messages with finite coordinates; ``user_id`` is the sender."""
    return project_activity(filter_located(events), *extra_cols, kinds=(MESSAGE,))


def project_reactions(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select reactions with finite coordinates; ``user_id`` is the reacting user."""
    return project_activity(
        filter_located(events), *extra_cols, kinds=(REACTION,)
    ).drop("message_id")


def project_subscriptions(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select subscriptions with finite coordinates; ``user_id`` is the subscriber."""
    return project_activity(
        filter_located(events), *extra_cols, kinds=(SUBSCRIPTION,)
    ).drop("message_id")


def project_direct_messages(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select messages between two different users, including duplicates and rows without coordinates."""
    direct = filter_event_type(events, MESSAGE).filter(
        col("event.message_from") != col("event.message_to")
    )
    return direct.select(
        id_as_string("event.message_from").alias("sender"),
        id_as_string("event.message_to").alias("recipient"),
        "event.message_id",
        "date",
        *extra_cols,
    )
