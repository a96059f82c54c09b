"""The zone mart: weekly and monthly activity per zone, in wide format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from placewise.functions.columns import zero_fill
from placewise.functions.times import CALENDAR_WEEK, MONTH, Grain, month_label
from placewise.plans.events import (
    MESSAGE,
    count_by_event_type,
    is_event_type,
    sum_event_counts,
)
from placewise.sources import schemas
from placewise.sources.scratch import materialize

# Maps each count to its mart column name, without the "week_" or "month_" prefix.
_MART_COUNTS = {
    "messages": "message",
    "reactions": "reaction",
    "subscriptions": "subscription",
    "senders": "user",
}
WEEK_COLUMNS = [f"week_{name}" for name in _MART_COUNTS.values()]
MONTH_COLUMNS = [f"month_{name}" for name in _MART_COUNTS.values()]


def explode_by_grain(
    rows: DataFrame, grains: Sequence[Grain], overall: bool = False
) -> DataFrame:
    """Explode each row into one row per grain, adding ``grain_no`` and a ``period_key`` derived from ``date``.

    If ``overall`` is set, each row is also emitted with a null ``zone_id`` for the rollup across all zones.
    """
    keys = array(*(grain.key("date") for grain in grains))
    exploded = rows.select("*", posexplode(keys).alias("grain_no", "period_key"))
    return (
        exploded.withColumn("zone_id", explode(array("zone_id", lit(None))))
        if overall
        else exploded
    )


def period_labels(grains: Sequence[Grain]) -> list[Column]:
    """Derive a group's ``grain`` and ``period`` columns from its ``grain_no`` and any ``date`` in the period."""
    names = lit([grain.name for grain in grains])
    labels = array(*(grain.label("date") for grain in grains))
    return [
        get(names, "grain_no").alias("grain"),
        get(labels, "grain_no").alias("period"),
    ]


def aggregate_period_activity(
    geo_events: DataFrame, grains: Sequence[Grain], overall: bool = False
) -> DataFrame:
    """Compute exact event and user counts per zone and period, for all ``grains`` in one pass.

    Pre-aggregating by user avoids skew from large zones and reduces the final aggregation to simple sums.
    """
    group_keys = ["grain_no", "period_key", "zone_id"]
    by_user = (
        explode_by_grain(geo_events, grains, overall)
        .groupBy(*group_keys, "user_id")
        .agg(
            *count_by_event_type(),
            F.min("date").alias("date"),
            F.min(when(is_event_type(MESSAGE), col("date"))).alias(
                "first_message_date"
            ),
        )
    )
    by_period = by_user.groupBy(*group_keys).agg(
        *sum_event_counts(),
        count(when(col("messages") > 0, col("user_id"))).alias("senders"),
        count("user_id").alias("active_users"),
        *(F.min(name).alias(name) for name in ("date", "first_message_date")),
    )
    return by_period.select(
        *period_labels(grains),
        "zone_id",
        *_MART_COUNTS,
        "active_users",
        "first_message_date",
    )


def aggregate_weeks_and_months(
    geo_events: DataFrame, week_grain: Grain = CALENDAR_WEEK
) -> DataFrame:
    """Compute the mart's weekly and monthly counts in long format, including periods with no messages."""
    masked_events = geo_events.withColumn(
        "user_id", when(is_event_type(MESSAGE), col("user_id"))
    )
    return aggregate_period_activity(masked_events, [week_grain, MONTH]).drop(
        "active_users"
    )


def map_weeks_to_months(activity: DataFrame) -> DataFrame:
    """Map each ``week`` to the ``month`` of its earliest message across all zones."""
    return (
        _weeks_with_messages(activity)
        .groupBy("week")
        .agg(month_label(F.min("first_message_date")).alias("month"))
    )


def build_week_zone_spine(activity: DataFrame) -> DataFrame:
    """Build one row per week and zone that has messages, with its month and weekly counts."""
    weekly = _weeks_with_messages(activity).select("week", "zone_id", *_MART_COUNTS)
    return weekly.toDF("week", "zone_id", *WEEK_COLUMNS).join(
        map_weeks_to_months(activity), "week"
    )


def join_month_counts(spine: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join full-month counts onto the spine. Counts are null if the zone had no events that month."""
    monthly = activity.filter(col("grain") == MONTH.name).select(
        "period", "zone_id", *_MART_COUNTS
    )
    return spine.join(
        monthly.toDF("month", "zone_id", *MONTH_COLUMNS), ["month", "zone_id"], "left"
    )


def build_zone_mart(spine: DataFrame, activity: DataFrame) -> DataFrame:
    """Join the monthly counts, fill missing ones with 0 and select the published columns."""
    return (
        join_month_counts(spine, activity)
        .withColumns(zero_fill(*MONTH_COLUMNS))
        .select(*schemas.ZONE_MART.names)
    )


def zone_mart(geo_events: DataFrame, week_grain: Grain = CALENDAR_WEEK) -> DataFrame:
    """Build the zone mart, with one row per week and zone that has messages.

    Pass ``ISO_WEEK`` to avoid week label collisions at year boundaries.
    """
    activity = materialize(aggregate_weeks_and_months(geo_events, week_grain))
    return build_zone_mart(build_week_zone_spine(activity), activity)


def restate_zone_mart(
    existing_mart: DataFrame,
    geo_events: DataFrame,
    changes: DataFrame,
    week_grain: Grain = CALENDAR_WEEK,
) -> tuple[DataFrame, DataFrame]:
    """Return the existing mart rows that events on the dates in ``changes`` can affect, and their replacements.

    Events are read only for the months that overlap the changed weeks.
    """
    week_labels, months = _get_affected_periods(changes, week_grain)
    activity = materialize(
        aggregate_weeks_and_months(
            geo_events.filter(month_label("date").isin(months)), week_grain
        )
    )
    in_weeks = col("week").isin(week_labels)
    outdated = existing_mart.filter(in_weeks | col("month").isin(months))
    spine = (
        build_week_zone_spine(activity)
        .filter(in_weeks)
        .unionByName(outdated.filter(~in_weeks).drop(*MONTH_COLUMNS))
    )
    return outdated, build_zone_mart(spine, activity)


def _get_affected_periods(
    changes: DataFrame, grain: Grain
) -> tuple[list[str], list[str]]:
    """Return the changed weeks and every month they overlap. One week label can cover both ends of a year."""
    candidate_day = explode(sequence(date_sub("date", 366), date_add("date", 366)))
    days = (
        changes.select("date")
        .distinct()
        .withColumn("day", candidate_day)
        .filter(grain.key("day") == grain.key("date"))
    )
    return tuple(
        days.agg(
            collect_set(grain.label("day")), collect_set(month_label("day"))
        ).first()
    )


def _weeks_with_messages(activity: DataFrame) -> DataFrame:
    return activity.filter(
        (col("grain") == "week") & (col("messages") > 0)
    ).withColumnRenamed("period", "week")
