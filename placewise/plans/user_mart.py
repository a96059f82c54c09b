"""The user mart: each user's current city, home city and travel history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from placewise.functions.columns import coalesce_zero
from placewise.functions.times import month_label, stay_duration_days, to_local_time
from placewise.operators.ranking import last_per_key
from placewise.plans.stays import (
    LONG_STAY_DAYS,
    MESSAGE_ORDER,
    Fallback,
    find_stays,
    is_long_stay,
    resolve_home_city,
    travel_route,
    with_sender,
)
from placewise.sources.scratch import materialize


def user_mart(
    messages: DataFrame,
    more_than_days: int = LONG_STAY_DAYS,
    fallback: Fallback = "most_messages",
) -> DataFrame:
    """Build the user mart from zoned messages, with one row per sender.

    Each stay includes the fields of its last message, so a single aggregation over stays yields every column.
    Messages with a null sender produce a row with only the current city and its time zone.
    """
    has_user_id = col("user_id").isNotNull()
    last_stay = max_by(struct("city", "city_timezone", "event_datetime"), "trip_id")
    by_user = find_stays(messages, "event_datetime", "city_timezone").groupBy("user_id")
    return by_user.agg(
        last_stay["city"].alias("act_city"),
        last_stay["city_timezone"].alias("act_timezone"),
        when(has_user_id, resolve_home_city(more_than_days, fallback)).alias(
            "home_city"
        ),
        when(has_user_id, count("*")).alias("travel_count"),
        when(has_user_id, travel_route(included=has_user_id)).alias("travel_array"),
        when(
            has_user_id,
            to_local_time(last_stay["event_datetime"], last_stay["city_timezone"]),
        ).alias("local_time"),
    )


def current_city(messages: DataFrame) -> DataFrame:
    """Return each user's current city, time zone and local time. Skips stay detection to avoid a sort by user."""
    user_messages = with_sender(messages).select(
        "user_id", *MESSAGE_ORDER, "city", "city_timezone"
    )
    return last_per_key(user_messages, ["user_id"], MESSAGE_ORDER).select(
        "user_id",
        col("city").alias("act_city"),
        col("city_timezone").alias("act_timezone"),
        to_local_time("event_datetime", "city_timezone").alias("local_time"),
    )


def month_end_snapshots(
    messages: DataFrame, end_date: date | None, more_than_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Snapshot each user's current city, home city and stay count at every month end, through ``end_date``'s month.

    Stays are computed once rather than per month. At month end only a user's latest stay can still be open,
    so its message count is the running total minus the messages in completed stays.
    """
    user_messages = materialize(
        with_sender(messages).select("user_id", *MESSAGE_ORDER, "city")
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    last_month = trunc(lit(end_date).cast("date"), "month")
    cumulative_stats = _aggregate_monthly_stats(user_messages, more_than_days).select(
        "user_id",
        "month",
        coalesce(add_months(lead("month").over(user_window), -1), last_month).alias(
            "unchanged_through"
        ),
        (
            F.sum("sent").over(user_window)
            - coalesce_zero(F.sum("completed").over(user_window))
        ).alias("msg_count"),
        *(
            F.max(name).over(user_window).alias(name)
            for name in ("last_date", "newest", "latest_long", "busiest")
        ),
    )
    is_latest_stay_long = (
        stay_duration_days("newest.trip_start", "last_date") > more_than_days
    )
    home_city = coalesce(
        when(is_latest_stay_long, col("newest.city")),
        col("latest_long.city"),
        greatest("busiest", struct("msg_count", "newest.trip_id", "newest.city"))[
            "city"
        ],
    )
    months = explode(sequence("month", "unchanged_through", expr("INTERVAL 1 MONTH")))
    return cumulative_stats.withColumn("month", months).select(
        "user_id",
        month_label("month").alias("month"),
        col("newest.city").alias("act_city"),
        home_city.alias("home_city"),
        (col("newest.trip_id") + 1).alias("travel_count"),
    )


def _aggregate_monthly_stats(
    user_messages: DataFrame, more_than_days: int
) -> DataFrame:
    """Aggregate messages and stays per user and active month.

    Returns message counts, the latest stay started and, among completed stays, the latest long stay
    and the stay with the most messages.
    """
    stays = materialize(find_stays(user_messages))
    ranking_key = struct("msg_count", "trip_id", "city")
    messages = user_messages.select("user_id", "date", lit(1).alias("sent"))
    started = stays.selectExpr(
        "user_id", "trip_start AS date", "struct(trip_id, city, trip_start) AS newest"
    )
    completed = stays.select(
        "user_id",
        col("trip_end").alias("date"),
        when(is_long_stay(more_than_days), struct("trip_id", "city")).alias(
            "latest_long"
        ),
        ranking_key.alias("busiest"),
    )
    facts = messages.unionByName(started, allowMissingColumns=True).unionByName(
        completed, allowMissingColumns=True
    )
    return facts.groupBy("user_id", trunc("date", "month").alias("month")).agg(
        F.sum("sent").alias("sent"),
        F.sum("busiest.msg_count").alias("completed"),
        F.max("date").alias("last_date"),
        *(F.max(name).alias(name) for name in ("newest", "latest_long", "busiest")),
    )
