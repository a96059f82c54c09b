"""Zone population metrics over time.

Per-user windows run over daily or monthly rows rather than events, so the date range bounds their partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from placewise.functions.columns import coalesce_zero, zero_fill
from placewise.functions.times import month_label, month_number
from placewise.operators.joins import lookup_join
from placewise.operators.ranking import first_per_key, last_per_key
from placewise.plans.stays import MESSAGE_ORDER, find_stays, home_cities, with_sender
from placewise.sources.scratch import materialize


def zone_daily_population(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each zone's end-of-day population as the running total of arrivals minus departures.

    Counting moves avoids forward-filling a row per user for every inactive day.
    """
    end_of_day_zones = last_per_key(
        _project_sender_zones(messages), ["user_id", "date"], MESSAGE_ORDER[1:]
    )
    previous_zone = lag("zone_id").over(Window.partitionBy("user_id").orderBy("date"))
    moves = end_of_day_zones.withColumn("came_from", previous_zone).withColumn(
        "moved", expr("int(NOT zone_id <=> came_from)")
    )
    unpivoted_moves = expr("stack(2, zone_id, moved, 0, came_from, 0, moved)").alias(
        "zone_id", "arrivals", "departures"
    )
    daily_counts = materialize(
        moves.select("date", unpivoted_moves)
        .groupBy("date", "zone_id")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
    population = F.sum(col("arrivals") - col("departures")).over(
        Window.partitionBy("zone_id").orderBy("date")
    )
    filled_counts = _fill_missing_dates(
        daily_counts, cities.select(col("id").alias("zone_id"))
    )
    return filled_counts.select(
        "date", "zone_id", population.alias("population"), "arrivals", "departures"
    )


def zone_rolling_users(
    geo_events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct user counts per zone and date over rolling windows of ``spans`` days.

    Each active day opens an interval that ends after the span or on the user's next active day,
    whichever is first. These intervals never overlap, so a running sum of their start and end deltas
    is the distinct count. ``stickiness`` is the shortest span's count divided by the longest span's.
    """
    active_days = (
        with_sender(geo_events).select("zone_id", "user_id", "date").distinct()
    )
    next_active_date = lead("date").over(
        Window.partitionBy("zone_id", "user_id").orderBy("date")
    )
    gaps = active_days.withColumn(
        "pause", least(datediff(next_active_date, "date"), lit(max(spans)))
    )
    gap_counts = materialize(gaps.groupBy("zone_id", "date", "pause").count())

    interval_deltas = expr(
        "stack(2, date, count, date_add(date, least(pause, span)), -count)"
    ).alias("date", "change")
    daily_deltas = (
        gap_counts.withColumn("span", explode(lit(list(spans))))
        .select("zone_id", "span", interval_deltas)
        .groupBy("date", "zone_id")
        .agg(
            *(
                F.sum(when(col("span") == span, col("change"))).alias(f"users_{span}d")
                for span in spans
            )
        )
    )
    count_cols = [f"users_{span}d" for span in sorted(spans)]
    cumulative_window = Window.partitionBy("zone_id").orderBy("date")
    return (
        _fill_missing_dates(
            daily_deltas, gap_counts.select("zone_id").distinct(), dated=gap_counts
        )
        .select(
            "date",
            "zone_id",
            *(F.sum(name).over(cumulative_window).alias(name) for name in count_cols),
        )
        .withColumn("stickiness", try_divide(count_cols[0], count_cols[-1]))
    )


def _fill_missing_dates(
    counts: DataFrame, zones: DataFrame, dated: DataFrame | None = None
) -> DataFrame:
    """Zero-fill daily counts for all ``zones`` over the date range of ``dated``, which defaults to ``counts``."""
    start_date, end_date = (
        (counts if dated is None else dated).agg(F.min("date"), F.max("date")).first()
    )
    date_spine = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    filled = zones.withColumn("date", explode(date_spine)).join(
        counts, ["date", "zone_id"], "left"
    )
    return filled.withColumns(zero_fill(*filled.columns[2:]))


def zone_new_users(messages: DataFrame) -> DataFrame:
    """Count new users by the zone and week of their first message, with a running total per zone."""
    first_messages = first_per_key(
        _project_sender_zones(messages), ["user_id"], MESSAGE_ORDER
    )
    weekly_counts = first_messages.groupBy(
        trunc("date", "week").alias("week_start"), "zone_id"
    ).agg(count("*").alias("new_users"))
    cumulative_window = Window.partitionBy("zone_id").orderBy("week_start")
    return weekly_counts.withColumn(
        "total_users", F.sum("new_users").over(cumulative_window)
    )


def zone_retention(messages: DataFrame) -> DataFrame:
    """Compute monthly retention and in-zone activity for cohorts defined by the first message's zone and month."""
    messages_with_month = _project_sender_zones(messages).withColumn(
        "month", trunc("date", "month")
    )
    visits = first_per_key(
        messages_with_month, ["user_id", "month", "zone_id"], MESSAGE_ORDER
    )
    first_visit = first(struct("month", "zone_id")).over(
        Window.partitionBy("user_id").orderBy(*MESSAGE_ORDER)
    )
    cohort_keys = ["cohort_start", "zone_id"]
    activity = materialize(
        visits.withColumn("start", first_visit)
        .select(
            "user_id",
            col("start.month").alias("cohort_start"),
            "start.zone_id",
            (month_number("month") - month_number("start.month")).alias("months_since"),
            (col("zone_id") == col("start.zone_id")).alias("is_local"),
        )
        .groupBy(*cohort_keys, "months_since")
        .agg(
            count_distinct("user_id").alias("active_users"),
            count_if("is_local").alias("local_users"),
        )
    )
    (last_month,) = activity.agg(
        F.max(month_number("cohort_start") + col("months_since"))
    ).first()
    month_offsets = sequence(
        lit(0), lit(last_month).cast("int") - month_number("cohort_start")
    )
    cohort_spine = activity.filter("months_since = 0").select(
        *cohort_keys,
        explode(month_offsets).alias("months_since"),
        col("active_users").alias("cohort_users"),
    )
    return cohort_spine.join(activity, [*cohort_keys, "months_since"], "left").select(
        month_label("cohort_start").alias("cohort_month"),
        "zone_id",
        "months_since",
        "cohort_users",
        *(coalesce_zero(name).alias(name) for name in ("active_users", "local_users")),
        (coalesce_zero("active_users") / col("cohort_users")).alias("retention"),
    )


def zone_residents_visitors(messages: DataFrame) -> DataFrame:
    """Count monthly senders and messages per zone, split into residents and visitors by home city."""
    user_messages = materialize(
        with_sender(messages).select("user_id", *MESSAGE_ORDER, "zone_id", "city")
    )
    by_sender = user_messages.groupBy(
        trunc("date", "month").alias("month"), "zone_id", "city", "user_id"
    ).count()
    by_origin = (
        lookup_join(by_sender, home_cities(find_stays(user_messages)), ["user_id"])
        .groupBy("month", "zone_id", "city", "home_city")
        .agg(count("*").alias("senders"), F.sum("count").alias("messages"))
    )
    is_resident = col("city") == col("home_city")
    return by_origin.groupBy(month_label("month").alias("month"), "zone_id").agg(
        F.sum(when(is_resident, col("senders")).otherwise(0)).alias("residents"),
        F.sum(when(~is_resident, col("senders")).otherwise(0)).alias("visitors"),
        F.sum(when(is_resident, col("messages")).otherwise(0)).alias(
            "resident_messages"
        ),
        F.sum(when(~is_resident, col("messages")).otherwise(0)).alias(
            "visitor_messages"
        ),
        min_by(
            "home_city", when(~is_resident, struct(-col("senders"), "home_city"))
        ).alias("top_origin"),
    )


def _project_sender_zones(messages: DataFrame) -> DataFrame:
    return with_sender(messages).select("user_id", *MESSAGE_ORDER, "zone_id")
