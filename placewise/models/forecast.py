"""Forecast daily message counts per zone several weeks ahead.

Small zones are too noisy to estimate their own trend or weekly seasonality, so both are fitted on
the totals across all zones. Only the level is fitted per zone, using a median, which is robust to
one-day spikes and minimises the absolute error. The full history is used with exponentially
decaying weights, and the trend is damped over the forecast horizon.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    sequence,
    try_divide,
    weekday,
    when,
)

from placewise.functions.columns import coalesce_zero
from placewise.sources.scratch import materialize

# Half-lives of the observation weights, in days.
_TREND_HALF_LIFE = 91
_LEVEL_HALF_LIFE = 42
# Fraction of the trend's growth rate retained from one day to the next.
_DAMPING = 0.98


def forecast_held_out_days(messages: DataFrame, days: int = 28) -> DataFrame:
    """Hold out the last ``days`` days and return their forecasts alongside the actual ``messages`` counts."""
    daily_counts = materialize(
        messages.groupBy("date", "zone_id").agg(count("*").alias("messages"))
    )
    (last_date,) = daily_counts.agg(F.max("date")).first()
    # Empty input has no zones to forecast, so the fallback date is arbitrary.
    start = (last_date or date(2000, 1, 1)) - timedelta(days=days - 1)
    forecasts = forecast(daily_counts.filter(col("date") < start), start, days)
    with_actuals = forecasts.join(daily_counts, ["date", "zone_id"], "left")
    return with_actuals.select(
        "date", "zone_id", coalesce_zero("messages").alias("messages"), "forecast"
    )


def forecast(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Return a ``forecast`` for ``days`` days from ``start`` for each zone in the historical ``daily_counts``."""
    day_offset = datediff("date", lit(start))
    totals = daily_counts.groupBy("date").agg(F.sum("messages").alias("total"))
    # Regress on whole weeks so that weekly seasonality does not bias the trend.
    week_start = floor(day_offset / 7) * 7
    decay_weight = F.pow(2, week_start / _TREND_HALF_LIFE)
    slope, first_offset = totals.agg(
        _weighted_slope(log("total"), week_start, decay_weight), F.min(day_offset)
    ).first()
    damped_offset = when(day_offset < 0, day_offset).otherwise(
        (1 - F.pow(_DAMPING, day_offset)) / (1 - _DAMPING)
    )
    trend = exp(damped_offset * (slope or 0.0))

    by_weekday = totals.withColumn("weekday", weekday("date"))
    seasonality = _weighted_medians(
        by_weekday, "weekday", col("total") / trend, decay_weight
    ).toDF("weekday", "typical")
    calendar = materialize(
        daily_counts.select("zone_id")
        .distinct()
        .withColumn("date", _explode_date_range(start, first_offset or -1, days - 1))
        .withColumn("weekday", weekday("date"))
        .join(seasonality, "weekday", "left")
        .join(daily_counts, ["date", "zone_id"], "left")
        .select(
            "date",
            "zone_id",
            "messages",
            (col("typical") * trend).alias("expected_total"),
        )
    )
    share = coalesce_zero("messages") / col("expected_total")
    history = calendar.filter((day_offset < 0) & share.isNotNull())
    levels = _weighted_medians(
        history, "zone_id", share, F.pow(2, day_offset / _LEVEL_HALF_LIFE)
    ).toDF("zone_id", "level")
    predicted = coalesce_zero(col("level") * col("expected_total"))
    return (
        calendar.filter(day_offset >= 0)
        .join(levels, "zone_id")
        .select("date", "zone_id", predicted.alias("forecast"))
    )


def _weighted_slope(y: Column, x: Column, weight: Column) -> Column:
    """Aggregate to the weighted least-squares slope, adding 7² to the variance of x to regularise short histories."""
    terms = x, y, x * x, x * y
    mean_x, mean_y, mean_xx, mean_xy = (
        try_divide(F.sum(weight * term), F.sum(weight)) for term in terms
    )
    return (mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x + 7 * 7)


def _weighted_medians(
    rows: DataFrame, key: str, value: Column, weight: Column
) -> DataFrame:
    """Return the lower weighted median of ``value`` for each key. Expects one row per key and day."""
    weighted = rows.select(key, value.alias("value"), weight.alias("weight"))
    key_window = Window.partitionBy(key)
    is_upper_half = 2 * F.sum("weight").over(key_window.orderBy("value")) >= F.sum(
        "weight"
    ).over(key_window)
    return (
        weighted.withColumn("is_upper_half", is_upper_half)
        .filter("is_upper_half")
        .groupBy(key)
        .agg(F.min("value"))
    )


def _explode_date_range(start: date, first_offset: int, last_offset: int) -> Column:
    return explode(
        sequence(
            *(
                lit(start + timedelta(days=offset))
                for offset in (first_offset, last_offset)
            )
        )
    )
