"""Data quality checks and row count reconciliation for the raw event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from placewise.functions.columns import zero_fill
from placewise.functions.geo import has_finite_coordinates, is_in_coordinate_range
from placewise.functions.times import utc_date
from placewise.operators.joins import lookup_join
from placewise.plans.events import (
    KINDS,
    MESSAGE,
    SUBSCRIPTION,
    acting_user,
    event_time,
    filter_event_type,
    is_event_type,
)


def find_duplicate_message_ids(events: DataFrame) -> DataFrame:
    """Return the non-null ids that occur on more than one message row."""
    ids = filter_event_type(events, MESSAGE).select("event.message_id").dropna()
    return (
        ids.groupBy("message_id").count().filter(col("count") > 1).select("message_id")
    )


def with_rule_violations(events: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add ``rules``: the names of all rules that each raw event violates, empty for valid events."""
    has_id = coalesce(
        is_event_type(MESSAGE) & col("event.message_id").isNotNull(), lit(False)
    )
    messages_with_id = events.filter(has_id).withColumn(
        "message_id", col("event.message_id")
    )
    flagged = lookup_join(
        messages_with_id,
        duplicate_ids.withColumn("is_repeated", lit(True)),
        ["message_id"],
        "left",
    )
    timestamped = flagged.unionByName(
        events.filter(~has_id), allowMissingColumns=True
    ).withColumn("time", event_time())
    violations = array_remove(
        array(
            *(
                when(rule, name).otherwise("")
                for name, rule in _validation_rules().items()
            )
        ),
        "",
    )
    rules = when(is_event_type(*KINDS), violations).otherwise(lit(["unknown_type"]))
    return timestamped.select(*events.columns, rules.alias("rules"))


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate for events of a known type."""
    is_missing_location = col("lat").isNull() | col("lon").isNull()
    is_at_origin = (col("lat") == 0) & (col("lon") == 0)
    return {
        "no_user": acting_user().isNull(),
        "no_location": is_missing_location,
        "bad_location": ~is_missing_location
        & (is_at_origin | ~is_in_coordinate_range()),
        "bad_time": col("time").isNull(),
        "other_day": utc_date("time") != col("date"),
        "no_message_id": is_event_type(MESSAGE) & col("event.message_id").isNull(),
        "repeated_message_id": col("is_repeated"),
        "no_channel": is_event_type(SUBSCRIPTION)
        & col("event.subscription_channel").isNull(),
    }


def build_violation_report(events: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count violations per date and rule, alongside each date's total row count."""
    violations = quarantined.select("date", explode("rules").alias("rule"))
    violation_counts = violations.groupBy("date", "rule").agg(
        count("*").alias("bad_rows")
    )
    return violation_counts.join(
        events.groupBy("date").agg(count("*").alias("day_rows")), "date"
    )


def reconcile_row_counts(
    events: DataFrame, messages: DataFrame, layer: DataFrame
) -> DataFrame:
    """Count raw, dropped (missing coordinates or duplicate) and stored rows per date and event type.

    ``messages`` must be derived from the raw events and not from the layer, or the check is circular.
    """
    group_keys = ["date", "event_type"]
    raw_grouped = filter_event_type(events, *KINDS).groupBy(*group_keys)
    deduplicated_grouped = messages.groupBy("date", lit(MESSAGE).alias("event_type"))
    counts = (
        raw_grouped.agg(
            count("*").alias("raw_rows"),
            count_if(~has_finite_coordinates()).alias("unlocated_rows"),
        )
        .join(
            deduplicated_grouped.agg(count("*").alias("kept_rows")), group_keys, "left"
        )
        .join(
            layer.groupBy(*group_keys).agg(count("*").alias("stored_rows")),
            group_keys,
            "full",
        )
        .withColumns(
            zero_fill("raw_rows", "unlocated_rows", "kept_rows", "stored_rows")
        )
    )
    duplicate_count = when(
        is_event_type(MESSAGE), expr("raw_rows - unlocated_rows - kept_rows")
    ).otherwise(0)
    return counts.select(
        *group_keys,
        "raw_rows",
        "unlocated_rows",
        duplicate_count.alias("collapsed_rows"),
        "stored_rows"
    )
