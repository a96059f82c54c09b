"""Data retention: find expired location histories and compute the effect of their erasure on the layer and marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
)

from placewise.functions.geo import has_finite_coordinates
from placewise.operators.joins import lookup_join
from placewise.operators.proximity import prefilter_nearby_points
from placewise.plans.events import REACTION, SUBSCRIPTION, is_event_type
from placewise.plans.friends import RADIUS_KM, get_latest_locations, recommended_for
from placewise.plans.social import PAIR_KEYS, social_ties
from placewise.plans.user_mart import user_mart
from placewise.sources.scratch import materialize

DORMANT_DAYS = 180

_OWNER_FIELDS = ("event.message_from", "event.reaction_from", "event.user")


def with_owner(events: DataFrame) -> DataFrame:
    """Add ``_owner``: the first non-null sender, reactor or subscriber id as an exact string, for any event type."""
    return events.withColumn(
        "_owner", coalesce(*(col(name).cast("string") for name in _OWNER_FIELDS))
    )


def find_dormant_owners(
    events: DataFrame, run_date: date, dormant_days: int = DORMANT_DAYS
) -> DataFrame:
    """Return the ``user_id`` of owners whose latest partition date is over ``dormant_days`` before ``run_date``."""
    last_activity = (
        with_owner(events)
        .groupBy(col("_owner").alias("user_id"))
        .agg(F.max("date").alias("date"))
    )
    return (
        last_activity.filter(datediff(lit(run_date), "date") > dormant_days)
        .select("user_id")
        .dropna()
    )


def filter_by_owners(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the raw rows owned by ``users``, with the ``_owner`` column."""
    return lookup_join(
        with_owner(events), users.toDF("_owner"), ["_owner"], "left_semi"
    )


def exclude_owners(events: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the raw rows owned by ``users``, keeping rows without an owner and messages that others sent to them."""
    return lookup_join(
        with_owner(events), users.toDF("_owner"), ["_owner"], "left_anti"
    ).drop("_owner")


def summarize_erasure_by_date(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows and users that erasing ``users`` would remove from each date of the log.

    ``loses_activity`` flags dates where this includes a reaction or subscription in the geocoded layer.
    """
    flagged = lookup_join(
        with_owner(events),
        users.select(col("user_id").alias("_owner"), "user_id"),
        ["_owner"],
        "left",
    )
    is_erased = col("user_id").isNotNull()
    return flagged.groupBy("date").agg(
        count("user_id").alias("erased_rows"),
        count_distinct("user_id").alias("erased_users"),
        (
            count_if(
                is_erased
                & has_finite_coordinates()
                & is_event_type(REACTION, SUBSCRIPTION)
            )
            > 0
        ).alias("loses_activity"),
    )


def apply_erasure_to_user_mart(
    existing: DataFrame,
    messages: DataFrame,
    erased_users: DataFrame,
    affected_users: DataFrame,
) -> DataFrame:
    """Remove ``erased_users`` from the existing user mart and recompute the rows of ``affected_users``."""
    unchanged = lookup_join(
        existing, erased_users.union(affected_users), ["user_id"], "left_anti"
    )
    return unchanged.unionByName(
        user_mart(lookup_join(messages, affected_users, ["user_id"], "left_semi"))
    )


def apply_erasure_to_friend_pairs(
    existing: DataFrame,
    events: DataFrame,
    messages: DataFrame,
    erased_users: DataFrame,
    affected_users: DataFrame,
) -> DataFrame:
    """Return friend mart pairs with zone and time zone, dropping ``erased_users`` and recomputing ``affected_users``."""
    positions = materialize(
        get_latest_locations(messages).select(
            "user_id", "lat", "lon", "zone_id", "city_timezone"
        )
    )
    affected_positions = materialize(
        lookup_join(positions, affected_users, ["user_id"], "left_semi")
    )
    neighbours = materialize(
        lookup_join(
            prefilter_nearby_points(affected_positions, positions, RADIUS_KM),
            affected_users,
            ["user_id"],
            "left_anti",
        )
    )
    candidate_ids = affected_positions.select("user_id").union(
        neighbours.select("user_id")
    )
    ties = materialize(
        lookup_join(social_ties(events), candidate_ids, ["user_id"], "left_semi")
    )

    unchanged = existing.select(*PAIR_KEYS, "zone_id")
    for join_key in PAIR_KEYS:
        unchanged = lookup_join(
            unchanged,
            erased_users.union(affected_users).toDF(join_key),
            [join_key],
            "left_anti",
        )
    timezones = materialize(
        positions.groupBy("zone_id").agg(F.max("city_timezone").alias("city_timezone"))
    )
    return lookup_join(
        unchanged.unionByName(recommended_for(affected_positions, neighbours, ties)),
        timezones,
        ["zone_id"],
        "left",
    )
