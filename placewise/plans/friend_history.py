"""Track changes to friend recommendations across deliveries.

Time is counted in *steps*: 0 is the history and ``n`` the state after the n-th delivery. Instead of
recomputing the recommendations at every step, each position, subscription and contact gets a validity
interval (*span*) of steps ``[since, until)``, and a single distance join intersects the spans.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from placewise.operators.joins import lookup_join
from placewise.operators.proximity import pairs_involving, find_pairs_within_radius
from placewise.operators.ranking import first_per_key, last_per_key
from placewise.operators.zones import Zones
from placewise.plans.events import project_direct_messages
from placewise.plans.friends import (
    RADIUS_KM,
    RECENCY_ORDER,
    are_neighbours,
    with_pair_positions,
)
from placewise.plans.geocoding import (
    COPY_PRECEDENCE,
    geocode_message_copies,
    deduplicate_zoned_messages,
)
from placewise.plans.social import (
    PAIR_KEYS,
    canonical_pair,
    contact_pairs,
    subscriptions,
    user_channels,
)
from placewise.plans.stays import with_sender
from placewise.sources.scratch import materialize

_POSITION_COLUMNS = ("user_id", "lat", "lon", "zone_id")


@dataclass(frozen=True)
class History:
    """Historical inputs to recommendations: deduplicated messages, each user's channels, and contact pairs.

    All messages are needed, not only the latest: when a user's latest message is superseded by a
    redelivered copy with the same id, their position falls back to their previous message.
    """

    messages: DataFrame
    channels: DataFrame
    contacts: DataFrame

    @classmethod
    def of(cls, events: DataFrame, zones: Zones) -> "History":
        """Derive the history from raw events."""
        messages = deduplicate_zoned_messages(events, zones).select(
            "message_id", *COPY_PRECEDENCE
        )
        return cls(
            messages, user_channels(events), contact_pairs(events).select(*PAIR_KEYS)
        )


def compute_position_spans(
    messages: DataFrame, new_events: DataFrame, zones: Zones, steps: int
) -> DataFrame:
    """Return spans of each user's latest position over steps 0 to ``steps``. ``new_events.since`` holds the step."""
    versions = _compute_message_spans(
        messages, geocode_message_copies(new_events, zones, "since"), steps
    )
    messages_by_step = with_sender(versions).select(
        *_POSITION_COLUMNS,
        *RECENCY_ORDER,
        explode(sequence("since", col("until") - 1)).alias("step"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS).orderBy("step")
    )
    return (
        last_per_key(messages_by_step, ["user_id", "step"], RECENCY_ORDER)
        .withColumn("stretch", col("step") - row_number)
        .groupBy(*_POSITION_COLUMNS, "stretch")
        .agg(F.min("step").alias("since"), (F.max("step") + 1).alias("until"))
        .drop("stretch")
    )


def _compute_message_spans(
    existing: DataFrame, incoming: DataFrame, steps: int
) -> DataFrame:
    """Return the message versions that could be a user's latest, with the span in which each version is current."""
    new_versions = first_per_key(incoming, ["message_id", "since"], COPY_PRECEDENCE)
    incoming_ids = (
        incoming.select("message_id")
        .distinct()
        .withColumn("contest", struct("message_id"))
    )
    # Existing messages that are never redelivered share a null ``contest`` key, so only each user's latest is kept.
    candidates = last_per_key(
        lookup_join(existing, incoming_ids, ["message_id"], "left"),
        ["user_id", "contest"],
        RECENCY_ORDER,
    )

    version_window = Window.partitionBy("message_id").orderBy("since")
    precedence = struct(*COPY_PRECEDENCE)
    return (
        new_versions.unionByName(candidates.drop("contest").withColumn("since", lit(0)))
        .withColumn(
            "holder",
            F.min(precedence).over(
                version_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("holder").isNull() | (precedence < col("holder")))
        .withColumn("until", lead("since", default=steps + 1).over(version_window))
    )


def compute_recommendation_spans(
    history: History,
    new_events: DataFrame,
    positions: DataFrame,
    other_positions: DataFrame | None = None,
) -> DataFrame:
    """Return the spans in which pairs are recommended, with their zone and the step of first contact (``met``), if any.

    Users in ``positions`` are paired with each other and with users in ``other_positions``. Pairs with both users in
    ``other_positions`` are not generated.
    """
    initial_step = lit(0).alias("since")
    all_subscriptions = history.channels.select("*", initial_step).unionByName(
        subscriptions(new_events, "since")
    )
    channels = all_subscriptions.groupBy("user_id", "channel_id").agg(
        F.min("since").alias("subscribed")
    )
    new_contacts = project_direct_messages(new_events, "since").select(
        *canonical_pair("sender", "recipient"), "since"
    )
    all_contacts = history.contacts.select("*", initial_step).unionByName(new_contacts)
    contacts = all_contacts.groupBy(*PAIR_KEYS).agg(F.min("since").alias("met"))

    def join_channels(spans: DataFrame) -> DataFrame:
        joined = lookup_join(channels, spans, ["user_id"]).withColumn(
            "since", greatest("since", "subscribed")
        )
        return (
            joined.filter("since < until")
            .drop("subscribed")
            .withColumnRenamed("user_id", "user")
        )

    proximity_args = "user", RADIUS_KM, ["zone_id", "channel_id"]
    if other_positions is None:
        nearby_pairs = find_pairs_within_radius(
            join_channels(positions), *proximity_args
        )
    else:
        nearby_pairs = pairs_involving(
            join_channels(positions), join_channels(other_positions), *proximity_args
        )
    overlaps = nearby_pairs.select(
        *PAIR_KEYS,
        "zone_id",
        greatest("since_left", "since_right").alias("since"),
        least("until_left", "until_right").alias("until"),
    )
    candidates = overlaps.filter("since < until").join(
        contacts, list(PAIR_KEYS), "left"
    )
    return candidates.withColumn("until", least("until", "met")).filter("since < until")


def get_first_recommendations(
    history: History,
    new_events: DataFrame,
    positions: DataFrame,
    other_positions: DataFrame,
) -> DataFrame:
    """Return each recommended pair with the step it is first recommended (``since``) and its zone at that step."""
    spans = compute_recommendation_spans(
        history, new_events, positions, other_positions
    )
    return first_per_key(
        spans.select(*PAIR_KEYS, "since", "zone_id"), PAIR_KEYS, ["since"]
    )


def compute_recommendation_changes(
    history: History, deliveries: DataFrame, zones: Zones
) -> DataFrame:
    """Return the pairs added or withdrawn by applying all ``deliveries`` as one batch, with the reason for each."""
    new_events = deliveries.withColumn("since", lit(1))
    positions = materialize(
        compute_position_spans(history.messages, new_events, zones, steps=1)
    )
    changed_pairs = (
        compute_recommendation_spans(history, new_events, positions)
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.min("since") == 0).alias("was_recommended"),
            (F.max("until") > 1).alias("is_recommended"),
            F.max("met").isNotNull().alias("have_met"),
            F.min("zone_id").alias("zone_id"),
        )
        .filter("was_recommended <> is_recommended")
    )
    is_added = col("is_recommended")
    reason = (
        when(col("have_met"), "contact")
        .when(is_added & are_neighbours(), "channel")
        .otherwise("location")
    )
    return with_pair_positions(changed_pairs, positions.filter("since = 0")).select(
        *PAIR_KEYS,
        when(is_added, "added").otherwise("withdrawn").alias("change"),
        reason.alias("reason"),
        "zone_id",
    )
