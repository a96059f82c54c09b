"""Predict which nearby users with no prior contact will start messaging each other.

To avoid leakage, a logistic regression is trained on candidate pairs from an earlier date, labelled
by whether they connected before the cutoff. It then scores the candidates as of the cutoff. Both
snapshots are computed in one query plan, with each row's snapshot date in ``as_of``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from placewise.functions.columns import coalesce_zero
from placewise.operators.joins import lookup_join
from placewise.operators.proximity import find_pairs_within_radius
from placewise.operators.ranking import first_per_key
from placewise.operators.zones import Zones
from placewise.plans.events import REACTION, filter_event_type
from placewise.plans.friends import RADIUS_KM, RECENCY_ORDER
from placewise.plans.geocoding import COPY_PRECEDENCE, geocode_message_copies
from placewise.plans.social import (
    PAIR_KEYS,
    canonical_pair,
    symmetrize_pairs,
    contact_pairs,
    subscriptions,
)
from placewise.plans.stays import with_sender
from placewise.sources.scratch import materialize

_RECENT_DAYS = 60
_PAIR_FEATURES = ("distance_km", "shared_channels", "reactions")
_USER_FEATURES = ("strangers_nearby", "recent_messages", "idle_days")
_AS_OF_PAIR_KEYS = ["as_of", *PAIR_KEYS]


def predict_new_contacts(
    events: DataFrame, zones: Zones, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return a ``score`` for each candidate pair as of ``cutoff``, and whether the pair ``connected`` later."""
    pairs = materialize(
        build_candidate_features(
            events, zones, [cutoff - timedelta(days=horizon_days), cutoff]
        )
    )
    label = when(col("met") < cutoff, 1.0).otherwise(0.0)
    score = _fit_score_expression(
        pairs.filter(col("as_of") < cutoff).select("features", label.alias("label"))
    )
    connected = col("met").isNotNull()
    return pairs.filter(col("as_of") == cutoff).select(
        *PAIR_KEYS, score.alias("score"), connected.alias("connected")
    )


def build_candidate_features(
    events: DataFrame, zones: Zones, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time ``features`` for pairs of nearby users with no contact before each ``as_of`` date.

    ``met`` is the date of their first direct message, if they exchanged one later.
    """
    message_copies = _expand_as_of_dates(
        geocode_message_copies(events, zones), as_of_dates
    )
    messages = materialize(
        with_sender(
            first_per_key(message_copies, ["as_of", "message_id"], COPY_PRECEDENCE)
        )
    )
    users = materialize(_compute_user_features(messages))

    nearby = find_pairs_within_radius(
        users, "user", RADIUS_KM, same=["as_of", "zone_id"]
    )
    contacts = contact_pairs(events).select(*PAIR_KEYS, col("first_date").alias("met"))
    pairs = candidates = materialize(
        nearby.join(contacts, list(PAIR_KEYS), "left").filter(
            "met IS NULL OR met >= as_of"
        )
    )

    candidate_counts = (
        symmetrize_pairs(candidates, "user", "stranger", "as_of")
        .groupBy("as_of", "user")
        .count()
    )
    for side in ("left", "right"):
        join_keys = ["as_of", f"user_{side}"]
        pairs = lookup_join(
            pairs,
            candidate_counts.toDF(*join_keys, f"strangers_nearby_{side}"),
            join_keys,
        )
    for counts in (
        _count_shared_channels(events, users, as_of_dates),
        _count_pair_reactions(events, messages, as_of_dates),
    ):
        pairs = pairs.join(counts, _AS_OF_PAIR_KEYS, "left")

    min_max_features = [
        func(f"{name}_left", f"{name}_right")
        for name in _USER_FEATURES
        for func in (least, greatest)
    ]
    features = array(
        *(log1p(coalesce_zero(value)) for value in [*_PAIR_FEATURES, *min_max_features])
    )
    return pairs.select(*_AS_OF_PAIR_KEYS, features.alias("features"), "met")


def _expand_as_of_dates(rows: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    history = rows.filter(col("date") < max(as_of_dates))
    return history.withColumn("as_of", explode(lit(list(as_of_dates)))).filter(
        "date < as_of"
    )


def _compute_user_features(messages: DataFrame) -> DataFrame:
    """Return each user's latest position and recent activity per ``as_of`` date."""
    age_days = datediff("as_of", "date")
    latest = F.max(struct(*RECENCY_ORDER, "lat", "lon", "zone_id"))
    return messages.groupBy("as_of", col("user_id").alias("user")).agg(
        *(latest[name].alias(name) for name in ("lat", "lon", "zone_id")),
        count_if(age_days <= _RECENT_DAYS).alias("recent_messages"),
        F.min(age_days).alias("idle_days"),
    )


def _count_shared_channels(
    events: DataFrame, users: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    user_channels = (
        _expand_as_of_dates(subscriptions(events, "date"), as_of_dates)
        .select("as_of", "user_id", "channel_id")
        .distinct()
    )
    subscribers = lookup_join(
        user_channels.withColumnRenamed("user_id", "user"), users, ["as_of", "user"]
    )
    subscriber_pairs = find_pairs_within_radius(
        subscribers, "user", RADIUS_KM, same=["as_of", "channel_id"]
    )
    return subscriber_pairs.groupBy(*_AS_OF_PAIR_KEYS).agg(
        count("*").alias("shared_channels")
    )


def _count_pair_reactions(
    events: DataFrame, messages: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """For each pair, count the messages by either user that the other reacted to."""
    reactions = (
        filter_event_type(events, REACTION)
        .select("event.message_id", "event.reaction_from", "date")
        .dropna()
    )
    authors = messages.select("as_of", "message_id", "user_id")
    with_authors = lookup_join(
        _expand_as_of_dates(reactions, as_of_dates).drop("date").distinct(),
        authors,
        ["as_of", "message_id"],
    )
    return with_authors.groupBy(
        "as_of", *canonical_pair("reaction_from", "user_id")
    ).agg(count("*").alias("reactions"))


def _fit_score_expression(training_data: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is missing."""
    total_count, positive_count = training_data.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if not 0 < positive_count < total_count:
        return lit((positive_count + 1) / (total_count + 2))
    vectors = training_data.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    terms = (
        get("features", index) * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
