"""Detect automated accounts and location spoofing.

No training labels are available, so accounts are scored with heuristics for human behavior: people
sleep, receive replies, and cannot cross a continent in minutes. Each ratio is smoothed toward "human"
with pseudocounts, so that low-activity users are not flagged on insufficient data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit, sqrt

from placewise.functions.columns import zero_fill
from placewise.functions.times import to_local_time
from placewise.operators.joins import join_attributes, lookup_join
from placewise.plans.events import MESSAGE, acting_user, project_activity
from placewise.plans.mobility import is_impossible_hop, compute_hops
from placewise.plans.social import symmetric_contacts
from placewise.plans.stays import with_sender

FLAG_THRESHOLD = 0.5

_REST_HOURS = 6
_PRIOR_MESSAGES = 50
_PRIOR_RECIPIENTS = 5
_PRIOR_HOPS = 10
# The spoofing score saturates at 1 when half of an account's hops are impossible.
_SPOOFING_SATURATION_SHARE = 0.5


def score_accounts(
    events: DataFrame, messages: DataFrame, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return one row per sender with features, two scores in [0, 1], and a flag set if either reaches ``threshold``.

    ``automation_score`` is high for accounts that are active at all hours and rarely receive replies.
    ``spoofing_score`` is high for accounts with frequent impossible travel (hops faster than any flight).
    """
    sent_messages = with_sender(project_activity(events, kinds=(MESSAGE,)))
    senders = sent_messages.groupBy("user_id").agg(count("*").alias("messages"))
    features = join_attributes(
        senders,
        "user_id",
        _compute_hourly_features(messages),
        _compute_reply_features(events),
        _compute_movement_features(messages),
    )
    scores = {
        "automation_score": sqrt(col("restlessness") * col("unanswered_share")),
        "spoofing_score": least(
            col("impossible_hop_share") / _SPOOFING_SATURATION_SHARE, lit(1.0)
        ),
    }
    return (
        features.withColumns(
            zero_fill(
                "restlessness", "recipients", "unanswered_share", "impossible_hop_share"
            )
        )
        .withColumns(scores)
        .withColumn("is_flagged", greatest(*scores) >= threshold)
    )


def exclude_flagged_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out events from flagged accounts, preserving the raw event schema so any mart can use the result."""
    flagged = accounts.filter("is_flagged").select("user_id")
    return lookup_join(
        events.withColumn("user_id", acting_user()), flagged, ["user_id"], "left_anti"
    ).drop("user_id")


def _compute_hourly_features(messages: DataFrame) -> DataFrame:
    """Compute ``restlessness``: activity in a user's least active six-hour local window, relative to their average."""
    hour = F.hour(
        to_local_time("event_datetime", "city_timezone", default_timezone="UTC")
    )
    window_counts = ", ".join(
        f"count_if(pmod(hour - {start}, 24) < {_REST_HOURS})" for start in range(24)
    )
    off_peak_ratio = (
        expr(f"least({window_counts})")
        * (24 / _REST_HOURS)
        / (count("hour") + _PRIOR_MESSAGES)
    )
    return (
        messages.withColumn("hour", hour)
        .groupBy("user_id")
        .agg(off_peak_ratio.alias("restlessness"))
    )


def _compute_reply_features(events: DataFrame) -> DataFrame:
    unanswered_share = count_if(col("received") == 0) / (count("*") + _PRIOR_RECIPIENTS)
    recipients_by_user = (
        symmetric_contacts(events).filter("sent > 0").groupBy("user_id")
    )
    return recipients_by_user.agg(
        count("*").alias("recipients"), unanswered_share.alias("unanswered_share")
    )


def _compute_movement_features(messages: DataFrame) -> DataFrame:
    impossible_hop_share = count_if(is_impossible_hop()) / (
        count("previous") + _PRIOR_HOPS
    )
    return (
        compute_hops(messages)
        .groupBy("user_id")
        .agg(impossible_hop_share.alias("impossible_hop_share"))
    )
