"""Predict each user's next city.

Users mostly return to cities they have already visited, so only those are scored. The score combines
the user's stay count, transitions from the current city and share of messages. The transition
probability across all users is added to break near-ties.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from placewise.functions.columns import coalesce_zero
from placewise.operators.joins import lookup_join
from placewise.operators.ranking import last_per_key, top_per_key
from placewise.sources.scratch import materialize


def predict_next_city(stays: DataFrame) -> DataFrame:
    """Return the ``predicted_city`` of the next stay for each user who has moved at least once."""
    transitions = materialize(
        stays.groupBy("user_id", "previous_city", "city").agg(
            count("*").alias("stays"),
            F.sum("msg_count").alias("messages"),
            F.max("trip_id").alias("trip_id"),
        )
    )
    flows = transitions.groupBy(col("previous_city").alias("from_city"), "city").agg(
        F.sum("stays").alias("flow")
    )
    transition_probs = flows.withColumn(
        "flow", col("flow") / F.sum("flow").over(Window.partitionBy("from_city"))
    )

    user_window = Window.partitionBy("user_id")
    transitions_from_current = when(
        col("previous_city") == col("from_city"), col("stays")
    ).otherwise(0)
    candidates = (
        transitions.withColumn("from_city", max_by("city", "trip_id").over(user_window))
        .withColumn("share", col("messages") / F.sum("messages").over(user_window))
        .filter("city <> from_city")
        .groupBy("user_id", "from_city", "city")
        .agg(
            F.sum(col("stays") + transitions_from_current + col("share")).alias("habit")
        )
    )
    score = F.round(col("habit") + coalesce_zero("flow"), 9)
    best = top_per_key(
        lookup_join(candidates, transition_probs, ["from_city", "city"], "left"),
        ["user_id"],
        [score.desc(), "city"],
        1,
    )
    return best.select("user_id", "from_city", col("city").alias("predicted_city"))


def predict_held_out_moves(stays: DataFrame) -> DataFrame:
    """Hold out the last stay of each user with at least three, and return its prediction with the ``actual_city``."""
    stays = materialize(stays)
    actuals = stays.select("user_id", "trip_id", col("city").alias("actual_city"))
    last_stays = last_per_key(actuals, ["user_id"], ["trip_id"])
    held_out = last_stays.filter("trip_id >= 2")
    predictions = predict_next_city(
        stays.join(held_out, ["user_id", "trip_id"], "left_anti")
    )
    return predictions.join(held_out, "user_id").select(
        "user_id", "from_city", "actual_city", "predicted_city"
    )
