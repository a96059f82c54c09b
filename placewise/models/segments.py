"""Segment users by the local hours in which they are active."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    try_divide,
)

from placewise.functions.times import to_local_time
from placewise.plans.stays import with_sender
from placewise.sources.scratch import IterationState

DAY_PARTS = 8
_SEEDS = (1, 2, 3)


def hourly_profiles(geo_events: DataFrame, min_events: int = 10) -> DataFrame:
    """Count each user's ``events`` with a local time and build a ``profile`` of shares per three-hour bucket."""
    bucket = floor(
        hour(to_local_time("event_datetime", "city_timezone")) / (24 // DAY_PARTS)
    )
    shares = array(
        *(
            try_divide(count_if(col("part") == index), count("part"))
            for index in range(DAY_PARTS)
        )
    )
    return (
        with_sender(geo_events)
        .withColumn("part", bucket)
        .groupBy("user_id")
        .agg(count("part").alias("events"), shares.alias("profile"))
        .filter(col("events") >= min_events)
    )


def segment_users(geo_events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each profile a ``segment`` by k-means, using the best of several seeds to avoid a poor local optimum."""
    profiles = IterationState(
        hourly_profiles(geo_events), differ=F.min("profile") != F.max("profile")
    )
    if not profiles.totals["differ"]:
        return profiles.rows.withColumn("segment", lit(0))
    vectors = profiles.rows.withColumn("features", array_to_vector(col("profile")))
    models = [
        KMeans(k=num_segments, seed=seed, tol=0.005, predictionCol="segment").fit(
            vectors
        )
        for seed in _SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
