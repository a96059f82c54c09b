"""Sampling of the raw event log for trial runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from placewise.plans.events import acting_user

FRACTION = 0.1
SEED = 42

_HASH_BUCKETS = 1 << 32


def sample_events(
    events: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a deterministic Bernoulli sample of a Parquet event log, independent of event content.

    Rows are selected by hashing their date, file name and row index. ``DataFrame.sample`` would return
    different rows whenever the input splits change, for example on a cluster of a different size.
    """
    metadata = events.metadataColumn("_metadata")
    return events.filter(
        _is_sampled(
            fraction, seed, col("date"), metadata["file_name"], metadata["row_index"]
        )
    )


def sample_users(
    events: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample users by a hash of ID and seed, keeping all their events so stays and home cities remain correct."""
    return events.filter(
        acting_user().isNotNull() & _is_sampled(fraction, seed, acting_user())
    )


def _is_sampled(fraction: float, seed: int, *key_cols: Column) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, got {fraction}")
    return (
        pmod(xxhash64(lit(seed).cast("long"), *key_cols), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def events_per_user(events: DataFrame) -> DataFrame:
    """Return the raw event count and date range for each user."""
    return events.groupBy(acting_user().alias("user_id")).agg(
        count("*").alias("events"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
