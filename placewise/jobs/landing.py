"""Jobs that ingest the raw event log, or samples of it, into the layout used by all downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from placewise.plans import sampling
from placewise.plans.sampling import FRACTION, SEED
from placewise.sources.events import read_events
from placewise.sources.lake import get_raw_table


def land_events(spark: SparkSession, events_path: str, output_path: str) -> DataFrame:
    """Write the event log unchanged, partitioned by date, overwriting any existing output."""
    return get_raw_table(spark, output_path).replace(read_events(spark, events_path))


def sample_events(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    fraction: float = FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a seeded sample of rows from the event log."""
    sample = sampling.sample_events(read_events(spark, events_path), fraction, seed)
    return get_raw_table(spark, output_path).replace(sample)


def sample_users(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    fraction: float = FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the full event history for a seeded sample of users."""
    return get_raw_table(spark, output_path).replace(
        sampling.sample_users(read_events(spark, events_path), fraction, seed)
    )
