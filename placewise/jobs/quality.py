"""Daily data quality checks for the raw event log and the geocoded layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size, split, when
from pyspark.sql.types import ArrayType

from placewise.jobs.cities import load_zones
from placewise.plans.geocoding import deduplicate_zoned_messages
from placewise.plans.quality import (
    reconcile_row_counts,
    find_duplicate_message_ids,
    build_violation_report,
    with_rule_violations,
)
from placewise.session import SMALL_WRITE_PARALLELISM_SETTINGS, settings
from placewise.sources import schemas
from placewise.sources.events import read_events
from placewise.sources.files import TemporaryFolder
from placewise.sources.lake import get_geo_table, get_raw_table
from placewise.sources.scratch import materialize
from placewise.sources.tables import Table, project_to_schema, read_parquet

QUARANTINED_EVENTS = schemas.struct(schemas.EVENTS, rules=ArrayType(schemas.STRING))

_VALID = "sound"


class ReconciliationError(RuntimeError):
    """Raised when the geocoded layer's row counts do not reconcile with the raw events."""


def validate_events(
    spark: SparkSession, events_path: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid events unchanged, partitioned by date, and quarantine the rest with all their rule violations.

    The log is written once, partitioned by violated rules. The valid partition is moved into place as the
    clean table, so only invalid rows are read back. Returns a report of invalid rows per date and rule.
    """
    events = read_events(spark, events_path)
    validated = with_rule_violations(
        project_to_schema(events, schemas.EVENTS),
        materialize(find_duplicate_message_ids(events)),
    )
    verdict = when(size("rules") == 0, _VALID).otherwise(array_join("rules", "-"))
    labeled_events = validated.select(*schemas.EVENTS.names, verdict.alias("verdict"))
    with get_raw_table(spark, clean_path).replacement() as clean_dir:
        staging_dir = TemporaryFolder(clean_dir.parent, "split")
        with settings(spark, SMALL_WRITE_PARALLELISM_SETTINGS):
            labeled_events.hint("rebalance", "date").write.partitionBy(
                "verdict", "date"
            ).parquet(staging_dir.uri)
        (staging_dir / f"verdict={_VALID}").make_folder().move_to(clean_dir)
        invalid_events = read_parquet(
            spark, staging_dir.uri, labeled_events.schema
        ).withColumn("rules", split("verdict", "-"))
        quarantined = Table(spark, quarantine_path, QUARANTINED_EVENTS).replace(
            invalid_events
        )
        staging_dir.remove()
    return build_violation_report(events, quarantined)


def reconcile_geo_events(
    spark: SparkSession, events_path: str, cities_path: str, layer_path: str
) -> DataFrame:
    """Reconcile raw and geocoded row counts per date and event type; raise an error listing any mismatched dates."""
    events = read_events(spark, events_path)
    messages = deduplicate_zoned_messages(events, load_zones(spark, cities_path))
    reconciliation = materialize(
        reconcile_row_counts(events, messages, get_geo_table(spark, layer_path).read())
    )
    mismatches = reconciliation.filter(
        "raw_rows <> unlocated_rows + collapsed_rows + stored_rows"
    ).select("date")
    dates = sorted({day.isoformat() for (day,) in mismatches.collect()})
    if dates:
        raise ReconciliationError(f"{layer_path} does not add up on {', '.join(dates)}")
    return reconciliation
