"""Restate the published marts after a revision to the city list."""

from datetime import datetime
from functools import reduce
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from placewise.jobs.cities import merge_city_revision
from placewise.jobs.deliveries import (
    open_layer,
    list_merges,
    update_zone_mart,
    upsert_user_mart,
)
from placewise.jobs.friend_updates import update_friend_mart
from placewise.jobs.mart_history import get_changed_keys
from placewise.jobs.rezone import is_backfill_step, rezone_geo_events
from placewise.plans.social import PAIR_KEYS
from placewise.sources import schemas
from placewise.sources.lake import (
    FRIEND_MART,
    LAYER,
    USER_MART,
    ZONE_MART,
    get_mart_tables,
)
from placewise.sources.schemas import STRING
from placewise.sources.scratch import scratch_scope
from placewise.sources.tables import Table

REPORT_SCHEMA = schemas.struct(
    mart=STRING,
    key_1=STRING,
    key_2=STRING,
    change=STRING,
    changed_columns=ArrayType(STRING),
)

_MART_KEYS = {
    USER_MART: ("user_id",),
    ZONE_MART: ("week", "zone_id"),
    FRIEND_MART: PAIR_KEYS,
}


def restate_marts(
    spark: SparkSession,
    events_path: str,
    lines_path: str,
    cities_path: str,
    lake_path: str,
    revision_name: str,
    processed_at: datetime,
    timezones_path: str | None = None,
) -> DataFrame:
    """Merge a city revision, rezone the layer, restate the three marts, and report each changed mart row.

    ``cities_path`` is the stored city table, and ``lake_path`` holds the ``refresh_marts`` output for the log at
    ``events_path``. Only users, periods and pairs with a rezoned event are recomputed. Pending mart updates
    are applied first, so the report reflects only this revision. A rerun with the same
    ``revision_name`` resumes where the job stopped and returns the same report.
    """
    restatement_path = f"{lake_path}/_restatements/{revision_name}"
    layer_path = f"{lake_path}/{LAYER}"
    report = Table(spark, f"{restatement_path}/report", REPORT_SCHEMA)
    if report.has("report"):
        return report.read()

    def update_marts() -> None:
        upsert_user_mart(spark, layer_path, f"{lake_path}/{USER_MART}")
        update_zone_mart(spark, layer_path, f"{lake_path}/{ZONE_MART}")
        update_friend_mart(
            spark,
            events_path,
            layer_path,
            f"{lake_path}/{FRIEND_MART}",
            processed_at=processed_at,
        )

    with scratch_scope(spark):
        update_marts()
        merge_city_revision(
            spark,
            lines_path,
            cities_path,
            f"{restatement_path}/rejected_lines",
            timezones_path,
        )
        rezone_geo_events(spark, cities_path, layer_path, revision_name)
        update_marts()

    merges = list_merges(open_layer(spark, layer_path))
    merge_names = [
        merge.name
        for merge in dropwhile(
            lambda merge: not is_backfill_step(revision_name, merge), merges
        )
    ]
    mart_reports = (
        _build_change_report(name, mart, merge_names)
        for name, mart in get_mart_tables(spark, lake_path).items()
    )
    report.append("report", reduce(DataFrame.union, mart_reports))
    return report.read()


def _build_change_report(
    mart_name: str, mart: Table, merge_names: list[str]
) -> DataFrame:
    key_1, key_2, *_ = *map(col, _MART_KEYS[mart_name]), lit(None)
    columns = (
        lit(mart_name),
        key_1.cast("string"),
        key_2.cast("string"),
        "change",
        "changed_columns",
    )
    return (
        get_changed_keys(mart, merge_names, _MART_KEYS[mart_name])
        .select(*columns)
        .toDF(*REPORT_SCHEMA.names)
    )
