"""Daily refresh of the geocoded layer and all three marts, with retries and idempotent restarts."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from placewise.functions.columns import coalesce_zero
from placewise.functions.times import processing_time
from placewise.jobs.cities import load_zones
from placewise.plans.events import MESSAGE, filter_event_type
from placewise.plans.friends import (
    build_friend_mart,
    get_latest_locations,
    recommended_pairs,
)
from placewise.plans.geocoding import geo_events
from placewise.plans.social import symmetrize_pairs
from placewise.plans.user_mart import user_mart
from placewise.plans.zone_mart import zone_mart
from placewise.sources.events import read_events
from placewise.sources.lake import (
    FRIEND_MART,
    LAYER,
    USER_MART,
    ZONE_MART,
    get_geo_table,
    get_mart_tables,
)
from placewise.sources.scratch import scratch_scope
from placewise.sources.tables import Table

log = logging.getLogger(__name__)


def refresh_marts(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    processed_at: datetime,
    timezones_path: str | None = None,
    retries: int = 2,
    retry_delay_seconds: float = 300,
) -> DataFrame:
    """Rebuild the geocoded layer, then the user, zone and friend marts, under ``output_path``.

    Events are geocoded once and the marts read the stored layer. ``processed_at`` identifies the
    run: a rerun with the same timestamp skips completed outputs. If an output exhausts its
    retries, the run fails and that output's previous version stays readable. Returns
    the row count and a control total for each output.
    """
    run_id = f"refresh-{processing_time(processed_at):%Y%m%dT%H%M%S.%f}"
    events = read_events(spark, events_path)
    zones = load_zones(spark, cities_path, timezones_path)
    outputs: dict[str, DataFrame] = {}

    def publish(name: str, table: Table, builder: Callable[[], DataFrame]) -> DataFrame:
        outputs[name] = _run_with_retries(
            name,
            lambda: replace_once(table, run_id, builder),
            retries,
            retry_delay_seconds,
        )
        return outputs[name]

    layer = publish(
        LAYER,
        get_geo_table(spark, f"{output_path}/{LAYER}"),
        lambda: geo_events(events, zones),
    )
    builders = get_mart_builders(events, layer, processed_at)
    for name, mart in get_mart_tables(spark, output_path).items():
        publish(name, mart, builders[name])
    return _compute_control_totals(outputs)


def get_mart_builders(
    events: DataFrame, layer: DataFrame, processed_at: datetime
) -> dict[str, Callable[[], DataFrame]]:
    """Map each mart name to a function that builds the mart from the event log and geocoded layer."""
    messages = filter_event_type(layer, MESSAGE)
    return {
        USER_MART: lambda: user_mart(messages),
        ZONE_MART: lambda: zone_mart(layer),
        FRIEND_MART: lambda: build_friend_mart(
            recommended_pairs(events, get_latest_locations(messages)), processed_at
        ),
    }


def replace_once(
    table: Table, run_id: str, builder: Callable[[], DataFrame]
) -> DataFrame:
    """Overwrite a table unless ``run_id`` has already been committed to it."""
    if table.has(run_id):
        log.info("%s is already stored by %s", table.folder.uri, run_id)
        return table.read()
    with scratch_scope(table.spark):
        return table.replace(builder(), changes=[run_id])


def _run_with_retries(
    name: str, operation: Callable[[], DataFrame], retries: int, delay_seconds: float
) -> DataFrame:
    for retries_left in range(retries, 0, -1):
        try:
            return operation()
        except Exception:
            log.exception("%s failed; retries left: %d", name, retries_left)
            time.sleep(delay_seconds)
    return operation()


def _compute_control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_output(
        name: str, df: DataFrame, row_count: Column, total: Column
    ) -> DataFrame:
        return df.agg(lit(name), row_count, coalesce_zero(total)).toDF(
            "output_name", "row_count", "control_total"
        )

    totals = {
        LAYER: count_distinct("user_id"),
        USER_MART: F.sum("travel_count"),
        ZONE_MART: F.sum("week_message"),
    }
    summaries = [
        summarize_output(name, outputs[name], count("*"), total)
        for name, total in totals.items()
    ]
    symmetric_pairs = symmetrize_pairs(outputs[FRIEND_MART], "user_id", "partner_id")
    summaries.append(
        summarize_output(
            FRIEND_MART,
            symmetric_pairs,
            expr("count(*) DIV 2"),
            count_distinct("user_id"),
        )
    )
    return reduce(DataFrame.union, summaries)
