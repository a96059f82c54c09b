"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from placewise.operators.zones import MAX_COMPILED_CITIES, Zones
from placewise.plans import friends, geocoding, whereabouts
from placewise.plans.user_mart import user_mart
from placewise.plans.zone_mart import aggregate_weeks_and_months
from placewise.queries.source import Source
from placewise.session import settings
from placewise.sources import schemas, scratch
from placewise.sources.lake import get_geo_table
from tests.builders import make_df

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def source(spark, odd_source) -> Source:
    return Source(spark, odd_source)


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted") -> str:
        with settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_geocoding_has_no_join_shuffle_or_python_udf(source, explain):
    geocoded = source.zones.describe(
        geocoding.geocode_activity(source.events, source.zones)
    )
    assert not re.search("Join|Exchange|Python", explain(geocoded))


def test_filters_are_pushed_down_without_duplicating_geocoding(source, explain):
    plan = explain(
        source.geo_events.filter(
            "city = 'Perth' AND event_type = 'reaction' AND date > '2022-02-01'"
        )
    )
    assert "GreaterThan(date,2022-02-01)" in plan
    assert not re.search("Condition.*COS", plan)


def test_user_mart_pushes_down_filters_and_prunes_columns(source, explain):
    plan = explain(user_mart(source.messages))
    assert "EqualTo(event_type,message)" in plan and "IsNotNull(lat)" in plan
    assert re.findall("ReadSchema: struct<event:struct<(.*?)>", plan) == [
        "message_id:bigint,message_from:bigint,datetime:string,message_ts:string"
    ]
    assert "Join" not in plan


def test_messages_are_shuffled_once_between_deduplication_and_stays(source, explain):
    lines = explain(user_mart(source.messages), "simple").splitlines()
    first_window = max(index for index, line in enumerate(lines) if "Window" in line)
    slice_exchange, dedup_exchange = (
        line for line in lines[first_window:] if "Exchange" in line
    )
    assert "_home" in slice_exchange and "hashpartitioning(message_id" in dedup_exchange


def test_pairs_are_shuffled_once(source, explain):
    plan = explain(friends.recommended_pairs(source.events, source.locations), "simple")
    assert plan[: plan.index("_cube")].count("Exchange") == 1


def test_friend_recommendations_use_equi_joins(source, explain):
    pairs = friends.recommended_pairs(source.events, source.locations)
    assert not re.search("Cartesian|NestedLoop|Python", explain(pairs))


def test_geo_table_read_prunes_partitions(spark, source, explain):
    path, _ = source.store_geo_layer()
    assert re.search(
        r"PartitionFilters: \[.*2022-01-02",
        explain(get_geo_table(spark, path).read(["2022-01-02"])),
    )


def test_generated_code_stays_below_jit_limit(spark, source, explain):
    cities = [
        (n, f"city {n}", n - 40.5, 100.5 + n, None) for n in range(MAX_COMPILED_CITIES)
    ]
    zones = Zones(make_df(spark, cities, schemas.CITIES))
    counts = aggregate_weeks_and_months(geocoding.geo_events(source.events, zones))
    for df in (
        counts,
        geocoding.with_two_nearest_cities(source.events.drop("event"), zones),
    ):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.fixture
def broadcasts_of(spark, capsys, monkeypatch):
    """Return a function that counts the broadcasts planned for a result and its materialized intermediates."""

    def count_broadcasts(build_df) -> int:
        original_store = scratch._store
        monkeypatch.setattr(
            scratch,
            "_store",
            lambda df, *args: df.select("*").explain() or original_store(df, *args),
        )
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        build_df().explain()
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
        return capsys.readouterr().out.count("BroadcastExchange")

    return count_broadcasts


def test_funnel_does_not_broadcast_user_level_data(source, broadcasts_of):
    locations = scratch.materialize(source.locations)
    assert (
        broadcasts_of(lambda: friends.recommendation_funnel(source.events, locations))
        == 0
    )


def test_hotspots_do_not_broadcast_user_level_data(source, broadcasts_of):
    locations = scratch.materialize(source.locations)
    assert broadcasts_of(lambda: whereabouts.user_hotspots(locations)) == 0
