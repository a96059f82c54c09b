"""Tests for readers, the shared scratch folder and table crash recovery."""

import itertools
import logging
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from placewise.jobs.cities import load_cities
from placewise.jobs.landing import land_events
from placewise.session import settings
from placewise.sources import schemas
from placewise.sources.events import SchemaError, read_events
from placewise.sources.scratch import (
    IterationState,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from placewise.sources.tables import Table, partition_by_column
from tests.builders import SYDNEY, make_df, make_message, write_table
from tests.comparison import assert_same_rows, collect_rows
from tests.crashes import crash_at_move

EVENT_LOG = [
    make_message(day, 7, f"2022-03-0{day} 10:00:00", SYDNEY) for day in (1, 2, 2, 3)
]
ITEMS = schemas.struct(shelf=schemas.STRING, item=schemas.LONG)


def test_landing_is_idempotent(spark, tmp_path):
    source = write_table(tmp_path / "log.parquet", EVENT_LOG, schemas.EVENTS)
    for _ in range(2):
        landed = land_events(spark, source, str(tmp_path / "raw"))
    assert_same_rows(landed, read_events(spark, source))
    assert spark.read.parquet(str(tmp_path / "raw")).count() == len(EVENT_LOG)


def test_date_range_reads_only_matching_partitions(spark, tmp_path):
    land_events(
        spark,
        write_table(tmp_path / "log.parquet", EVENT_LOG, schemas.EVENTS),
        str(tmp_path / "raw"),
    )
    for file in tmp_path.glob("raw/date=2022-03-0[13]/*.parquet"):
        file.write_text("corrupted on purpose for this test")
    events = read_events(
        spark, str(tmp_path / "raw"), since=date(2022, 3, 2), until=date(2022, 3, 2)
    )
    assert (
        collect_rows(events.select("event.message_id", "date"))
        == [(2, date(2022, 3, 2))] * 2
    )


def test_schema_error_lists_missing_and_incompatible_fields(spark, tmp_path):
    changes = {"event": col("event").dropFields("message_to"), "lat": array("lat")}
    make_df(spark, EVENT_LOG, schemas.EVENTS).withColumns(changes).write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(
        SchemaError, match="event.message_to is missing; lat is array<double>"
    ):
        read_events(spark, str(tmp_path / "log"))


def test_compatible_types_are_cast_to_declared_schema(spark, tmp_path):
    payload = col("event").withField("message_from", lit("7"))
    payload = payload.withField("datetime", lit(datetime(2022, 3, 1, 10, tzinfo=UTC)))
    expected = make_df(spark, EVENT_LOG[:1], schemas.EVENTS)
    expected.withColumns(
        {"event": payload, "lat": col("lat").cast("float")}
    ).write.parquet(str(tmp_path / "log"))
    assert_same_rows(read_events(spark, str(tmp_path / "log")), expected)


def test_load_cities_uses_built_in_time_zones_and_logs_rejected_rows(
    spark, tmp_path, caplog
):
    lines = [
        "id;city;lat;lng",
        "1;Hobart;-42,88;147,33",
        "2;Darwin; -12.4;130,8",
        "3;Lost;;1",
        "4;Far;95;1",
    ]
    (tmp_path / "cities.csv").write_text(
        "\n".join([*lines, "x;Unnumbered;1;1", "1;Hobart again;1;1"])
    )
    with caplog.at_level(logging.WARNING, "placewise"):
        cities = load_cities(spark, str(tmp_path / "cities.csv"))
    assert_same_rows(
        cities,
        [
            (1, "Hobart", -42.88, 147.33, "Australia/Sydney"),
            (2, "Darwin", -12.4, 130.8, None),
        ],
    )
    reasons = [record.getMessage().rpartition(" ")[2] for record in caplog.records]
    assert reasons == [
        "unreadable_coordinates",
        "coordinates_out_of_range",
        "bad_id",
        "repeated_id",
    ]


def test_settings_are_restored_on_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionNum": "5",
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    def make_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(make_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session({}))


def test_scratch_space_is_freed(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scope_folder = create_scratch_folder(spark, "probe").parent
        state = IterationState(spark.range(3), total=F.sum("id"))
        state.advance(state.rows.selectExpr("id + 1 AS id"))
        assert (state.totals, len(scope_folder.names())) == ({"total": 6}, 1)
    assert not scope_folder.exists()
    assert outer_df.count() == 3


@pytest.fixture(
    params=[None, partition_by_column("shelf")], ids=["plain", "partitioned"]
)
def stocked(request, spark, tmp_path):
    """Return a factory that creates a new table with three rows."""
    table_ids = itertools.count()

    def make_table() -> Table:
        table = Table(
            spark, str(tmp_path / f"items{next(table_ids)}"), ITEMS, request.param
        )
        table.replace(make_df(spark, [("a", 1), ("a", 2), ("b", 3)], ITEMS).coalesce(1))
        return table

    return make_table


def test_failed_write_leaves_table_readable(spark, stocked):
    table = stocked()
    failing_df = spark.range(4).selectExpr(
        "'a' AS shelf", "if(id = 3, raise_error('boom'), id) AS item"
    )
    for write in (table.replace, lambda df: table.append("more", df)):
        with pytest.raises(Exception, match="boom"):
            write(failing_df)
        assert table.read().count() == 3
    assert not table.has("more")


@pytest.mark.parametrize("move", [1, 2, 3])
def test_interrupted_replace_preserves_previous_rows(spark, stocked, move):
    table = stocked()
    replacement_df = make_df(spark, [("c", 4)], ITEMS)
    with crash_at_move(move):
        table.replace(replacement_df)
    assert table.read().count() == 3
    assert spark.read.parquet(table.reopen().folder.uri).count() == 3
    assert_same_rows(table.replace(replacement_df), [("c", 4)])


def test_reading_missing_table_raises(stocked):
    table = stocked()
    table.folder.move_to(table.folder.parent / "elsewhere")
    with pytest.raises(FileNotFoundError, match="is gone"):
        table.read()


def test_append_is_idempotent(spark, stocked):
    table = stocked()
    for _ in range(2):
        table.append("more", make_df(spark, [("a", 1), ("c", 4)], ITEMS))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("c", 4)])


def test_interrupted_update_can_be_retried(spark, stocked):
    added = make_df(spark, [("a", 5), ("c", 4)], ITEMS)
    removed = make_df(spark, [("b", 3)], ITEMS)
    for move in (1, 2, 3, 4):
        table = stocked()
        with crash_at_move(move):
            table.update("swap", added, removed)
        table.update("swap", added, removed)
        assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 5), ("c", 4)])


def test_replace_retains_old_data_files(spark, stocked, tmp_path: Path):
    table = stocked()
    old_files = {file.name for file in tmp_path.rglob("*.parquet")}
    assert table.replace(make_df(spark, [], ITEMS)).count() == 0
    assert old_files <= {file.name for file in tmp_path.rglob("*.parquet")}
    assert sorted(spark.read.parquet(table.folder.uri).columns) == sorted(ITEMS.names)
    table.append("refill", make_df(spark, [("c", 4)], ITEMS))
    assert_same_rows(table.read(), [("c", 4)])
