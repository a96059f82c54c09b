"""Streaming jobs produce the same result when input arrives in batches and the job restarts after crashes."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, xxhash64
from placewise.plans import friend_history
from placewise.queries.source import Source
from placewise.sources import schemas
from placewise.streaming.announcements import FriendAnnouncements
from placewise.streaming.counts import HourlyZoneActivity
from placewise.streaming.messages import MessageReactions, UniqueMessages
from placewise.streaming.positions import CityChanges, LastLocations
from placewise.streaming.sessions import UserSessions
from tests.builders import (
    PERTH,
    SYDNEY,
    make_delivery,
    make_df,
    make_message,
    make_subscription,
    write_table,
)
from tests.comparison import assert_meets_specification, assert_same_rows
from tests.crashes import crash_at_move


@pytest.fixture(scope="module")
def source(spark, odd_source) -> Source:
    return Source(spark, odd_source)


def add_log_piece(source: Source, inbox: Path, piece: int) -> None:
    """Write every third log row as one batch, so batches overlap in event time and include late-arriving rows."""
    log = pq.read_table(source.events_path)
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        log.take(list(range(piece, len(log), 3))), inbox / f"{piece}.parquet"
    )


def add_deliveries(source: Source, inbox: Path, piece: int) -> None:
    """Write one batch, partitioned by load date. The three batches contain one, two and one deliveries."""
    deliveries = pq.read_table(source.deliveries_path)
    load_dates = sorted(set(deliveries["load_date"].to_pylist()))
    for load_date in (load_dates[:1], load_dates[1:3], load_dates[3:])[piece]:
        folder = inbox / f"load_date={load_date}"
        folder.mkdir(parents=True)
        pq.write_table(
            deliveries.filter(pc.field("load_date") == load_date).drop_columns(
                "load_date"
            ),
            folder / "events.parquet",
        )


def run_batches_with_crashes(
    job, source: Source, inbox: Path, add_batch, stop_at: list[tuple[str, int]]
):
    """Process three batches. During the second, inject one crash at each (table, file move) in `stop_at`."""
    for batch_index in range(3):
        add_batch(source, inbox, batch_index)
        for table, move in stop_at if batch_index == 1 else []:
            with crash_at_move(move, into=f"/job/{table}/"):
                job.catch_up(str(inbox))
        result = job.catch_up(str(inbox))
    return result


@pytest.mark.parametrize(
    ("name", "job_type", "stop_at"),
    [
        (
            "stream_zone_activity",
            HourlyZoneActivity,
            [("hourly_counts", 3), ("hourly_senders", 3)],
        ),
        ("stream_last_location", LastLocations, [("positions", 2)]),
        ("stream_user_sessions", UserSessions, [("sessions", 3)]),
        (
            "stream_message_reactions",
            MessageReactions,
            [("matches", 2), ("seen", 1), ("seen", 2)],
        ),
    ],
)
def test_event_log_streams_recover_from_crashes(
    spark, source, odd_source, tmp_path, name, job_type, stop_at
):
    zones = [source.zones] if job_type in (HourlyZoneActivity, LastLocations) else []
    job = job_type(spark, str(tmp_path / "job"), *zones)
    assert_meets_specification(
        run_batches_with_crashes(
            job, source, tmp_path / "inbox", add_log_piece, stop_at
        ),
        odd_source,
        name,
    )


@pytest.mark.parametrize(
    ("name", "job_type", "stop_at"),
    [
        ("stream_city_changes", CityChanges, [("notices", 2), ("positions", 2)]),
        (
            "stream_friend_recommendations",
            FriendAnnouncements,
            [("known_pairs", 1), ("messages", 3)],
        ),
    ],
)
def test_streams_bootstrapped_from_history_recover_from_crashes(
    spark, source, odd_source, tmp_path, name, job_type, stop_at
):
    job = job_type(spark, str(tmp_path / "job"), source.zones)
    job.load_history(source.events)
    job.load_history(source.events)
    result = run_batches_with_crashes(
        job, source, tmp_path / "inbox", add_deliveries, stop_at
    )
    assert result.select("load_date").distinct().count() == 4
    assert_meets_specification(result, odd_source, name)
    with pytest.raises(ValueError, match="split a delivery"):
        job.start(str(tmp_path / "inbox"), max_files=1)


def test_message_deduplication_recovers_from_crash(spark, source, odd_source, tmp_path):
    job = UniqueMessages(spark, str(tmp_path / "job"))
    result = run_batches_with_crashes(
        job, source, tmp_path / "inbox", add_deliveries, [("messages", 3)]
    )
    assert_meets_specification(result, odd_source, "stream_unique_messages")


def test_orders_by_load_date_and_rejects_late_deliveries(spark, tmp_path):
    def write_delivery(load_date, mtime):
        rows = make_delivery(load_date, make_message(1, 1, "2022-12-01 10:00:00"))
        os.utime(
            write_table(
                tmp_path / f"inbox/{load_date}.parquet", rows, schemas.DELIVERIES
            ),
            (mtime, mtime),
        )

    job = UniqueMessages(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    write_delivery("2022-12-31", mtime=1000)
    write_delivery("2022-12-30", mtime=2000)
    with pytest.raises(ValueError, match="split a delivery"):
        job.start(inbox, max_files=1)
    assert_same_rows(
        job.catch_up(inbox).selectExpr("string(load_date)"), [("2022-12-30",)]
    )
    write_delivery("2022-12-29", mtime=3000)
    with pytest.raises(
        Exception, match="2022-12-29 came after the delivery of 2022-12-31"
    ):
        job.catch_up(inbox)


def test_recomputes_recommendations_only_for_changed_users(
    spark, source, tmp_path, monkeypatch
):
    positions = {user: (SYDNEY[0] + user // 4 * 0.05, SYDNEY[1]) for user in range(400)}
    history = [
        make_message(user, user, "2022-01-01 10:00:00", point)
        for user, point in positions.items()
    ]
    history += [
        make_subscription(str(user), 7, "2022-01-01 10:00:00") for user in positions
    ]
    location_update = make_delivery(
        "2022-12-30", make_message(1000, 0, "2022-12-29 10:00:00", positions[200])
    )
    calls = []
    original_pairs_involving = friend_history.pairs_involving

    def spy_pairs_involving(points, others, *args):
        calls.append(({row.user for row in points.collect()}, others.count()))
        return original_pairs_involving(points, others, *args)

    monkeypatch.setattr(friend_history, "pairs_involving", spy_pairs_involving)
    job = FriendAnnouncements(spark, str(tmp_path / "job"), source.zones)
    job.load_history(make_df(spark, history, schemas.EVENTS))
    result = job.catch_up(
        write_table(tmp_path / "delivery.parquet", location_update, schemas.DELIVERIES)
    )
    assert_same_rows(
        result.select("user_left", "user_right"),
        [("0", str(user)) for user in range(200, 204)],
    )
    old_and_new_neighbours = 3 + 4
    assert calls == [({"0"}, old_and_new_neighbours)]


def get_bytes_read(spark) -> int:
    """Return the total number of bytes the session has read from the local filesystem."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


@pytest.mark.parametrize(
    "job_type",
    [
        LastLocations,
        CityChanges,
        HourlyZoneActivity,
        UniqueMessages,
        MessageReactions,
        UserSessions,
    ],
)
def test_small_batch_avoids_full_state_scan_and_rewrite(
    spark, source, tmp_path, job_type
):
    def get_state_file_sizes() -> dict[Path, int]:
        return {
            path: path.stat().st_size
            for path in tmp_path.glob("job/**/*.parquet")
            if "_changes" not in path.parts
        }

    zones = (
        [source.zones]
        if job_type in (LastLocations, CityChanges, HourlyZoneActivity)
        else []
    )
    job = job_type(spark, str(tmp_path / "job"), *zones)
    inbox = tmp_path / "inbox"
    event_time = expr(
        "string(TIMESTAMP_NTZ '2022-01-01 00:00:00' + make_dt_interval(int(id % 12 * 30), 0, 0, id % 80000))"
    )
    event = (
        col("event")
        .withField("message_id", xxhash64("id"))
        .withField("message_from", xxhash64("id"))
    )
    template = make_df(
        spark,
        make_delivery("2022-12-30", make_message(0, 0, "2022-01-01", SYDNEY)),
        schemas.DELIVERIES,
    )
    large_batch = template.withColumn("id", explode(sequence(lit(1), lit(200_000))))
    large_batch.withColumn("event", event.withField("datetime", event_time)).drop(
        "id"
    ).write.parquet(str(inbox))
    job.catch_up(str(inbox))

    existing_event = spark.read.parquet(str(inbox)).first().event
    late_message = make_message(
        existing_event.message_id,
        existing_event.message_from,
        existing_event.datetime,
        PERTH,
    )
    write_table(
        inbox / "small.parquet",
        make_delivery("2022-12-31", late_message),
        schemas.DELIVERIES,
    )
    sizes_before = get_state_file_sizes()
    bytes_read_before = get_bytes_read(spark)
    job.start(str(inbox)).awaitTermination()
    bytes_read = get_bytes_read(spark) - bytes_read_before
    bytes_written = sum(
        size
        for path, size in get_state_file_sizes().items()
        if path not in sizes_before
    )
    assert max(bytes_read, bytes_written) < sum(sizes_before.values()) / 2
