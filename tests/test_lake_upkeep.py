"""Test that friend mart updates, restatements and erasures match a full rebuild, even after a crash."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from placewise.jobs import (
    cities,
    deliveries,
    friend_updates,
    marts,
    refresh,
    restatement,
    retention,
)
from placewise.plans import retention as retention_plans
from placewise.plans.geocoding import geo_events
from placewise.plans.social import PAIR_KEYS
from placewise.queries.source import PROCESSED_AT, UPDATED_AT, Source
from placewise.sources import schemas
from placewise.sources.events import read_events
from placewise.sources.files import resolve_location
from placewise.sources.lake import (
    FRIEND_MART,
    LAYER,
    USER_MART,
    get_geo_table,
    get_mart_tables,
)
from placewise.sources.scratch import create_scratch_folder
from tests.builders import (
    ADELAIDE,
    PERTH,
    SYDNEY,
    make_delivery,
    event,
    make_message,
    make_reaction,
    make_subscription,
    write_source,
    write_table,
)
from tests.comparison import assert_meets_specification, assert_same_rows, collect_rows
from tests.crashes import crash_at_move

BONDI = (-33.9, 151.3)
OLD = "2022-01-10 10:00:00"
RECENT = "2022-12-01 10:00:00"
NEW = "2022-12-29 10:00:00"


def make_resident_events(position, *user_ids, channel=7):
    """Build one message and one subscription per user, using the user ID as the message ID."""
    messages = [
        make_message(user_id, user_id, RECENT, position) for user_id in user_ids
    ]
    return messages + [
        make_subscription(str(user_id), channel, RECENT) for user_id in user_ids
    ]


def assert_marts_match_rebuild(spark, lake_path, events_df, layer_df):
    builders = refresh.get_mart_builders(events_df, layer_df, PROCESSED_AT)
    for name, mart in get_mart_tables(spark, lake_path).items():
        assert_same_rows(mart.read(), builders[name]())


def test_friend_mart_applies_deliveries_and_recomputes_only_changed_users(
    spark, tmp_path, monkeypatch
):
    event_log = (
        make_resident_events(SYDNEY, 1, 2, 3)
        + make_resident_events(PERTH, 4, 5)
        + make_resident_events(BONDI, 6, 7)
        + make_resident_events(BONDI, 8, channel=9)
    )
    event_log[2] = make_message(3, 3, RECENT, (SYDNEY[0] + 0.001, SYDNEY[1]))
    daily_deliveries = [
        # A message without coordinates excludes pair (1, 2), a duplicate supersedes user 3's message, and user 6 is unaffected.
        make_delivery(
            "2022-12-30",
            make_message(20, 2, OLD, to=1),
            make_message(3, 9, OLD, SYDNEY),
            make_message(21, 6, OLD, PERTH),
        ),
        # Users 4 and 5 move to the same city, and user 8 joins the channel that user 7 already subscribes to.
        make_delivery(
            "2022-12-31",
            make_message(22, 4, NEW, ADELAIDE),
            make_message(23, 5, NEW, ADELAIDE),
        )
        + make_delivery(
            "2022-12-31", make_subscription("8", 7, NEW), make_subscription("7", 7, NEW)
        ),
    ]
    source = Source(
        spark,
        write_source(
            tmp_path / "source", event_log, daily_deliveries[0] + daily_deliveries[1]
        ),
    )
    layer_path, mart_path, landing_path = (
        str(tmp_path / name) for name in ("layer", "friends", "inbox")
    )
    inputs = (spark, source.events_path, source.city_file)
    marts.publish_geo_events(*inputs, layer_path, source.timezones_path)
    marts.publish_friend_recommendations(
        *inputs, mart_path, source.timezones_path, processed_at=PROCESSED_AT
    )
    recomputed_users = []
    original_recommended_for = friend_updates.recommended_for

    def spy_recommended_for(target_users_df, *args):
        recomputed_users.append(
            sorted(
                user_id
                for (user_id,) in collect_rows(target_users_df.select("user_id"))
            )
        )
        return original_recommended_for(target_users_df, *args)

    def run_update(processed_at=UPDATED_AT):
        return friend_updates.update_friend_mart(
            spark, source.events_path, layer_path, mart_path, processed_at=processed_at
        )

    monkeypatch.setattr(friend_updates, "recommended_for", spy_recommended_for)
    for index, (delivery, crash_target) in enumerate(
        zip(daily_deliveries, ("friends/part-", "ties/part-"))
    ):
        write_table(
            Path(landing_path) / f"{index}.parquet", delivery, schemas.DELIVERIES
        )
        deliveries.merge_geo_events(
            spark, landing_path, source.city_file, layer_path, source.timezones_path
        )
        with crash_at_move(1, into=crash_target):
            run_update()
    updated_df = run_update()
    assert_meets_specification(
        updated_df, str(tmp_path / "source"), "update_friend_mart"
    )
    expected = [
        ("4", "5", "updated"),
        ("6", "7", "unchanged"),
        ("6", "8", "inserted"),
        ("7", "8", "inserted"),
    ]
    assert_same_rows(updated_df.select(*PAIR_KEYS, "change"), expected)
    # User 3 no longer has a position, so no pairs are computed for them.
    assert recomputed_users == [["9"], ["4", "5", "8"]]

    files_before = set(Path(mart_path).glob("*.parquet"))
    assert (
        run_update().filter("change <> 'unchanged'").isEmpty()
        and set(Path(mart_path).glob("*.parquet")) == files_before
    )
    later_run_df = run_update(datetime(2023, 7, 1, tzinfo=UTC)).filter(
        "user_left = '4'"
    )
    assert collect_rows(later_run_df) == [
        ("4", "5", datetime(2023, 7, 1), 3, datetime(2023, 7, 1, 9, 30), "unchanged")
    ]


def test_resumed_restatement_reports_all_changes_and_allows_later_updates(
    spark, tmp_path
):
    event_log = (
        make_resident_events(BONDI, 1, 2)
        + make_resident_events(PERTH, 3, 4)
        + [make_message(5, None, RECENT, ADELAIDE)]
    )
    revision = ["5;Bondi;-33,9;151,3", "3;New Adelaide;-35;138,625"]
    later_delivery = make_delivery("2022-12-30", make_message(6, 3, NEW, BONDI))
    source = Source(
        spark,
        write_source(tmp_path / "source", event_log, later_delivery, revision=revision),
    )
    lake_path = str(tmp_path / "lake")
    city_table_path = str(tmp_path / "cities")
    cities.publish_cities(
        spark, source.city_file, city_table_path, source.timezones_path
    )
    refresh.refresh_marts(
        spark, source.events_path, city_table_path, lake_path, PROCESSED_AT, retries=0
    )

    def run_restatement():
        paths = (source.events_path, source.revision_path, city_table_path, lake_path)
        return restatement.restate_marts(
            spark, *paths, "bondi", PROCESSED_AT, source.timezones_path
        )

    with crash_at_move(1, into="zone_mart/part-"):
        run_restatement()
    changed_columns = [
        "act_city",
        "act_timezone",
        "home_city",
        "travel_array",
        "local_time",
    ]
    expected = [
        ("user_mart", "1", None, "updated", changed_columns),
        ("user_mart", "2", None, "updated", changed_columns),
        ("user_mart", None, None, "updated", ["act_city", "act_timezone"]),
        ("zone_mart", "2022-W48", "1", "deleted", []),
        ("zone_mart", "2022-W48", "5", "inserted", []),
        ("friend_recommendations", "1", "2", "updated", ["zone_id", "local_time"]),
    ]
    assert_same_rows(run_restatement(), expected)
    assert_same_rows(run_restatement(), expected)
    assert_marts_match_rebuild(
        spark,
        lake_path,
        source.events,
        get_geo_table(spark, f"{lake_path}/{LAYER}").read(),
    )

    deliveries.merge_geo_events(
        spark, source.deliveries_path, city_table_path, f"{lake_path}/{LAYER}"
    )
    changed_df = deliveries.upsert_user_mart(
        spark, f"{lake_path}/{LAYER}", f"{lake_path}/{USER_MART}"
    ).filter("change = 'updated'")
    assert collect_rows(changed_df.select("user_id", "travel_array")) == [
        ("3", ["Perth", "Bondi"])
    ]


def test_resumed_erasure_matches_rebuild_and_lists_all_superseded_copies(
    spark, tmp_path
):
    event_log = [
        # User 77 was last active 181 days before the run, and user 2 exactly 180 days before.
        make_message(1, 77, "2022-07-01 10:00:00", SYDNEY),
        event("reaction", OLD, PERTH, message_from=77, reaction_from="3"),
        make_message(2, 2, "2022-07-02 10:00:00", PERTH, to=77),
        make_message(1, 3, RECENT, BONDI),
        make_reaction("3", OLD, PERTH),
        make_message(4, None, OLD, PERTH),
    ]
    source = Source(spark, write_source(tmp_path, event_log))
    scratch_dir = create_scratch_folder(spark, "retention")
    raw_path = (scratch_dir / "events").uri
    lake_path = (scratch_dir / "lake").uri
    local_root = Path(scratch_dir.uri.removeprefix("file:"))
    source.events.withColumn("device", lit("phone")).write.partitionBy("date").parquet(
        raw_path
    )
    refresh.refresh_marts(
        spark,
        raw_path,
        source.city_file,
        lake_path,
        PROCESSED_AT,
        source.timezones_path,
        retries=0,
    )
    unaffected_files = set(local_root.glob("**/date=2022-07-02/*.parquet"))

    def run_erasure():
        options = {
            "timezones_path": source.timezones_path,
            "processed_at": PROCESSED_AT,
        }
        return retention.erase_dormant_users(
            spark, raw_path, source.city_file, lake_path, date(2022, 12, 29), **options
        )

    for crash_target in (f"{scratch_dir.name}/events/date=", f"{LAYER}/date="):
        with crash_at_move(1, into=crash_target):
            run_erasure()
    dates = [date(2022, 1, 10), date(2022, 7, 1), date(2022, 7, 2), date(2022, 12, 1)]
    expected_counts = [(1, 2, 1, 2), (1, 0, 1, 0), (0, 1, 0, 1), (0, 1, 0, 1)]
    assert_same_rows(
        run_erasure(), [(day, *row) for day, row in zip(dates, expected_counts)]
    )
    remaining_df = read_events(spark, raw_path)
    layer_df = get_geo_table(spark, f"{lake_path}/{LAYER}").read()
    assert_same_rows(layer_df, geo_events(remaining_df, source.zones))
    assert_marts_match_rebuild(spark, lake_path, remaining_df, layer_df)
    assert (
        collect_rows(spark.read.parquet(raw_path).select("device")) == [("phone",)] * 4
    )
    assert (
        len(unaffected_files) == 2
        and set(local_root.glob("**/date=2022-07-02/*.parquet")) == unaffected_files
    )

    def count_files_with_erased_user():
        file_contents = (
            str(pq.ParquetFile(file).read().to_pylist())
            for file in local_root.glob("**/*.parquet")
        )
        return sum(
            "'77'" in text or "'message_from': 77" in text for text in file_contents
        )

    assert count_files_with_erased_user() > 0
    for folder in retention.find_superseded_copies(spark, raw_path, lake_path):
        scratch_dir.remove_part(folder)
    assert count_files_with_erased_user() == 0
    assert collect_rows(
        run_erasure().agg(F.sum("erased_rows"), F.sum("kept_rows"))
    ) == [(0, 4)]


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["in place", "shuffled"])
def test_erasure_recomputes_only_affected_users(
    spark, tmp_path, monkeypatch, max_broadcast
):
    event_log = (
        make_resident_events(SYDNEY, 1, 2)
        + make_resident_events(BONDI, 3)
        + make_resident_events(PERTH, 4, 5, 6)
    )
    event_log += [
        # Once this message is erased, deduplication keeps user 4's duplicate, moving them from Perth to Bondi.
        make_message(10, 77, OLD, SYDNEY),
        make_message(10, 4, NEW, BONDI),
        make_subscription("77", 7, OLD),
        # User 8's only subscription and a message without a sender are also attributed to user 77.
        make_message(8, 8, RECENT, SYDNEY),
        event(
            "subscription",
            OLD,
            PERTH,
            message_from=77,
            user="8",
            subscription_channel=7,
        ),
        event("message", OLD, PERTH, message_id=11, user="77"),
    ]
    source = Source(spark, write_source(tmp_path, event_log))
    raw_path = str(tmp_path / "log")
    lake_path = str(tmp_path / "lake")
    source.events.write.partitionBy("date").parquet(raw_path)
    refresh.refresh_marts(
        spark,
        raw_path,
        source.city_file,
        lake_path,
        UPDATED_AT,
        source.timezones_path,
        retries=0,
    )
    recomputed_users = set()
    original_user_mart = retention_plans.user_mart

    def spy_user_mart(messages_df):
        recomputed_users.update(collect_rows(messages_df.select("user_id")))
        return original_user_mart(messages_df)

    monkeypatch.setattr(retention_plans, "user_mart", spy_user_mart)
    monkeypatch.setattr(retention, "_MAX_BROADCAST_KEYS", max_broadcast)
    options = {"timezones_path": source.timezones_path, "processed_at": PROCESSED_AT}
    retention.erase_dormant_users(
        spark, raw_path, source.city_file, lake_path, date(2022, 12, 29), **options
    )
    assert recomputed_users == {("4",), ("8",)}
    remaining_df = read_events(spark, raw_path)
    layer_df = get_geo_table(spark, f"{lake_path}/{LAYER}").read()
    assert_same_rows(layer_df, geo_events(remaining_df, source.zones))
    assert_marts_match_rebuild(spark, lake_path, remaining_df, layer_df)
    assert_same_rows(
        get_mart_tables(spark, lake_path)[FRIEND_MART].read().select(*PAIR_KEYS),
        [("1", "2"), ("3", "4"), ("5", "6")],
    )


def test_erasure_rejects_event_log_not_partitioned_by_date(spark, tmp_path):
    source = Source(spark, write_source(tmp_path, make_resident_events(SYDNEY, 1)))
    source.events.write.parquet(str(tmp_path / "log"))
    with pytest.raises(ValueError, match="date folders"):
        retention.erase_dormant_users(
            spark,
            str(tmp_path / "log"),
            source.city_file,
            str(tmp_path),
            date(2024, 1, 1),
        )


def test_scratch_folder_rejects_deleting_external_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="does not lie in"):
        create_scratch_folder(spark, "own").remove_part(
            resolve_location(spark, str(tmp_path))
        )
    assert tmp_path.exists()
