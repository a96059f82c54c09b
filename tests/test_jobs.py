"""Test that incremental jobs match a full rebuild, even after failures. Also covers data quality and sampling."""

import math
from collections import Counter
from pathlib import Path

import pytest

from placewise.jobs import cities, deliveries, landing, marts, quality, rezone
from placewise.operators.zones import Zones
from placewise.plans import geocoding, sampling
from placewise.plans.events import flatten_events, with_row_id
from placewise.queries.source import Source
from placewise.session import settings
from placewise.sources import schemas
from placewise.sources.lake import get_geo_table
from placewise.sources.tables import Table
from tests.builders import (
    ADELAIDE,
    PERTH,
    SYDNEY,
    make_delivery,
    make_message,
    make_reaction,
    write_source,
    write_table,
)
from tests.comparison import assert_meets_specification, assert_same_rows, collect_rows
from tests.crashes import crash_at_move

NEAR_SYDNEY = (-33.9, 151.3)
EVENT_LOG = [
    make_message(1, 1, "2022-01-01 10:00:00", SYDNEY),
    make_message(2, 1, "2022-02-01 10:00:00", SYDNEY),
    make_message(3, 2, "2022-01-31 10:00:00", NEAR_SYDNEY),
    make_message(None, None, "2022-02-10 10:00:00", NEAR_SYDNEY),
    make_message(4, 3, "2022-06-15 10:00:00", ADELAIDE),
    make_reaction("3", "2022-02-01 11:00:00", SYDNEY),
]
DELIVERIES = [
    # A late-arriving message splits a long stay, and a duplicate supersedes the only message of a user and of a date.
    make_delivery(
        "2022-12-30",
        make_message(5, 1, "2022-01-15 10:00:00", PERTH),
        make_message(3, 4, "2022-12-29 10:00:00", PERTH),
    ),
    make_delivery(
        "2022-12-31",
        EVENT_LOG[0],
        EVENT_LOG[-1],
        make_message(None, 4, "2022-12-30 10:00:00", SYDNEY),
    ),
]


@pytest.fixture
def source(spark, tmp_path) -> Source:
    revision = ["5;Bondi;-33,9;151,3", "3;New Adelaide;-35;138,625"]
    return Source(
        spark,
        write_source(
            tmp_path / "source",
            EVENT_LOG,
            DELIVERIES[0] + DELIVERIES[1],
            revision=revision,
        ),
    )


@pytest.fixture
def layer(spark, source, tmp_path) -> Path:
    marts.publish_geo_events(
        spark, source.events_path, source.city_file, str(tmp_path / "layer")
    )
    return tmp_path / "layer"


def list_parquet_files(table_path: Path, pattern: str = "date=*") -> set[Path]:
    return set(table_path.glob(f"{pattern}/*.parquet"))


def test_incremental_deliveries_recover_from_crashes(spark, source, layer, tmp_path):
    landing_path, user_mart_path, zone_mart_path = (
        str(tmp_path / name) for name in ("inbox", "users", "zones")
    )
    marts.publish_user_mart(spark, source.events_path, source.city_file, user_mart_path)
    marts.publish_zone_mart(spark, source.events_path, source.city_file, zone_mart_path)
    unaffected_files = list_parquet_files(
        layer, "date=2022-06-15"
    ) | list_parquet_files(layer, "date=2022-01-01")

    for index, delivery in enumerate(DELIVERIES):
        write_table(
            Path(landing_path) / f"{index}.parquet", delivery, schemas.DELIVERIES
        )
        # The second delivery arrives while the first is only partially merged.
        with crash_at_move(
            1, into=["layer/date=2022-12-29", "layer/date=2022-12-30"][index]
        ):
            deliveries.merge_geo_events(
                spark, landing_path, source.city_file, str(layer)
            )
    for job, mart_path in (
        (deliveries.upsert_user_mart, user_mart_path),
        (deliveries.update_zone_mart, zone_mart_path),
    ):
        with crash_at_move(3, into=mart_path):
            job(spark, str(layer), mart_path)
        updated_df = job(spark, str(layer), mart_path)
        assert_meets_specification(updated_df, str(tmp_path / "source"), job.__name__)
        assert (
            job(spark, str(layer), mart_path).filter("change <> 'unchanged'").isEmpty()
        )

    files_before = list_parquet_files(layer)
    merged_df = deliveries.merge_geo_events(
        spark, landing_path, source.city_file, str(layer)
    )
    assert_meets_specification(merged_df, str(tmp_path / "source"), "merge_geo_events")
    assert len(
        unaffected_files
    ) == 2 and unaffected_files < files_before == list_parquet_files(layer)
    merged_load_dates = [
        merge.load_dates
        for merge in deliveries.list_merges(get_geo_table(spark, str(layer)))
    ]
    assert merged_load_dates == [[delivery[0]["load_date"]] for delivery in DELIVERIES]


def test_merge_ingests_late_delivery_file_and_skips_duplicates(
    spark, source, layer, tmp_path
):
    def write_and_merge(landing_dir, **rows_by_file):
        for name, rows in rows_by_file.items():
            write_table(
                tmp_path / landing_dir / f"{name}.parquet", rows, schemas.DELIVERIES
            )
        return deliveries.merge_geo_events(
            spark, str(tmp_path / landing_dir), source.city_file, str(layer)
        )

    write_and_merge("the inbox", first=DELIVERIES[0] + DELIVERIES[1][:1])
    assert_meets_specification(
        write_and_merge("the inbox", late=DELIVERIES[1][1:]),
        str(tmp_path / "source"),
        "merge_geo_events",
    )
    files_before = list_parquet_files(layer)
    write_and_merge("moved", renamed=DELIVERIES[1][1:])
    write_and_merge("exported again", whole=DELIVERIES[1] + DELIVERIES[0])
    assert list_parquet_files(layer) == files_before
    with pytest.raises(ValueError, match="2022-12-31 has changed"):
        write_and_merge("the inbox", late=DELIVERIES[1] * 2)


def test_mart_updates_match_rebuild_after_rezoning(spark, source, layer, tmp_path):
    city_table_path, user_mart_path, zone_mart_path = (
        str(tmp_path / name) for name in ("city_table", "users", "zones")
    )
    marts.publish_user_mart(spark, source.events_path, source.city_file, user_mart_path)
    marts.publish_zone_mart(spark, source.events_path, source.city_file, zone_mart_path)
    cities.publish_cities(spark, source.city_file, city_table_path)
    cities.merge_city_revision(
        spark, source.revision_path, city_table_path, str(tmp_path / "rejected")
    )
    rezone.rezone_geo_events(spark, city_table_path, str(layer), "bondi")
    for update_job, rebuild_job, mart_path in (
        (deliveries.upsert_user_mart, marts.publish_user_mart, user_mart_path),
        (deliveries.update_zone_mart, marts.publish_zone_mart, zone_mart_path),
    ):
        updated_df = update_job(spark, str(layer), mart_path)
        assert not updated_df.filter("change <> 'unchanged'").isEmpty()
        assert_same_rows(
            updated_df.drop("change"),
            rebuild_job(
                spark, source.events_path, city_table_path, f"{mart_path}_rebuilt"
            ),
        )


@pytest.mark.parametrize("move", [2, 3])
def test_interrupted_city_revision_preserves_earlier_revisions(
    spark, source, tmp_path, move
):
    city_table_path = str(tmp_path / "city_table")
    rejected_path = str(tmp_path / "rejected")
    cities.publish_cities(spark, source.city_file, city_table_path)
    cities.merge_city_revision(
        spark, source.revision_path, city_table_path, rejected_path
    )
    next_revision_path = write_table(
        tmp_path / "later.parquet",
        [(1, "6;Darwin;-12,4;130,8")],
        schemas.NUMBERED_LINES,
    )
    with crash_at_move(move, into="city_table"):
        cities.merge_city_revision(
            spark, next_revision_path, city_table_path, rejected_path
        )
    assert cities.load_zones(spark, city_table_path).cities.count() == 5
    expected_names = ["Sydney", "Perth", "New Adelaide", "Outpost", "Bondi", "Darwin"]
    revised_df = cities.merge_city_revision(
        spark, next_revision_path, city_table_path, rejected_path
    )
    assert_same_rows(revised_df.select("id", "city"), enumerate(expected_names, 1))


def test_small_delivery_rewrites_one_user_mart_file(spark, tmp_path):
    event_log = [
        make_message(user_id, user_id, "2022-01-01 10:00:00", SYDNEY)
        for user_id in range(200)
    ]
    source = Source(
        spark,
        write_source(
            tmp_path,
            event_log,
            make_delivery("2022-12-30", make_message(900, 1, "2022-12-29", PERTH)),
        ),
    )
    layer_path = source.store_geo_layer()[0]
    user_mart_path = tmp_path / "users"
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        marts.publish_user_mart(
            spark, source.events_path, source.city_file, str(user_mart_path)
        )
    files_before = list_parquet_files(user_mart_path, ".")
    source.merge_deliveries_into(layer_path)
    changed_df = deliveries.upsert_user_mart(
        spark, layer_path, str(user_mart_path)
    ).filter("change <> 'unchanged'")
    assert_same_rows(
        changed_df.select("user_id", "act_city", "change"), [("1", "Perth", "updated")]
    )
    assert (
        len(files_before) >= 10
        and len(files_before - list_parquet_files(user_mart_path, ".")) == 1
    )


def test_update_fails_when_target_table_is_missing(spark, source, layer, tmp_path):
    with pytest.raises(FileNotFoundError, match="publish it"):
        deliveries.merge_geo_events(
            spark, source.deliveries_path, source.city_file, str(tmp_path / "mistyped")
        )
    with pytest.raises(FileNotFoundError, match="publish it"):
        deliveries.upsert_user_mart(spark, str(layer), str(tmp_path / "mistyped"))


def test_interrupted_backfill_resumes(spark, source, layer, tmp_path):
    city_table_path = str(tmp_path / "city_table")
    cities.publish_cities(spark, source.city_file, city_table_path)
    revised_df = cities.merge_city_revision(
        spark, source.revision_path, city_table_path, str(tmp_path / "rejected")
    )
    with crash_at_move(1, into="layer/date=2022-02-10"):
        rezone.rezone_geo_events(
            spark, city_table_path, str(layer), "bondi", dates_per_step=1
        )
    backfilled_files = list_parquet_files(layer, "date=2022-01-*")

    report_df = rezone.rezone_geo_events(
        spark, city_table_path, str(layer), "bondi", dates_per_step=1
    )
    assert_meets_specification(report_df, str(tmp_path / "source"), "rezone_geo_events")
    expected_df = geocoding.reassign_zones(source.geo_events, Zones(revised_df)).select(
        *schemas.GEO_EVENTS.names
    )
    assert_same_rows(get_geo_table(spark, str(layer)).read(), expected_df)
    assert backfilled_files == list_parquet_files(layer, "date=2022-01-*")


def test_backfill_uses_row_level_update_only_for_interrupted_step(
    spark, source, layer, tmp_path, monkeypatch
):
    city_table_path = str(tmp_path / "city_table")
    cities.publish_cities(spark, source.city_file, city_table_path)
    revised_df = cities.merge_city_revision(
        spark, source.revision_path, city_table_path, str(tmp_path / "rejected")
    )
    update_calls, original_update = [], Table.update

    def spy_update(table, change, **kwargs):
        update_calls.append(change)
        original_update(table, change, **kwargs)

    monkeypatch.setattr(Table, "update", spy_update)
    with crash_at_move(1, into="layer/_changes/merge-"):
        rezone.rezone_geo_events(
            spark, city_table_path, str(layer), "bondi", dates_per_step=1
        )
    assert not update_calls

    rezone.rezone_geo_events(
        spark, city_table_path, str(layer), "bondi", dates_per_step=1
    )
    interrupted_merge, *later_merges = deliveries.list_merges(
        get_geo_table(spark, str(layer))
    )
    assert later_merges and update_calls == [interrupted_merge.name]
    expected_df = geocoding.reassign_zones(source.geo_events, Zones(revised_df)).select(
        *schemas.GEO_EVENTS.names
    )
    assert_same_rows(get_geo_table(spark, str(layer)).read(), expected_df)


def test_city_revision_is_idempotent(spark, odd_source, tmp_path):
    source = Source(spark, odd_source)
    city_table_path = str(tmp_path / "cities")
    rejected_path = str(tmp_path / "rejected")
    cities.publish_cities(spark, source.city_file, city_table_path)
    first_run_rows = collect_rows(
        cities.merge_city_revision(
            spark, source.revision_path, city_table_path, rejected_path
        )
    )
    second_run_df = cities.merge_city_revision(
        spark, source.revision_path, city_table_path, rejected_path
    )
    assert_same_rows(
        second_run_df, [(*city[:-1], "unchanged") for city in first_run_rows]
    )
    expected_reasons = [
        "blank_line",
        *["not_four_fields"] * 2,
        *["bad_id"] * 2,
        "no_name",
        "coordinates_out_of_range",
    ]
    assert_same_rows(
        spark.read.parquet(rejected_path).drop("line"), enumerate(expected_reasons, 9)
    )


def test_reconciliation_reports_mismatched_dates(spark, source, layer):
    (layer / "date=2022-06-15").rename(layer / "date=2022-06-16")
    with pytest.raises(quality.ReconciliationError, match="on 2022-06-15, 2022-06-16$"):
        quality.reconcile_geo_events(
            spark, source.events_path, source.city_file, str(layer)
        )


def test_union_of_clean_and_quarantined_rows_matches_input(spark, odd_source, tmp_path):
    source = Source(spark, odd_source)
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    quality.validate_events(spark, source.events_path, clean_path, quarantine_path)
    assert_same_rows(
        spark.read.parquet(clean_path).union(
            spark.read.parquet(quarantine_path).drop("rules")
        ),
        source.events,
    )
    assert quality.validate_events(
        spark, clean_path, f"{clean_path}2", f"{quarantine_path}2"
    ).isEmpty()


def test_row_ids_distinguish_duplicate_rows(spark, odd_source):
    events_df = Source(spark, odd_source).events
    assert (
        with_row_id(events_df).distinct().count()
        == events_df.count()
        > events_df.distinct().count()
    )


def test_event_sample_is_deterministic_and_valid_mart_input(
    spark, odd_source, tmp_path
):
    source = Source(spark, odd_source)

    def count_row_occurrences(events_df):
        return Counter(map(repr, collect_rows(flatten_events(events_df))))

    sample_counts, same_seed_counts, other_seed_counts = (
        count_row_occurrences(
            landing.sample_events(
                spark, source.events_path, str(tmp_path / "sample"), 0.2, seed
            )
        )
        for seed in (1, 1, 2)
    )
    source_counts = count_row_occurrences(source.events)
    assert (
        sample_counts == same_seed_counts != other_seed_counts
        and sample_counts <= source_counts
    )
    assert abs(sample_counts.total() - 0.2 * source_counts.total()) < 1.5 * math.sqrt(
        source_counts.total()
    )
    mart_df = marts.publish_zone_mart(
        spark, str(tmp_path / "sample"), source.city_file, str(tmp_path / "mart")
    )
    assert mart_df.count() > 0


def test_user_sample_keeps_full_histories_regardless_of_partitioning(spark, tables):
    events_df = Source(spark, tables("0.01")).events
    all_users = set(collect_rows(sampling.events_per_user(events_df).dropna()))
    sampled_users = set(
        collect_rows(sampling.events_per_user(sampling.sample_users(events_df)))
    )
    assert sampled_users < all_users and abs(
        len(sampled_users) - len(all_users) / 10
    ) < 1.5 * math.sqrt(len(all_users))
    assert_same_rows(
        sampling.events_per_user(sampling.sample_users(events_df.repartition(5))),
        sampled_users,
    )
    assert (
        set(
            collect_rows(
                sampling.events_per_user(sampling.sample_users(events_df, seed=1))
            )
        )
        != sampled_users
    )
