"""Models outperform simple baselines on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from placewise.models.forecast import forecast, forecast_held_out_days
from placewise.models.new_contacts import predict_new_contacts
from placewise.models.next_city import predict_held_out_moves
from placewise.queries import predictions, users
from placewise.queries.source import CUTOFF, Source
from tests.builders import (
    PERTH,
    SYDNEY,
    make_df,
    make_message,
    make_subscription,
    write_source,
)
from tests.comparison import assert_same_rows, haversine_km, run_specification


def test_new_contacts_are_ranked_above_other_pairs(spark, tables):
    scored = predictions.predict_new_contacts(spark, tables("0.1")).toPandas()
    positives, negatives = (
        scored.score[scored.connected == label].to_numpy() for label in (True, False)
    )
    assert scored.score.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() > 0.65


def test_new_contact_scores_do_not_leak_future_events(spark, odd_source):
    source = Source(spark, odd_source)
    scored = predictions.predict_new_contacts(spark, odd_source)
    unconnected_pairs = run_specification(odd_source, "past_strangers")
    expected = [
        (row["user_left"], row["user_right"], row["connected"])
        for row in unconnected_pairs
    ]
    assert_same_rows(scored.drop("score"), expected)
    scored_from_history = predict_new_contacts(
        source.events.where(col("date") < CUTOFF), source.zones, CUTOFF
    )
    assert_same_rows(scored_from_history.drop("connected"), scored.drop("connected"))


def test_channel_recommendations_beat_popularity_baseline(spark, tables):
    subscriptions, held_out = defaultdict(set), set()
    for row in run_specification(tables("0.01"), "log_rows"):
        if row["event_type"] == "subscription" and None not in (
            row["user_id"],
            row["channel_id"],
        ):
            if row["date"] < CUTOFF:
                subscriptions[row["user_id"]].add(row["channel_id"])
            else:
                held_out.add((row["user_id"], row["channel_id"]))
    subscriber_counts = Counter(
        channel for channels in subscriptions.values() for channel in channels
    )
    by_popularity = sorted(
        subscriber_counts, key=lambda channel: (-subscriber_counts[channel], channel)
    )
    baseline = {
        (user, channel)
        for user in subscriptions
        for channel in [c for c in by_popularity if c not in subscriptions[user]][:10]
    }

    rows = sorted(predictions.recommend_channels(spark, tables("0.01")).collect())
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(subscriptions) for rank in range(1, 11)
    ]
    assert all(
        row.channel_id in subscriber_counts.keys() - subscriptions[row.user_id]
        for row in rows
    )
    assert all(
        row.score >= next_row.score
        for row, next_row in zip(rows, rows[1:])
        if next_row.rank > 1
    )
    assert len({(row.user_id, row.channel_id) for row in rows} & held_out) > 1.4 * len(
        baseline & held_out
    )


def test_channel_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = np.random.default_rng(0)
    subscriptions = {
        str(user): {"0", *map(str, rng.integers(1, 60, 1 + user % 25))}
        for user in range(90)
    }
    subscribers = {
        channel: {user for user in subscriptions if channel in subscriptions[user]}
        for channel in set().union(*subscriptions.values())
    }
    expected = []
    for user, user_channels in subscriptions.items():
        scores = {
            channel: max(
                max(len(users & subscribers[c]) - 1, 0) / (len(subscribers[c]) + 20)
                for c in user_channels
            )
            + len(users) / len(subscriptions) * 0.05
            for channel, users in subscribers.items()
            if channel not in user_channels
        }
        top_channels = sorted(scores, key=lambda channel: (-scores[channel], channel))[
            :10
        ]
        expected += [
            (user, rank, channel, scores[channel])
            for rank, channel in enumerate(top_channels, 1)
        ]
    log = [
        make_subscription(user, int(channel), "2022-01-01 10:00:00")
        for user in subscriptions
        for channel in subscriptions[user]
    ]
    assert_same_rows(
        predictions.recommend_channels(spark, write_source(tmp_path, log)), expected
    )


def test_recommends_all_unsubscribed_channels_in_small_catalog(spark, tmp_path):
    subscriptions = [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 3),
        ("c", None),
        (None, 4),
    ]
    source = write_source(
        tmp_path,
        [
            make_subscription(user, channel, "2022-01-01 10:00:00")
            for user, channel in subscriptions
        ],
    )
    assert_same_rows(
        predictions.recommend_channels(spark, source).drop("score"),
        [("a", 1, "2"), ("a", 2, "3")],
    )


def test_next_city_beats_most_common_move_baseline(spark, tables):
    stays = sorted(
        run_specification(tables("0.01"), "user_stays"),
        key=lambda stay: stay["trip_id"],
    )
    held_out = {stay["user_id"]: stay for stay in stays if stay["trip_id"] >= 2}
    move_counts = Counter(
        (stay["previous_city"], stay["city"])
        for stay in stays
        if stay is not held_out.get(stay["user_id"])
    )
    baseline = dict(move for move, _ in reversed(move_counts.most_common()))

    rows = predictions.predict_next_city(spark, tables("0.01")).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(user, s["previous_city"], s["city"]) for user, s in held_out.items()],
    )
    assert all(row.predicted_city not in (None, row.from_city) for row in rows)
    correct_count = sum(row.predicted_city == row.actual_city for row in rows)
    assert correct_count - sum(
        baseline.get(row.from_city) == row.actual_city for row in rows
    ) > 0.3 * len(rows)


def test_next_city_does_not_leak_held_out_stay(spark):
    stays = [
        ("1", 0, "a", None, 1),
        ("1", 1, "b", "a", 1),
        ("1", 2, "c", "b", 900),
        ("2", 0, "c", None, 5),
    ]
    schema = "user_id string, trip_id long, city string, previous_city string, msg_count long"
    assert_same_rows(
        predict_held_out_moves(make_df(spark, stays, schema)), [("1", "b", "c", "a")]
    )


def test_forecast_beats_trailing_mean_and_seasonal_naive_baselines(spark, tables):
    counts = Counter(
        (row["zone_id"], row["date"])
        for row in run_specification(tables("0.01"), "geocode_messages")
    )
    start = max(day for _, day in counts) - timedelta(27)
    rows = predictions.forecast_zone_activity(spark, tables("0.01")).collect()
    assert len(rows) == 28 * len({zone for zone, day in counts if day < start})
    errors = np.zeros(3)
    for day, zone, messages, predicted in rows:
        assert messages == counts[zone, day] and 0 <= predicted < math.inf
        history = [counts[zone, start - timedelta(lag)] for lag in range(28, 0, -1)]
        errors += np.abs(
            np.array(
                [predicted, np.mean(history), history[-7:][(day - start).days % 7]]
            )
            - messages
        )
    assert errors[0] < errors[1:].min()


def test_forecast_learns_weekly_seasonality_and_ignores_held_out_days(spark):
    days = [date(2022, 1, 3) + timedelta(offset) for offset in range(84)]
    seasonal_counts = {day: (4, 4, 4, 4, 4, 9, 0)[day.weekday()] for day in days}
    messages = [
        (day, 1)
        for day in days
        for _ in range(seasonal_counts[day] if day < days[56] else 50)
    ] + [(days[-1], 2)]
    result = forecast_held_out_days(
        make_df(spark, messages, "date date, zone_id long")
    ).collect()
    assert {row.date: row.forecast for row in result} == pytest.approx(
        {day: seasonal_counts[day] for day in days[56:]}, rel=0.02
    )


def test_forecast_trains_on_full_history(spark):
    def forecast_first_day(oldest_count):
        rows = [
            (
                date(2022, 1, 1) + timedelta(offset),
                1,
                oldest_count if offset < 100 else 100,
            )
            for offset in range(365)
        ]
        daily_counts = make_df(spark, rows, "date date, zone_id long, messages long")
        return forecast(daily_counts, date(2023, 1, 1), 1).first().forecast

    assert forecast_first_day(10) > forecast_first_day(100) == pytest.approx(100)


def test_segment_inertia_is_close_to_reference_kmeans(spark, tables):
    rows = predictions.segment_users(spark, tables("0.01")).collect()
    expected = [
        tuple(row.values())
        for row in run_specification(tables("0.01"), "hourly_profiles")
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    profiles = np.array([row.profile for row in rows])
    rng = np.random.default_rng(0)

    def compute_inertia(labels):
        return sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans():
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(30):
            labels = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert {row.segment for row in rows} == {0, 1, 2, 3}
    assert compute_inertia(np.array([row.segment for row in rows])) < 1.1 * min(
        compute_inertia(run_kmeans()) for _ in range(30)
    )


@pytest.mark.parametrize("users_count", [0, 1, 3])
def test_segmentation_handles_too_few_distinct_profiles(spark, tmp_path, users_count):
    log = [
        make_message(n, n // 10, "2022-01-01 10:00:00", SYDNEY)
        for n in range(10 * users_count)
    ]
    segments = predictions.segment_users(spark, write_source(tmp_path, log))
    assert_same_rows(
        segments, [(str(user), 10, [0.0] * 7 + [1.0], 0) for user in range(users_count)]
    )


def test_usual_location_minimizes_distance_to_home_city_messages(spark, odd_source):
    homes = {
        row["user_id"]: row["home_city"]
        for row in run_specification(odd_source, "resolve_home_city")
    }
    points = defaultdict(list)
    for row in run_specification(odd_source, "sent_messages"):
        points[row["user_id"], row["city"]].append((row["lat"], row["lon"]))
    rows = users.usual_location(spark, odd_source).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*home, len(points[home])) for home in homes.items()],
    )
    for row in rows:
        home_points = points[row[:2]]
        medoid_mean_km = min(
            np.mean([haversine_km(point, other) for other in home_points])
            for point in home_points
        )
        assert row.mean_km <= 1.01 * medoid_mean_km + 0.001


def test_flags_only_mass_messaging_and_impossible_travel(spark, tmp_path):
    hours = [datetime(2022, 5, 2) + timedelta(hours=offset) for offset in range(168)]
    daytime_hours = [str(time) for time in hours if time.hour < 10]
    log = [
        make_message(n, 77, str(time), SYDNEY, to=1000 + n)
        for n, time in enumerate(hours)
    ]
    log += [
        make_message(200 + n, 1 + n % 2, time, SYDNEY, to=2 - n % 2)
        for n, time in enumerate(daytime_hours)
    ]
    log += [
        make_message(300 + n, 3, time, (SYDNEY, PERTH)[n % 2])
        for n, time in enumerate(daytime_hours)
    ]
    log += [
        make_message(400, 4, daytime_hours[0], SYDNEY, to=5),
        make_message(401, 4, daytime_hours[0], PERTH),
        make_message(402, 6, daytime_hours[0]),
    ]
    source = write_source(tmp_path, log)
    flags = predictions.detect_automated_accounts(spark, source).select(
        "user_id", "is_flagged"
    )
    assert_same_rows(
        flags, [(str(user), user in (3, 77)) for user in (1, 2, 3, 4, 6, 77)]
    )
    mart = predictions.zone_mart_without_automated(spark, source)
    assert_same_rows(
        mart.select("zone_id", "week_message", "week_user"), [(1, 71, 3), (2, 1, 1)]
    )
