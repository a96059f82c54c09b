"""Test skew-safe joins and set overlap operators against naive reference implementations."""

import itertools
import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from placewise.operators.joins import label_changes, lookup_join, tiled_join
from placewise.operators.ranking import join_top_n
from placewise.operators.sets import (
    find_top_overlaps,
    find_overlapping_sets,
    find_similar_sets,
    with_common_count,
)
from placewise.session import settings
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def sets():
    """Return sets drawn from four frequent members and many rare ones, including some identical sets."""
    rng = random.Random(5)
    random_sets = {
        set_id: {
            member
            for member in range(60)
            if rng.random() < (0.6 if member < 4 else 0.05)
        }
        for set_id in range(70)
    }
    return {**random_sets, 70: random_sets[1], 71: {0}, 72: set(range(60))}


def make_membership_df(spark, sets):
    return make_df(
        spark,
        [(set_id, member) for set_id in sets for member in sets[set_id]],
        "a long, b long",
    )


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(700).selectExpr("if(id < 600, 0, id % 10) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("if(id < 250, 0, id % 20) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=16)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_join_on_aggregate_supports_aqe_skew_join(spark):
    skew_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "id"
    )
    with settings(spark, skew_config):
        totals_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(expr("sum(id * count)"))
        )
        totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_join_top_n_applies_per_request_limit(spark):
    ranking_df = make_df(
        spark,
        [(key, rank) for key in "ab" for rank in range(20)],
        "key string, place int",
    )
    requests = [("a", 1), ("a", 4), ("a", 7), ("b", 50), ("c", 3)]
    result_df = join_top_n(
        make_df(spark, requests, "key string, needed int"),
        ranking_df,
        ["key"],
        ["place"],
    )
    assert_same_rows(
        result_df,
        [
            (key, limit, rank)
            for key, limit in requests[:4]
            for rank in range(min(limit, 20))
        ],
    )


def test_label_changes_is_null_safe(spark):
    before_df = make_df(
        spark, [(None, None), (1, None), (2, 5), (4, 1)], "id int, value int"
    )
    after_df = make_df(
        spark, [(None, None), (1, 3), (2, 5), (3, None)], "id int, value int"
    )
    expected = [
        (None, None, "unchanged"),
        (1, 3, "updated"),
        (2, 5, "unchanged"),
        (3, None, "inserted"),
    ]
    assert_same_rows(label_changes(after_df, before_df, ["id"]), expected)


def test_common_counts(spark, sets):
    pairs = list(itertools.permutations([1, 2, 3, 70, 71, 72, 99], 2))
    pairs_df = make_df(spark, pairs, "one long, other long")
    result_df = with_common_count(
        pairs_df, "one", "other", make_membership_df(spark, sets), "common"
    )
    assert_same_rows(
        result_df,
        [(a, b, len(sets.get(a, set()) & sets.get(b, set()))) for a, b in pairs],
    )


@pytest.mark.parametrize("popular_sets", [2, 20, 1000])
def test_overlapping_sets(spark, sets, popular_sets):
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in itertools.combinations(sets, 2)
    ]
    result_df = find_overlapping_sets(make_membership_df(spark, sets), 3, popular_sets)
    assert_same_rows(result_df, [row for row in overlaps if row[2] >= 3])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1])
def test_similar_sets(spark, sets, threshold):
    pairs = itertools.combinations(
        [set_id for set_id in sets if len(sets[set_id]) >= 2], 2
    )
    jaccard_scores = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
    ]
    result_df = find_similar_sets(
        make_membership_df(spark, sets), threshold, min_size=2
    )
    assert_same_rows(result_df, [row for row in jaccard_scores if row[3] >= threshold])


@pytest.mark.parametrize("popular_sets", [4, 20, 1000])
def test_top_overlaps(spark, sets, popular_sets):
    excluded_pairs = {
        (a, b)
        for a in sets
        for b in sets
        if (a * b) % 7 == 1 or (a in (3, 71) and b < 55)
    }
    expected = []
    for set_id, members in sets.items():
        candidate_ids = [
            other_id
            for other_id in sets
            if other_id != set_id and (set_id, other_id) not in excluded_pairs
        ]
        top_overlaps = sorted(
            (-len(members & sets[other_id]), other_id)
            for other_id in candidate_ids
            if members & sets[other_id]
        )[:5]
        expected += [
            (set_id, other_id, -negated_count, rank)
            for rank, (negated_count, other_id) in enumerate(top_overlaps, 1)
        ]
    result_df = find_top_overlaps(
        make_membership_df(spark, sets),
        make_df(spark, excluded_pairs, "a long, b long"),
        5,
        popular_sets,
    )
    assert_same_rows(result_df, expected)
