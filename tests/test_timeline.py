"""Tests that bucketed window operations match standard windows, including for keys that span many buckets."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from placewise.operators.timeline import (
    as_of_join,
    collapse_runs,
    with_previous,
    with_running_total,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows

SCHEMA = "key string, step int, value string"


def generate_skewed_history(change_rate: float) -> list[tuple]:
    """Generate rows sorted by key and step, with about 75% belonging to a single hot key."""
    rng, rows = random.Random(3), []
    for key, row_count in ((None, 40), ("a", 1), ("hot", 600), ("y", 2), ("z", 150)):
        value = "p"
        for step in [None, *range(row_count - 1)]:
            value = rng.choice("pqr") if rng.random() < change_rate else value
            rows.append((key, step, value))
    return rows


@pytest.fixture(params=["ranges", "periods"])
def period(request, spark):
    return (
        coalesce(floor(col("step") / 50), lit(-1))
        if request.param == "periods"
        else None
    )


def test_previous_row_and_running_total_match_standard_window(spark, period):
    history_df = make_df(spark, generate_skewed_history(0.5), SCHEMA)
    window = Window.partitionBy("key").orderBy("step")
    expected_previous = lag(struct("step", "value")).over(window)
    lagged_df = with_previous(history_df, ["key"], ["step"], ["step", "value"], period)
    assert_same_rows(lagged_df, history_df.withColumn("previous", expected_previous))
    amount = F.ascii("value")
    assert_same_rows(
        with_running_total(history_df, ["key"], ["step"], "total", amount, period),
        history_df.withColumn("total", F.sum(amount).over(window)),
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.05, 1])
def test_runs_are_merged_across_buckets(spark, change_rate, period):
    rows = generate_skewed_history(change_rate)
    expected = []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        previous_value = None
        for run_index, (value, run_rows) in enumerate(
            itertools.groupby(key_rows, lambda row: row[2])
        ):
            steps = [step for _, step, _ in run_rows]
            expected.append(
                (
                    key,
                    run_index,
                    value,
                    previous_value,
                    len(steps),
                    {"step": steps[0]},
                    {"step": steps[-1]},
                )
            )
            previous_value = value
    runs_df = collapse_runs(
        make_df(spark, rows[::-1], SCHEMA), ["key"], ["step"], "value", period=period
    )
    assert_same_rows(runs_df, expected)


def test_as_of_join(spark):
    facts = [
        ("hot", 5, 1),
        ("hot", 5, None),
        ("hot", 5, 2),
        ("hot", 580, 3),
        ("hot", None, 4),
    ]
    facts += [(None, 1, 5), ("z", 0, 6)]
    rows = generate_skewed_history(0.5) + [("hot", 300, "copy")] * 400

    def get_latest_fact(key, step):
        if key is None or step is None:
            return None
        candidates = [
            (ts, fact or 0, fact)
            for k, ts, fact in facts
            if k == key and ts is not None and ts <= step
        ]
        return max(candidates)[2] if candidates else None

    facts_df = make_df(spark, facts, "key string, step int, fact int")
    joined_df = as_of_join(make_df(spark, rows, SCHEMA), facts_df, "key", "step")
    assert_same_rows(
        joined_df.select("key", "step", "value", "latest.fact"),
        [(*row, get_latest_fact(*row[:2])) for row in rows],
    )


def test_single_key_is_distributed_across_partitions(spark, period):
    single_key_df = spark.range(20_000).selectExpr("77 AS key", "id AS step")
    lagged_df = with_previous(single_key_df, ["key"], ["step"], ["step"], period)
    partition_counts = (
        lagged_df.groupBy(spark_partition_id()).agg(count("previous")).collect()
    )
    assert len(partition_counts) == 8
    assert max(row_count for _, row_count in partition_counts) < 4000
