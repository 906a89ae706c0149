"""Compare the block-wise skew helpers with plain Python, using small blocks to exercise block boundaries."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from hiretally.operators import hot_keys
from hiretally.operators.components import connected_components
from hiretally.schemas import DOUBLE, LONG, struct
from tests.compare import assert_rows_equal
from tests.tables import MAX_LONG, create_df

BLOCKWISE_KWARGS = {"keys": ["key"], "order": ["time"]}


def block():
    return F.floor(F.col("time") / 7)


def generate_timelines(values):
    rng = random.Random(7)
    times = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in enumerate([150, 30, 1])
    }
    return {key: [(time, rng.choice(values)) for time in times[key]] for key in times}


def timelines_to_df(spark, timelines):
    rows = [
        {"key": key, "time": time, "value": value}
        for key, timeline in timelines.items()
        for time, value in timeline
    ]
    return create_df(spark, rows, struct(key=LONG, time=LONG, value=LONG))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max(spark, inclusive):
    timelines = generate_timelines([None] * 400 + list(range(-50, 50)))
    actual_df = hot_keys.running_max(
        timelines_to_df(spark, timelines),
        "top",
        F.col("value"),
        block=block(),
        inclusive=inclusive,
        **BLOCKWISE_KWARGS
    )
    expected = [
        (
            key,
            time,
            max(
                (
                    value
                    for _, value in timeline[: position + inclusive]
                    if value is not None
                ),
                default=None,
            ),
        )
        for key, timeline in timelines.items()
        for position, (time, _) in enumerate(timeline)
    ]
    assert_rows_equal(actual_df.select("key", "time", "top"), expected)


def test_number_runs_counts_only_values_matching_predicate(spark):
    timelines = generate_timelines([1, 1, 1, 1, 2, 0])
    expected = []
    for key, timeline in timelines.items():
        run_number, previous = 0, None
        for time, value in timeline:
            run_number += value != previous and value > 0
            expected.append((key, time, value, previous, run_number))
            previous = value
    actual_df = hot_keys.number_runs(
        timelines_to_df(spark, timelines),
        "value",
        block=block(),
        counted=lambda v: v > 0,
        **BLOCKWISE_KWARGS
    )
    assert_rows_equal(actual_df, expected)


def test_match_ordered_events(spark):
    rng = random.Random(3)
    timelines = {
        key: [(rng.randrange(30), rng.randrange(2)) for _ in range(rng.randrange(1, 7))]
        for key in range(200)
    }
    expected = []
    for key, timeline in timelines.items():
        first = min((time for time, value in timeline if value == 0), default=None)
        follow_up = min(
            (
                time
                for time, value in timeline
                if value == 1 and first is not None and time >= first
            ),
            default=None,
        )
        expected.append((key, first, follow_up, max(timeline)[0]))
    first, follow_up = (
        F.when(F.col("value") == value, F.col("time")) for value in (0, 1)
    )
    actual_df = hot_keys.match_ordered_events(
        timelines_to_df(spark, timelines),
        ["key"],
        block(),
        first,
        follow_up,
        last=F.col("time"),
    )
    assert_rows_equal(actual_df, expected)


def test_number_rows_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(-100, 400)
    numbered_df = hot_keys.number_rows(df, "position", "id", 500, block_rows=20)
    assert_rows_equal(numbered_df.select("position"), [(n,) for n in range(500)])
    assert_rows_equal(
        hot_keys.number_rows(df.repartition(3), "position", "id", 500, block_rows=20),
        numbered_df,
    )


def test_exact_median(spark):
    rng = random.Random(5)
    pool = [0.0, -0.0, 1e308, -1e308, 5e-324, 1.0, 1.0001, 1.0002, -3.0, 250.0]
    groups = {
        key: [
            (rng.choice(pool), rng.randrange(1, 4)) for _ in range(rng.randrange(1, 8))
        ]
        for key in range(100)
    }
    rows = [
        {"key": key, "value": value, "count": count}
        for key, group in groups.items()
        for value, count in group
    ]
    counts_df = create_df(spark, rows, struct(key=LONG, value=DOUBLE, count=LONG))
    actual_df = hot_keys.exact_median(counts_df, "key", "value", "median")
    halved_values = {
        key: [value / 2 for value, count in group for _ in range(count)]
        for key, group in groups.items()
    }
    assert_rows_equal(
        actual_df,
        [(key, 2 * statistics.median(values)) for key, values in halved_values.items()],
    )


@pytest.mark.parametrize("broadcast_rows", [0, hot_keys.BROADCAST_ROWS])
def test_connected_components_handles_long_chains(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(hot_keys, "BROADCAST_ROWS", broadcast_rows)
    chain = random.Random(1).sample(range(1000), 60)
    edges = [
        *itertools.pairwise(chain),
        (MAX_LONG, -MAX_LONG - 1),
        (2000, 2000),
        *((5000, n) for n in range(3000, 3020)),
    ]
    actual_df = connected_components(
        create_df(spark, [{"a": a, "b": b} for a, b in edges], struct(a=LONG, b=LONG))
    )
    components = [chain, [MAX_LONG, -MAX_LONG - 1], [5000, *range(3000, 3020)]]
    assert_rows_equal(
        actual_df,
        [(node, min(component)) for component in components for node in component],
    )
