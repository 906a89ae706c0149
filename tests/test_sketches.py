"""Compare sketch estimates with exact results on edge-case data and on a log that exceeds sketch capacity."""

import bisect
import math
from datetime import timedelta

import pytest

from hiretally.functions.event_ids import make_id
from hiretally.operators import sketches
from hiretally.sources.tables import DataFolder
from tests.compare import collect_rows
from tests.events import get_week_start, parse_events
from tests.tables import at


@pytest.fixture(scope="module", params=["odd", "large"])
def log(request, spark, odd_dir):
    if request.param == "odd":
        return DataFolder(spark, odd_dir).tracking()
    start = int(at("2025-03-03 00:00:00").timestamp())
    return (
        spark.range(0, 200_000, 1, 4)
        .selectExpr(
            f"{start} + id * 4 AS second",
            "'click' AS custom_track",
            "pmod(xxhash64(id, 1), 120000) AS visitor_id",
            "pmod(xxhash64(id, 2), 3) + 1 AS publisher_id",
            "id % 2 AS campaign_id",
            "pmod(xxhash64(id, 3), 100000) / 100 AS bid",
            "1L AS job_id",
            "1L AS group_id",
            "timestamp_seconds(second + pmod(xxhash64(id, 4), 50000)) AS write_time",
        )
        .withColumn("create_time", make_id("second * 1000000", node="1"))
        .drop("second")
    )


@pytest.fixture(scope="module")
def events(log):
    return parse_events(log.toArrow())


def group_values_by_key(events, key_fn, value_fn):
    groups = {}
    for event in events:
        groups.setdefault(key_fn(event), []).append(value_fn(event))
    return groups


def assert_quantiles(values, estimates, rank_error):
    values = sorted(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        lower_rank = bisect.bisect_left(values, estimate)
        upper_rank = bisect.bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + rank_error) * len(values) + 1
        assert upper_rank >= (quantile - rank_error) * len(values) - 1


def test_campaign_reach(log, events):
    clicks = [
        e for e in events if e.custom_track == "click" and e.visitor_id is not None
    ]
    visitors = group_values_by_key(
        clicks, lambda e: (e.campaign_id or 0, e.time.date()), lambda e: e.visitor_id
    )
    rows = collect_rows(sketches.campaign_reach(sketches.daily_reach_sketches(log)))
    assert {row[:2] for row in rows} == set(visitors)
    for campaign, day, count, daily_reach, weekly_reach in rows:
        weekly_visitors = [
            v
            for days_ago in range(7)
            for v in visitors.get((campaign, day - timedelta(days=days_ago)), [])
        ]
        assert count == len(visitors[campaign, day])
        assert daily_reach == pytest.approx(
            len(set(visitors[campaign, day])), rel=0.05, abs=2
        )
        assert weekly_reach == pytest.approx(len(set(weekly_visitors)), rel=0.05, abs=2)


def test_bid_quantiles(log, events):
    clicks = [e for e in events if e.custom_track == "click"]
    bids = group_values_by_key(
        clicks,
        lambda e: (e.publisher_id or 0, get_week_start(e.time)),
        lambda e: e.cost,
    )
    rows = collect_rows(sketches.bid_quantiles(log))
    assert {row[:2] for row in rows} == set(bids)
    for publisher, week, count, min_bid, max_bid, *estimates in rows:
        values = bids[publisher, week]
        assert (count, min_bid, max_bid) == (len(values), min(values), max(values))
        assert_quantiles(values, dict(zip((0.5, 0.9, 0.99), estimates)), 0.005)


def test_arrival_delay(log, events):
    delays = group_values_by_key(
        events,
        lambda e: e.time.date(),
        lambda e: math.floor(e.write_time.timestamp()) - e.second,
    )
    delays[None] = [delay for values in delays.values() for delay in values]
    rows = collect_rows(sketches.arrival_delay(log))
    assert {row[0] for row in rows} == set(delays)
    for day, count, max_delay, late_count, *estimates in rows:
        values = delays[day]
        assert (count, max_delay, late_count) == (
            len(values),
            max(values),
            sum(delay > 7200 for delay in values),
        )
        assert_quantiles(values, dict(zip((0.95, 0.99, 0.999), estimates)), 0.0005)


def test_audience_overlap(log, events):
    clicks = [
        e
        for e in events
        if e.custom_track == "click" and e.visitor_id is not None and e.publisher_id
    ]
    audiences = {
        p: set(v)
        for p, v in group_values_by_key(
            clicks, lambda e: e.publisher_id, lambda e: e.visitor_id
        ).items()
    }
    rows = collect_rows(sketches.audience_overlap(log))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, union_estimate, jaccard_estimate in rows:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert union_estimate == pytest.approx(union_size, rel=0.03, abs=2)
        assert jaccard_estimate == pytest.approx(
            intersection_size / union_size, abs=0.01
        )
