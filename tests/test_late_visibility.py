"""Tests for rows that become visible long after their ``write_time``. Corrupted IDs and timestamps are synthetic."""

import random
from datetime import date, timedelta

import pytest

from hiretally.loads import dated_log, polling
from hiretally.loads.dated_log import DATED_LOG
from hiretally.loads.warehouse import FACTS, QUARANTINE, LoadRefused
from hiretally.operators import range_digests
from hiretally.operators.range_digests import (
    DIGEST,
    differing_minutes,
    compute_digest_deltas,
)
from hiretally.schemas import WRITTEN_LOG
from tests.compare import assert_rows_equal
from tests.faults import watching
from tests.tables import at, event, create_df, create_jobs_df

MONDAY = date(2025, 3, 3)
ON_TIME_EVENTS = [event("2025-03-03 10:00:00"), event("2025-03-03 10:00:20")]


@pytest.fixture
def jobs(spark):
    return create_jobs_df(spark, {1: 500})


def total_clicks(store):
    return store.read(FACTS).groupBy().sum("clicks").first()[0]


def test_dated_log_matches_source_after_out_of_order_inserts_and_deletes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(range_digests, "MAX_SPANS", 2)
    rng = random.Random(0)
    start_times = (
        "1969-12-31 23:59:00",
        "2025-03-03 23:59:00",
        "2025-03-09",
        "4000-01-01",
    )
    rows = [
        event(
            f"2025-03-0{rng.randint(3, 5)} 10:00:00",
            write_time=at(start) + timedelta(seconds=rng.randrange(120)),
        )
        for start in start_times * 10
    ]
    for _ in range(3):
        log_df = create_df(spark, rng.choices(rows, k=50), WRITTEN_LOG)
        dated_log.sync_dated_log(store, log_df, whole_rows=True)
        assert_rows_equal(store.read(DATED_LOG).drop("dates"), log_df)
    with watching(store) as reads:
        dated_log.sync_dated_log(store, log_df)
    assert store.version == 3 and DATED_LOG.name not in reads


def test_reads_full_rows_only_for_differing_minutes_even_when_counts_match(
    spark, tmp_path, monkeypatch
):
    rows = [
        event(at("2025-03-03") + timedelta(minutes=7 * step)) for step in range(1000)
    ]
    known_digests_df = compute_digest_deltas(
        create_df(spark, rows), create_df(spark, [], DIGEST)
    )
    replacement_row = event(rows[5]["write_time"] + timedelta(seconds=1))
    late_row = event("2025-03-03 20:01:30")
    create_df(spark, [*rows[:5], replacement_row, *rows[6:], late_row]).write.parquet(
        str(tmp_path / "log")
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    plans = []
    monkeypatch.setattr(
        range_digests,
        "materialize",
        lambda df: plans.append(df._jdf.queryExecution()) or df,
    )
    assert_rows_equal(
        differing_minutes(log_df, known_digests_df).select(log_df).select("ts"),
        [(replacement_row["ts"],), (late_row["ts"],)],
    )
    assert all(
        "ReadSchema: struct<write_time:timestamp>" in plan.toString() for plan in plans
    )


def test_sync_rejects_log_with_null_write_time(spark, store):
    with pytest.raises(LoadRefused, match="write_time"):
        dated_log.sync_dated_log(
            store, create_df(spark, [event("2025-03-03 10:00:00", write_time=None)])
        )


@pytest.mark.parametrize("written", ["2025-03-03 10:00:25", "2025-02-20 00:00:00"])
def test_poller_loads_late_visible_row_above_high_water_mark(
    spark, store, jobs, written
):
    late_row = event("2025-03-03 10:00:25", write_time=at(written))
    log_snapshots = iter(
        [
            ON_TIME_EVENTS,
            *[[*ON_TIME_EVENTS, late_row, {**late_row, "create_time": "junk"}]] * 2,
        ]
    )
    cycle_ends = [at(f"2025-03-03 10:0{minute}:30") for minute in range(3)]
    polling.poll(
        store, lambda: create_df(spark, next(log_snapshots)), lambda: jobs, cycle_ends
    )
    assert (total_clicks(store), store.read(QUARANTINE).count(), store.version) == (
        3,
        1,
        2,
    )


def test_live_poll_loads_rows_regardless_of_write_time(spark, store, jobs):
    rows = [
        event("2025-03-03 10:00:00", write_time=write_time)
        for write_time in (at("4000-01-01"), None)
    ]
    assert polling.poll_once(store, create_df(spark, rows), jobs).clicks == 2


def test_poller_quarantines_old_invalid_row_once_on_next_lookback(spark, store, jobs):
    invalid_row = event("2025-03-01 08:00:00", ts=None)
    polling.poll_once(
        store,
        create_df(spark, [*ON_TIME_EVENTS, invalid_row]),
        jobs,
        at("2025-03-03 10:01:00"),
    )
    for look_back, expected_count in ((False, 1), (True, 2), (True, 2)):
        polling.poll_once(
            store,
            create_df(spark, [*ON_TIME_EVENTS, invalid_row, invalid_row]),
            jobs,
            at("2025-03-03 10:02:00"),
            look_back,
        )
        assert store.read(QUARANTINE).count() == expected_count


def test_on_time_poll_skips_digest_search_and_quarantines_invalid_rows_once(
    spark, store, jobs, monkeypatch
):
    monkeypatch.setattr(
        polling, "differing_minutes", lambda *_: pytest.fail("the log was searched")
    )
    log_df = create_df(
        spark,
        [
            *ON_TIME_EVENTS,
            *(event(f"2025-03-03 10:00:{second}", ts=None) for second in (10, 40)),
        ],
    )
    cycle_ends = [at(f"2025-03-03 10:{time}") for time in ("00:30", "00:45", "00:50")]
    polling.poll(store, lambda: log_df, lambda: jobs, cycle_ends)
    assert (total_clicks(store), store.read(QUARANTINE).count(), store.version) == (
        2,
        2,
        2,
    )
