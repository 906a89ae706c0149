"""Tests for batch loads that update individual keys. All events, including the extreme bids, are synthetic."""

import random
from datetime import timedelta

import pytest
from hiretally.loads.key_refresh import RefreshResult, refresh_changed_keys
from hiretally.loads.warehouse import FACTS, zero_infinite_bids
from hiretally.operators.facts import build_hourly_facts
from hiretally.schemas import HOURLY_FACTS
from hiretally.sources.overlay import pending_table
from tests.compare import assert_rows_equal
from tests.faults import watching
from tests.tables import at, event, create_df, create_jobs_df

HOURS = [at("2025-03-03") + timedelta(hours=hour) for hour in range(100)]
HISTORY = [event(hour, job_id=job) for hour in HOURS for job in (1, 2, 3)]


@pytest.fixture
def jobs(spark):
    return create_jobs_df(spark, {1: 500, 2: 501})


def assert_matches_full_recompute(store, log_df, jobs_df):
    assert_rows_equal(
        store.read(FACTS).select(*HOURLY_FACTS.names),
        build_hourly_facts(zero_infinite_bids(store, log_df), jobs_df),
    )


def test_late_events_write_only_affected_keys(spark, store, jobs):
    refresh_changed_keys(store, create_df(spark, HISTORY), jobs)
    folders_before = store.folders(FACTS)
    log_df = create_df(spark, [*HISTORY, *(event(hour, bid=3.0) for hour in HOURS)])
    assert refresh_changed_keys(store, log_df, jobs) == RefreshResult(100, [])
    assert (
        store.folders(FACTS) == folders_before
        and store.read(pending_table(FACTS)).count() == 100
    )
    assert_matches_full_recompute(store, log_df, jobs)
    with watching(store) as reads:
        assert refresh_changed_keys(store, log_df, jobs) == RefreshResult(0, [])
    assert FACTS.name not in reads


def test_rebuilds_only_hours_that_cannot_be_updated_incrementally(spark, store, jobs):
    retained_rows = HISTORY[:15]
    deleted_rows = [
        event(HOURS[0], job_id=9),
        event(HOURS[1], bid=float("inf")),
        event(HOURS[2], bid=1e300),
        retained_rows[9],
    ]
    refresh_changed_keys(store, create_df(spark, retained_rows + deleted_rows), jobs)
    rebuilt_partitions = [f"2025-03-03/{hour}" for hour in range(3)]
    assert refresh_changed_keys(
        store, create_df(spark, retained_rows), jobs
    ) == RefreshResult(1, rebuilt_partitions)
    assert_matches_full_recompute(store, create_df(spark, retained_rows), jobs)
