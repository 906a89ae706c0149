"""Tests for batch loads across reruns, failures and restarts. Corrupted IDs and timestamps are synthetic."""

import re
from datetime import date

import pytest

from hiretally.loads import maintenance, polling
from hiretally.loads.warehouse import FACTS, LoadRefused, import_facts
from hiretally.schemas import FULL_TRACKING, STORED_FACTS, TRACKING
from tests.compare import assert_rows_equal
from tests.faults import stopped_at
from tests.tables import at, event, make_fact, create_df, create_jobs_df

EARLY_EVENTS = [event("2025-03-03 10:00:00"), event("2025-03-03 10:15:00", bid=None)]
LATER_EVENTS = [event("2025-03-03 10:45:00", bid=2.0), event("2025-03-04 08:00:00")]
MALFORMED_EVENT = event("2025-03-03 10:50:00", create_time="junk")
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def jobs(spark):
    return create_jobs_df(spark, {1: 500})


def clicks(store):
    return store.read(FACTS).select("dates", "hours", "clicks", "bid_set")


def test_poll_interval_defaults_to_thirty_seconds(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(polling.time, "sleep", sleep_calls.append)
    ticks = polling.wall_clock_ticks()
    assert next(ticks) <= next(ticks)
    assert sleep_calls == [30]


def test_consolidate_changes_only_given_dates_and_loses_no_data_on_failure(
    spark, store
):
    import_facts(
        store,
        create_df(
            spark, [make_fact("2025-03-03"), make_fact("2025-03-04")] * 2, STORED_FACTS
        ),
    )
    with stopped_at(store):
        maintenance.consolidate(store)
    maintenance.consolidate(store, ["2025-03-03"])
    assert_rows_equal(
        clicks(store),
        [(MONDAY, 10, 2, 1.0), (TUESDAY, 10, 1, 1.0), (TUESDAY, 10, 1, 1.0)],
    )


def test_restate_updates_only_company_ids_and_is_idempotent(spark, store, jobs):
    stored_facts = [
        make_fact("2025-03-03", company_id=None),
        make_fact("2025-03-03", job_id=9),
        make_fact("2025-03-04"),
    ]
    import_facts(store, create_df(spark, stored_facts, STORED_FACTS))
    assert maintenance.restate_companies(store, jobs).count() == 2
    expected = [
        make_fact("2025-03-03"),
        make_fact("2025-03-03", job_id=9, company_id=None),
        make_fact("2025-03-04"),
    ]
    assert_rows_equal(store.read(FACTS), create_df(spark, expected, STORED_FACTS))
    assert maintenance.restate_companies(store, jobs).isEmpty()
