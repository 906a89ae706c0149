"""Tests for the streaming jobs across micro-batches and restarts. Corrupted IDs and lines are synthetic."""

import uuid
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hiretally.loads.job_table import REJECTED_CHANGES, current_jobs, import_jobs
from hiretally.loads.maintenance import consolidate
from hiretally.loads.warehouse import FACTS, QUARANTINE
from hiretally.operators.marks import warehouse_high_water
from hiretally.operators.visitors import match_clicks_to_conversions
from hiretally.schemas import ARRIVALS, FEED, JOB_CHANGES
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.tables import parquet
from hiretally.streaming import companies
from tests.compare import assert_rows_equal
from tests.faults import watching
from tests.tables import at, change, event, create_df, create_jobs_df

FIRST_HALF = [event("2025-03-03 10:00:00"), event("2025-03-03 10:15:00", bid=None)]
SECOND_HALF = [
    event("2025-03-03 10:59:59", bid=2.0),
    event("2025-03-03 10:30:00", create_time="junk"),
]


def measure_batch_io(job, *rows):
    """Process one more batch and return the row counts of new files by table, along with the recorded reads."""
    existing_files = set(job.folder.glob("store/**/*.parquet"))
    store = job.store
    job.land(rows)
    with watching(store) as reads:
        job.drain(store)
    rows_written = Counter()
    for file in set(job.folder.glob("store/**/*.parquet")) - existing_files:
        rows_written[
            file.relative_to(job.folder).parts[1].removesuffix("_pending")
        ] += pq.read_metadata(file).num_rows
    return rows_written, reads


def make_traffic_events(hour, entity_id):
    event_time = at("2025-03-03 00:20:00") + timedelta(hours=hour)
    ids = dict.fromkeys(["visitor_id", "job_id", "campaign_id"], entity_id)
    return [
        event(event_time, event_type, entity_id, bid=30.0, **ids)
        for event_type in ("click", "conversion")
    ]


HISTORY = [
    row
    for hour in range(100)
    for entity_id in range(1, 11)
    for row in make_traffic_events(hour, entity_id)
]
LATE_EVENTS = [
    {**make_traffic_events(hour, 1)[0], "write_time": at("2025-03-09")}
    for hour in range(100)
]


@pytest.fixture
def company_batch(spark, tmp_path, store):
    """Return a function that runs one company totals micro-batch of events and changes and returns its progress."""

    def run_batch(events, changes):
        streams = []
        for source_name, rows, schema in (
            ("log", events, ARRIVALS),
            ("changes", changes, JOB_CHANGES),
        ):
            create_df(spark, rows, schema).write.mode("append").parquet(
                str(tmp_path / source_name)
            )
            streams.append(parquet(str(tmp_path / source_name)).stream(spark, schema))
        writer = companies.company_totals_writer(
            *streams, store, str(tmp_path / "checkpoint")
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress

    return run_batch


def test_company_totals_scan_each_batch_twice(spark, store, company_batch):
    import_jobs(store, create_jobs_df(spark, {1: 500}))
    events = [*FIRST_HALF, event("2025-03-03 10:30:00", create_time="broken")]
    changes = [
        change(1, "2025-03-05 10:00:00", "update", company_id=501),
        change(2, "2025-03-06 10:00:00", "merge"),
    ]
    assert company_batch(events, changes).numInputRows == 2 * (
        len(events) + len(changes)
    )
    assert_rows_equal(
        store.read(companies.COMPANY_DAYS).select("company_id", "jobs", "clicks"),
        [(501, 1, 2)],
    )


def test_company_totals_preserve_unknown_jobs_duplicates_and_null_rows(
    spark, store, company_batch
):
    import_jobs(store, create_jobs_df(spark, {1: 500, 2: None}))
    read_totals = partial(store.read, companies.COMPANY_DAYS)
    events = [
        event("2025-03-03 10:00:00", job_id=job_id) for job_id in (1, 1, 2, 3, 4, None)
    ]
    invalid_events = [{}, {}, event("2025-03-03 10:00:00", create_time="")]
    null_key_change = change(
        1, "2025-03-04 10:00:00", "update", job_id=None, company_id=502
    )
    company_batch(
        [*events, *invalid_events],
        [null_key_change, change(2, "2025-03-04 10:00:00", None)],
    )
    assert_rows_equal(
        read_totals().select("company_id", "jobs", "clicks"),
        [(500, 1, 2), (None, 3, 4)],
    )

    insert_change = change(3, "2025-03-05 10:00:00", "insert", job_id=3, company_id=501)
    company_batch(
        [], [insert_change, insert_change, change(4, "2025-03-05 10:00:00", "delete")]
    )
    assert_rows_equal(
        read_totals().select("company_id", "jobs", "clicks"),
        [(501, 1, 1), (None, 3, 5)],
    )
    assert_rows_equal(
        store.read(QUARANTINE).select("create_time"), [(None,), (None,), ("",)]
    )
    assert_rows_equal(store.read(REJECTED_CHANGES).select("change_id"), [(2,)])


def test_job_company_change_reassigns_historical_totals(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "store"))
    import_jobs(store, create_jobs_df(spark, {1: 500, 2: 500}))
    source_schemas = {"log": ARRIVALS, "changes": JOB_CHANGES}

    def run_batch(source_name, *rows):
        create_df(spark, rows, source_schemas[source_name]).write.mode(
            "append"
        ).parquet(str(tmp_path / source_name))
        streams = [
            parquet(str(tmp_path / name)).stream(spark, schema)
            for name, schema in source_schemas.items()
        ]
        writer = companies.company_totals_writer(
            *streams, store, str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return store.read(companies.COMPANY_DAYS).selectExpr(
            "company_id", "day(dates)", "jobs", "clicks"
        )

    (tmp_path / "changes").mkdir()
    clicks = [
        event("2025-03-03 10:00:00"),
        event("2025-03-04 10:00:00"),
        event("2025-03-03 10:00:00", job_id=2),
    ]
    assert_rows_equal(run_batch("log", *clicks), [(500, 3, 2, 2), (500, 4, 1, 1)])
    company_change = change(2, "2025-03-05 10:00:00", "update", company_id=501)
    invalid_change = change(3, "2025-03-06 10:00:00", "merge")
    assert_rows_equal(
        run_batch("changes", company_change, invalid_change),
        [(500, 3, 1, 1), (501, 3, 1, 1), (501, 4, 1, 1)],
    )
    assert store.read(REJECTED_CHANGES).count() == 1


def test_matches_for_skewed_hour_are_distributed_across_partitions(spark):
    events_df = spark.range(400).selectExpr(
        "string(id) AS event_id",
        "1L AS visitor_id",
        "1L AS job_id",
        "if(id < 200, 'click', 'conversion') AS custom_track",
        "id AS event_second",
        "true AS fresh",
    )
    matches_df = match_clicks_to_conversions(events_df, pairs_per_task=2_000)
    partition_sizes = [
        size for _, size in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == matches_df.distinct().count() == 40_000
        and max(partition_sizes) < 12_000
    )
