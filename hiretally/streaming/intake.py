"""Streaming ingestion: parse raw feed lines, deduplicate events, and apply changes to the job table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretally.functions.clock import utc_date, utc_hour
from hiretally.functions.event_ids import is_valid_id
from hiretally.functions.measures import click_cost, event_counts
from hiretally.loads.event_log import REJECTED_LINES
from hiretally.loads.job_table import build_merge_changes
from hiretally.operators.events import (
    default_null_keys,
    filter_event_types,
    project_tracking,
    get_timed_events,
)
from hiretally.operators.facts import sum_measures, enrich_company, to_event_measures
from hiretally.operators.feed import parse_lines
from hiretally.schemas import (
    DATE,
    EVENT_TYPES,
    FACT_MEASURES,
    HOURLY_FACTS,
    INT,
    LONG,
    TRACKING,
    select_fields,
    struct,
)
from hiretally.sources.store import UpsertKey, Store, Table
from hiretally.streaming.batches import (
    BatchResult,
    ReadJobs,
    batch_writer,
    deduplicate_stream,
    drop_previously_written,
)

JOB_HOUR_KEY = ("job_id", "dates", "hours")
EVENT_DEDUP_KEY = ("create_time", "job_id", "custom_track")

_HOURLY_PARTITIONING = {"partition_by": "dates", "slice_by": "hours"}
JOB_HOURS = Table(
    "job_hours",
    select_fields(HOURLY_FACTS, *JOB_HOUR_KEY, "company_id", *FACT_MEASURES),
    key=UpsertKey(JOB_HOUR_KEY, added=FACT_MEASURES),
    **_HOURLY_PARTITIONING,
)
DELIVERED_FEED_IDS = Table(
    "delivered", struct(feed_id=LONG, dates=DATE, hours=INT), **_HOURLY_PARTITIONING
)
CLEAN_LOG = Table(
    "clean_tracking", struct(TRACKING, dates=DATE, hours=INT), **_HOURLY_PARTITIONING
)


def feed_totals_writer(
    feed: DataFrame, read_jobs: ReadJobs, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Aggregate raw feed lines into hourly totals per job; invalid lines go to ``REJECTED_LINES`` with their text.

    Redeliveries can arrive arbitrarily late, so Spark's state retains every ``feed_id``; use the RocksDB state store.
    """
    event_second_sql = "unix_seconds(occurred_at)"

    def process_batch(batch: DataFrame) -> BatchResult:
        dated_lines = batch.withColumns(
            {"dates": utc_date(event_second_sql), "hours": utc_hour(event_second_sql)}
        )
        new_lines, notes = drop_previously_written(
            store, DELIVERED_FEED_IDS, dated_lines, ["feed_id"]
        )
        parsed_lines = parse_lines(new_lines)
        events = default_null_keys(
            filter_event_types(parsed_lines.filter("reason IS NULL"), *EVENT_TYPES)
        )
        totals = sum_measures(
            to_event_measures(events.withColumn("cost", click_cost()), *JOB_HOUR_KEY),
            *JOB_HOUR_KEY,
        )
        changes = [
            JOB_HOURS.upsert(enrich_company(totals, read_jobs())),
            DELIVERED_FEED_IDS.append(new_lines),
            REJECTED_LINES.append(parsed_lines.filter("reason IS NOT NULL")),
        ]
        return BatchResult(changes, notes)

    return batch_writer(
        deduplicate_stream(feed, ["feed_id"]),
        store,
        checkpoint,
        process_batch,
        "update",
    )


def clean_log_writer(log: DataFrame, store: Store, checkpoint: str) -> DataStreamWriter:
    """Append each funnel event to the clean log exactly once, however late its duplicates and retries arrive.

    Spark's state retains every emitted event; use the RocksDB state store.
    """
    events = project_tracking(
        filter_event_types(log, *EVENT_TYPES).filter(is_valid_id())
    )
    events = events.fillna(0, subset=["job_id"]).withColumn(
        "create_time", F.lower("create_time")
    )

    def process_batch(batch: DataFrame) -> BatchResult:
        new_events, notes = drop_previously_written(
            store, CLEAN_LOG, get_timed_events(batch), EVENT_DEDUP_KEY
        )
        return BatchResult([CLEAN_LOG.append(new_events)], notes)

    return batch_writer(
        deduplicate_stream(events, EVENT_DEDUP_KEY),
        store,
        checkpoint,
        process_batch,
        "update",
    )


def clean_daily_counts(store: Store) -> DataFrame:
    """Count the clean log's events by type for each job and date."""
    return (
        store.read(CLEAN_LOG)
        .groupBy("job_id", "dates")
        .agg(*event_counts(*EVENT_TYPES))
    )


def job_changes_writer(
    changes: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Merge changes into a job table initialized by ``import_jobs``; the latest change wins regardless of arrival order."""
    return batch_writer(
        changes,
        store,
        checkpoint,
        lambda batch: BatchResult(build_merge_changes(store, batch)),
    )
