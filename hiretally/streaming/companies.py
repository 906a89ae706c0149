"""Daily totals per company, maintained incrementally from the event stream and the job change stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretally.functions.event_ids import is_valid_id
from hiretally.functions.measures import (
    COUNT_COLUMN_NAMES,
    event_counts,
    spend,
    sum_columns,
)
from hiretally.loads.job_table import build_merge_changes, read_job_states
from hiretally.loads.warehouse import QUARANTINE, build_quarantine_rows
from hiretally.operators.events import get_funnel_events
from hiretally.operators.job_changes import changes_to_states, get_latest_states
from hiretally.schemas import (
    DATE,
    DOUBLE,
    EVENT_TYPES,
    INT,
    JOB_CHANGES,
    LONG,
    TRACKING,
    struct,
)
from hiretally.sources.scratch import materialize
from hiretally.sources.store import UpsertKey, Store, Table
from hiretally.streaming.batches import BatchResult, batch_writer, read_buckets

# Job rows are sorted by bucket within each date partition, so reads can skip other companies' row groups.
COMPANY_BUCKETS = 4096

_MEASURES = {**dict.fromkeys(COUNT_COLUMN_NAMES.values(), LONG), "spend": DOUBLE}
_JOB_DAY_KEY = ("job_id", "company_id", "dates", "bucket")
# Upserting a row with null measures (a tombstone) deletes it.
_HAS_EVENTS = "clicks IS NOT NULL"
JOB_DAYS = Table(
    "job_days",
    struct(job_id=LONG, company_id=LONG, dates=DATE, **_MEASURES, bucket=INT),
    partition_by="dates",
    slice_by="bucket",
    key=UpsertKey(_JOB_DAY_KEY, keep=_HAS_EVENTS),
)
COMPANY_DAYS = Table(
    "company_days",
    struct(company_id=LONG, dates=DATE, jobs=LONG, **_MEASURES),
    partition_by="dates",
    key=UpsertKey(("company_id", "dates"), keep=_HAS_EVENTS),
)


def _company_bucket(company: str) -> Column:
    return F.expr(f"int(pmod(xxhash64({company}), {COMPANY_BUCKETS}))")


def _resolve_job_companies(
    store: Store, events: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the company ``before`` and ``after`` the batch for each stored or changed job it references."""
    new_states = changes_to_states(changes)
    job_ids = materialize(
        events.selectExpr("job_id AS id").union(new_states.select("id")).distinct()
    )
    stored_states = materialize(
        read_job_states(store, job_ids).join(job_ids, "id", "left_semi")
    )
    before = stored_states.selectExpr("id", "company_id AS before")
    after = get_latest_states(stored_states.unionByName(new_states)).selectExpr(
        "id", "company_id AS after"
    )
    return materialize(
        after.join(before, "id", "left").withColumnRenamed("id", "job_id")
    )


def _unpack_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(f"{name} IS NOT NULL").select(f"{name}.*")


def company_totals_writer(
    log: DataFrame, changes: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Maintain one row per company and date, attributing all of a job's events to its current company.

    ``import_jobs`` must have initialized the store's job table. Both streams feed one query, so a batch
    updates ownership and totals in one commit. Totals for the affected companies and dates are recomputed
    from the per-job daily rows, because subtracting a job's spend would leave floating-point error.
    """
    combined_stream = log.select(F.struct(*TRACKING.names).alias("event")).unionByName(
        changes.select(F.struct(*JOB_CHANGES.names).alias("change")),
        allowMissingColumns=True,
    )

    def process_batch(batch: DataFrame) -> BatchResult:
        # Each use of the batch rescans both streams, so materialize the job changes and invalid ids in one pass.
        changes_and_invalid = materialize(
            batch.filter(~is_valid_id("event.create_time"))
        )
        events = _unpack_struct(batch, "event")
        job_changes = _unpack_struct(changes_and_invalid, "change")
        batch_totals = materialize(
            get_funnel_events(events)
            .groupBy("job_id", "dates")
            .agg(*event_counts(*EVENT_TYPES), spend())
        )
        job_companies = _resolve_job_companies(store, batch_totals, job_changes)
        batch_totals = batch_totals.join(
            job_companies.selectExpr("job_id", "after AS company_id"), "job_id", "left"
        )

        # When a job is reassigned, move its daily rows to the new company and write tombstones for the old one.
        reassigned_jobs = job_companies.filter("before IS DISTINCT FROM after")
        stale_rows = store.empty(JOB_DAYS)
        if buckets := [
            bucket
            for (bucket,) in reassigned_jobs.select(_company_bucket("before"))
            .distinct()
            .collect()
        ]:
            stale_rows = store.read(JOB_DAYS).filter(F.col("bucket").isin(buckets))
        stale_rows = materialize(stale_rows.join(reassigned_jobs, "job_id"))
        additions = batch_totals.union(
            stale_rows.withColumn("company_id", F.col("after")).select(
                *batch_totals.columns
            )
        )
        updates = additions.unionByName(
            stale_rows.select("job_id", "company_id", "dates"), allowMissingColumns=True
        )
        updates = materialize(
            updates.withColumns(
                {"bucket": _company_bucket("company_id"), "changed": F.lit(True)}
            )
        )

        join_key = F.struct("company_id", "dates").alias("day")
        stored_rows = (
            read_buckets(store, JOB_DAYS, updates)
            .select("*", join_key)
            .join(updates.select(join_key), "day", "left_semi")
        )
        merged_rows = stored_rows.join(
            reassigned_jobs, "job_id", "left_anti"
        ).unionByName(updates, allowMissingColumns=True)
        job_days = materialize(
            merged_rows.groupBy(*_JOB_DAY_KEY).agg(
                *sum_columns(*_MEASURES), F.bool_or("changed").alias("changed")
            )
        )
        job_count = F.expr(f"count_if(job_id != 0 AND {_HAS_EVENTS}) AS jobs")
        return BatchResult(
            [
                JOB_DAYS.upsert(job_days.filter("changed")),
                COMPANY_DAYS.upsert(
                    job_days.groupBy("company_id", "dates").agg(
                        job_count, *sum_columns(*_MEASURES)
                    )
                ),
                QUARANTINE.append(
                    build_quarantine_rows(_unpack_struct(changes_and_invalid, "event"))
                ),
                *build_merge_changes(store, job_changes),
            ]
        )

    return batch_writer(combined_stream, store, checkpoint, process_batch)
