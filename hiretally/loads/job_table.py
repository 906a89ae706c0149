"""Maintain the stored job table by merging in its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.operators.job_changes import (
    JOB_STATE,
    changes_to_states,
    to_initial_states,
    job_history,
    get_latest_states,
    filter_unknown_operations,
)
from hiretally.schemas import (
    INT,
    JOB,
    JOB_ATTRIBUTES,
    JOB_CHANGES,
    LONG,
    TIMESTAMP,
    struct,
)
from hiretally.sources.store import Change, Store, Table

# A merge rewrites every bucket containing a changed job, so bucket size determines write amplification.
JOBS_PER_BUCKET = 10_000
MIN_BUCKETS = 8

JOBS = Table("jobs", struct(JOB_STATE, bucket=INT), partition_by="bucket")
REJECTED_CHANGES = Table("rejected_changes", JOB_CHANGES)
JOB_HISTORY = Table(
    "job_history",
    struct(
        job_id=LONG,
        version=INT,
        **dict.fromkeys(JOB_ATTRIBUTES, LONG),
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)


def choose_bucket_count(jobs: DataFrame) -> int:
    return max(jobs.count() // JOBS_PER_BUCKET, MIN_BUCKETS)


def with_bucket(jobs: DataFrame, buckets: int) -> DataFrame:
    return jobs.withColumn("bucket", F.expr(f"int(pmod(xxhash64(id), {buckets}))"))


def has_jobs(store: Store) -> bool:
    """Return whether ``import_jobs`` has initialized a job table in this store."""
    return "job_buckets" in store.notes


def import_jobs(store: Store, jobs: DataFrame, buckets: int | None = None) -> None:
    """Initialize the stored table from ``jobs``. Do nothing if it is already initialized.

    ``buckets`` defaults to a count based on the table size. Set it higher if you expect significant growth.
    """
    if not has_jobs(store):
        buckets = buckets or choose_bucket_count(jobs)
        store.commit(
            JOBS.overwrite(with_bucket(to_initial_states(jobs), buckets)),
            notes={"job_buckets": buckets},
        )


def read_job_states(store: Store, jobs: DataFrame) -> DataFrame:
    """Read all stored job states from the buckets that the ``id`` values in ``jobs`` hash to."""
    return store.read(
        JOBS, JOBS.partitions_of(with_bucket(jobs, store.notes["job_buckets"]))
    ).drop("bucket")


def build_merge_changes(store: Store, changes: DataFrame) -> list[Change]:
    """Build the writes that merge ``changes`` into the stored table. Stale and duplicate changes have no effect."""
    buckets = store.notes["job_buckets"]
    states = changes_to_states(changes)
    affected_buckets = JOBS.partitions_of(with_bucket(states, buckets))
    merged = get_latest_states(
        store.read(JOBS, affected_buckets).drop("bucket").unionByName(states)
    )
    writes = [JOBS.replace(with_bucket(merged, buckets), affected_buckets)]

    unknown_ops = filter_unknown_operations(changes)
    if not unknown_ops.isEmpty():
        new_rejects = unknown_ops.distinct().join(
            store.read(REJECTED_CHANGES), "change_id", "left_anti"
        )
        writes.append(REJECTED_CHANGES.append(new_rejects))
    return writes


def apply_job_changes(store: Store, changes: DataFrame) -> None:
    """Merge a change log into the stored table, routing unknown operations to ``REJECTED_CHANGES``."""
    store.commit(*build_merge_changes(store, changes))


def current_jobs(store: Store) -> DataFrame:
    """Return the non-deleted jobs in the job table schema that loads expect."""
    return store.read(JOBS).filter("NOT deleted").select(*JOB.names)


def write_job_history(store: Store, jobs: DataFrame, changes: DataFrame) -> None:
    """Overwrite the job history table with each job's validity intervals (SCD Type 2)."""
    store.commit(JOB_HISTORY.overwrite(job_history(jobs, changes)))
