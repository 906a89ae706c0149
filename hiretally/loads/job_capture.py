"""Snapshot-based change data capture (CDC) for a job table that has no change log.

The previous snapshot is stored in hash buckets, each with a row count and a checksum. A poll scans the
table once, then diffs and rewrites only the buckets whose count or checksum changed.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.loads.job_table import choose_bucket_count, with_bucket
from hiretally.operators.hot_keys import number_rows
from hiretally.operators.job_changes import diff_job_snapshots
from hiretally.schemas import INT, JOB, JOB_ATTRIBUTES, JOB_CHANGES, LONG, struct
from hiretally.sources.scratch import materialize
from hiretally.sources.store import Store, Table
from hiretally.sources.tables import conform_to_schema

POLLED_JOBS = Table("polled_jobs", struct(JOB, bucket=INT), partition_by="bucket")
POLLED_CHECKSUMS = Table(
    "polled_job_sums", struct(bucket=INT, jobs=LONG, hash_sum=LONG)
)
CAPTURED_CHANGES = Table(
    "captured_changes",
    struct(JOB_CHANGES, **{f"old_{name}": LONG for name in JOB_ATTRIBUTES}),
)

# Rebucket once the table needs this many times the current bucket count.
_REBUCKET_FACTOR = 4


def _compute_bucket_checksums(jobs: DataFrame) -> DataFrame:
    # Spark's hash skips nulls, so include null flags to detect a value moving into a previously null column.
    row_hash = F.xxhash64(*JOB.names, *map(F.isnull, JOB_ATTRIBUTES)).cast(
        "decimal(19)"
    )
    hash_sum = F.pmod(F.sum(row_hash), F.lit(1 << 62)).cast("bigint")
    return materialize(
        jobs.groupBy("bucket").agg(
            F.count("*").alias("jobs"), hash_sum.alias("hash_sum")
        )
    )


def _write_full_snapshot(store: Store, jobs: DataFrame, buckets: int) -> None:
    bucketed_jobs = with_bucket(jobs, buckets)
    store.commit(
        POLLED_JOBS.overwrite(bucketed_jobs),
        POLLED_CHECKSUMS.overwrite(_compute_bucket_checksums(bucketed_jobs)),
        notes={"polled_buckets": buckets},
    )


def has_polled(store: Store) -> bool:
    return "polled_buckets" in store.notes


def capture_changes(store: Store, jobs: DataFrame, polled_at: datetime) -> int:
    """Diff ``jobs`` against the previous snapshot, append to ``CAPTURED_CHANGES`` and return the change count.

    The first poll only stores the snapshot. Changes reverted between two polls are not captured. Changes
    get increasing ids and the timestamp ``polled_at``, or the previous capture's if the clock moved backwards,
    so downstream jobs apply them in order. The changes and the snapshot are committed atomically.
    """
    jobs = materialize(conform_to_schema(jobs, JOB))
    if not has_polled(store):
        _write_full_snapshot(store, jobs, choose_bucket_count(jobs))
        return 0
    if (target_buckets := choose_bucket_count(jobs)) >= _REBUCKET_FACTOR * store.notes[
        "polled_buckets"
    ]:
        _write_full_snapshot(store, store.read(POLLED_JOBS), target_buckets)
    bucketed_jobs = with_bucket(jobs, store.notes["polled_buckets"])
    checksums = _compute_bucket_checksums(bucketed_jobs)
    stored_checksums = store.read(POLLED_CHECKSUMS)
    if not (
        changed_buckets := POLLED_JOBS.partitions_of(
            checksums.union(stored_checksums)
            .groupBy(*checksums.columns)
            .count()
            .filter("count = 1")
        )
    ):
        return 0

    bucketed_jobs = bucketed_jobs.filter(POLLED_JOBS.in_partitions(changed_buckets))
    diff = materialize(
        diff_job_snapshots(store.read(POLLED_JOBS, changed_buckets), bucketed_jobs)
    )
    change_count, (last_change_id, last_changed_at) = diff.count(), store.notes.get(
        "captured", (0, polled_at.isoformat())
    )
    changed_at = max(polled_at, datetime.fromisoformat(last_changed_at)).astimezone(UTC)
    changes = number_rows(diff, "place", "job_id", change_count).withColumns(
        {
            "change_id": F.col("place").cast("bigint") + last_change_id + 1,
            "changed_at": F.lit(changed_at),
        }
    )
    store.commit(
        CAPTURED_CHANGES.append(changes),
        POLLED_JOBS.replace(bucketed_jobs, changed_buckets),
        POLLED_CHECKSUMS.overwrite(checksums),
        notes={"captured": [last_change_id + change_count, changed_at.isoformat()]},
    )
    return change_count
