"""A copy of the log partitioned by event date, for jobs that rebuild individual dates.

The event date is encoded in the event id, so date filters cannot be pushed down to the source. The copy
is synced using ``range_digests``: only the ``write_time`` minutes that differ from the log are read in full.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import utc_date
from hiretally.functions.event_ids import extract_epoch_seconds, is_valid_id
from hiretally.loads.warehouse import (
    QUARANTINE,
    LoadRefused,
    normalize_nan_bids,
    build_quarantine_overwrite,
    build_quarantine_rows,
)
from hiretally.operators.events import get_funnel_events
from hiretally.operators.range_digests import (
    DIGEST,
    WriteTimeRanges,
    split_added_and_removed,
    differing_minutes,
    build_diff_bloom_filter,
    compute_digest_deltas,
    surplus,
)
from hiretally.operators.sieve import Sieve
from hiretally.schemas import (
    DATE,
    FACT_KEY,
    HOURLY_FACTS,
    LONG,
    WRITTEN_LOG,
    select_fields,
    struct,
)
from hiretally.sources.scratch import materialize, snapshot
from hiretally.sources.store import Change, Store, Table
from hiretally.sources.tables import conform_to_schema

DATED_LOG = Table(
    "dated_tracking", struct(WRITTEN_LOG, dates=DATE), partition_by="dates"
)
# Also keyed by event date and commit version, to track which partitions hold a minute's rows and when they changed.
DATED_DIGESTS = Table("dated_digests", struct(DIGEST, dates=DATE, copied_in=LONG))
# Fact keys of added or removed rows, pending the next key-level refresh.
STALE_KEYS = Table("stale_keys", select_fields(HOURLY_FACTS, *FACT_KEY))


def with_event_date(log: DataFrame) -> DataFrame:
    """Add the event date as ``dates``, which is null for an invalid id."""
    return log.withColumn(
        "second", F.when(is_valid_id(), extract_epoch_seconds())
    ).withColumn("dates", utc_date("second"))


def has_write_time(log: DataFrame) -> bool:
    return "write_time" in log.columns


def notes_keys(store: Store) -> bool:
    return store.notes.get("notes_keys", False)


def enable_stale_key_tracking(store: Store) -> None:
    """Make any later job that changes the dated log append to ``STALE_KEYS`` in the same commit."""
    store.commit(notes={"notes_keys": True})


def _to_dated_log(log: DataFrame) -> DataFrame:
    return with_event_date(log).select(*DATED_LOG.schema.names)


def _compute_new_digests(store: Store, rows: DataFrame, known: DataFrame) -> DataFrame:
    return compute_digest_deltas(rows, known, "dates").withColumn(
        "copied_in", F.lit(store.version + 1)
    )


def _copy_full_log(store: Store, log: DataFrame) -> None:
    rows = _to_dated_log(snapshot(log))
    digests = _compute_new_digests(store, rows, store.empty(DATED_DIGESTS))
    store.commit(
        DATED_LOG.overwrite(rows),
        DATED_DIGESTS.overwrite(digests),
        build_quarantine_overwrite(rows),
        notes={"dated": True},
    )


def _build_log_change(
    store: Store, added: DataFrame, removed: DataFrame, bloom_filter: Sieve
) -> Change:
    """Build a change that appends rows and rewrites partitions with deletions.

    ``bloom_filter`` must match every row in ``removed``.
    """
    dates_to_rewrite = DATED_LOG.partitions_of(removed)
    stored_rows = store.read(DATED_LOG, dates_to_rewrite)
    rebalanced_rows = (
        bloom_filter.passed(stored_rows)
        .exceptAll(removed)
        .union(added)
        .hint("rebalance", "dates")
    )
    # The remaining rows are already partitioned by date on read, so they can be written without a shuffle.
    return replace(DATED_LOG, regroup=False).replace(
        bloom_filter.stopped(stored_rows).union(rebalanced_rows), dates_to_rewrite
    )


def _sync_minutes(store: Store, log: DataFrame, minutes: WriteTimeRanges) -> None:
    source_rows = snapshot(_to_dated_log(minutes.select(log)))
    stored_digests = minutes.select(store.read(DATED_DIGESTS))
    stored_rows = minutes.select(
        store.read(DATED_LOG, DATED_LOG.partitions_of(stored_digests))
    )
    bloom_filter = build_diff_bloom_filter(source_rows, stored_rows)
    added, removed = split_added_and_removed(
        materialize(
            surplus(bloom_filter.passed(source_rows), bloom_filter.passed(stored_rows))
        )
    )
    changes = [
        _build_log_change(store, added, removed, bloom_filter),
        DATED_DIGESTS.append(_compute_new_digests(store, source_rows, stored_digests)),
    ]
    if notes_keys(store):
        changes.append(
            STALE_KEYS.append(
                get_funnel_events(added.union(removed)).select(*FACT_KEY).distinct()
            )
        )
    if not build_quarantine_rows(added).isEmpty():
        # Other loads also write to the quarantine table, so append only the occurrences it is still missing.
        rejected = build_quarantine_rows(store.read(DATED_LOG, [None])).union(
            build_quarantine_rows(added)
        )
        changes.append(
            QUARANTINE.append(
                rejected.exceptAll(store.read(QUARANTINE, ["invalid_id"]))
            )
        )
    store.commit(*changes)


def sync_dated_log(store: Store, log: DataFrame, whole_rows: bool = False) -> None:
    """Sync the dated log with the source log and quarantine new rows that have an invalid id.

    Each row is copied exactly once, however late it arrives relative to its ``write_time``, and is removed
    when deleted from the source. Updates that leave ``write_time`` unchanged are detected only with
    ``whole_rows``. Digests are computed from the copied rows, so the next run picks up concurrent writes.
    """
    log = normalize_nan_bids(store, conform_to_schema(log, WRITTEN_LOG))
    if not log.filter("write_time IS NULL").isEmpty():
        raise LoadRefused(
            "some rows have no write_time, so a copy by date could not be kept up"
        )
    if not store.notes.get("dated"):
        _copy_full_log(store, log)
    elif minutes := differing_minutes(log, store.read(DATED_DIGESTS), whole_rows):
        _sync_minutes(store, log, minutes)


def get_changed_dates(store: Store, version: int) -> list[str]:
    """Return the event dates that had rows added or removed after commit ``version``."""
    return DATED_LOG.partitions_of(
        store.read(DATED_DIGESTS).filter(f"copied_in > {version} AND dates IS NOT NULL")
    )
