"""Long-running loader that polls the log and appends facts for new rows.

Rows are selected by the ``ts`` watermark and by what earlier loads ingested, never by arrival time.
Rows to quarantine can have any ``ts``, so they are detected using ``range_digests`` over ``write_time``.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import MINUTE, is_valid_timestamp
from hiretally.functions.event_ids import is_valid_id
from hiretally.functions.measures import total
from hiretally.loads.warehouse import (
    FACTS,
    QUARANTINE,
    Mark,
    normalize_nan_bids,
    zero_infinite_bids,
    infinite_bids,
    with_last_updated_time,
)
from hiretally.operators.events import filter_since_watermark
from hiretally.operators.facts import build_hourly_facts
from hiretally.operators.range_digests import (
    DIGEST,
    differing_minutes,
    compute_digest_deltas,
)
from hiretally.schemas import DOUBLE, LONG, STRING, TIMESTAMP, WRITTEN_LOG, struct
from hiretally.sources.scratch import materialize, snapshot
from hiretally.sources.store import Change, Store, Table
from hiretally.sources.tables import conform_to_schema, create_local_df

INTERVAL_SECONDS = 30
# A lookback scans one column of the entire log; at the default interval it runs once an hour.
LOOKBACK_EVERY_CYCLES = 120

POLLED_DIGESTS = Table("polled_digests", DIGEST)
POLLED_REJECTS = Table("polled_rejects", WRITTEN_LOG)
CYCLES = Table(
    "cycles",
    struct(
        cycle_end=TIMESTAMP,
        mark_before=STRING,
        mark_after=STRING,
        loaded_rows=LONG,
        fact_rows=LONG,
        clicks=LONG,
        spend=DOUBLE,
    ),
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleReport:
    """Metrics for one polling cycle, which read the log as of ``cycle_end``."""

    cycle_end: datetime
    mark_before: str
    mark_after: str
    loaded_rows: int = 0
    fact_rows: int = 0
    clicks: int = 0
    spend: float = 0.0


def _build_quarantine_changes(
    store: Store, visible_rows: DataFrame, since: int | None, last_cycle_end: datetime
) -> list[Change]:
    """Build the changes that quarantine new invalid rows. Return an empty list if the log is unchanged.

    Only ``write_time`` minutes from ``since`` (epoch seconds) onwards are compared, or all if it is None.
    When ``since`` is close to ``last_cycle_end``, nearly all of those minutes differ, so they are read
    directly without first searching for the ones that changed.
    """
    stored_digests = store.read(POLLED_DIGESTS)
    stored_rejects = store.read(POLLED_REJECTS)
    is_first_cycle = "seen_until" not in store.notes
    if since is not None and not is_first_cycle:
        is_recent = F.col("write_time") >= F.timestamp_seconds(
            F.lit(since - since % MINUTE)
        )
        visible_rows = visible_rows.filter(is_recent)
        stored_digests = stored_digests.filter(is_recent)
        stored_rejects = stored_rejects.filter(is_recent)
    if is_first_cycle or (
        since is not None and since >= last_cycle_end.timestamp() - MINUTE
    ):
        rows = snapshot(visible_rows)
    elif minutes := differing_minutes(visible_rows, stored_digests):
        rows = materialize(minutes.select(visible_rows))
        stored_digests = minutes.select(stored_digests)
        stored_rejects = minutes.select(stored_rejects)
    else:
        return []
    if (
        digest_deltas := materialize(compute_digest_deltas(rows, stored_digests))
    ).isEmpty():
        return []
    reason = F.when(~is_valid_id(), "invalid_id").when(
        ~is_valid_timestamp("ts"), "bad_ts"
    )
    new_rejects = materialize(rows.filter(reason.isNotNull()).exceptAll(stored_rejects))
    return [
        POLLED_DIGESTS.append(digest_deltas),
        POLLED_REJECTS.append(new_rejects),
        QUARANTINE.append(new_rejects.withColumn("reason", reason)),
    ]


def poll_once(
    store: Store,
    log: DataFrame,
    jobs: DataFrame,
    as_of: datetime | None = None,
    look_back: bool = True,
) -> CycleReport:
    """Run one cycle over all visible rows, or replay one over rows written before ``as_of`` (timezone-aware).

    Facts, quarantined rows, the report and watermarks are committed atomically, so an interrupted cycle
    has no effect and a repeated cycle is a no-op. A cycle with no new rows writes nothing.

    Without ``look_back``, the quarantine scan starts at the previous cycle's end or the earliest row above
    the watermark, whichever is earlier. Late-arriving invalid rows written before that are picked up by
    the next lookback cycle.
    """
    watermark = Mark.of(store)
    last_cycle_end = store.notes.get("seen_until")
    cycle_end = as_of or datetime.now(UTC)
    visible_rows = normalize_nan_bids(store, conform_to_schema(log, WRITTEN_LOG))
    last_cycle_end = (
        datetime.fromisoformat(last_cycle_end) if last_cycle_end else cycle_end
    )
    cycle_end = max(cycle_end, last_cycle_end)
    if as_of:
        visible_rows = visible_rows.filter(F.col("write_time") < cycle_end)
    candidate_rows = materialize(
        filter_since_watermark(visible_rows, watermark.time).filter(
            is_valid_timestamp("ts")
        )
    )
    rows_above_watermark = candidate_rows.filter(F.col("ts") > watermark.time)
    max_ts, scan_start = rows_above_watermark.agg(
        F.max("ts"), F.unix_seconds(F.least(F.min("write_time"), F.lit(last_cycle_end)))
    ).first()

    report = CycleReport(cycle_end, watermark.time, watermark.time)
    notes = {**watermark.notes(), "seen_until": cycle_end.isoformat()}
    changes = _build_quarantine_changes(
        store,
        visible_rows.filter("write_time IS NOT NULL"),
        None if look_back else scan_start,
        last_cycle_end,
    )
    if max_ts:
        new_rows = watermark.untaken(store, candidate_rows)
        new_watermark = Mark(max_ts, tracked=True)
        facts = materialize(
            build_hourly_facts(zero_infinite_bids(store, new_rows), jobs)
        )
        totals = facts.agg(F.count("*"), total("clicks"), total("spend_hour")).first()
        report = CycleReport(
            cycle_end, watermark.time, new_watermark.time, new_rows.count(), *totals
        )
        changes += [
            FACTS.append(with_last_updated_time(facts, max_ts)),
            watermark.taking(new_rows, new_watermark),
            *infinite_bids(store, new_rows),
        ]
        notes.update(new_watermark.notes())
    if changes:
        store.commit(
            *changes,
            CYCLES.append(
                create_local_df(store.spark, [astuple(report)], CYCLES.schema)
            ),
            notes=notes,
        )
    return report


def wall_clock_ticks(interval_seconds: float = INTERVAL_SECONDS) -> Iterator[datetime]:
    """Yield the current UTC time indefinitely, sleeping ``interval_seconds`` between ticks."""
    while True:
        yield datetime.now(UTC)
        time.sleep(interval_seconds)


def poll(
    store: Store,
    read_log: Callable[[], DataFrame],
    read_jobs: Callable[[], DataFrame],
    cycle_ends: Iterable[datetime] | None = None,
    interval_seconds: float = INTERVAL_SECONDS,
) -> None:
    """Run cycles ``interval_seconds`` apart until stopped, or replay one cycle per timestamp in ``cycle_ends``.

    The log, job table and store are reloaded on every cycle, so maintenance can run between cycles.
    A full-log lookback runs on the first cycle and then every ``LOOKBACK_EVERY_CYCLES`` cycles.
    """
    live_ticks = (None for _ in wall_clock_ticks(interval_seconds))
    for cycle_index, as_of in enumerate(
        live_ticks if cycle_ends is None else cycle_ends
    ):
        store.refresh()
        logger.info(
            "%s",
            poll_once(
                store,
                read_log(),
                read_jobs(),
                as_of,
                cycle_index % LOOKBACK_EVERY_CYCLES == 0,
            ),
        )
