"""Incremental refresh that upserts individual fact keys instead of rebuilding whole dates.

A large log receives late-arriving rows for many days at once, so rebuilding those dates rewrites most of
a week on every run. Instead, the dated log tracks the keys of added and removed rows. Each stale key is
recomputed from all its events, and the delta from its stored totals is upserted. Because deltas are
relative to the stored totals, reruns are idempotent and rows ingested by another load are not double-counted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.measures import mean_bid
from hiretally.loads import dated_log
from hiretally.loads.dated_log import DATED_LOG, STALE_KEYS
from hiretally.loads.incremental import refresh_changed_dates
from hiretally.loads.warehouse import (
    FACTS,
    LOADED_ROWS,
    Backlog,
    Mark,
    zero_infinite_bids,
    with_last_updated_time,
)
from hiretally.operators.events import filter_since_watermark, get_funnel_events
from hiretally.operators.facts import (
    sum_measures,
    enrich_company,
    to_event_measures,
    build_hourly_facts,
    tag_source,
)
from hiretally.operators.hot_keys import BROADCAST_ROWS
from hiretally.operators.sieve import Sieve
from hiretally.schemas import FACT_KEY, FACT_MEASURES
from hiretally.sources.scratch import materialize
from hiretally.sources.store import Store, whole_partition

# A delta cannot reset a measure to null, undo an infinite spend, or cancel a much larger spend without precision loss.
_CAN_APPLY_DELTA = " AND ".join(
    [
        *(
            f"(stored.{name} IS NULL OR due.{name} IS NOT NULL)"
            for name in FACT_MEASURES
        ),
        """(stored.spend_hour IS NULL
            OR abs(due.spend_hour) < double('infinity') AND abs(stored.spend_hour) / 2 <= abs(due.spend_hour))""",
    ]
)


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the number of upserted keys and the dates or hours that were fully rebuilt."""

    upserted_keys: int
    rebuilt: list[str]


def _build_key_bloom_filter(keys: DataFrame) -> Sieve:
    # Cast to the schema types first, because equal numbers of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in STALE_KEYS.schema)
    )
    return Sieve.of(keys.select(key_hash), key_hash)


def _aggregate_for_keys(
    df: DataFrame, keys: DataFrame, bloom_filter: Sieve | None, alias: str
) -> DataFrame:
    """Sum the measures for ``keys`` into a struct column. Pass ``bloom_filter`` if ``keys`` is too large to broadcast.

    Rows are aggregated before any shuffle join to avoid skew from hot keys.
    """
    if bloom_filter is None:
        totals = sum_measures(
            df.join(F.broadcast(keys), list(FACT_KEY), "left_semi"), *FACT_KEY
        )
    else:
        totals = sum_measures(bloom_filter.passed(df), *FACT_KEY).join(
            keys, list(FACT_KEY), "left_semi"
        )
    return totals.select(*FACT_KEY, F.struct(*FACT_MEASURES).alias(alias))


def _find_mismatched_keys(store: Store) -> DataFrame:
    """Return the stale keys whose ``stored`` totals differ from the expected (``due``) totals.

    The ``can_add`` column indicates whether a delta can correct the key.
    """
    keys = materialize(store.read(STALE_KEYS).distinct())
    bloom_filter = (
        _build_key_bloom_filter(keys) if keys.count() > BROADCAST_ROWS else None
    )
    hours = FACTS.slices_of(keys)
    events = get_funnel_events(
        zero_infinite_bids(
            store, store.read(DATED_LOG, set(map(whole_partition, hours)))
        )
    )
    expected_totals = _aggregate_for_keys(
        to_event_measures(events, *FACT_KEY), keys, bloom_filter, "due"
    )
    stored_totals = _aggregate_for_keys(
        store.read(FACTS, hours), keys, bloom_filter, "stored"
    )
    mismatches = expected_totals.join(stored_totals, list(FACT_KEY), "full").filter(
        "due IS DISTINCT FROM stored"
    )
    return materialize(mismatches.withColumn("can_add", F.expr(_CAN_APPLY_DELTA)))


def _build_delta_facts(mismatches: DataFrame, jobs: DataFrame) -> DataFrame:
    delta_exprs = (
        f"due.{name} - coalesce(stored.{name}, 0) AS {name}" for name in FACT_MEASURES
    )
    return tag_source(
        enrich_company(
            mismatches.selectExpr(*FACT_KEY, *delta_exprs).withColumn(
                "bid_set", mean_bid()
            ),
            jobs,
        )
    )


def refresh_changed_keys(
    store: Store, log: DataFrame, jobs: DataFrame
) -> RefreshResult:
    """Correct only the keys whose log rows were added or removed, however late the change arrived.

    Totals match those of ``refresh_changed_dates``, which handles the first run. A corrected key gets its
    job's current company. If a delta cannot be applied (e.g. a key lost its last click), that hour is rebuilt.
    Stale keys are cleared only in the final commit, so an interrupted run is safe to retry.
    """
    if not dated_log.notes_keys(store):
        dates = refresh_changed_dates(store, log, jobs)
        dated_log.enable_stale_key_tracking(store)
        return RefreshResult(0, dates)

    dated_log.sync_dated_log(store, log)
    if store.is_empty(STALE_KEYS):
        return RefreshResult(0, [])
    watermark = Mark.of(store)
    mismatches = _find_mismatched_keys(store)
    recent_rows = filter_since_watermark(store.read(DATED_LOG), watermark.time)
    new_watermark = Mark(watermark.advanced(Backlog.of(recent_rows)).time, tracked=True)
    loaded_rows_change = LOADED_ROWS.overwrite(new_watermark.remembered(recent_rows))

    if hours := FACTS.slices_of(mismatches.filter("NOT can_add")):
        events = zero_infinite_bids(
            store, store.read(DATED_LOG, set(map(whole_partition, hours)))
        )
        facts = build_hourly_facts(events, jobs).filter(FACTS.in_partitions(hours))
        # Advance the watermark in the first commit, or a load after an interruption would double-count these hours' new rows.
        store.commit(
            FACTS.replace(with_last_updated_time(facts, new_watermark.time), hours),
            loaded_rows_change,
            notes=new_watermark.notes(),
        )
        mismatches = mismatches.filter(~FACTS.in_partitions(hours))

    upsert_count = mismatches.count()
    clear_stale_keys = STALE_KEYS.overwrite(store.empty(STALE_KEYS))
    upserts = (
        [
            FACTS.upsert(
                with_last_updated_time(
                    _build_delta_facts(mismatches, jobs), new_watermark.time
                )
            )
        ]
        if upsert_count
        else []
    )
    store.commit(
        *upserts,
        loaded_rows_change,
        clear_stale_keys,
        notes=new_watermark.notes() | {"rebuilt_in": store.version},
    )
    return RefreshResult(upsert_count, sorted(hours))
