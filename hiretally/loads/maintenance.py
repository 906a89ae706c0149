"""Warehouse maintenance tasks that run between loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.loads import dated_log
from hiretally.loads.dated_log import DATED_LOG
from hiretally.loads.warehouse import (
    FACTS,
    Mark,
    zero_infinite_bids,
    with_last_updated_time,
)
from hiretally.operators.events import project_tracking
from hiretally.operators.facts import (
    consolidate_facts,
    enrich_company,
    build_hourly_facts,
    find_stale_companies,
)
from hiretally.operators.warehouse_quality import reconcile_warehouse
from hiretally.sources.scratch import materialize, snapshot
from hiretally.sources.store import Partitions, Store, Table


def consolidate(store: Store, dates: Partitions | None = None) -> None:
    """Merge the fact rows that separate loads appended for the same key, for the given dates (default: all)."""
    facts = consolidate_facts(store.read(FACTS, dates))
    store.commit(
        FACTS.overwrite(facts) if dates is None else FACTS.replace(facts, dates)
    )


def compact(store: Store, table: Table) -> None:
    """Compact a table's small files. Rows are unchanged, so upserted facts stay merged."""
    upsert_version = store.notes.get("upserted_in")
    still_merged = upsert_version is not None and not store.changed_since(
        FACTS, upsert_version
    )
    notes = {"upserted_in": store.version + 1} if still_merged else {}
    store.commit(table.overwrite(store.read(table).hint("rebalance")), notes=notes)


def restate_companies(store: Store, jobs: DataFrame) -> DataFrame:
    """Update every fact row to its job's current company and return a summary of the reassignments.

    Only date partitions containing a stale company are rewritten.
    """
    reassignments = materialize(find_stale_companies(store.read(FACTS), jobs))
    dates = FACTS.partitions_of(reassignments)
    if dates:
        store.commit(
            FACTS.replace(
                enrich_company(store.read(FACTS, dates).drop("company_id"), jobs), dates
            )
        )
    return reassignments.groupBy("job_id", "old_company_id", "new_company_id").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.min("dates").alias("first_date"),
        F.max("dates").alias("last_date"),
        F.sum("spend").alias("spend"),
    )


def _get_expected_rows(store: Store, log: DataFrame, watermark: Mark) -> DataFrame:
    """Return the rows the warehouse should reflect: those below the watermark and those loaded at or above it."""
    below_watermark = (
        F.col("ts") < watermark.time
        if watermark.tracked
        else F.col("ts") <= watermark.time
    )
    expected_rows = (
        project_tracking(log)
        .filter(F.col("ts").isNull() | below_watermark)
        .union(watermark.taken(store).filter(~below_watermark))
    )
    return zero_infinite_bids(store, expected_rows)


def repair_dates(
    store: Store, log: DataFrame, jobs: DataFrame, since: date
) -> DataFrame:
    """Rebuild the dates with missing or double-counted events and return the correction for each date.

    The log must be complete from ``since`` onwards; earlier dates are not modified. Events above the
    watermark are left for the next load, so the watermark does not advance. A log with ``write_time`` is
    scanned once to verify every row of the dated log, and only partitions from ``since`` onwards are aggregated.
    """
    watermark = Mark.of(store)
    if use_dated_log := dated_log.has_write_time(log):
        dated_log.sync_dated_log(store, log, whole_rows=True)
    log = (
        store.read(DATED_LOG).filter(F.col("dates") >= since)
        if use_dated_log
        else snapshot(log)
    )
    rows_to_reconcile = dated_log.with_event_date(
        _get_expected_rows(store, log, watermark)
    ).filter(F.col("dates") >= since)
    corrections = materialize(
        reconcile_warehouse(rows_to_reconcile, store.read(FACTS))
        .groupBy("dates")
        .agg(
            F.expr("count_if(status != 'match')").alias("wrong_jobs"),
            F.sum("stored_clicks").alias("clicks_before"),
            F.sum("log_clicks").alias("clicks_after"),
            F.sum("stored_spend").alias("spend_before"),
            F.sum("log_spend").alias("spend_after"),
        )
        .filter("wrong_jobs > 0")
    )
    dates = FACTS.partitions_of(corrections)
    if dates:
        expected_rows = _get_expected_rows(
            store, store.read(DATED_LOG, dates) if use_dated_log else log, watermark
        )
        facts = build_hourly_facts(expected_rows, jobs).filter(
            FACTS.in_partitions(dates)
        )
        store.commit(
            FACTS.replace(with_last_updated_time(facts, watermark.time), dates),
            notes=watermark.notes(),
        )
    return corrections
