"""Load and maintenance plans. Each writes to a new scratch store, leaving the input tables unchanged."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretally.functions.clock import utc_date, week_start
from hiretally.loads import (
    backfill,
    event_log,
    incremental,
    job_table,
    maintenance,
    polling,
    publish,
    status,
)
from hiretally.loads.warehouse import FACTS, import_facts
from hiretally.operators import sampling
from hiretally.schemas import HOURLY_FACTS, TRACKING, WRITTEN_LOG
from hiretally.sources import bucketed_jobs
from hiretally.sources.appends import append_once
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.scratch import new_scratch_path
from hiretally.sources.tables import DataFolder, parquet

SEED = 42
EVENTS_PER_JOB = 50
LOAD_TEST_DAY = datetime(2025, 4, 2, tzinfo=UTC)
# Simulates late-arriving data: rows whose write time in epoch seconds is a multiple of this become visible late.
DELAYED_ROWS = 50
LAST_LOAD = datetime(2025, 3, 24, tzinfo=UTC)


def _copy_warehouse(tables: DataFolder) -> FolderStore:
    store = FolderStore.scratch(tables.spark, "warehouse")
    import_facts(store, tables.facts())
    return store


def _read_stored_facts(store: FolderStore) -> DataFrame:
    return store.read(FACTS).select(*HOURLY_FACTS.names)


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the event log into an empty warehouse and return the stored facts."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "warehouse")
    incremental.first_load(store, tables.tracking(TRACKING), tables.jobs())
    return _read_stored_facts(store)


def hourly_facts_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load using a bucketed copy of the job table to avoid shuffling it, and return the facts."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "warehouse")
    bucketed_path = new_scratch_path(spark, "jobs")
    bucketed_jobs.publish_jobs(tables.jobs(), bucketed_path)
    incremental.first_load(
        store,
        tables.tracking(TRACKING),
        bucketed_jobs.read_latest_jobs(spark, bucketed_path),
    )
    return _read_stored_facts(store)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events at or after the watermark to a copy of the warehouse and return the new rows."""
    tables = DataFolder(spark, data_dir)
    store = _copy_warehouse(tables)
    existing_folders = set(store.folders(FACTS))
    incremental.append_new_events(store, tables.tracking(TRACKING), tables.jobs())
    return store.read_folders(
        FACTS, set(store.folders(FACTS)) - existing_folders
    ).select(*HOURLY_FACTS.names)


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new events into a copy of the warehouse and return the full fact table."""
    tables = DataFolder(spark, data_dir)
    store = _copy_warehouse(tables)
    incremental.upsert_new_events(store, tables.tracking(TRACKING), tables.jobs())
    return _read_stored_facts(store)


def refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dates with new or late events in a copy of the warehouse and return the full fact table."""
    tables = DataFolder(spark, data_dir)
    store = _copy_warehouse(tables)
    incremental.refresh_dates(store, tables.tracking(WRITTEN_LOG), tables.jobs())
    return _read_stored_facts(store)


def refresh_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse before and after out-of-order rows of any age arrive, and return totals per date."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "warehouse")
    tracking = tables.tracking(WRITTEN_LOG)
    for snapshot in (
        tracking.filter(F.unix_seconds("write_time") % DELAYED_ROWS != 0),
        tracking,
    ):
        incremental.refresh_changed_dates(store, snapshot, tables.jobs())
    return backfill.manifest(store.read(FACTS))


def backfill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new warehouse in batches and return its per-date manifest."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "warehouse")
    backfill.backfill(store, tables.tracking(TRACKING), tables.jobs())
    return backfill.manifest(store.read(FACTS))


def polling_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the event log as of the end of each week and return the report for each polling cycle."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "warehouse")
    write_dates = tables.tracking().select(
        utc_date("unix_seconds(write_time)").alias("day")
    )
    mondays = sorted(
        monday
        for (monday,) in write_dates.select(week_start("day")).distinct().collect()
    )
    week_ends = [
        datetime.combine(monday + timedelta(weeks=1), time.min, UTC)
        for monday in mondays
    ]
    polling.poll(store, tables.tracking, tables.jobs, week_ends)
    week_start_col = utc_date("unix_seconds(cycle_end)") - 7
    return (
        store.read(polling.CYCLES)
        .select(week_start_col.alias("week_start"), "*")
        .drop("cycle_end")
    )


def consolidate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the warehouse to one row per key and return it."""
    store = _copy_warehouse(DataFolder(spark, data_dir))
    maintenance.consolidate(store)
    return store.read(FACTS)


def restate_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the company ids in a copy of the warehouse and return the reassigned spend."""
    tables = DataFolder(spark, data_dir)
    return maintenance.restate_companies(_copy_warehouse(tables), tables.jobs())


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dates that do not match the event log in a copy of the warehouse, and return the corrections."""
    tables = DataFolder(spark, data_dir)
    (log_start,) = (
        tables.tracking().select(utc_date("unix_seconds(min(write_time))")).first()
    )
    tracking = tables.tracking(WRITTEN_LOG)
    return maintenance.repair_dates(
        _copy_warehouse(tables), tracking, tables.jobs(), log_start or date.max
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table's change feed: the inserts and updates from each daily load."""
    store = FolderStore.scratch(spark, "changes")
    publish.publish_fact_changes(store, DataFolder(spark, data_dir).tracking())
    return store.read(publish.FACT_CHANGES)


def ingest_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into a new event log and return the ingestion status of each line."""
    store = FolderStore.scratch(spark, "log")
    event_log.ingest(store, DataFolder(spark, data_dir).feed())
    return event_log.ingest_receipts(store)


def dedupe_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log, keeping the latest write of each event, and return the stored result."""
    store = FolderStore.scratch(spark, "log")
    event_log.deduplicate(store, DataFolder(spark, data_dir).tracking())
    return store.read(event_log.DEDUPLICATED_LOG)


def archive_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log by event date and return a summary of the archive."""
    store = FolderStore.scratch(spark, "archive")
    event_log.archive(store, DataFolder(spark, data_dir).tracking())
    return event_log.archive_summary(store.read(event_log.ARCHIVE))


def sink_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all events to a new log table through a data source and return that table."""
    target = parquet(new_scratch_path(spark, "log"))
    append_once(target, DataFolder(spark, data_dir).tracking(TRACKING), append_id="all")
    return target.read(spark, TRACKING)


def sample_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample combinations of dimension keys, 50 times as many as there are rows in the job table."""
    tables = DataFolder(spark, data_dir)
    jobs = tables.jobs()
    return sampling.sample_dimension_keys(
        jobs, tables.publishers(), EVENTS_PER_JOB * jobs.count(), SEED
    )


def generate_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 50 synthetic events per job to a new event log and return that log."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "log")
    num_rows = EVENTS_PER_JOB * tables.jobs().count()
    events = sampling.generate_tracking(
        tables.jobs(),
        tables.publishers(),
        num_rows,
        LOAD_TEST_DAY,
        timedelta(days=1),
        SEED,
    )
    store.commit(event_log.LOG.append(events))
    return store.read(event_log.LOG)


def apply_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a copy of the job table and return the current jobs."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "jobs")
    job_table.import_jobs(store, tables.jobs())
    job_table.apply_job_changes(store, tables.job_changes())
    return job_table.current_jobs(store)


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each job (SCD Type 2 history)."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "jobs")
    job_table.write_job_history(store, tables.jobs(), tables.job_changes())
    return store.read(job_table.JOB_HISTORY)


def live_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stored log, append later events, and report loaded, pending and missed data per company and day."""
    tables = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "deployment")
    tracking = tables.tracking()
    before_last_load = F.col("write_time") < LAST_LOAD
    store.commit(event_log.LOG.append(tracking.filter(before_last_load)))
    incremental.first_load(store, store.read(event_log.LOG), tables.jobs())
    store.commit(event_log.LOG.append(tracking.filter(~before_last_load)))
    return status.load_status(store, store.read(event_log.LOG), tables.jobs())
