"""Streaming jobs that replay stored tables in arrival order until all input is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hiretally.loads.job_table import JOBS, import_jobs
from hiretally.loads.warehouse import FACTS
from hiretally.operators.facts import consolidate_facts
from hiretally.schemas import ARRIVALS, HOURLY_FACTS, JOB
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.replay import replay, replay_tables
from hiretally.sources.tables import DataFolder
from hiretally.streaming import candidates, companies, facts, floods, intake, spend
from hiretally.streaming.batches import ReadJobs


def _replay_log(
    data: DataFolder,
    make_writer: Callable[..., DataStreamWriter],
    **writer_kwargs: ReadJobs
) -> FolderStore:
    store = FolderStore.scratch(data.spark, "stream")
    replay(
        data.tracking(ARRIVALS),
        "write_time",
        partial(make_writer, store=store, **writer_kwargs),
    )
    return store


def stream_append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each micro-batch's hourly facts to the warehouse and return them aggregated by key."""
    data = DataFolder(spark, data_dir)
    store = _replay_log(data, facts.append_facts_writer, read_jobs=data.jobs)
    return consolidate_facts(store.read(FACTS)).select(*HOURLY_FACTS.names)


def stream_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly facts into the warehouse by key and return the final table."""
    data = DataFolder(spark, data_dir)
    return (
        _replay_log(data, facts.upsert_facts_writer, read_jobs=data.jobs)
        .read(FACTS)
        .select(*HOURLY_FACTS.names)
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close hourly windows after two hours of allowed lateness and return the facts with late events."""
    data = DataFolder(spark, data_dir)
    store = _replay_log(data, facts.closing_hours_writer, read_jobs=data.jobs)
    return store.read(facts.FACTS_WITH_LATE_EVENTS).drop("last_updated_time")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close hourly windows after two hours of allowed lateness and return the finalized rows evicted from state."""
    data = DataFolder(spark, data_dir)
    return _replay_log(data, facts.closing_hours_writer, read_jobs=data.jobs).read(
        facts.CLOSED_FACTS
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events into a clean log and return its counts per job and day."""
    return intake.clean_daily_counts(
        _replay_log(DataFolder(spark, data_dir), intake.clean_log_writer)
    )


def stream_sliding_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign spend over one-hour windows sliding every 15 minutes and return the final table."""
    store = _replay_log(DataFolder(spark, data_dir), spend.sliding_spend_writer)
    return store.read(spend.SLIDING_SPEND).drop("dates")


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each campaign's daily spend against a cap and return the final alerts."""
    return _replay_log(DataFolder(spark, data_dir), spend.spend_alerts_writer).read(
        spend.SPEND_ALERTS
    )


def stream_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join applications to clicks from the preceding hour and return all matches."""
    return _replay_log(
        DataFolder(spark, data_dir), candidates.click_conversions_writer
    ).read(candidates.CLICK_CONVERSIONS)


def stream_overdue_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect applications with no decision within 72 hours and return the final list."""
    data = DataFolder(spark, data_dir)
    store = _replay_log(
        data, candidates.overdue_applications_writer, read_jobs=data.jobs
    )
    return candidates.overdue_applications(store)


def stream_click_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click floods per visitor and job as each window closes and return the reports."""
    store = _replay_log(DataFolder(spark, data_dir), floods.click_floods_writer)
    floods.flush_open_windows(store)
    return store.read(floods.CLICK_FLOODS)


def stream_feed_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed lines, aggregate them into hourly totals per job and return the final table."""
    data = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "stream")
    replay(
        data.feed(),
        "feed_id",
        partial(intake.feed_totals_writer, read_jobs=data.jobs, store=store),
    )
    return store.read(intake.JOB_HOURS)


def stream_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC events to a replica of the job table and return it, including soft-deleted jobs."""
    data = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "stream")
    import_jobs(store, data.jobs())
    replay(
        data.job_changes(), "change_id", partial(intake.job_changes_writer, store=store)
    )
    return store.read(JOBS).select(*JOB.names, "deleted", "last_change_id")


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and job changes together and return daily totals by each job's final company."""
    data = DataFolder(spark, data_dir)
    store = FolderStore.scratch(spark, "stream")
    import_jobs(store, data.jobs())
    tables = {"write_time": data.tracking(ARRIVALS), "change_id": data.job_changes()}
    replay_tables(tables, partial(companies.company_totals_writer, store=store))
    return store.read(companies.COMPANY_DAYS)
