"""Data quality checks for the event log and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hiretally.loads import event_log
from hiretally.operators import log_quality, sampling, sketches, warehouse_quality
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.tables import Tables, open_tables

SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def validate_tracking(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Split the event log into valid and quarantined rows and return the failures per rule."""
    source = open_tables(spark, inputs).source("tracking")
    return event_log.validate(FolderStore.scratch(spark, "validation"), source)


def unknown_dimension_ids(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Find job and publisher ids that appear in events but are missing from their dimension tables."""
    tables = open_tables(spark, inputs)
    return log_quality.unknown_dimension_ids(
        tables.tracking(), tables.jobs(), tables.publishers()
    )


def job_attribute_mismatches(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Find jobs whose events have a different campaign or group from the job table."""
    tables = open_tables(spark, inputs)
    return log_quality.job_attribute_mismatches(tables.tracking(), tables.jobs())


def clock_skew_by_node(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Measure the clock skew between stored timestamps and event time for each collector node."""
    return log_quality.clock_skew_by_node(open_tables(spark, inputs).tracking())


def events_missed_by_polling(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Report the events and spend that a timestamp-based polling loader would miss."""
    return log_quality.events_missed_by_polling(open_tables(spark, inputs).tracking())


def publisher_outages(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Find gaps of six hours or more in which a publisher sent no events."""
    return log_quality.publisher_outages(open_tables(spark, inputs).tracking())


def approx_arrival_delay(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Estimate event arrival delay, to help choose a lookback window and the allowed lateness."""
    return sketches.arrival_delay(open_tables(spark, inputs).tracking())


def sample_tracking(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return a deterministic, weighted stratified sample of 100 events per publisher and event type."""
    return sampling.stratified_sample(
        open_tables(spark, inputs).tracking(), SAMPLE_SIZE, SAMPLE_SEED
    )


def audit_warehouse(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Count duplicate keys, duplicate rows and invalid measures in the fact table, per date."""
    return warehouse_quality.audit_warehouse(open_tables(spark, inputs).facts())


def reconcile_warehouse(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Reconcile the warehouse with the event log, per job and day."""
    tables = open_tables(spark, inputs)
    return warehouse_quality.reconcile_warehouse(tables.tracking(), tables.facts())
