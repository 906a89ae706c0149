"""Individual load steps, exposed as separate plans for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretally.functions.clock import format_utc_timestamp
from hiretally.operators import events, facts, funnel, marks, sampling
from hiretally.schemas import CLICK, CONVERSION, QUALIFIED, TRACKING, UNQUALIFIED
from hiretally.sources.tables import Tables, open_tables


def _log(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    return open_tables(spark, inputs).tracking(TRACKING)


def scan_tracking(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Read the full event log with its declared schema."""
    return open_tables(spark, inputs).tracking()


def project_tracking(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Select the eight event log columns that a load uses."""
    return events.project_tracking(scan_tracking(spark, inputs))


def filter_event_type(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Filter the event log to clicks."""
    return events.filter_event_types(_log(spark, inputs), CLICK)


def filter_since_mark(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Filter the event log to rows at or after the warehouse watermark."""
    watermark = warehouse_high_water(spark, inputs).first().warehouse_mark
    return events.filter_since_watermark(_log(spark, inputs), watermark)


def default_null_keys(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the event log with null job, publisher, campaign and group ids replaced by 0."""
    return events.default_null_keys(_log(spark, inputs))


def default_null_bid(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return click events with null bids replaced by 0."""
    return events.default_null_bid(filter_event_type(spark, inputs))


def decode_event_time(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return every event log row with the event time decoded from its id."""
    return events.decode_event_time(_log(spark, inputs))


def attach_event_time(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the rows with a valid id, replacing the stored ``ts`` with the time decoded from the id."""
    return events.attach_event_time(_log(spark, inputs))


def format_event_time(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return each valid id with its event time formatted as a string with second precision."""
    return events.get_timed_events(_log(spark, inputs)).select(
        "create_time", format_utc_timestamp("event_second").alias("ts")
    )


def bucket_date_hour(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return each valid id with its date and hour bucket."""
    timed_events = events.get_timed_events(_log(spark, inputs))
    return timed_events.select(
        "create_time", F.col("dates").alias("date"), F.col("hours").alias("hour")
    )


def assign_event_ids(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Add the id and string timestamp required by the event log to events from an external system."""
    return events.assign_event_ids(open_tables(spark, inputs).foreign_events())


def hourly_clicks(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Aggregate clicks, mean bid and spend per hour and key."""
    return funnel.hourly_clicks(_log(spark, inputs))


def hourly_conversions(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Count applications per hour and key."""
    return funnel.hourly_count(_log(spark, inputs), CONVERSION, "conversions")


def hourly_qualified(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Count qualified applications per hour and key."""
    return funnel.hourly_count(_log(spark, inputs), QUALIFIED, "qualified")


def hourly_unqualified(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Count unqualified applications per hour and key."""
    return funnel.hourly_count(_log(spark, inputs), UNQUALIFIED, "unqualified")


def merge_metrics(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Build the four metric tables separately and merge them."""
    return funnel.merge_metrics(
        *funnel.build_metric_tables(_log(spark, inputs)).values()
    )


def hourly_funnel(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute the same result as ``merge_metrics`` in a single pass."""
    return funnel.hourly_funnel(_log(spark, inputs))


def enrich_company(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Enrich the hourly funnel with each job's company."""
    return facts.enrich_company(
        hourly_funnel(spark, inputs), open_tables(spark, inputs).jobs()
    )


def shape_facts(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Rename and reorder the enriched funnel's columns to match the fact table schema."""
    return facts.to_fact_schema(enrich_company(spark, inputs))


def tag_source(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the final fact rows, tagged with their source for lineage."""
    return facts.tag_source(shape_facts(spark, inputs))


def source_high_water(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the source high watermark: the maximum stored ``ts`` in the event log."""
    return marks.get_source_high_watermark(_log(spark, inputs))


def warehouse_high_water(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the high watermark recorded by the last warehouse load."""
    return marks.warehouse_high_water(open_tables(spark, inputs).facts())


def detect_new_events(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Report whether the event log is ahead of the warehouse, and by how many rows."""
    return marks.detect_new_events(
        _log(spark, inputs), open_tables(spark, inputs).facts()
    )


def job_group_ids(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the group id of every job that has one."""
    return sampling.job_group_ids(open_tables(spark, inputs).jobs())


def distinct_publishers(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the distinct ids in the publisher table."""
    return sampling.distinct_publishers(open_tables(spark, inputs).publishers())
