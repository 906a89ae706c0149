"""Event log preprocessing: filtering, event ID decoding and null handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import utc_date, utc_hour, format_utc_timestamp
from hiretally.functions.event_ids import (
    is_in_uuid_time_range,
    extract_epoch_micros,
    extract_epoch_seconds,
    is_valid_id,
    make_id,
)
from hiretally.functions.measures import click_cost
from hiretally.schemas import DIMENSION_ID_COLUMNS, EVENT_TYPES, TRACKING


def project_tracking(event_log: DataFrame) -> DataFrame:
    """Select the eight tracking columns required for a load."""
    return event_log.select(*TRACKING.names)


def filter_event_types(event_log: DataFrame, *event_types: str) -> DataFrame:
    """Return rows whose event type exactly matches one of ``event_types``."""
    return event_log.filter(F.col("custom_track").isin(*event_types))


def filter_since_watermark(event_log: DataFrame, watermark: str) -> DataFrame:
    """Return rows whose stored ``ts`` is at or after the watermark. The string comparison allows predicate pushdown."""
    return event_log.filter(F.col("ts") >= watermark)


def default_null_keys(event_log: DataFrame) -> DataFrame:
    """Fill null job, publisher, campaign and group IDs with 0, the sentinel for unknown."""
    return event_log.fillna(0, subset=list(DIMENSION_ID_COLUMNS))


def default_null_bid(event_log: DataFrame) -> DataFrame:
    """Fill null and NaN bids with 0 so they lower the mean bid instead of being excluded from it."""
    return event_log.fillna(0, subset=["bid"])


def filter_invalid_ids(event_log: DataFrame) -> DataFrame:
    """Return rows whose ID is not a version-1 UUID and therefore has no event time."""
    return event_log.filter(~is_valid_id())


def get_timed_events(event_log: DataFrame) -> DataFrame:
    """Keep rows with a valid ID and derive ``event_second``, ``dates`` and ``hours`` from it in UTC."""
    return (
        event_log.filter(is_valid_id())
        .withColumn("event_second", extract_epoch_seconds())
        .withColumns(
            {"dates": utc_date("event_second"), "hours": utc_hour("event_second")}
        )
    )


def get_funnel_events(event_log: DataFrame, *event_types: str) -> DataFrame:
    """Return timestamped events of the given types (default: all four) with ``cost`` and null keys set to 0."""
    filtered_events = filter_event_types(event_log, *(event_types or EVENT_TYPES))
    return default_null_keys(get_timed_events(filtered_events)).withColumn(
        "cost", click_cost()
    )


def get_candidate_events(event_log: DataFrame, *event_types: str) -> DataFrame:
    """Return funnel events that have both a visitor ID and a known job ID."""
    return get_funnel_events(
        event_log.filter("visitor_id IS NOT NULL AND job_id != 0"), *event_types
    )


def attach_event_time(event_log: DataFrame) -> DataFrame:
    """Return the tracking columns of rows with a valid ID, replacing ``ts`` with the ID's timestamp."""
    return project_tracking(
        get_timed_events(event_log).withColumn(
            "ts", format_utc_timestamp("event_second")
        )
    )


def decode_event_time(event_log: DataFrame) -> DataFrame:
    """Decode each row's ID into a time string, timestamp, date and hour. Invalid IDs produce nulls."""
    epoch_seconds_sql = "unix_seconds(event_time)"
    return (
        project_tracking(event_log)
        .withColumn(
            "event_time",
            F.timestamp_micros(F.when(is_valid_id(), extract_epoch_micros())),
        )
        .withColumns(
            {
                "ts": format_utc_timestamp(epoch_seconds_sql),
                "dates": utc_date(epoch_seconds_sql),
                "hours": utc_hour(epoch_seconds_sql),
            }
        )
    )


def assign_event_ids(events: DataFrame) -> DataFrame:
    """Derive the log's ID and ``ts`` string from each external event's ``event_id`` and timestamp ``ts``.

    The ID depends only on those two values, so re-importing an event produces the same ID.
    """
    return events.select(
        "event_id",
        make_id("unix_micros(ts)", node="event_id").alias("create_time"),
        F.when(
            is_in_uuid_time_range("unix_micros(ts)"),
            format_utc_timestamp("unix_seconds(ts)"),
        ).alias("ts"),
    )
