"""Parse raw publisher feed lines into event log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import format_utc_timestamp
from hiretally.functions.event_ids import is_in_uuid_time_range, make_serial_id
from hiretally.schemas import DIMENSION_ID_COLUMNS, TRACKING

# Field order within a line. Fields are comma-separated, with no quoting or trimming.
LINE_FIELDS = (
    "bid",
    "campaign_id",
    "custom_track",
    "group_id",
    "job_id",
    "publisher_id",
)

_ID_PATTERN = r"\A[0-9]{0,18}\z"
_BID_PATTERN = r"\A([0-9]+(\.[0-9]+)?)?\z"


def _field_sql(name: str) -> str:
    return f"get(fields, {LINE_FIELDS.index(name)})"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason`` for invalid lines."""
    valid_ids_sql = " AND ".join(
        f"{_field_sql(name)} RLIKE r'{_ID_PATTERN}'" for name in DIMENSION_ID_COLUMNS
    )
    reason_sql = f"""
        CASE WHEN line IS NULL THEN 'missing_line'
             WHEN size(fields) != {len(LINE_FIELDS)} THEN 'field_count'
             WHEN NOT ({valid_ids_sql}) THEN 'bad_id'
             WHEN {_field_sql("bid")} NOT RLIKE r'{_BID_PATTERN}' THEN 'bad_bid'
        END"""
    cast_exprs = (
        f"try_cast(nullif({_field_sql(name)}, '') AS {TRACKING[name].dataType.simpleString()}) AS {name}"
        for name in LINE_FIELDS
    )
    return feed.withColumn("fields", F.split("line", ",")).selectExpr(
        *feed.columns, *cast_exprs, f"{reason_sql} AS reason"
    )


def parse_feed_events(feed: DataFrame) -> DataFrame:
    """Deduplicate and parse feed rows, adding the event log's ``create_time`` and ``ts`` columns.

    The generated ID embeds the full ``feed_id``, so it is stable across runs and unique per row.
    """
    micros_sql = "unix_micros(occurred_at)"
    return parse_lines(feed.distinct()).withColumns(
        {
            "create_time": make_serial_id(micros_sql, "feed_id"),
            "ts": F.when(
                is_in_uuid_time_range(micros_sql),
                format_utc_timestamp("unix_seconds(occurred_at)"),
            ),
            "reason": F.coalesce(
                "reason",
                F.when(~is_in_uuid_time_range(micros_sql), "time_out_of_range"),
            ),
        }
    )
