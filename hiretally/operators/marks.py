"""High watermarks for the source log and the warehouse, as timestamp strings that sort chronologically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import format_utc_timestamp
from hiretally.schemas import INITIAL_WATERMARK


def get_source_high_watermark(log: DataFrame) -> DataFrame:
    """Return one row with the log's maximum ``ts``, even if malformed, or null if the log is empty."""
    return log.agg(F.max("ts").alias("source_mark"))


def warehouse_high_water(facts: DataFrame) -> DataFrame:
    """Return one row with the maximum ``last_updated_time``, or ``INITIAL_WATERMARK`` if there is none."""
    latest_update = format_utc_timestamp("unix_seconds(max(last_updated_time))")
    return facts.agg(
        F.coalesce(latest_update, F.lit(INITIAL_WATERMARK)).alias("warehouse_mark")
    )


def detect_new_events(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with both watermarks, whether the log is ahead, and how many rows a load would read."""
    watermark = F.lit(warehouse_high_water(facts).first().warehouse_mark)
    return log.agg(
        F.max("ts").alias("source_mark"),
        watermark.alias("warehouse_mark"),
        F.coalesce(F.max("ts") > watermark, F.lit(False)).alias("has_new_events"),
        F.count_if(F.col("ts") >= watermark).alias("pending_rows"),
        F.count_if(F.col("ts") == watermark).alias("boundary_rows"),
    )
