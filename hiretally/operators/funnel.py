"""Hiring funnel aggregations by job, hour, publisher, campaign and group.

A measure with no events in a given hour is null, not 0.
"""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hiretally.functions.measures import count_events_or_null
from hiretally.operators.events import get_funnel_events
from hiretally.schemas import (
    CLICK,
    CONVERSION,
    EVENT_TYPES,
    FUNNEL_KEY,
    QUALIFIED,
    UNQUALIFIED,
)


def _group_by_hour(event_log: DataFrame, *event_types: str) -> GroupedData:
    events = get_funnel_events(event_log, *event_types)
    return events.withColumnsRenamed({"dates": "date", "hours": "hour"}).groupBy(
        *FUNNEL_KEY
    )


def hourly_funnel(event_log: DataFrame) -> DataFrame:
    """Compute all six measures in one scan and one shuffle. Partial aggregation mitigates skew from hot jobs."""
    return _group_by_hour(event_log, *EVENT_TYPES).agg(
        F.avg("cost").alias("bid_set"),
        count_events_or_null(CLICK).alias("clicks"),
        F.sum("cost").alias("spend_hour"),
        count_events_or_null(CONVERSION).alias("conversions"),
        count_events_or_null(QUALIFIED).alias("qualified"),
        count_events_or_null(UNQUALIFIED).alias("unqualified"),
    )


def hourly_clicks(event_log: DataFrame) -> DataFrame:
    """Compute the hourly click count, mean bid and total spend."""
    return _group_by_hour(event_log, CLICK).agg(
        F.avg("cost").alias("bid_set"),
        F.count("*").alias("clicks"),
        F.sum("cost").alias("spend_hour"),
    )


def hourly_count(
    event_log: DataFrame, event_type: str, output_column: str
) -> DataFrame:
    """Count events of one type per hour, as ``output_column``."""
    return _group_by_hour(event_log, event_type).agg(F.count("*").alias(output_column))


def build_metric_tables(event_log: DataFrame) -> dict[str, DataFrame]:
    """Build the four hourly metric tables, keyed by event type."""
    return {
        CLICK: hourly_clicks(event_log),
        CONVERSION: hourly_count(event_log, CONVERSION, "conversions"),
        QUALIFIED: hourly_count(event_log, QUALIFIED, "qualified"),
        UNQUALIFIED: hourly_count(event_log, UNQUALIFIED, "unqualified"),
    }


def merge_metrics(*tables: DataFrame) -> DataFrame:
    """Merge metric tables with one row per key into a wide table, keeping keys from every input.

    A union followed by an aggregation needs only one shuffle. Chained full outer joins would
    reshuffle the growing result for each table.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    measures = [name for name in unioned.columns if name not in FUNNEL_KEY]
    return unioned.groupBy(*FUNNEL_KEY).agg(
        *(F.max(name).alias(name) for name in measures)
    )
