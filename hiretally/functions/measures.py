"""Shared definitions of the hiring funnel measures."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretally.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED

# Event type -> name of its count column in reports.
COUNT_COLUMN_NAMES = {
    CLICK: "clicks",
    CONVERSION: "conversions",
    QUALIFIED: "qualified",
    UNQUALIFIED: "unqualified",
}


def is_event_type(event_type: str) -> Column:
    """Check the event type. Matching is exact and case-sensitive: ``Click`` is not a click."""
    return F.expr(f"custom_track = '{event_type}'")


def click_cost() -> Column:
    """Return a click's bid, treating null and NaN as 0. Null for other events, which have no cost."""
    return F.expr(
        f"CASE WHEN custom_track = '{CLICK}' THEN nanvl(coalesce(bid, 0D), 0D) END"
    )


def has_infinite_bid() -> Column:
    return F.abs("bid").eqNullSafe(math.inf)


def bid_for_database() -> Column:
    """Encode the bid so any database can store it: NaN as null, and infinity as the max double of the same sign."""
    clamped_bid = F.when(has_infinite_bid(), F.signum("bid") * sys.float_info.max)
    return clamped_bid.otherwise(F.nanvl("bid", F.lit(None)))


def bid_from_database() -> Column:
    """Decode a stored bid, mapping the max double back to infinity."""
    return F.when(
        F.abs("bid") == sys.float_info.max, F.col("bid") * math.inf
    ).otherwise(F.col("bid"))


def count_events(event_type: str) -> Column:
    """Count the events of one type in a group; 0 if there are none."""
    return F.expr(f"count_if(custom_track = '{event_type}')")


def event_counts(*event_types: str) -> list[Column]:
    """Return a ``count_events`` aggregate for each type, aliased according to ``COUNT_COLUMN_NAMES``."""
    return [
        count_events(event_type).alias(COUNT_COLUMN_NAMES[event_type])
        for event_type in event_types
    ]


def count_events_or_null(event_type: str) -> Column:
    """Count the events of one type in a group; null if there are none, matching the warehouse convention."""
    return F.expr(f"sum(CASE WHEN custom_track = '{event_type}' THEN 1 END)")


def total(expr: str) -> Column:
    """Sum an expression over a group, returning 0 instead of null when there are no non-null values."""
    return F.expr(f"coalesce(sum({expr}), 0)")


def spend() -> Column:
    """Sum ``cost`` over a group of funnel events, aliased as ``spend``; 0 if there are no clicks."""
    return total("cost").alias("spend")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name. A sum is null if all its values are null."""
    return [F.sum(name).alias(name) for name in columns]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two expressions, returning null unless the denominator is positive."""
    return F.expr(
        f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"
    )


def mean_bid() -> Column:
    """Compute a fact row's mean bid from its sums, because averages cannot be re-aggregated."""
    return F.try_divide("spend_hour", "clicks")
