"""Late-event detection and arrival-time progress tracking for streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import HOUR
from hiretally.sources.store import Store

ALLOWED_LATENESS_SECONDS = 2 * HOUR


def is_late(allowance_seconds: int) -> Column:
    """Return a predicate for events written to the log more than ``allowance_seconds`` after their event time."""
    return F.expr(f"write_time > timestamp_seconds(event_second + {allowance_seconds})")


def arrival_clock(store: Store, batch: DataFrame) -> int:
    """Return the ``write_time`` high-water mark in epoch seconds, including this batch.

    Callers should save it in the store's notes as ``arrival_clock``. Spark's watermark follows event time,
    so one id with a far-future timestamp would close every hourly window and drop all subsequent events.
    Such an id cannot advance this clock.
    """
    (max_write_second,) = batch.agg(F.unix_seconds(F.max("write_time"))).first()
    return max(
        (
            clock
            for clock in (max_write_second, store.notes.get("arrival_clock"))
            if clock is not None
        ),
        default=0,
    )
