"""Click flood detection that reports within minutes, so the source can be blocked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretally.functions.clock import slot
from hiretally.functions.measures import spend, sum_columns
from hiretally.operators.audiences import FLOOD_CLICK_THRESHOLD
from hiretally.operators.events import get_candidate_events
from hiretally.schemas import (
    ARRIVALS,
    CANDIDATE_KEY,
    CLICK,
    DOUBLE,
    LONG,
    TIMESTAMP,
    struct,
)
from hiretally.sources.scratch import materialize
from hiretally.sources.store import Store, Table
from hiretally.streaming.batches import BatchResult, batch_writer
from hiretally.streaming.clocks import arrival_clock

WINDOW_SECONDS = 600
WATERMARK_DELAY_SECONDS = 60

_WINDOW_SCHEMA = struct(
    visitor_id=LONG,
    job_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    clicks=LONG,
    spend=DOUBLE,
)
CLICK_FLOODS = Table("click_floods", _WINDOW_SCHEMA)
OPEN_WINDOWS = Table("open_click_windows", _WINDOW_SCHEMA)
OUT_OF_ORDER_CLICKS = Table("out_of_order_clicks", ARRIVALS)


def _window_ends_by(second: int | None) -> Column:
    return F.lit(False) if second is None else F.unix_seconds("window_end") <= second


def click_floods_writer(
    log: DataFrame,
    store: Store,
    checkpoint: str,
    min_clicks: int = FLOOD_CLICK_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataStreamWriter:
    """Append exactly one row for each tumbling window in which a visitor clicked one job at least ``min_clicks`` times.

    Windows use ``write_time``, which senders cannot forge or delay. A window closes once a row of any
    type has been written ``disorder_seconds`` after its end. Clicks for a window closed by an earlier
    batch go to ``OUT_OF_ORDER_CLICKS``. Call ``flush_open_windows`` when the log has ended.
    """
    window_key = [*CANDIDATE_KEY, "window_start", "window_end"]

    def process_batch(batch: DataFrame) -> BatchResult:
        previous_watermark = store.notes.get("windows_closed")
        clock = arrival_clock(store, batch)
        watermark = max(
            second
            for second in (previous_watermark, clock - disorder_seconds)
            if second is not None
        )
        window_start = slot("unix_seconds(write_time)", window_seconds) * window_seconds
        clicks = get_candidate_events(batch, CLICK).withColumns(
            {
                "window_start": F.timestamp_seconds(window_start),
                "window_end": F.timestamp_seconds(window_start + window_seconds),
            }
        )
        batch_totals = (
            clicks.filter(~_window_ends_by(previous_watermark))
            .groupBy(*window_key)
            .agg(F.count("*").alias("clicks"), spend())
        )
        totals = materialize(
            store.read(OPEN_WINDOWS)
            .unionByName(batch_totals)
            .groupBy(*window_key)
            .agg(*sum_columns("clicks", "spend"))
        )
        changes = [
            CLICK_FLOODS.append(
                totals.filter(
                    _window_ends_by(watermark) & (F.col("clicks") >= min_clicks)
                )
            ),
            OPEN_WINDOWS.overwrite(totals.filter(~_window_ends_by(watermark))),
            OUT_OF_ORDER_CLICKS.append(
                clicks.filter(_window_ends_by(previous_watermark))
            ),
        ]
        return BatchResult(
            changes, {"arrival_clock": clock, "windows_closed": watermark}
        )

    return batch_writer(log, store, checkpoint, process_batch)


def flush_open_windows(store: Store, min_clicks: int = FLOOD_CLICK_THRESHOLD) -> None:
    """Close all open windows and report their floods. Call this once no more rows will arrive for them."""
    open_windows = store.read(OPEN_WINDOWS)
    (max_window_end,) = open_windows.agg(F.unix_seconds(F.max("window_end"))).first()
    if max_window_end is not None:
        append_floods = CLICK_FLOODS.append(
            open_windows.filter(F.col("clicks") >= min_clicks)
        )
        store.commit(
            append_floods,
            OPEN_WINDOWS.overwrite(store.empty(OPEN_WINDOWS)),
            notes={"windows_closed": max_window_end},
        )
