"""Streaming campaign spend aggregates and alerts. Late events are never dropped; they update the stored results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretally.functions.clock import utc_date
from hiretally.functions.measures import event_counts, spend, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.schemas import (
    CLICK,
    CONVERSION,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TIMESTAMP,
    struct,
)
from hiretally.sources.scratch import materialize
from hiretally.sources.store import UpsertKey, Store, Table
from hiretally.streaming.batches import BatchResult, batch_writer, read_buckets

DAILY_CAP = 20.0
# Per-second rows are sorted by bucket within each date partition, so reads can skip other campaigns' row groups.
CAMPAIGN_BUCKETS = 4096

_WINDOW_KEY = ("campaign_id", "window_start", "window_end", "dates")
_CAMPAIGN_DAY_KEY = ("campaign_id", "dates")

SLIDING_SPEND = Table(
    "sliding_spend",
    struct(
        campaign_id=LONG,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        clicks=LONG,
        conversions=LONG,
        spend=DOUBLE,
        dates=DATE,
    ),
    partition_by="dates",
    key=UpsertKey(_WINDOW_KEY, added=("clicks", "conversions", "spend")),
)
SPEND_BY_SECOND = Table(
    "spend_by_second",
    struct(
        campaign_id=LONG,
        dates=DATE,
        event_second=LONG,
        clicks=LONG,
        spend=DOUBLE,
        bucket=INT,
    ),
    partition_by="dates",
    slice_by="bucket",
)
# Daily spend excluding refunds, which is an upper bound on that day's running sum.
CHARGED_SPEND = Table(
    "charged_spend",
    struct(campaign_id=LONG, dates=DATE, charged=DOUBLE),
    partition_by="dates",
    key=UpsertKey(_CAMPAIGN_DAY_KEY, added=("charged",)),
)
SPEND_ALERTS = Table(
    "spend_alerts",
    struct(
        campaign_id=LONG,
        dates=DATE,
        reached_at=TIMESTAMP,
        spend_at_alert=DOUBLE,
        clicks_after=LONG,
        day_spend=DOUBLE,
    ),
    partition_by="dates",
    key=UpsertKey(_CAMPAIGN_DAY_KEY, keep="reached_at IS NOT NULL"),
)


def sliding_spend_writer(
    log: DataFrame,
    store: Store,
    checkpoint: str,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> DataStreamWriter:
    """Maintain each campaign's clicks, conversions and spend in windows of ``length`` that slide by ``step``."""

    def process_batch(batch: DataFrame) -> BatchResult:
        windowed_events = (
            get_funnel_events(batch, CLICK, CONVERSION)
            .withColumn(
                "window", F.window(F.timestamp_seconds("event_second"), length, step)
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .withColumn("dates", utc_date("unix_seconds(window_start)"))
        )
        totals = windowed_events.groupBy(*_WINDOW_KEY).agg(
            *event_counts(CLICK, CONVERSION), spend()
        )
        return BatchResult([SLIDING_SPEND.upsert(totals)])

    return batch_writer(log, store, checkpoint, process_batch)


def spend_alerts(seconds: DataFrame, cap: float = DAILY_CAP) -> DataFrame:
    """Find when each campaign's daily spend first reached the cap, given rows of ``SPEND_BY_SECOND``.

    The running sum is over one row per second, so a window partition has at most 86,400 rows.
    """
    day_window = Window.partitionBy("campaign_id", "dates")
    is_cap_reached = F.expr(
        f"round(running_spend, 2) >= {cap}D AND NOT isnan(running_spend)"
    )
    return (
        seconds.groupBy("campaign_id", "dates", "event_second")
        .agg(*sum_columns("clicks", "spend"))
        .withColumn(
            "running_spend", F.sum("spend").over(day_window.orderBy("event_second"))
        )
        .withColumn(
            "reached",
            F.min(F.when(is_cap_reached, F.col("event_second"))).over(day_window),
        )
        .filter("reached IS NOT NULL")
        .groupBy(
            "campaign_id", "dates", F.timestamp_seconds("reached").alias("reached_at")
        )
        .agg(
            F.expr("max(if(event_second = reached, running_spend, NULL))").alias(
                "spend_at_alert"
            ),
            total("if(event_second > reached, clicks, 0)").alias("clicks_after"),
            F.sum("spend").alias("day_spend"),
        )
    )


def spend_alerts_writer(
    log: DataFrame, store: Store, checkpoint: str, cap: float = DAILY_CAP
) -> DataStreamWriter:
    """Maintain one alert for each campaign and date whose spend reaches the cap.

    A late click can change when the cap was reached, so spend is stored per second. A day's history is reread
    only if the batch could push it over the cap, or has a click at or before its alert time. Later clicks
    just increment the alert's totals.
    """
    key = list(_CAMPAIGN_DAY_KEY)
    bucket = F.expr(f"int(pmod(xxhash64(campaign_id), {CAMPAIGN_BUCKETS}))")

    def process_batch(batch: DataFrame) -> BatchResult:
        spend_by_second = (
            get_funnel_events(batch, CLICK)
            .groupBy(*key, "event_second")
            .agg(*event_counts(CLICK), spend())
        )
        new_spend = materialize(spend_by_second.withColumn("bucket", bucket))
        batch_totals = new_spend.groupBy(*key).agg(
            F.min("event_second").alias("first"),
            *sum_columns("clicks", "spend"),
            total("greatest(spend, 0)").alias("more"),
        )
        partitions = SPEND_ALERTS.partitions_of(new_spend)
        stored_state = store.read(CHARGED_SPEND, partitions).join(
            store.read(SPEND_ALERTS, partitions), key, "left"
        )
        campaign_days = materialize(batch_totals.join(stored_state, key, "left"))
        is_after_alert = F.expr("(first > unix_seconds(reached_at)) IS TRUE")
        incremented_alerts = campaign_days.filter(is_after_alert).withColumns(
            {
                "clicks_after": F.expr("clicks_after + clicks"),
                "day_spend": F.expr("day_spend + spend"),
            }
        )
        # A one-cent tolerance accounts for rounding of the running sum.
        days_to_recompute = campaign_days.filter(
            ~is_after_alert & F.expr(f"coalesce(charged, 0) + more >= {cap}D - 0.01")
        )
        days_with_history = days_to_recompute.filter("charged IS NOT NULL").withColumn(
            "bucket", bucket
        )
        history = (
            read_buckets(store, SPEND_BY_SECOND, days_with_history)
            .unionByName(new_spend)
            .join(days_to_recompute, key, "left_semi")
        )
        recomputed_alerts = days_to_recompute.select(*key).join(
            spend_alerts(history, cap), key, "left"
        )
        return BatchResult(
            [
                SPEND_BY_SECOND.append(new_spend),
                CHARGED_SPEND.upsert(
                    campaign_days.withColumn("charged", F.col("more"))
                ),
                SPEND_ALERTS.upsert(
                    recomputed_alerts.union(
                        incremented_alerts.select(*recomputed_alerts.columns)
                    )
                ),
            ]
        )

    return batch_writer(log, store, checkpoint, process_batch)
