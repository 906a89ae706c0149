"""Deterministic sampling of the log, and synthetic traffic generated from the dimension tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import format_utc_timestamp
from hiretally.functions.draws import random_bits, random_index, weighted_choice
from hiretally.functions.event_ids import make_id
from hiretally.operators.events import get_funnel_events, project_tracking
from hiretally.operators.hot_keys import broadcast_if_small, number_rows
from hiretally.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED

# Distribution of event types in synthetic traffic, in percent.
TYPE_WEIGHTS = {CLICK: 70, CONVERSION: 10, QUALIFIED: 10, UNQUALIFIED: 10}


def job_group_ids(jobs: DataFrame) -> DataFrame:
    """Return each job's non-null ``group_id``, without deduplicating."""
    return jobs.filter("group_id IS NOT NULL").select("group_id")


def distinct_publishers(publishers: DataFrame) -> DataFrame:
    """Return the distinct ids as ``publisher_id``, including null if present."""
    return publishers.selectExpr("id AS publisher_id").distinct()


def stratified_sample(log: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct events per publisher and event type, with sampling weights.

    The events with the smallest seeded hashes are selected. Each task emits only its local top
    ``sample_size``, so a large stratum is never sorted in a single partition.
    """
    stratum_keys = ["publisher_id", "custom_track"]
    events = (
        get_funnel_events(log)
        .select(*stratum_keys, F.lower("create_time").alias("create_time"))
        .distinct()
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        random_bits(seed, "sample", "create_time"), "create_time"
    )
    return (
        events.withColumn("position", F.row_number().over(sample_window))
        .filter(F.col("position") <= sample_size)
        .join(
            events.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
            stratum_keys,
        )
        .selectExpr(
            *stratum_keys,
            "create_time",
            "stratum_size",
            f"stratum_size / least(stratum_size, {sample_size}) AS weight",
        )
    )


def sample_dimension_keys(
    jobs: DataFrame, publishers: DataFrame, num_rows: int, seed: int
) -> DataFrame:
    """Return ``num_rows`` rows of job, campaign, group and publisher ids, sampled independently with replacement.

    Campaigns and groups are weighted by their number of jobs. Each pool is indexed and joined to the
    sampled positions, so pools of any size are supported. An empty pool yields null.
    """
    publisher_ids = distinct_publishers(publishers).filter("publisher_id IS NOT NULL")
    job_count, group_count = jobs.agg(F.count("*"), F.count("group_id")).first()
    job_rows = jobs.withColumnRenamed("id", "job_id")
    # Map each sampled column to its pool, the pool's unique key and its row count.
    pools = {
        "job_id": (job_rows, "job_id", job_count),
        "campaign_id": (job_rows, "job_id", job_count),
        "group_id": (job_rows.filter("group_id IS NOT NULL"), "job_id", group_count),
        "publisher_id": (publisher_ids, "publisher_id", publisher_ids.count()),
    }
    samples = jobs.sparkSession.range(num_rows).toDF("row_id")
    for column, (pool, unique_key, pool_size) in pools.items():
        indexed_pool = number_rows(pool, "position", unique_key, pool_size).select(
            "position", column
        )
        samples = (
            samples.withColumn(
                "position", random_index(seed, column, "row_id", pool_size)
            )
            .join(broadcast_if_small(indexed_pool, pool_size), "position", "left")
            .drop("position")
        )
    return samples


def generate_tracking(
    jobs: DataFrame,
    publishers: DataFrame,
    num_rows: int,
    start: datetime,
    duration: timedelta,
    seed: int,
) -> DataFrame:
    """Generate ``num_rows`` synthetic events for load tests, evenly spaced over ``duration`` from ``start``.

    The seed is also the collector node id, so runs with different seeds never share an event id.
    """
    start_micros = round(start.timestamp() * 1_000_000)
    duration_micros = duration // timedelta(microseconds=1)
    event_micros = (
        f"{start_micros} + floor(row_id / {max(num_rows, 1)} * {duration_micros})"
    )
    events = (
        sample_dimension_keys(jobs, publishers, num_rows, seed)
        .withColumn("micros", F.expr(event_micros))
        .withColumns(
            {
                "create_time": make_id(
                    "micros", node=f"bigint({seed})", sequence="row_id"
                ),
                "ts": format_utc_timestamp("unix_seconds(timestamp_micros(micros))"),
                "custom_track": weighted_choice(
                    seed, "custom_track", "row_id", TYPE_WEIGHTS
                ),
                "bid": random_index(seed, "bid", "row_id", 2).cast("double"),
            }
        )
    )
    return project_tracking(events)
