"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import HOUR, week_start
from hiretally.operators.events import get_funnel_events, get_timed_events
from hiretally.schemas import CLICK
from hiretally.sources.scratch import materialize

# 2^13 registers: about 1.2% standard error, in at most 4 KB.
REACH_PRECISION = 13
# 2^15 sampled visitors: a standard error below 0.003 for an overlap, in at most 256 KB.
OVERLAP_PRECISION = 15
# A quantile's relative rank error is about 1 / accuracy.
BID_ACCURACY = 1_000
DELAY_ACCURACY = 10_000


def _get_visitor_clicks(log: DataFrame) -> DataFrame:
    return get_funnel_events(log.filter("visitor_id IS NOT NULL"), CLICK)


def daily_reach_sketches(log: DataFrame) -> DataFrame:
    """Return the click count and a HyperLogLog sketch of ``visitors`` per campaign and date."""
    return (
        _get_visitor_clicks(log)
        .groupBy("campaign_id", "dates")
        .agg(
            F.count("*").alias("clicks"),
            F.hll_sketch_agg("visitor_id", REACH_PRECISION).alias("visitors"),
        )
    )


def campaign_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's daily and trailing 7-day distinct visitors from the daily sketches."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("campaign_id", F.date_add("dates", "age").alias("dates"))
        .agg(
            F.expr("max(if(age = 0, clicks, NULL))").alias("clicks"),
            F.expr("max(if(age = 0, hll_sketch_estimate(visitors), NULL))").alias(
                "daily_visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("weekly_visitors"),
        )
        .filter("clicks IS NOT NULL")
    )


def bid_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 click cost per publisher and week, to show the spread that the mean bid hides."""
    return (
        get_funnel_events(log, CLICK)
        .groupBy("publisher_id", week_start("dates").alias("week_start"))
        .agg(
            F.count("*").alias("clicks"),
            F.min("cost").alias("min_bid"),
            F.max("cost").alias("max_bid"),
            F.percentile_approx("cost", [0.5, 0.9, 0.99], BID_ACCURACY).alias("bids"),
        )
        .selectExpr(
            "* EXCEPT (bids)", "bids[0] AS p50", "bids[1] AS p90", "bids[2] AS p99"
        )
    )


def arrival_delay(log: DataFrame) -> DataFrame:
    """Summarize ingestion latency in seconds per event date, plus an overall row with a null date."""
    return (
        get_timed_events(log)
        .selectExpr("dates", "unix_seconds(write_time) - event_second AS delay")
        .rollup("dates")
        .agg(
            F.count("*").alias("event_count"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > 2 * HOUR).alias("over_two_hours"),
            F.percentile_approx("delay", [0.95, 0.99, 0.999], DELAY_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p95",
            "delays[1] AS p99",
            "delays[2] AS p999",
        )
    )


def heavy_hitter_visitors(log: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return the visitors who each account for at least ``1 / share_denominator`` of all clicks.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a
    sketch. The total reuses the same shuffle, which avoids a second scan.
    """
    click_counts = (
        _get_visitor_clicks(log)
        .groupBy("visitor_id")
        .agg(F.count("*").alias("estimated_clicks"))
    )
    return click_counts.withColumn(
        "total_clicks", click_counts.agg(F.sum("estimated_clicks")).scalar()
    ).filter(f"estimated_clicks * {share_denominator} >= total_clicks")


def audience_overlap(log: DataFrame) -> DataFrame:
    """Estimate the combined distinct visitors and the Jaccard similarity for each pair of publishers.

    The log is reduced to one theta sketch per publisher, and only sketches are compared. Publishers
    are hashed into buckets, and each pair of buckets is one join key. This distributes the comparisons
    across the cluster while replicating each sketch only once per bucket.
    """
    sketches = materialize(
        _get_visitor_clicks(log.filter("publisher_id != 0"))
        .groupBy("publisher_id")
        .agg(F.theta_sketch_agg("visitor_id", OVERLAP_PRECISION).alias("audience"))
    )
    num_buckets = math.isqrt(sketches.count()) + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.selectExpr(
            f"publisher_id AS publisher_{side}",
            f"audience AS {side}",
            f"int(pmod(xxhash64(publisher_id), {num_buckets})) AS group_{side}",
            f"explode(sequence(0, {num_buckets - 1})) AS group_{other_side}",
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), ["group_a", "group_b"])
        .filter("publisher_a < publisher_b")
        .select(
            "publisher_a",
            "publisher_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", OVERLAP_PRECISION)).alias(
                "combined_visitors"
            ),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        )
        .selectExpr(
            "* EXCEPT (shared)", "least(shared / combined_visitors, 1D) AS overlap"
        )
    )
