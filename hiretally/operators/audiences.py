"""Job-visitor graph analysis: audience overlap between jobs and click fraud ring detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.measures import event_counts, spend, sum_columns
from hiretally.operators.components import connected_components
from hiretally.operators.events import get_candidate_events
from hiretally.operators.hot_keys import lookup
from hiretally.schemas import CLICK
from hiretally.sources.scratch import materialize

# Visitors who click more distinct jobs than this are treated as crawlers.
CRAWLER_JOB_THRESHOLD = 50
FLOOD_CLICK_THRESHOLD = 10


def build_job_baskets(
    clicks: DataFrame, max_jobs: int = CRAWLER_JOB_THRESHOLD
) -> DataFrame:
    """Collect each visitor's distinct clicked jobs into a sorted ``jobs`` array, excluding crawlers.

    Keeping dense ranks up to ``max_jobs + 1`` is enough to detect a crawler. Spark applies this limit
    in each task before the shuffle, so a crawler's full job list never lands in a single partition.
    """
    job_rank = F.dense_rank().over(Window.partitionBy("visitor_id").orderBy("job_id"))
    return (
        clicks.select("visitor_id", "job_id")
        .distinct()
        .withColumn("rank", job_rank)
        .filter(F.col("rank") <= max_jobs + 1)
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_list("job_id")).alias("jobs"))
        .filter(F.size("jobs") <= max_jobs)
    )


def compute_audience_sizes(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each job, as ``audience``."""
    return (
        baskets.select(F.explode("jobs").alias("job_id"))
        .groupBy("job_id")
        .agg(F.count("*").alias("audience"))
    )


def compute_shared_audiences(
    baskets: DataFrame, audience_sizes: DataFrame, min_shared: int
) -> DataFrame:
    """Return job pairs sharing at least ``min_shared`` visitors, in both directions, with audience sizes.

    Pairs are generated only within a basket, whose size is bounded, and are partially aggregated
    before the shuffle.
    """
    pair_counts = (
        baskets.selectExpr("jobs", "posexplode(jobs) AS (position, a)")
        .selectExpr("a", "explode(slice(jobs, position + 2, size(jobs))) AS b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_visitors"))
        .filter(F.col("shared_visitors") >= min_shared)
    )
    return (
        pair_counts.join(audience_sizes.toDF("a", "size_a"), "a")
        .join(audience_sizes.toDF("b", "size_b"), "b")
        .selectExpr(
            """stack(2,
                     a, b, size_a, size_b,
                     b, a, size_b, size_a) AS (job_id, related_job_id, audience, related_audience)""",
            "shared_visitors",
        )
    )


def related_jobs(
    event_log: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the ``top_n`` related jobs for each job, ranked by Jaccard similarity of their audiences."""
    baskets = materialize(build_job_baskets(get_candidate_events(event_log, CLICK)))
    rank_window = Window.partitionBy("job_id").orderBy(
        F.desc("similarity"), F.desc("shared_visitors"), "related_job_id"
    )
    return (
        compute_shared_audiences(
            baskets, materialize(compute_audience_sizes(baskets)), min_shared
        )
        .withColumn(
            "similarity",
            F.expr("shared_visitors / (audience + related_audience - shared_visitors)"),
        )
        .withColumn("related_rank", F.row_number().over(rank_window))
        .filter(F.col("related_rank") <= top_n)
        .select(
            "job_id", "related_rank", "related_job_id", "shared_visitors", "similarity"
        )
    )


def click_rings(
    event_log: DataFrame, min_daily_clicks: int = FLOOD_CLICK_THRESHOLD
) -> DataFrame:
    """Find groups of visitors connected by jobs they each clicked at least ``min_daily_clicks`` times in a day.

    Each job's flagged visitors are connected to its hub (their minimum visitor ID) rather than
    pairwise, so the graph has at most one edge per visitor-job link.
    """
    flagged_links = materialize(
        get_candidate_events(event_log, CLICK)
        .groupBy("visitor_id", "job_id", "dates")
        .agg(*event_counts(CLICK), spend())
        .groupBy("visitor_id", "job_id")
        .agg(
            F.sum("clicks").alias("linked_clicks"),
            F.sum("spend").alias("linked_spend"),
            F.max("clicks").alias("peak"),
        )
        .filter(F.col("peak") >= min_daily_clicks)
    )
    job_hubs = flagged_links.groupBy("job_id").agg(F.min("visitor_id").alias("hub"))
    edges = materialize(lookup(flagged_links, job_hubs, "job_id"))
    rings = connected_components(edges.select("visitor_id", "hub")).toDF(
        "visitor_id", "ring_id"
    )

    # Attribute each job only to its hub, so summing per ring gives the distinct job count.
    ring_members = materialize(
        edges.groupBy("visitor_id")
        .agg(
            *sum_columns("linked_clicks", "linked_spend"),
            F.expr("count_if(hub = visitor_id)").alias("jobs")
        )
        .join(rings, "visitor_id")
    )
    sizes = ring_members.groupBy("ring_id").agg(
        F.count("*").alias("ring_visitors"), F.sum("jobs").alias("ring_jobs")
    )
    return lookup(ring_members, sizes, "ring_id").select(
        "visitor_id",
        "ring_id",
        "ring_visitors",
        "ring_jobs",
        "linked_clicks",
        "linked_spend",
    )
