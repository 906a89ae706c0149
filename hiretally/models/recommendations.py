"""Job recommendations by item-based collaborative filtering on clicks.

Two jobs are neighbours if they share a visitor, and a job's score for a visitor is its highest similarity
to any job they clicked. A basket of ``n`` jobs excludes at most ``n`` of a clicked job's neighbours, so a
neighbour ranked below ``top_k + n`` cannot reach the ``top_k`` through that job. Such neighbours are
pruned, which bounds a hot job's fan-out without changing the result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.operators.audiences import (
    CRAWLER_JOB_THRESHOLD,
    compute_audience_sizes,
    build_job_baskets,
    compute_shared_audiences,
)
from hiretally.operators.events import get_candidate_events
from hiretally.operators.hot_keys import broadcast_if_small
from hiretally.schemas import CLICK
from hiretally.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
# Pseudo-count that shrinks the similarity scores of jobs with small audiences.
PRIOR_VISITORS = 10


def find_similar_jobs(
    baskets: DataFrame, audience_sizes: DataFrame, max_neighbours: int
) -> DataFrame:
    """Return up to ``max_neighbours`` similar jobs for each job as ``links``, most similar first.

    Similarity is the smoothed probability that the job's visitors also click the related job. Ties are
    broken by the related job's audience size.
    """
    similarity_sql = f"shared_visitors / (audience + {PRIOR_VISITORS})"
    link = F.expr(
        f"struct(-{similarity_sql} AS weakness, -related_audience AS rarity, related_job_id)"
    )
    rank_window = Window.partitionBy("job_id").orderBy("link")
    return (
        compute_shared_audiences(baskets, audience_sizes, min_shared=1)
        .select("job_id", link.alias("link"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= max_neighbours)
        .groupBy("job_id")
        .agg(F.sort_array(F.collect_list("link")).alias("links"))
    )


def job_recommendations(
    log: DataFrame, until: datetime, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_k`` unclicked jobs for each non-crawler visitor, based on the clicks before ``until``.

    Similar jobs rank first, and the most popular jobs fill the remaining slots. The fallback list is
    long enough to do so even after excluding the largest basket.
    """
    clicks = get_candidate_events(log, CLICK).filter(
        F.col("event_second") < until.timestamp()
    )
    baskets = materialize(build_job_baskets(clicks))
    audience_sizes = materialize(compute_audience_sizes(baskets))
    max_candidates = CRAWLER_JOB_THRESHOLD + top_k
    popular_jobs = [
        job_id
        for job_id, _ in audience_sizes.orderBy(F.desc("audience"), "job_id").take(
            max_candidates
        )
    ]

    similar_jobs = materialize(
        find_similar_jobs(baskets, audience_sizes, max_candidates)
    )
    top_links_sql = f"slice(links, 1, clicked + {top_k})"
    suggestions = (
        baskets.select(
            "visitor_id",
            F.size("jobs").alias("clicked"),
            F.explode("jobs").alias("job_id"),
        )
        .join(
            broadcast_if_small(similar_jobs, similar_jobs.count() * max_candidates),
            "job_id",
        )
        .groupBy("visitor_id")
        .agg(
            F.expr(
                f"sort_array(flatten(collect_list({top_links_sql}))).related_job_id"
            ).alias("suggested")
        )
    )
    ranked_jobs = F.concat(
        F.expr("coalesce(suggested, array())"),
        F.lit(popular_jobs).cast("array<bigint>"),
    )
    return (
        baskets.join(suggestions, "visitor_id", "left")
        .select(
            "visitor_id",
            F.posexplode(F.slice(F.array_except(ranked_jobs, "jobs"), 1, top_k)),
        )
        .selectExpr("visitor_id", "pos + 1 AS job_rank", "col AS job_id")
    )
