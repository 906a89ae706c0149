"""Publisher and job effects on conversion rate, each adjusted for the mix of the other.

A job-publisher pair's expected applications are the overall rate times its clicks, its job factor and
its publisher factor. The two sets of factors are fitted alternately, each with the other held fixed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.measures import event_counts, safe_divide, sum_columns
from hiretally.operators.events import get_funnel_events
from hiretally.operators.hot_keys import broadcast_if_small
from hiretally.schemas import CLICK, CONVERSION
from hiretally.sources.scratch import materialize

SWEEPS = 10
# Pseudo-count added to both observed and expected applications; shrinks low-volume ids towards a factor of 1.
PRIOR_CONVERSIONS = 5
PAIRS_PER_TASK = 100_000


def _fit_factors(
    pairs: DataFrame,
    base_rate: float | None,
    publisher_count: int,
    iterations: int,
    prior: int,
) -> DataFrame:
    job_window = Window.partitionBy("job_id")
    expected = F.lit(base_rate).cast("double") * F.col("clicks")
    job_factor = (F.sum("conversions").over(job_window) + prior) / (
        F.sum(expected * F.col("factor")).over(job_window) + prior
    )
    publisher_factor = (F.sum("conversions") + prior) / (
        F.sum(expected * F.col("job_factor")) + prior
    )
    totals = sum_columns("clicks", "conversions")

    weighted = pairs.withColumn("factor", F.lit(1.0))
    for _ in range(iterations):
        fitted = weighted.withColumn("job_factor", job_factor)
        publishers = materialize(
            fitted.groupBy("publisher_id").agg(
                *totals, publisher_factor.alias("factor")
            )
        )
        factors = broadcast_if_small(
            publishers.select("publisher_id", "factor"), publisher_count
        )
        weighted = pairs.join(factors, "publisher_id")
    jobs = materialize(
        fitted.groupBy("job_id").agg(*totals, F.max("job_factor").alias("factor"))
    )

    columns = ("clicks", "conversions", "factor")
    return jobs.selectExpr("'job' AS dimension", "job_id AS id", *columns).union(
        publishers.selectExpr("'publisher'", "publisher_id", *columns)
    )


def publisher_effects(
    log: DataFrame, iterations: int = SWEEPS, prior: int = PRIOR_CONVERSIONS
) -> DataFrame:
    """Return the ``factor`` of every job and publisher with clicks; above 1 is better than expected.

    The pairs are partitioned by job once and cached; a job has at most one row per publisher. Each
    iteration then only joins the publisher factors (broadcast if small) and re-aggregates them.
    """
    pairs = materialize(
        get_funnel_events(log, CLICK, CONVERSION)
        .groupBy("job_id", "publisher_id")
        .agg(*event_counts(CLICK, CONVERSION))
        .filter("clicks > 0")
    )
    base_rate, publisher_count, pair_count = pairs.agg(
        safe_divide("sum(conversions)", "sum(clicks)"),
        F.count_distinct("publisher_id"),
        F.count("*"),
    ).first()
    pairs_by_job = (
        pairs.repartition(pair_count // PAIRS_PER_TASK + 1, "job_id")
        .sortWithinPartitions("job_id")
        .persist()
    )
    try:
        return _fit_factors(pairs_by_job, base_rate, publisher_count, iterations, prior)
    finally:
        pairs_by_job.unpersist()
