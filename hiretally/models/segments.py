"""Clustering of jobs by click volume, conversion rate and bid, so each segment can have its own bidding policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.measures import event_counts, sum_columns
from hiretally.operators.events import get_funnel_events
from hiretally.operators.hot_keys import exact_median
from hiretally.schemas import CLICK, CONVERSION
from hiretally.sources.scratch import materialize

NUM_SEGMENTS = 5
MIN_CLICKS = 10
JOBS_PER_TASK = 500_000
MAX_ITERATIONS = 200

_FEATURES = ("ln(clicks)", "conversion_rate", "median_bid")


def build_job_profiles(log: DataFrame, min_clicks: int = MIN_CLICKS) -> DataFrame:
    """Return the clicks, conversion rate and exact median bid of each job with at least ``min_clicks`` clicks."""
    counts_by_price = materialize(
        get_funnel_events(log.filter("job_id != 0"), CLICK, CONVERSION)
        .groupBy(
            "job_id",
            F.expr("if(abs(cost) = double('infinity'), 0, cost)").alias("price"),
        )
        .agg(*event_counts(CLICK, CONVERSION))
    )
    bid_counts = counts_by_price.filter("price IS NOT NULL").withColumnRenamed(
        "clicks", "count"
    )
    return (
        counts_by_price.groupBy("job_id")
        .agg(*sum_columns("clicks", "conversions"))
        .filter(F.col("clicks") >= min_clicks)
        .join(exact_median(bid_counts, "job_id", "price", "median_bid"), "job_id")
        .selectExpr(
            "job_id", "clicks", "conversions / clicks AS conversion_rate", "median_bid"
        )
    )


def job_segments(
    log: DataFrame,
    seed: int,
    num_segments: int = NUM_SEGMENTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each profiled job a k-means ``segment``, using features standardized to mean 0 and variance 1.

    Raises RuntimeError if k-means does not converge within ``max_iterations``.
    """
    profiles = materialize(build_job_profiles(log))
    stat_exprs = (
        f"struct(avg({name}), stddev_pop({name}), min({name}) = max({name}))"
        for name in _FEATURES
    )
    job_count, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    if not job_count:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = (
        F.lit(0.0) if is_constant else (F.expr(name) - mean) / stddev
        for name, (mean, stddev, is_constant) in zip(_FEATURES, feature_stats)
    )
    with_features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # K-means samples its initial centroids per partition, so reproducibility needs fixed partitioning and row order.
    training_data = with_features.repartition(
        job_count // JOBS_PER_TASK + 1, "job_id"
    ).sortWithinPartitions("job_id")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=max_iterations + 1,
        tol=0.003,
        predictionCol="segment",
    )
    model = kmeans.fit(materialize(training_data))
    if model.summary.numIter > max_iterations:
        raise RuntimeError(f"k-means did not converge in {max_iterations} iterations")
    return model.transform(with_features).drop("features")
