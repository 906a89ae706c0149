"""Click fraud signals in each publisher's daily traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import HOUR, slot, utc_date
from hiretally.functions.measures import event_counts, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.operators.visitors import mark_repeats
from hiretally.schemas import CLICK, CONVERSION
from hiretally.sources.scratch import materialize

# Only the part of a count beyond this many standard deviations from its expected value is suspect.
Z_SCORE_THRESHOLD = 3


def _significant_excess_sql(difference: str, variance: str) -> str:
    return f"greatest({difference} - {Z_SCORE_THRESHOLD} * sqrt({variance}), 0)"


def _compute_daily_click_stats(log: DataFrame) -> DataFrame:
    """Aggregate clicks, spend and repeats per publisher and day, and compare them with the all-publisher baseline.

    Clicks cluster in sessions, so hourly counts are overdispersed relative to independent events.
    ``dispersion`` estimates the variance inflation for each day, across all publishers and hours.
    """
    hourly = materialize(
        mark_repeats(get_funnel_events(log, CLICK), "publisher_id")
        .groupBy(
            "publisher_id",
            utc_date("event_second").alias("dates"),
            slot("event_second", HOUR).alias("hour"),
        )
        .agg(*sum_columns("clicks", "repeats"), total("clicks * cost").alias("spend"))
    )
    day_window = Window.partitionBy("dates")
    baseline = (
        hourly.groupBy("dates", "hour")
        .agg(*sum_columns("clicks", "repeats"))
        .select(
            "hour",
            F.count("*").over(day_window).alias("hours"),
            (F.col("clicks") / F.sum("clicks").over(day_window)).alias("hour_share"),
            (
                F.sum("repeats").over(day_window) / F.sum("clicks").over(day_window)
            ).alias("repeat_rate"),
        )
    )
    daily_clicks = F.sum("clicks").over(Window.partitionBy("publisher_id", "dates"))
    with_expected = hourly.join(baseline, "hour").withColumn(
        "expected", F.col("hour_share") * daily_clicks
    )
    chi_square = "sum(clicks * clicks / expected - clicks)"
    degrees_of_freedom = "(count(DISTINCT publisher_id) - 1) * (max(hours) - 1)"
    dispersion = with_expected.groupBy("dates").agg(
        F.expr(f"greatest(try_divide({chi_square}, {degrees_of_freedom}), 1)").alias(
            "dispersion"
        )
    )
    return (
        with_expected.join(dispersion, "dates")
        .groupBy("publisher_id", "dates")
        .agg(
            *sum_columns("clicks", "spend", "repeats"),
            total("clicks * repeat_rate").alias("usual_repeats"),
            total(
                _significant_excess_sql(
                    "clicks - expected", "dispersion * (expected + 1)"
                )
            ).alias("burst_clicks"),
        )
    )


def click_fraud_scores(log: DataFrame) -> DataFrame:
    """Return a ``fraud_score`` from 0 to 1 and the ``suspect_spend`` per publisher and day with clicks.

    The score estimates the share of invalid clicks. It combines three signals, each counting only the
    statistically significant excess, so that low-volume publishers are not flagged for noise:

    ``repetition``
        Rapid repeat clicks by one visitor, above that day's repeat rate across all publishers.
    ``burst``
        Hourly click spikes, relative to that day's hourly distribution across all publishers.
    ``missing_applications``
        The shortfall in applications relative to the publisher's own conversion rate on other days.
    """
    applications = (
        get_funnel_events(log, CONVERSION)
        .groupBy("publisher_id", "dates")
        .agg(*event_counts(CONVERSION))
    )
    publisher_window = Window.partitionBy("publisher_id")
    other_day_totals = {
        f"other_{name}": F.sum(name).over(publisher_window) - F.col(name)
        for name in ("clicks", "conversions")
    }
    excess_repeats = _significant_excess_sql(
        "repeats - usual_repeats", "usual_repeats + 1"
    )
    shortfall = _significant_excess_sql(
        "usual_conversions - conversions", "usual_conversions"
    )
    return (
        _compute_daily_click_stats(log)
        .join(applications, ["publisher_id", "dates"], "left")
        .fillna(0, subset=["conversions"])
        .withColumns(other_day_totals)
        .withColumn(
            "usual_conversions",
            F.expr("coalesce(clicks * try_divide(other_conversions, other_clicks), 0)"),
        )
        .selectExpr(
            "publisher_id",
            "dates",
            "clicks",
            "repeats AS repeat_clicks",
            "conversions",
            "spend",
            f"{excess_repeats} / clicks AS repetition",
            "burst_clicks / clicks AS burst",
            f"coalesce(try_divide({shortfall}, usual_conversions), 0) AS missing_applications",
        )
        .withColumn(
            "fraud_score",
            F.expr("1 - (1 - repetition) * (1 - burst) * (1 - missing_applications)"),
        )
        .withColumn(
            "suspect_spend", F.expr("if(fraud_score > 0, fraud_score * spend, 0)")
        )
    )
