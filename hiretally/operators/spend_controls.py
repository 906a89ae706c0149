"""Spend controls: campaign budget pacing and invalid click rates from manual reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import week_start
from hiretally.functions.measures import safe_divide, spend, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.schemas import CLICK

# The z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def campaign_budget_pacing(log: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return spend, budget, budget exhaustion date and overspend per campaign and week with clicks.

    Missing, negative and non-finite budgets are treated as null. A budget is exhausted on the first day
    that the week's cumulative spend, rounded to cents, reaches it. The window covers at most seven rows.
    """
    daily_spend = (
        get_funnel_events(log, CLICK).groupBy("campaign_id", "dates").agg(spend())
    )
    valid_budgets = budgets.filter(
        "weekly_budget >= 0 AND weekly_budget < double('infinity')"
    )
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy("campaign_id", "week_start").orderBy("dates")
    )
    is_exhausted = F.round(F.nanvl(cumulative_spend, F.lit(None)), 2) >= F.col(
        "weekly_budget"
    )
    return (
        daily_spend.withColumn("week_start", week_start("dates"))
        .join(
            valid_budgets.select("campaign_id", "weekly_budget"), "campaign_id", "left"
        )
        .withColumn("used_up_on", F.when(is_exhausted, F.col("dates")))
        .groupBy("campaign_id", "week_start", "weekly_budget")
        .agg(*sum_columns("spend"), F.min("used_up_on").alias("used_up_on"))
        .withColumn("used_share", safe_divide("spend", "weekly_budget"))
        .withColumn(
            "overspend", F.expr("if(spend <= weekly_budget, 0, spend - weekly_budget)")
        )
    )


def reviewed_invalid_clicks(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the number of reviewed clicks and their invalid rate per publisher and day with clicks.

    Clicks are deduplicated by id, and each takes its latest ``valid`` or ``invalid`` verdict. Few clicks
    are reviewed, so ``least_invalid_share`` gives the lower bound of the rate's Wilson score interval,
    which is the figure to use in disputes.
    """
    conclusive_reviews = reviews.filter("verdict IN ('valid', 'invalid')").groupBy(
        F.lower("click_id").alias("click_id")
    )
    latest_verdicts = conclusive_reviews.agg(
        F.expr("max_by(verdict = 'invalid', struct(reviewed_at, review_id)) AS invalid")
    )
    clicks = get_funnel_events(log, CLICK).select(
        "publisher_id", "dates", F.lower("create_time").alias("click_id")
    )
    z = f"{CONFIDENCE_Z}D"
    margin = f"{z} * sqrt(invalid_clicks * (1 - invalid_share) + {z} * {z} / 4)"
    lower_bound = (
        f"(invalid_clicks + {z} * {z} / 2 - {margin}) / (reviewed_clicks + {z} * {z})"
    )
    return (
        clicks.distinct()
        .join(latest_verdicts, "click_id", "left")
        .groupBy("publisher_id", "dates")
        .agg(
            F.count("*").alias("clicks"),
            F.count("invalid").alias("reviewed_clicks"),
            total("int(invalid)").alias("invalid_clicks"),
        )
        .withColumn("invalid_share", safe_divide("invalid_clicks", "reviewed_clicks"))
        .withColumn("least_invalid_share", F.expr(lower_bound))
    )
