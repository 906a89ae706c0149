"""Allocation of each campaign's budget across its publishers for the next week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import utc_date
from hiretally.functions.measures import count_events, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.operators.hot_keys import lookup
from hiretally.schemas import CLICK, QUALIFIED
from hiretally.sources.scratch import materialize

# Doubling the spend at a publisher is assumed to yield 2^0.5 times the qualified applications.
ELASTICITY = 0.5
# Pseudo-count added to both observed and expected qualified applications, to smooth small samples.
PRIOR_QUALIFIED = 10
# Clip each publisher's yield to within this factor of its campaign's mean, in either direction, so
# one week's proposal stays close to the observed spend.
MAX_ADVANTAGE = 2.0


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    """Return the observed-to-expected ratio, shrunk towards 1 when both are small."""
    return (observed + PRIOR_QUALIFIED) / (expected + PRIOR_QUALIFIED)


def _aggregate_spend_history(
    log: DataFrame, facts: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Aggregate total spend, qualified applications and last week's spend per campaign and publisher.

    Dates before the log's earliest write time come from the warehouse; old event ids cannot move that
    cutoff. An event's campaign comes from the job table, falling back to the campaign on the event.
    Events dated after their arrival count on the arrival date. Negative and infinite amounts
    count as 0.
    """
    group_cols = ["job_id", "campaign_id", "publisher_id", "dates"]
    logged = materialize(
        get_funnel_events(log, CLICK, QUALIFIED)
        .withColumn("dates", F.least("dates", utc_date("unix_seconds(write_time)")))
        .groupBy(*group_cols)
        .agg(
            total("if(cost > 0 AND cost < double('infinity'), cost, 0)").alias("spend"),
            count_events(QUALIFIED).alias("qualified"),
        )
    )
    (first_write_date,) = log.select(utc_date("unix_seconds(min(write_time))")).first()
    (last_event_date,) = logged.agg(F.max("dates")).first()
    stored = facts.filter(F.col("dates") < first_write_date).selectExpr(
        *group_cols,
        "greatest(spend_hour, 0) AS spend",
        "greatest(qualified_application, 0) AS qualified",
    )
    job_campaigns = jobs.selectExpr("id AS job_id", "campaign_id AS listed_campaign")
    return (
        logged.union(stored)
        .join(job_campaigns, "job_id", "left")
        .groupBy(
            F.coalesce("listed_campaign", "campaign_id").alias("campaign_id"),
            "publisher_id",
        )
        .agg(
            *sum_columns("spend", "qualified"),
            F.sum(
                F.when(F.datediff(F.lit(last_event_date), "dates") < 7, F.col("spend"))
            ).alias("current_spend"),
        )
        .filter("campaign_id != 0 AND publisher_id != 0 AND spend > 0")
    )


def budget_reallocation(
    log: DataFrame, facts: DataFrame, jobs: DataFrame, elasticity: float = ELASTICITY
) -> DataFrame:
    """Propose next week's spend for each campaign and publisher pair that had spend last week.

    Each campaign's total budget is unchanged. Its yield at a publisher is shrunk towards that publisher's
    yield across all campaigns, less so as its own data grows. With diminishing returns, the optimal
    allocation has a closed form: last week's spend, weighted by a power of the yield.
    """
    history = materialize(_aggregate_spend_history(log, facts, jobs))
    global_yield = history.agg(F.expr("(sum(qualified) + 1) / sum(spend)")).scalar()
    publisher_yields = (
        history.groupBy("publisher_id")
        .agg(*sum_columns("spend", "qualified"))
        .select(
            "publisher_id",
            (
                global_yield
                * _smoothed_ratio(F.col("qualified"), F.col("spend") * global_yield)
            ).alias("usual_yield"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    expected = F.col("spend") * F.col("usual_yield")
    campaign_factor = _smoothed_ratio(
        F.sum("qualified").over(campaign_window), F.sum(expected).over(campaign_window)
    )
    interaction_factor = _smoothed_ratio(F.col("qualified"), expected * campaign_factor)
    budget = F.sum("current_spend").over(campaign_window)
    relative_yield = (
        F.col("qualified_per_spend")
        * budget
        / F.sum("expected_qualified_now").over(campaign_window)
    )
    clipped_yield = F.least(
        F.greatest(relative_yield, F.lit(1 / MAX_ADVANTAGE)), F.lit(MAX_ADVANTAGE)
    )
    weight = F.col("current_spend") * F.pow(clipped_yield, 1 / (1 - elasticity))
    return (
        lookup(history, publisher_yields, "publisher_id")
        .withColumn(
            "qualified_per_spend",
            F.col("usual_yield") * campaign_factor * interaction_factor,
        )
        .filter("current_spend > 0")
        .withColumn(
            "expected_qualified_now", F.expr("qualified_per_spend * current_spend")
        )
        .withColumn("weight", weight)
        .withColumn(
            "proposed_share", F.col("weight") / F.sum("weight").over(campaign_window)
        )
        .withColumn("proposed_spend", F.col("proposed_share") * budget)
        .selectExpr(
            "campaign_id",
            "publisher_id",
            "qualified_per_spend",
            "current_spend",
            "proposed_spend",
            "proposed_share",
            "expected_qualified_now",
            f"expected_qualified_now * pow(proposed_spend / current_spend, {elasticity}D)"
            " AS expected_qualified_proposed",
        )
    )
