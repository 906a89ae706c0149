"""Reports on the warehouse fact table. All stored rows are included, and null measures are treated as 0.

Window functions run over daily, weekly or monthly aggregates, so partition size is bounded by the
date range rather than by event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import week_start
from hiretally.functions.measures import safe_divide, sum_columns, total
from hiretally.sources.scratch import materialize

# Maps each report measure to its fact table column.
MEASURES = {
    "clicks": "clicks",
    "conversions": "conversion",
    "qualified": "qualified_application",
    "disqualified": "disqualified_application",
    "spend": "spend_hour",
}
ROLLUP_LEVELS = {
    "job": "job_id",
    "group": "group_id",
    "campaign": "campaign_id",
    "company": "company_id",
}


def _sum_columns(*names: str) -> list[Column]:
    return [total(MEASURES[name]).alias(name) for name in names]


def company_monthly_statement(facts: DataFrame) -> DataFrame:
    """Return each company's monthly totals, share of that month's spend and cumulative spend."""
    measures = ("clicks", "conversions", "qualified", "spend")
    # Track active days in a bitmask, one bit per day of the month, to avoid a second distinct count.
    company_totals = materialize(
        facts.groupBy(
            "company_id", F.trunc("dates", "month").alias("month_start"), "job_id"
        )
        .agg(
            F.expr("bit_or(shiftleft(1L, day(dates)))").alias("days"),
            *_sum_columns(*measures),
        )
        .groupBy("company_id", "month_start")
        .agg(
            F.expr("count_if(job_id != 0)").alias("jobs"),
            F.expr("bigint(bit_count(bit_or(days)))").alias("active_days"),
            *sum_columns(*measures),
        )
    )
    market_totals = company_totals.groupBy("month_start").agg(
        F.sum("spend").alias("market_spend")
    )
    cumulative_window = Window.partitionBy("company_id").orderBy("month_start")
    # The market totals have one row per calendar month, so they are always small enough to broadcast.
    return company_totals.join(F.broadcast(market_totals), "month_start").select(
        *company_totals.columns,
        safe_divide("spend", "clicks").alias("mean_bid"),
        safe_divide("spend", "market_spend").alias("spend_share"),
        F.sum("spend").over(cumulative_window).alias("spend_to_date"),
    )


def publisher_scorecard(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return volume, unit costs and candidate quality for every publisher in the dimension or fact table."""
    known_publishers = (
        publishers.filter("id IS NOT NULL")
        .groupBy(F.col("id").alias("publisher_id"))
        .agg(
            F.min("publisher_name").alias("publisher_name"), F.lit(True).alias("listed")
        )
    )
    traffic = facts.groupBy("publisher_id").agg(
        F.expr("count(DISTINCT nullif(job_id, 0))").alias("jobs"),
        *_sum_columns(*MEASURES),
    )
    return (
        known_publishers.join(traffic, "publisher_id", "full")
        .fillna({"listed": False, "jobs": 0, **dict.fromkeys(MEASURES, 0)})
        .select(
            "*",
            safe_divide("spend", "clicks").alias("cost_per_click"),
            safe_divide("spend", "conversions").alias("cost_per_conversion"),
            safe_divide("spend", "qualified").alias("cost_per_qualified"),
            safe_divide("qualified", "qualified + disqualified").alias(
                "qualified_share"
            ),
        )
    )


def campaign_rollup(facts: DataFrame) -> DataFrame:
    """Return totals per job, group, campaign and company, plus a grand total even if ``facts`` is empty."""
    id_columns = list(reversed(ROLLUP_LEVELS.values()))
    base_totals = facts.groupBy(*id_columns, "publisher_id").agg(
        *_sum_columns(*MEASURES)
    )
    # A rollup of empty input has no grand total row. A placeholder row with a null publisher guarantees one.
    placeholder_row = facts.sparkSession.range(1).select()
    rollup_level = F.coalesce(
        *(
            F.when(F.grouping(column) == 0, name)
            for name, column in ROLLUP_LEVELS.items()
        ),
        F.lit("total"),
    )
    return (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*id_columns)
        .agg(
            rollup_level.alias("rollup_level"),
            F.count_distinct("publisher_id").alias("publishers"),
            *(total(name).alias(name) for name in MEASURES),
        )
        .filter("publishers > 0 OR rollup_level = 'total'")
        .select(
            "rollup_level",
            *id_columns,
            "publishers",
            *MEASURES,
            safe_divide("spend", "clicks").alias("mean_bid"),
        )
    )


def campaign_running_spend(facts: DataFrame) -> DataFrame:
    """Return each campaign's daily spend with cumulative and trailing 7-day sums, zero-filling date gaps."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("dates")
    trailing_week_window = campaign_window.rowsBetween(-6, Window.currentRow)
    return (
        facts.groupBy("campaign_id", F.col("dates").alias("active_date"))
        .agg(*_sum_columns("clicks", "spend"))
        .withColumn(
            "next_date",
            F.lead("active_date").over(
                Window.partitionBy("campaign_id").orderBy("active_date")
            ),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_date, active_date), 1) - 1)) AS idle_days",
        )
        .selectExpr(
            "campaign_id",
            "date_add(active_date, idle_days) AS dates",
            "if(idle_days = 0, clicks, 0) AS clicks",
            "if(idle_days = 0, spend, 0) AS spend",
        )
        .select(
            "*",
            F.sum("spend").over(campaign_window).alias("running_spend"),
            F.sum("clicks").over(trailing_week_window).alias("clicks_7d"),
            F.sum("spend").over(trailing_week_window).alias("spend_7d"),
        )
        .withColumn("mean_bid_7d", safe_divide("spend_7d", "clicks_7d"))
    )


def company_week_over_week(facts: DataFrame) -> DataFrame:
    """Compare each company's totals week over week, with a ``new``, ``kept``, ``stopped`` or ``returned`` status."""
    measures = ("clicks", "conversions", "spend")
    company_facts = facts.filter("company_id IS NOT NULL").withColumn(
        "active_week", week_start("dates")
    )
    status = """
        CASE WHEN week_start = first_week THEN 'new'
             WHEN active AND was_active THEN 'kept'
             WHEN was_active THEN 'stopped'
             ELSE 'returned'
        END"""
    return (
        company_facts.groupBy("company_id", "active_week")
        .agg(*_sum_columns(*measures))
        .withColumn(
            "first_week", F.min("active_week").over(Window.partitionBy("company_id"))
        )
        .selectExpr(
            "*", "explode(array(active_week, date_add(active_week, 7))) AS week_start"
        )
        .filter(F.col("week_start") <= company_facts.agg(F.max("active_week")).scalar())
        .groupBy("company_id", "week_start", "first_week")
        .agg(
            *(
                total(f"if(week_start = active_week, {name}, 0)").alias(name)
                for name in measures
            ),
            *(
                total(f"if(week_start > active_week, {name}, 0)").alias(
                    f"previous_{name}"
                )
                for name in measures
            ),
            F.expr("any(week_start = active_week)").alias("active"),
            F.expr("any(week_start > active_week)").alias("was_active"),
        )
        .withColumns(
            {
                "spend_ratio": safe_divide("spend", "previous_spend"),
                "status": F.expr(status),
            }
        )
        .drop("first_week", "active", "was_active")
    )
