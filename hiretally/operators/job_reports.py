"""Job and publisher performance reports computed directly from the event log.

Each report aggregates first to limit skew, reducing even a hot job to a few rows per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    slot,
    week_start,
    weekday,
)
from hiretally.functions.measures import (
    COUNT_COLUMN_NAMES,
    event_counts,
    is_event_type,
    safe_divide,
    spend,
    sum_columns,
    total,
)
from hiretally.operators.events import get_funnel_events
from hiretally.operators.facts import enrich_company
from hiretally.operators.hot_keys import lookup, number_runs
from hiretally.schemas import CLICK, CONVERSION, QUALIFIED
from hiretally.sources.scratch import materialize


def job_daily_funnel(event_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute daily funnel counts, spend and rates per job. Each event is attributed to its own event date."""
    daily_totals = (
        get_funnel_events(event_log)
        .groupBy("job_id", "dates")
        .agg(*event_counts(*COUNT_COLUMN_NAMES), spend())
    )
    return enrich_company(daily_totals, jobs).select(
        "job_id",
        "dates",
        "company_id",
        *COUNT_COLUMN_NAMES.values(),
        "spend",
        safe_divide("conversions", "clicks").alias("conversion_rate"),
        safe_divide("qualified", "qualified + unqualified").alias("qualified_share"),
        safe_divide("spend", "conversions").alias("cost_per_conversion"),
    )


def top_jobs_per_company(
    event_log: DataFrame, jobs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each company's top jobs per week, ranked by qualified applications, then by applications.

    Spark keeps only the ``top_n`` rows per company and week in each task before shuffling for the rank.
    """
    event_types = (CLICK, CONVERSION, QUALIFIED)
    weekly_totals = (
        get_funnel_events(event_log.filter("job_id IS NOT NULL"), *event_types)
        .groupBy("job_id", week_start("dates").alias("week_start"))
        .agg(*event_counts(*event_types), spend())
        .filter("qualified > 0")
    )
    company_jobs = materialize(
        enrich_company(weekly_totals, jobs).filter("company_id IS NOT NULL")
    )
    key_columns = ["company_id", "week_start"]
    rank_window = Window.partitionBy(*key_columns).orderBy(
        F.desc("qualified"), F.desc("conversions"), "job_id"
    )
    return (
        company_jobs.withColumn("job_rank", F.row_number().over(rank_window))
        .filter(F.col("job_rank") <= top_n)
        .join(
            company_jobs.groupBy(*key_columns).agg(
                F.sum("qualified").alias("company_qualified")
            ),
            key_columns,
        )
        .select(
            *key_columns,
            "job_rank",
            "job_id",
            "clicks",
            "conversions",
            "qualified",
            "spend",
            safe_divide("qualified", "company_qualified").alias("share_of_company"),
        )
    )


def best_publisher_per_job(event_log: DataFrame, min_clicks: int = 10) -> DataFrame:
    """Return each job's publisher with the highest conversion rate, among those with at least ``min_clicks``."""
    eligible_sql = f"clicks >= {min_clicks} AND conversions > 0"
    sort_key_sql = "struct(-conversions / clicks, -clicks, publisher_id, clicks, conversions, spend)"
    return (
        get_funnel_events(
            event_log.filter("job_id != 0 AND publisher_id != 0"), CLICK, CONVERSION
        )
        .groupBy("job_id", "publisher_id")
        .agg(*event_counts(CLICK, CONVERSION), spend())
        .groupBy("job_id")
        .agg(
            F.expr(f"min(CASE WHEN {eligible_sql} THEN {sort_key_sql} END)").alias(
                "best"
            ),
            F.expr(f"count_if({eligible_sql})").alias("eligible_publishers"),
            safe_divide("sum(conversions)", "sum(clicks)").alias("job_conversion_rate"),
        )
        .filter("best IS NOT NULL")
        .selectExpr(
            "job_id",
            "best.publisher_id",
            "best.clicks",
            "best.conversions",
            "best.conversions / best.clicks AS conversion_rate",
            "best.spend / best.conversions AS cost_per_conversion",
            "eligible_publishers",
            "job_conversion_rate",
        )
    )


def hour_of_week_profile(event_log: DataFrame) -> DataFrame:
    """Aggregate each publisher's clicks and applications by hour of week, zero-filling to all 168 hours."""
    return (
        get_funnel_events(event_log, CLICK, CONVERSION)
        .groupBy(
            "publisher_id", ((weekday("dates") - 1) * 24 + F.col("hours")).alias("cell")
        )
        .agg(*event_counts(CLICK, CONVERSION), spend())
        .groupBy("publisher_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list((cell, (clicks, conversions, spend))))"
            ).alias("cells"),
            F.sum("clicks").alias("all_clicks"),
        )
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS cell")
        .selectExpr("publisher_id", "all_clicks", "cell", "cells[cell] AS totals")
        .selectExpr(
            "publisher_id",
            "int(cell DIV 24 + 1) AS weekday",
            "cell % 24 AS hours",
            *(
                f"coalesce(totals.{name}, 0) AS {name}"
                for name in ("clicks", "conversions", "spend")
            ),
            "all_clicks",
        )
        .withColumns(
            {
                "conversion_rate": safe_divide("conversions", "clicks"),
                "click_share": safe_divide("clicks", "all_clicks"),
            }
        )
        .drop("all_clicks")
    )


def click_spikes(
    event_log: DataFrame, min_clicks: int = 10, spike_factor: int = 10
) -> DataFrame:
    """Find hours in which a job's clicks reach ``spike_factor`` times its hourly mean over the previous 24 hours."""
    trailing_24h_window = (
        Window.partitionBy("job_id").orderBy("hour").rangeBetween(-24, -1)
    )
    return (
        get_funnel_events(event_log, CLICK)
        .groupBy("job_id", slot("event_second", HOUR).alias("hour"), "publisher_id")
        .agg(*event_counts(CLICK), spend())
        .groupBy("job_id", "hour")
        .agg(
            *sum_columns("clicks", "spend"),
            F.expr("min(struct(-clicks, publisher_id, clicks))").alias("top"),
        )
        .withColumn(
            "previous_clicks",
            F.coalesce(F.sum("clicks").over(trailing_24h_window), F.lit(0)),
        )
        .filter(
            f"clicks >= {min_clicks} AND 24 * clicks >= {spike_factor} * previous_clicks"
        )
        .selectExpr(
            "job_id",
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "clicks",
            "previous_clicks",
            "spend",
            "top.publisher_id AS top_publisher_id",
            "top.clicks AS top_publisher_clicks",
        )
    )


def bid_periods(event_log: DataFrame) -> DataFrame:
    """Derive periods of constant bid for each job and publisher from click events."""
    key_columns = ["job_id", "publisher_id"]
    clicks = (
        get_funnel_events(event_log.filter("NOT isnan(bid) AND bid IS NOT NULL"), CLICK)
        .groupBy(*key_columns, "event_second", "bid")
        .agg(F.count("*").alias("clicks"))
    )
    runs = number_runs(
        clicks,
        "bid",
        keys=key_columns,
        block=slot("event_second", DAY),
        order=["event_second", "bid"],
    )
    return runs.groupBy(
        *key_columns, F.col("run").cast("int").alias("period"), "bid"
    ).agg(
        F.expr("max(nullif(previous, bid))").alias("previous_bid"),
        F.timestamp_seconds(F.min("event_second")).alias("first_click"),
        F.timestamp_seconds(F.max("event_second")).alias("last_click"),
        F.sum("clicks").alias("clicks"),
    )


def job_lifecycle(event_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the time and spend to first application for every job in the job table.

    The first pass finds each job's earliest event of each type per day. Intraday order matters only
    on the day of the first application, so the second pass joins only that day's clicks.
    """
    events = get_funnel_events(
        event_log.filter("job_id IS NOT NULL"), CLICK, CONVERSION, QUALIFIED
    )
    milestones = {
        "first_click": CLICK,
        "first_conversion": CONVERSION,
        "first_qualified": QUALIFIED,
    }
    daily_stats = (
        events.groupBy("job_id", slot("event_second", DAY).alias("day"))
        .agg(
            *(
                F.min(F.when(is_event_type(event_type), F.col("event_second"))).alias(
                    name
                )
                for name, event_type in milestones.items()
            ),
            *event_counts(CLICK),
            spend(),
        )
        .withColumn(
            "applied_day",
            F.min(slot("first_conversion", DAY)).over(Window.partitionBy("job_id")),
        )
    )
    job_stats = materialize(
        daily_stats.groupBy("job_id", "applied_day").agg(
            *(F.min(name).alias(name) for name in milestones),
            *sum_columns("clicks", "spend"),
            total("if(day >= applied_day, 0, spend)").alias("spend_on_earlier_days"),
        )
    )
    clicks = events.filter(is_event_type(CLICK)).withColumn(
        "applied_day", slot("event_second", DAY)
    )
    converted_jobs = job_stats.filter("applied_day IS NOT NULL").select(
        "job_id", "applied_day", "first_conversion"
    )
    conversion_day_spend = (
        lookup(clicks, converted_jobs, ["job_id", "applied_day"], "inner")
        .filter("event_second <= first_conversion")
        .groupBy("job_id")
        .agg(total("cost").alias("spend_on_that_day"))
    )
    status_sql = """
        CASE WHEN first_qualified IS NOT NULL THEN 'qualified'
             WHEN first_conversion IS NOT NULL THEN 'applied'
             WHEN first_click IS NOT NULL THEN 'clicked'
             ELSE 'idle'
        END"""
    return (
        jobs.selectExpr("id AS job_id", "company_id")
        .join(job_stats, "job_id", "left")
        .join(conversion_day_spend, "job_id", "left")
        .selectExpr(
            "job_id",
            "company_id",
            *(f"timestamp_seconds({name}) AS {name}" for name in milestones),
            "coalesce(clicks, 0) AS clicks",
            "coalesce(spend, 0) AS spend",
            "coalesce(spend_on_earlier_days, 0) + coalesce(spend_on_that_day, 0) AS spend_before_conversion",
            "first_conversion - first_click AS seconds_to_conversion",
            f"{status_sql} AS status",
        )
    )


def job_age_decay(event_log: DataFrame) -> DataFrame:
    """Aggregate clicks and applications by weekly job cohort and days since the job's first click."""
    first_click_date = F.min(F.when(F.col("clicks") > 0, F.col("dates"))).over(
        Window.partitionBy("job_id")
    )
    # Every job in a cohort is active at age 0, so that row gives the cohort size.
    cohort_size = F.first("active_jobs").over(
        Window.partitionBy("cohort_week").orderBy("age_days")
    )
    return (
        get_funnel_events(event_log.filter("job_id != 0"), CLICK, CONVERSION)
        .groupBy("job_id", "dates")
        .agg(*event_counts(CLICK, CONVERSION), spend())
        .withColumn("start", first_click_date)
        .filter("dates >= start")
        .groupBy(
            week_start("start").alias("cohort_week"),
            F.datediff("dates", "start").alias("age_days"),
        )
        .agg(
            F.expr("count_if(clicks > 0)").alias("active_jobs"),
            *sum_columns("clicks", "conversions", "spend"),
        )
        .withColumn("cohort_jobs", cohort_size)
        .select(
            "cohort_week",
            "age_days",
            "cohort_jobs",
            "active_jobs",
            "clicks",
            "conversions",
            "spend",
        )
        .withColumn("clicks_per_job", safe_divide("clicks", "cohort_jobs"))
    )
