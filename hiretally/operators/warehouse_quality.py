"""Data quality checks for the fact table: internal consistency and reconciliation with the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.measures import count_events, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.schemas import (
    CLICK,
    CONVERSION,
    FACT_COUNTS,
    FACT_KEY,
    HOURLY_FACTS,
    QUALIFIED,
    UNQUALIFIED,
)
from hiretally.sources.scratch import materialize

# Amounts that differ by less than half a cent are treated as equal.
SPEND_TOLERANCE = 0.005


def audit_warehouse(facts: DataFrame) -> DataFrame:
    """Count duplicate keys, duplicate rows and constraint violations in the fact table, per date."""
    invalid_count_sql = f"coalesce(least({', '.join(FACT_COUNTS)}), 0) <= 0"
    invalid_spend_sql = f"""
        int(clicks IS NULL) + int(bid_set IS NULL) + int(spend_hour IS NULL) IN (1, 2)
        OR abs(bid_set * clicks - spend_hour) > {SPEND_TOLERANCE}D"""
    violation_cols = (
        "repeated_rows",
        "unstamped_rows",
        "bad_count_rows",
        "bad_spend_rows",
    )
    return (
        facts.groupBy(*HOURLY_FACTS.names)
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(last_updated_time IS NULL)").alias("unstamped"),
        )
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("copies").alias("fact_rows"),
            F.expr("min(company_id) != max(company_id)").alias("conflict"),
            total("copies - 1").alias("repeated_rows"),
            F.sum("unstamped").alias("unstamped_rows"),
            total(f"if({invalid_count_sql}, copies, 0)").alias("bad_count_rows"),
            total(f"if({invalid_spend_sql}, copies, 0)").alias("bad_spend_rows"),
        )
        .groupBy("dates")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("fact_keys"),
            F.expr("count_if(fact_rows > 1)").alias("split_keys"),
            F.count_if("conflict").alias("company_conflicts"),
            *sum_columns(*violation_cols),
        )
    )


def reconcile_warehouse(tracking: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare event log and warehouse totals per job and day, from the log's first date to the warehouse's last."""
    log_totals = materialize(
        get_funnel_events(tracking)
        .groupBy("job_id", "dates")
        .agg(
            count_events(CLICK).alias("log_clicks"),
            count_events(CONVERSION).alias("log_conversions"),
            count_events(QUALIFIED).alias("log_qualified"),
            count_events(UNQUALIFIED).alias("log_unqualified"),
            total("cost").alias("log_spend"),
        )
    )
    warehouse_totals = (
        facts.filter(F.col("dates") >= log_totals.agg(F.min("dates")).scalar())
        .groupBy("job_id", "dates")
        .agg(
            total("clicks").alias("stored_clicks"),
            total("conversion").alias("stored_conversions"),
            total("qualified_application").alias("stored_qualified"),
            total("disqualified_application").alias("stored_unqualified"),
            total("spend_hour").alias("stored_spend"),
        )
    )
    count_metrics = ("clicks", "conversions", "qualified", "unqualified")
    counts_match_sql = " AND ".join(
        f"log_{name} = stored_{name}" for name in count_metrics
    )
    status_sql = f"""
        CASE WHEN stored_clicks IS NULL THEN 'log_only'
             WHEN log_clicks IS NULL THEN 'warehouse_only'
             WHEN {counts_match_sql} AND abs(log_spend - stored_spend) < {SPEND_TOLERANCE}D THEN 'match'
             ELSE 'differs'
        END"""
    metric_cols = (
        f"{prefix}_{name}"
        for name in (*count_metrics, "spend")
        for prefix in ("log", "stored")
    )
    return (
        log_totals.filter(F.col("dates") <= facts.agg(F.max("dates")).scalar())
        .join(warehouse_totals, ["job_id", "dates"], "full")
        .selectExpr(
            "job_id",
            "dates",
            *(f"coalesce({c}, 0) AS {c}" for c in metric_cols),
            f"{status_sql} AS status",
        )
    )
