"""Data quality checks on the event log: invalid rows, duplicates, unknown ids, clock skew and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import (
    DAY,
    HOUR,
    is_valid_timestamp,
    slot,
    parse_epoch_seconds,
    utc_date,
)
from hiretally.functions.event_ids import extract_node, is_valid_id
from hiretally.functions.measures import (
    click_cost,
    count_events,
    is_event_type,
    spend,
    total,
)
from hiretally.operators.events import get_timed_events
from hiretally.operators.hot_keys import exact_median, lookup, running_max
from hiretally.schemas import CLICK, DIMENSION_ID_COLUMNS, EVENT_TYPES, TRACKING
from hiretally.sources.scratch import materialize

RULES = (
    "invalid_id",
    "repeated_id",
    "bad_ts",
    "unknown_type",
    "bad_bid",
    "missing_key",
)
POLL_SECONDS = 30
OUTAGE_SECONDS = 6 * HOUR


def _build_rule_checks() -> dict[str, Column]:
    return {
        "invalid_id": ~is_valid_id(),
        "repeated_id": F.col("repeated").isNotNull(),
        "bad_ts": ~is_valid_timestamp("ts"),
        "unknown_type": F.col("custom_track").isNull()
        | ~F.col("custom_track").isin(*EVENT_TYPES),
        "bad_bid": is_event_type(CLICK)
        & F.expr("bid IS NULL OR bid < 0 OR bid >= double('infinity')"),
        "missing_key": F.expr(
            " OR ".join(f"{name} IS NULL" for name in DIMENSION_ID_COLUMNS)
        ),
    }


def check_rules(log: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the ``RULES`` that each row fails."""
    log_with_id = log.withColumn("event_id", F.lower("create_time"))
    duplicate_ids = (
        log_with_id.groupBy("event_id")
        .count()
        .filter((F.col("count") > 1) & is_valid_id("event_id"))
        .select("event_id", F.lit(True).alias("repeated"))
    )
    failed_rules = F.concat_ws(
        ",", *(F.when(check, rule) for rule, check in _build_rule_checks().items())
    )
    return lookup(log_with_id, duplicate_ids, "event_id").select(
        *log.columns, failed_rules.alias("broken_rules")
    )


def count_rule_failures(checked_log: DataFrame) -> DataFrame:
    """Count the rows that fail each rule, and the rows that fail at least one."""
    failures = [
        total(f"if(find_in_set('{rule}', broken_rules) > 0, count, 0)").alias(rule)
        for rule in RULES
    ]
    return (
        checked_log.groupBy("broken_rules")
        .count()
        .agg(
            *failures,
            total("if(broken_rules = '', 0, count)").alias("any_rule"),
            total("count").alias("total_rows"),
        )
        .unpivot("total_rows", [*RULES, "any_rule"], "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )


def get_latest_writes(log: DataFrame) -> DataFrame:
    """Deduplicate by valid, lowercased event id, keeping the latest write and the row count in ``copies``.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of a
    window lets partial aggregation collapse duplicates before the shuffle.
    """
    value_columns = [name for name in TRACKING.names if name != "create_time"]
    return (
        log.filter(is_valid_id())
        .groupBy(F.lower("create_time").alias("create_time"))
        .agg(
            F.max(F.struct("write_time", *value_columns)).alias("last"),
            F.count("*").alias("copies"),
        )
        .select(
            "create_time",
            *(f"last.{name}" for name in (*value_columns, "write_time")),
            "copies",
        )
    )


def unknown_dimension_ids(
    log: DataFrame, jobs: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Return the job and publisher ids missing from their dimension tables, with the affected traffic."""
    known_ids = jobs.selectExpr("'job' AS dimension", "id").union(
        publishers.selectExpr("'publisher'", "id")
    )
    referenced_ids = log.select(
        F.expr("stack(2, 'job', job_id, 'publisher', publisher_id) AS (dimension, id)"),
        "custom_track",
        click_cost().alias("cost"),
        "write_time",
    )
    return (
        referenced_ids.filter("id IS NOT NULL")
        .groupBy("dimension", "id")
        .agg(
            F.count("*").alias("event_count"),
            count_events(CLICK).alias("clicks"),
            spend(),
            F.min("write_time").alias("first_write"),
            F.max("write_time").alias("last_write"),
        )
        .join(known_ids, ["dimension", "id"], "left_anti")
    )


def job_attribute_mismatches(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the jobs whose events report a campaign or group that differs from the job table.

    Events are aggregated by job and reported value, then joined on both. This keeps the join keys
    unique and avoids skew, however many distinct values a high-volume job reports.
    """
    attributes = "stack(2, 'campaign', coalesce(campaign_id, 0), 'group', coalesce(group_id, 0)) AS (attribute, value)"
    join_keys = ["job_id", "attribute", "value"]
    expected = jobs.selectExpr("id AS job_id", attributes, "true AS listed")
    reported = (
        log.filter("job_id IS NOT NULL")
        .select("job_id", F.expr(attributes), click_cost().alias("cost"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("events"), spend())
    )
    is_campaign = "attribute = 'campaign'"
    return (
        reported.join(expected, join_keys, "left")
        .groupBy("job_id")
        .agg(
            total(f"if({is_campaign}, events, 0)").alias("event_count"),
            total(f"if({is_campaign} AND listed IS NULL, events, 0)").alias(
                "campaign_mismatches"
            ),
            total(f"if(NOT {is_campaign} AND listed IS NULL, events, 0)").alias(
                "group_mismatches"
            ),
            F.expr(f"min(if({is_campaign}, struct(-events, value), NULL)).value").alias(
                "usual_campaign_id"
            ),
            total(f"if({is_campaign} AND listed IS NULL, spend, 0)").alias(
                "misplaced_spend"
            ),
        )
        .filter("campaign_mismatches > 0 OR group_mismatches > 0")
        .join(jobs.selectExpr("id AS job_id"), "job_id", "left_semi")
    )


def clock_skew_by_node(log: DataFrame) -> DataFrame:
    """Summarize clock skew per collector node, as the seconds by which ``ts`` is ahead of event time."""
    skew_counts = materialize(
        get_timed_events(log)
        .withColumn("stored", parse_epoch_seconds("ts"))
        .groupBy(
            extract_node().alias("node"), F.expr("stored - event_second").alias("skew")
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(slot("stored", HOUR) != slot("event_second", HOUR)).alias(
                "other_hour"
            ),
        )
    )
    medians = exact_median(
        skew_counts.filter("skew IS NOT NULL"), "node", "skew", "median_skew"
    )
    return (
        skew_counts.groupBy("node")
        .agg(
            F.sum("count").alias("event_count"),
            total("if(skew IS NULL, count, 0)").alias("unreadable_ts"),
            F.min("skew").alias("min_skew"),
            F.max("skew").alias("max_skew"),
            F.sum("other_hour").alias("other_hour"),
        )
        .join(medians, "node", "left")
        .select(
            "node",
            "event_count",
            "unreadable_ts",
            "min_skew",
            "max_skew",
            "median_skew",
            "other_hour",
        )
    )


def events_missed_by_polling(
    log: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Count, per arrival date, the rows that a loader using a ``ts`` watermark would skip or read twice.

    A row is missed if an earlier poll has already seen a greater ``ts``. Rows are pre-aggregated by poll
    and second, and the running watermark is partitioned by day, so no task processes the whole log.
    """
    poll_micros = poll_seconds * 1_000_000
    arrivals = materialize(
        log.withColumns({"stored": parse_epoch_seconds("ts"), "cost": click_cost()})
        .groupBy(
            F.expr(
                f"(unix_micros(write_time) + pmod(-unix_micros(write_time), {poll_micros})) DIV 1000000"
            ).alias("poll"),
            utc_date("unix_seconds(write_time)").alias("write_date"),
            "stored",
        )
        .agg(F.count("*").alias("events"), count_events(CLICK).alias("clicks"), spend())
    ).filter("stored IS NOT NULL")
    polls = arrivals.groupBy("poll").agg(F.max("stored").alias("greatest"))
    watermarks = running_max(
        polls,
        "mark",
        F.col("greatest"),
        keys=[],
        block=slot("poll", DAY),
        order=["poll"],
        inclusive=False,
    )
    return (
        lookup(arrivals, watermarks.select("poll", "mark"), "poll")
        .groupBy("write_date")
        .agg(
            F.sum("events").alias("event_count"),
            total("if(stored < mark, events, 0)").alias("missed_events"),
            total("if(stored = mark, events, 0)").alias("boundary_events"),
            total("if(stored < mark, clicks, 0)").alias("missed_clicks"),
            total("if(stored < mark, spend, 0)").alias("missed_spend"),
        )
    )


def publisher_outages(log: DataFrame, min_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Find each publisher's event gaps of at least ``min_seconds``; ``silent_until`` is null if ongoing.

    Such a gap cannot fit inside a time bucket of ``min_seconds``, so only each bucket's first and last
    event are needed. By default, that leaves at most four rows per publisher per day.
    """
    buckets = materialize(
        get_timed_events(log.filter("publisher_id != 0"))
        .groupBy("publisher_id", slot("event_second", min_seconds).alias("slot"))
        .agg(F.min("event_second").alias("first"), F.max("event_second").alias("last"))
    )
    log_end = buckets.agg(F.max("last")).scalar()
    resumed_at = F.lead("first").over(
        Window.partitionBy("publisher_id").orderBy("slot")
    )
    return (
        buckets.withColumn("resumed", resumed_at)
        .select(
            "publisher_id",
            F.timestamp_seconds("last").alias("silent_from"),
            F.timestamp_seconds("resumed").alias("silent_until"),
            (F.coalesce("resumed", log_end) - F.col("last")).alias("silent_seconds"),
        )
        .filter(F.col("silent_seconds") >= min_seconds)
    )
