"""Visitor behaviour: sessionization, repeat-click detection, attribution and the candidate funnel.

The data is heavily skewed (a single crawler can generate a third of all events), so no step here
sorts a visitor's raw events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import DAY, HOUR, WEEK, slot, utc_date
from hiretally.functions.measures import (
    click_cost,
    event_counts,
    is_event_type,
    safe_divide,
    spend,
    sum_columns,
    total,
)
from hiretally.operators.events import (
    get_candidate_events,
    default_null_keys,
    get_funnel_events,
    get_timed_events,
)
from hiretally.operators.hot_keys import (
    broadcast_if_small,
    exact_median,
    match_ordered_events,
    running_max,
)
from hiretally.schemas import CANDIDATE_KEY, CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from hiretally.sources.scratch import materialize

SESSION_GAP_SECONDS = 1_800
REPEAT_SECONDS = 30
PAIRS_PER_TASK = 2_000_000
OUTCOMES = ("qualified", "unqualified", "waiting")


def _link_session_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the time slots that belong to a multi-slot session, each with its session's ``start``."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    linked_to_previous = (
        F.col("first") - F.lag("last").over(visitor_window) <= gap_seconds
    )
    linked_to_next = F.lead("first").over(visitor_window) - F.col("last") <= gap_seconds
    session_start = F.when(linked_to_previous, None).otherwise(F.col("first"))
    return (
        slots.withColumns(
            {"opening": session_start, "linked": linked_to_previous | linked_to_next}
        )
        .select(
            "visitor_id",
            "slot",
            F.when(F.col("linked"), F.max("opening").over(visitor_window)).alias(
                "start"
            ),
        )
        .filter("start IS NOT NULL")
    )


def visitor_sessions(
    tracking: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each visitor's events. A session ends when the next event is more than ``gap_seconds`` later.

    Events in the same ``gap_seconds`` time slot always belong to one session, so session boundaries
    are derived from each slot's first and last event: at most 48 rows per visitor per day with the
    default gap. Single-slot sessions use the slot's aggregates directly, and only multi-slot sessions
    are shuffled again. Their job ids are exploded and counted instead of collected into one array,
    since a crawler's session can be unbounded.
    """
    # The slot is never null. Making it non-nullable lets the single- and multi-slot branches reuse one shuffle.
    events = default_null_keys(
        get_timed_events(tracking.filter("visitor_id IS NOT NULL"))
    ).withColumns(
        {
            "cost": click_cost(),
            "slot": F.coalesce(slot("event_second", gap_seconds), F.lit(0)),
        }
    )
    slots = events.groupBy("visitor_id", "slot").agg(
        F.min("event_second").alias("first"),
        F.max("event_second").alias("last"),
        F.count("*").alias("event_count"),
        *event_counts(CLICK, CONVERSION),
        spend(),
        F.expr("collect_set(nullif(job_id, 0))").alias("job_ids"),
        F.expr("min(struct(event_second, publisher_id)).publisher_id").alias(
            "entry_publisher_id"
        ),
    )
    slots = slots.join(
        _link_session_slots(slots, gap_seconds), ["visitor_id", "slot"], "left"
    )
    single_slot = slots.filter("start IS NULL").withColumns(
        {"start": F.col("first"), "jobs": F.size("job_ids")}
    )

    # Keep a slot's metrics on its first exploded row only, to avoid double counting.
    metric_cols = ("event_count", "clicks", "conversions", "spend")
    multi_slot = (
        slots.filter("start IS NOT NULL")
        .select("*", F.posexplode_outer("job_ids").alias("position", "job_id"))
        .withColumns(
            {name: F.expr(f"if(position > 0, 0, {name})") for name in metric_cols}
        )
        .groupBy("visitor_id", "start")
        .agg(
            F.max("last").alias("last"),
            *sum_columns(*metric_cols),
            F.count_distinct("job_id").alias("jobs"),
            F.expr("min(if(first = start, entry_publisher_id, NULL))").alias(
                "entry_publisher_id"
            ),
        )
    )
    return multi_slot.unionByName(single_slot.select(*multi_slot.columns)).select(
        "visitor_id",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "event_count",
        "clicks",
        "conversions",
        "jobs",
        "spend",
        "entry_publisher_id",
    )


def mark_repeats(
    clicks: DataFrame, *extra_cols: str, repeat_seconds: int = REPEAT_SECONDS
) -> DataFrame:
    """Count funnel ``clicks`` and ``repeats`` per visitor, job, second, ``cost`` and ``extra_cols``.

    A click is a repeat if the same visitor clicked the job at most ``repeat_seconds`` earlier; ties
    within a second are ordered by descending cost. The window is partitioned by hour to limit skew.
    Clicks near the end of an hour are replicated into the next one so that ``lag`` works across the
    boundary, and the copies are then dropped.
    """
    block_size = max(HOUR, repeat_seconds)
    event_block = slot("event_second", block_size)
    end_block = slot(f"event_second + {repeat_seconds}", block_size)
    click_window = Window.partitionBy(*CANDIDATE_KEY, "block").orderBy(
        "event_second", F.desc("cost"), *extra_cols
    )
    repeats_sql = f"""
        CASE WHEN visitor_id IS NULL THEN 0
             WHEN event_second - previous_second <= {repeat_seconds} THEN clicks
             ELSE clicks - 1
        END"""
    return (
        clicks.groupBy(*CANDIDATE_KEY, "event_second", "cost", *extra_cols)
        .agg(F.count("*").alias("clicks"))
        .withColumn("block", F.explode(F.sequence(event_block, end_block)))
        .withColumn("previous_second", F.lag("event_second").over(click_window))
        .filter(F.col("block") == event_block)
        .withColumn("repeats", F.expr(repeats_sql))
        .drop("block")
    )


def billable_clicks(
    tracking: DataFrame, repeat_seconds: int = REPEAT_SECONDS
) -> DataFrame:
    """Compute billable spend and the refund for repeat clicks, per job and day."""
    return (
        mark_repeats(get_funnel_events(tracking, CLICK), repeat_seconds=repeat_seconds)
        .groupBy("job_id", utc_date("event_second").alias("dates"))
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("repeats").alias("repeat_clicks"),
            total("if(clicks > repeats, (clicks - repeats) * cost, 0)").alias(
                "billable_spend"
            ),
            total("if(repeats > 0, repeats * cost, 0)").alias("refund"),
        )
    )


def last_click_attribution(
    tracking: DataFrame, window_seconds: int = WEEK
) -> DataFrame:
    """Count applications per job and day, attributed to the publisher of the visitor's last click on that job.

    The publisher is null for applications with no click in the preceding ``window_seconds``.
    """
    grouped_events = (
        get_funnel_events(tracking, CLICK, CONVERSION)
        .withColumns(
            {
                "applies": is_event_type(CONVERSION),
                "known": F.expr("visitor_id IS NOT NULL"),
            }
        )
        .filter("known OR applies")
        .fillna(0, subset=["visitor_id"])
        .groupBy("known", *CANDIDATE_KEY, "event_second", "applies", "publisher_id")
        .count()
    )
    # Bitwise NOT reverses the id order, so ties within a second resolve to the lowest publisher id.
    click_struct = F.expr(
        "if(applies, NULL, struct(event_second AS second, ~publisher_id AS inverted))"
    )
    with_last_click = running_max(
        grouped_events,
        "click",
        click_struct,
        keys=["known", *CANDIDATE_KEY],
        block=slot("event_second", DAY),
        order=["event_second", "applies"],
    )
    return (
        with_last_click.filter("applies")
        .withColumn(
            "click",
            F.expr(f"if(event_second - click.second <= {window_seconds}, click, NULL)"),
        )
        .withColumn("credited_publisher_id", F.expr("~click.inverted"))
        .groupBy(
            "job_id", utc_date("event_second").alias("dates"), "credited_publisher_id"
        )
        .agg(
            F.sum("count").alias("conversions"),
            total("if(credited_publisher_id != publisher_id, count, 0)").alias(
                "reassigned"
            ),
            safe_divide(
                "sum((event_second - click.second) * count)", "sum(count)"
            ).alias("mean_lag_seconds"),
        )
    )


def candidate_funnel(tracking: DataFrame) -> DataFrame:
    """Count each job's distinct candidates by funnel stage: clicked, applied, then qualified, unqualified or waiting."""
    event_second = F.col("event_second")
    candidates = match_ordered_events(
        get_candidate_events(tracking),
        CANDIDATE_KEY,
        slot("event_second", DAY),
        first=F.when(is_event_type(CLICK), event_second),
        then=F.when(is_event_type(CONVERSION), event_second),
        last_qualified=F.when(is_event_type(QUALIFIED), event_second),
        last_unqualified=F.when(is_event_type(UNQUALIFIED), event_second),
    )
    outcome_sql = """
        CASE WHEN then_at IS NULL THEN NULL
             WHEN last_unqualified >= greatest(then_at, last_qualified) THEN 'unqualified'
             WHEN last_qualified >= then_at THEN 'qualified'
             ELSE 'waiting'
        END"""
    counts = materialize(
        candidates.filter("first_at IS NOT NULL")
        .groupBy(
            "job_id",
            F.expr("then_at - first_at").alias("seconds"),
            F.expr(outcome_sql).alias("outcome"),
        )
        .count()
    )
    medians = exact_median(
        counts.filter("seconds IS NOT NULL"),
        "job_id",
        "seconds",
        "median_seconds_to_apply",
    )
    return (
        counts.groupBy("job_id")
        .agg(
            F.sum("count").alias("clicked"),
            total("if(outcome IS NULL, 0, count)").alias("applied"),
            *(
                total(f"if(outcome = '{name}', count, 0)").alias(name)
                for name in OUTCOMES
            ),
        )
        .join(medians, "job_id", "left")
    )


def match_clicks_to_conversions(
    events: DataFrame, window_seconds: int = HOUR, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Join each click to the same visitor's applications for that job in the next ``window_seconds``.

    ``events`` must be deduplicated and have a lowercase ``event_id``. Only pairs in which at least
    one event is ``fresh`` are returned. The join key includes a time bucket (an hour by default), so
    a click is only compared with applications in its own bucket and the next. If a key still
    produces more than ``pairs_per_task`` pairs, its clicks are salted and its applications are
    replicated for each salt.
    """
    join_key = [*CANDIDATE_KEY, "block"]
    block = slot("event_second", window_seconds)
    clicks = events.filter(is_event_type(CLICK)).select(
        F.col("event_id").alias("click_id"),
        *CANDIDATE_KEY,
        F.col("event_second").alias("clicked_at"),
        F.col("fresh").alias("fresh_click"),
        block.alias("block"),
    )
    conversions = events.filter(is_event_type(CONVERSION)).select(
        F.col("event_id").alias("conversion_id"),
        *CANDIDATE_KEY,
        "event_second",
        "fresh",
        F.explode(F.array(block - 1, block)).alias("block"),
    )
    salts = materialize(
        clicks.groupBy(*join_key)
        .agg(F.count("*").alias("clicks"))
        .join(conversions.groupBy(*join_key).count(), join_key)
        .selectExpr(
            *join_key,
            f"least(ceil(clicks / {pairs_per_task} * count), clicks) AS salts",
        )
    )
    num_keys, max_salts = salts.selectExpr(
        "count(*)", "coalesce(max(salts), 1)"
    ).first()
    salts = broadcast_if_small(salts, num_keys)
    clicks = (
        clicks.join(salts, join_key)
        .withColumn("salt", F.pmod(F.xxhash64("click_id"), "salts"))
        .drop("salts")
    )
    conversions = conversions.join(salts, join_key).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    if max_salts > 1:
        # Repartition explicitly: AQE sizes partitions by their input and would coalesce the salted ones.
        num_partitions = max(
            max_salts, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        clicks, conversions = (
            df.repartition(num_partitions, *join_key, "salt")
            for df in (clicks, conversions)
        )
    return (
        clicks.join(conversions, [*join_key, "salt"])
        .filter("fresh OR fresh_click")
        .selectExpr(
            "click_id",
            "conversion_id",
            *CANDIDATE_KEY,
            "event_second - clicked_at AS lag_seconds",
        )
        .filter(F.col("lag_seconds").between(0, window_seconds))
    )
