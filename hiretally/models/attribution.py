"""Multi-touch attribution of applications to the publishers on candidates' click paths.

Paths are modelled as a Markov chain over publishers. A publisher's removal effect is the share of
applications that would be lost if every path through it ended there.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import DAY, slot
from hiretally.functions.measures import is_event_type, total
from hiretally.models.chains import BLOCK_STATES, expected_visits
from hiretally.operators.events import get_funnel_events
from hiretally.operators.hot_keys import lookup, number_rows
from hiretally.schemas import CLICK, CONVERSION
from hiretally.sources.scratch import materialize

NEGLIGIBLE_EFFECT = 1e-9

# Reserved state indices; publisher states start at 2.
_START, _APPLIED = 0, 1


def count_path_transitions(log: DataFrame) -> DataFrame:
    """Count transitions from a ``source`` publisher to a ``target`` publisher per visitor and day.

    A path is a visitor's clicks up to their first application. A null source marks the start of the
    path and a null target the application; paths without an application are drop-offs.

    Events are partitioned by visitor and day, so a visitor's days are sorted in parallel. The per-visitor
    window sees only one row per day, with its last publisher and whether it has an application.
    Duplicate clicks are self-transitions, which do not affect the result.
    """
    day_window = Window.partitionBy("visitor_id", "day")
    event_window = day_window.orderBy("event_second", F.asc_nulls_last("target"))
    daily_transitions = materialize(
        get_funnel_events(log.filter("visitor_id IS NOT NULL"), CLICK, CONVERSION)
        .select(
            "visitor_id",
            "event_second",
            F.when(is_event_type(CLICK), F.col("publisher_id")).alias("target"),
        )
        .distinct()
        .withColumn("day", slot("event_second", DAY))
        .withColumn(
            "applied_at",
            F.min(F.expr("if(target IS NULL, event_second, NULL)")).over(day_window),
        )
        .filter("applied_at IS NULL OR event_second <= applied_at")
        .withColumns(
            {
                "source": F.lag("target").over(event_window),
                "ends_day": F.lead("day").over(event_window).isNull(),
            }
        )
        .groupBy("visitor_id", "day", "source", "target")
        .agg(F.count("*").alias("steps"), F.max("ends_day").alias("ends_day"))
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    applied_before = F.bool_or(F.col("target").isNull()).over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    path_days = (
        daily_transitions.filter("ends_day")
        .select(
            "visitor_id",
            "day",
            F.lag("target").over(visitor_window).alias("left_off"),
            applied_before.alias("over"),
        )
        .filter("over IS NOT TRUE")
    )
    return (
        daily_transitions.join(path_days, ["visitor_id", "day"])
        .selectExpr(
            "visitor_id", "coalesce(source, left_off) AS source", "target", "steps"
        )
        .filter("source IS NOT NULL OR target IS NOT NULL")
    )


def markov_attribution(log: DataFrame, block_states: int = BLOCK_STATES) -> DataFrame:
    """Return each publisher's path count, removal effect and attributed applications.

    The probability of converting through a publisher is the probability of reaching it times that of
    applying from there. Both follow from the chain's expected visits, so one solve gives all effects.
    """
    transitions = materialize(count_path_transitions(log))
    publisher_stats = materialize(
        transitions.filter("target IS NOT NULL")
        .groupBy(F.col("target").alias("publisher_id"))
        .agg(
            F.count_distinct("visitor_id").alias("paths"),
            F.sum("steps").alias("arrivals"),
        )
    )
    publisher_count = publisher_stats.count()
    publishers = materialize(
        number_rows(
            publisher_stats, "state", "publisher_id", publisher_count
        ).withColumn("state", F.col("state") + 2)
    )
    transition_counts = materialize(
        transitions.groupBy("source", "target").agg(F.sum("steps").alias("steps"))
    )
    path_count, application_count = transition_counts.agg(
        total("if(source IS NULL, steps, 0)"), total("if(target IS NULL, steps, 0)")
    ).first()

    sources = publishers.selectExpr(
        "publisher_id AS source", "state AS source_state", "arrivals"
    )
    targets = publishers.selectExpr("publisher_id AS target", "state AS target_state")
    # Normalize by arrivals: each arrival at a publisher is followed by a transition or a drop-off.
    transition_probs = lookup(
        lookup(transition_counts, sources, "source"), targets, "target"
    ).selectExpr(
        f"bigint(coalesce(source_state, {_START})) AS source",
        f"bigint(coalesce(target_state, {_APPLIED})) AS target",
        f"steps / coalesce(arrivals, {path_count}) AS chance",
    )
    visits = materialize(
        expected_visits(
            transition_probs, publisher_count + 2, _START, _APPLIED, block_states
        )
    )
    (conversion_prob,) = (
        visits.filter(F.col("state") == _START).select("to_last").first()
    )
    effect = (
        F.expr("from_first / stays * to_last") / conversion_prob
        if conversion_prob > 0
        else F.lit(0.0)
    )
    effects = publishers.join(visits, "state").select(
        "publisher_id",
        "paths",
        F.when(effect >= NEGLIGIBLE_EFFECT, effect)
        .otherwise(0.0)
        .alias("removal_effect"),
    )
    (total_effect,) = effects.agg(F.sum("removal_effect")).first()
    return effects.withColumn(
        "credited_conversions",
        F.col("removal_effect") * (application_count / (total_effect or 1)),
    )
