"""Models for the probability that a click converts to an application, and that an application is qualified.

Both are logistic models with one effect per publisher, campaign and job. There are as many effects
as ids, so each model is stored as a table, fitted by aggregation and applied by joining. Each feature
takes one L2-regularized Newton step on the residuals of the preceding features. The penalty shrinks the
effects of low-volume ids towards 0, which is also the effect of an unseen id.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import HOUR, slot
from hiretally.functions.measures import count_events, is_event_type, total
from hiretally.operators.events import get_funnel_events
from hiretally.operators.hot_keys import broadcast_if_small, lookup
from hiretally.schemas import (
    CANDIDATE_KEY,
    CLICK,
    CONVERSION,
    DOUBLE,
    LONG,
    QUALIFIED,
    STRING,
    UNQUALIFIED,
    struct,
)
from hiretally.sources.scratch import materialize
from hiretally.sources.store import Store, Table

FEATURES = ("publisher_id", "campaign_id", "job_id")
CONVERSION_SECONDS = HOUR

# L2 penalties: the inverse of an effect's prior variance, in log odds.
CONVERSION_PENALTY = 12.0
QUALIFICATION_PENALTY = 4.0
# A single Newton step overshoots on extreme outcomes, so effects are clipped to this magnitude.
MAX_EFFECT = 3.0

_EFFECTS_SCHEMA = struct(feature=STRING, id=LONG, effect=DOUBLE)
CONVERSION_MODEL = Table("conversion_model", _EFFECTS_SCHEMA)
QUALIFICATION_MODEL = Table("qualification_model", _EFFECTS_SCHEMA)

_PROBABILITY_SQL = "1 / (1 + exp(-log_odds))"


def _add_effect(
    df: DataFrame, effects: DataFrame, feature: str, cardinality: int
) -> DataFrame:
    effect_lookup = broadcast_if_small(
        effects.selectExpr(f"id AS {feature}", "effect"), cardinality
    )
    joined = df.join(effect_lookup, feature, "left")
    return joined.withColumn("log_odds", F.expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )


def fit(store: Store, model: Table, counts: DataFrame, penalty: float) -> None:
    """Fit and store a model from ``trials`` and ``successes`` per combination of ``FEATURES``."""
    counts = materialize(counts)
    trials, successes = counts.agg(total("trials"), total("successes")).first()
    intercept = math.log((successes + 1) / (trials - successes + 1))
    newton_step = (
        f"sum(successes - trials * p) / (sum(trials * p * (1 - p)) + {penalty}D)"
    )
    effect = F.expr(f"greatest(least({newton_step}, {MAX_EFFECT}D), {-MAX_EFFECT}D)")

    scored = counts.withColumn("log_odds", F.lit(intercept))
    all_effects = store.empty(model)
    cardinalities = {}
    for feature in FEATURES:
        effects = materialize(
            scored.withColumn("p", F.expr(_PROBABILITY_SQL))
            .groupBy(F.lit(feature).alias("feature"), F.col(feature).alias("id"))
            .agg(effect.alias("effect"))
        )
        cardinalities[feature] = effects.count()
        scored = _add_effect(scored, effects, feature, cardinalities[feature])
        all_effects = all_effects.union(effects)
    store.commit(
        model.overwrite(all_effects),
        notes={model.name: {"intercept": intercept, "sizes": cardinalities}},
    )


def score(store: Store, model: Table, df: DataFrame) -> DataFrame:
    """Add the stored model's predicted ``probability`` to a DataFrame with the ``FEATURES`` columns."""
    metadata = store.notes[model.name]
    effects = store.read(model)
    scored = df.withColumn("log_odds", F.lit(metadata["intercept"]))
    for feature, cardinality in metadata["sizes"].items():
        scored = _add_effect(
            scored, effects.filter(F.col("feature") == feature), feature, cardinality
        )
    return scored.select(*df.columns, F.expr(_PROBABILITY_SQL).alias("probability"))


def _before(cutoff: datetime) -> Column:
    return F.col("event_second") < cutoff.timestamp()


def label_clicks(
    events: DataFrame, window_seconds: int = CONVERSION_SECONDS
) -> DataFrame:
    """Deduplicate clicks and label each with whether the visitor ``converted`` on that job within the window.

    Events are bucketed by the window length, so a click's window spans its own bucket and the next. Only
    the last application in its own bucket and the first in the next need to be checked.
    """
    events = events.filter("visitor_id IS NOT NULL").withColumn(
        "block", slot("event_second", window_seconds)
    )
    clicks = (
        events.filter(is_event_type(CLICK))
        .groupBy(
            F.lower("create_time").alias("click_id"),
            *CANDIDATE_KEY,
            "event_second",
            "block",
        )
        .agg(
            F.min("publisher_id").alias("publisher_id"),
            F.min("campaign_id").alias("campaign_id"),
        )
    )
    applications = (
        events.filter(is_event_type(CONVERSION))
        .selectExpr(
            *CANDIDATE_KEY,
            """stack(2,
                     block, event_second, NULL,
                     block - 1, NULL, event_second) AS (block, own, next)""",
        )
        .groupBy(*CANDIDATE_KEY, "block")
        .agg(F.max("own").alias("last_in_block"), F.min("next").alias("first_in_next"))
    )
    converted_sql = f"last_in_block >= event_second OR first_in_next <= event_second + {window_seconds}"
    return lookup(clicks, applications, [*CANDIDATE_KEY, "block"]).selectExpr(
        *clicks.columns, f"coalesce({converted_sql}, false) AS converted"
    )


def train_conversion_model(store: Store, log: DataFrame, until: datetime) -> None:
    """Train on the events before ``until``, excluding clicks whose conversion window was still open."""
    clicks = label_clicks(
        get_funnel_events(log, CLICK, CONVERSION).filter(_before(until))
    )
    counts = (
        clicks.filter(F.col("event_second") + CONVERSION_SECONDS < until.timestamp())
        .groupBy(*FEATURES)
        .agg(F.count("*").alias("trials"), F.count_if("converted").alias("successes"))
    )
    fit(store, CONVERSION_MODEL, counts, CONVERSION_PENALTY)


def score_clicks(store: Store, log: DataFrame, since: datetime) -> DataFrame:
    """Return the predicted conversion probability and actual outcome of each click at or after ``since``."""
    clicks = label_clicks(
        get_funnel_events(log, CLICK, CONVERSION).filter(~_before(since))
    )
    return score(store, CONVERSION_MODEL, clicks).select(
        "click_id", *CANDIDATE_KEY, "converted", "probability"
    )


def _aggregate_verdicts(log: DataFrame, time_filter: Column) -> DataFrame:
    return (
        get_funnel_events(log, QUALIFIED, UNQUALIFIED)
        .filter(time_filter)
        .groupBy("job_id", "campaign_id", "publisher_id")
        .agg(F.count("*").alias("verdicts"), count_events(QUALIFIED).alias("qualified"))
    )


def train_qualification_model(store: Store, log: DataFrame, until: datetime) -> None:
    """Train on the qualification verdicts before ``until``."""
    counts = _aggregate_verdicts(log, _before(until)).withColumnsRenamed(
        {"verdicts": "trials", "qualified": "successes"}
    )
    fit(store, QUALIFICATION_MODEL, counts, QUALIFICATION_PENALTY)


def score_verdicts(store: Store, log: DataFrame, since: datetime) -> DataFrame:
    """Return the predicted qualification rate and verdict counts per job, campaign and publisher from ``since`` on."""
    return score(store, QUALIFICATION_MODEL, _aggregate_verdicts(log, ~_before(since)))
