"""Modelling plans. Predictive models train on the events before a cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hiretally.models import (
    attribution,
    budget,
    effects,
    forecast,
    fraud,
    rates,
    recommendations,
    segments,
)
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.tables import Tables, open_tables

CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)
SEED = 42


def conversion_model(
    spark: SparkSession, inputs: str | Tables, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save a click-to-application conversion model, then score the clicks from the cutoff onward."""
    tracking = open_tables(spark, inputs).tracking()
    store = FolderStore.scratch(spark, "model")
    rates.train_conversion_model(store, tracking, cutoff)
    return rates.score_clicks(store, tracking, cutoff)


def qualification_model(
    spark: SparkSession, inputs: str | Tables, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save an application qualification model, then score the outcomes from the cutoff onward."""
    tracking = open_tables(spark, inputs).tracking()
    store = FolderStore.scratch(spark, "model")
    rates.train_qualification_model(store, tracking, cutoff)
    return rates.score_verdicts(store, tracking, cutoff)


def click_forecast(
    spark: SparkSession, inputs: str | Tables, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly clicks per publisher for the week starting at the cutoff."""
    return forecast.click_forecast(open_tables(spark, inputs).tracking(), cutoff)


def job_recommendations(
    spark: SparkSession, inputs: str | Tables, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten jobs per visitor, based on what similar visitors clicked before the cutoff."""
    return recommendations.job_recommendations(
        open_tables(spark, inputs).tracking(), cutoff
    )


def job_segments(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Cluster jobs into five segments by volume, conversion rate and price."""
    return segments.job_segments(open_tables(spark, inputs).tracking(), SEED)


def publisher_effects(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Estimate publisher and job effects on conversion rate, each controlling for the other."""
    return effects.publisher_effects(open_tables(spark, inputs).tracking())


def markov_attribution(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Attribute applications across all publishers on the candidates' paths using a Markov chain model."""
    return attribution.markov_attribution(open_tables(spark, inputs).tracking())


def click_fraud_scores(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Score each publisher's daily traffic for click fraud and report the spend to dispute."""
    return fraud.click_fraud_scores(open_tables(spark, inputs).tracking())


def budget_reallocation(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Recommend how each campaign should allocate next week's spend across its publishers."""
    tables = open_tables(spark, inputs)
    return budget.budget_reallocation(tables.tracking(), tables.facts(), tables.jobs())
