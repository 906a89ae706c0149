"""Publish report tables for downstream systems, partitioned to match their access patterns."""

from pyspark.sql import DataFrame

from hiretally.operators.facts import fact_changes
from hiretally.operators.sketches import daily_reach_sketches
from hiretally.operators.spend_reports import company_monthly_statement
from hiretally.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    FACT_KEY,
    FACT_MEASURES,
    HOURLY_FACTS,
    LONG,
    STRING,
    select_fields,
    struct,
)
from hiretally.sources.store import Store, Table

FACT_CHANGES = Table(
    "fact_changes",
    struct(
        struct(load_date=DATE, op=STRING),
        select_fields(HOURLY_FACTS, *FACT_KEY, *FACT_MEASURES),
    ),
    partition_by="load_date",
)
STATEMENTS = Table(
    "statements",
    struct(
        company_id=LONG,
        month_start=DATE,
        **dict.fromkeys(
            ("jobs", "active_days", "clicks", "conversions", "qualified"), LONG
        ),
        **dict.fromkeys(("spend", "mean_bid", "spend_share", "spend_to_date"), DOUBLE),
    ),
    partition_by="month_start",
)
REACH_SKETCHES = Table(
    "reach_sketches",
    struct(campaign_id=LONG, dates=DATE, clicks=LONG, visitors=BINARY),
    partition_by="dates",
)


def publish_fact_changes(store: Store, log: DataFrame) -> None:
    """Write the fact change feed for downstream replicas, partitioned by load date."""
    store.commit(FACT_CHANGES.overwrite(fact_changes(log)))


def publish_statements(store: Store, facts: DataFrame) -> None:
    """Write the company statements, partitioned by month."""
    store.commit(STATEMENTS.overwrite(company_monthly_statement(facts)))


def publish_reach_sketches(store: Store, log: DataFrame) -> None:
    """Write daily visitor sketches per campaign, which can be merged to estimate reach over any date range."""
    store.commit(REACH_SKETCHES.overwrite(daily_reach_sketches(log)))
