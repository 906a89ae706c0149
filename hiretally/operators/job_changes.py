"""Reconstruct job history from an initial snapshot and a change data capture (CDC) log.

Changes are applied in order of ``changed_at``, then ``change_id``. Inserts and updates both upsert
the full row, and deletes remove it. Other operations are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import DAY, HOUR, slot, utc_date
from hiretally.functions.measures import event_counts, spend, sum_columns
from hiretally.operators.events import get_funnel_events
from hiretally.operators.facts import enrich_company
from hiretally.operators.hot_keys import number_runs
from hiretally.schemas import (
    BOOLEAN,
    CLICK,
    CONVERSION,
    JOB,
    JOB_ATTRIBUTES,
    LONG,
    TIMESTAMP,
    struct,
)

OPERATIONS = ("insert", "update", "delete")

# A job row plus its last change. Deleted jobs are kept as tombstones so an older update cannot restore them.
JOB_STATE = struct(JOB, deleted=BOOLEAN, changed_at=TIMESTAMP, last_change_id=LONG)

_INITIAL_CHANGE_ID = -(2**63)


def filter_unknown_operations(changes: DataFrame) -> DataFrame:
    """Return changes whose ``op`` is null or unsupported."""
    return changes.filter(F.col("op").isNull() | ~F.col("op").isin(*OPERATIONS))


def to_initial_states(jobs: DataFrame) -> DataFrame:
    """Convert the job snapshot to state rows that sort before all changes."""
    return jobs.selectExpr(
        *JOB.names,
        "false AS deleted",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS last_change_id",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each supported change to the resulting job state."""
    return changes.filter(F.col("op").isin(*OPERATIONS)).selectExpr(
        "job_id AS id",
        *(f"if(op = 'delete', NULL, {name}) AS {name}" for name in JOB_ATTRIBUTES),
        "op = 'delete' AS deleted",
        "changed_at",
        "change_id AS last_change_id",
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each job, regardless of input order or duplicates."""
    latest_state = F.max(
        F.struct("changed_at", "last_change_id", "deleted", *JOB_ATTRIBUTES)
    )
    return (
        states.groupBy("id")
        .agg(latest_state.alias("latest"))
        .select("id", "latest.*")
        .select(*JOB_STATE.names)
    )


def diff_job_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two job snapshots and return each changed job's ``op`` with its new and ``old_`` attributes."""
    attributes = F.struct(*JOB_ATTRIBUTES)
    old_jobs = before.select("id", attributes.alias("old"))
    new_jobs = after.select("id", attributes.alias("new"))
    return (
        old_jobs.join(new_jobs, "id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "id AS job_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS op",
            "new.*",
            *(f"old.{name} AS old_{name}" for name in JOB_ATTRIBUTES),
        )
    )


def job_history(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each job, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound is open-ended. Deletes leave a gap, and no-op changes do not create a new version.
    """
    states = (
        to_initial_states(jobs)
        .unionByName(changes_to_states(changes))
        .groupBy(F.col("id").alias("job_id"), "changed_at")
        .agg(
            F.max_by(
                F.struct("deleted", *JOB_ATTRIBUTES), F.struct("last_change_id")
            ).alias("state")
        )
    )
    transitions = number_runs(
        states,
        "state",
        keys=["job_id"],
        block=F.coalesce(
            slot("unix_seconds(changed_at)", HOUR), F.lit(_INITIAL_CHANGE_ID)
        ),
        order=["changed_at"],
        counted=lambda state: ~state["deleted"],
    ).filter("previous IS DISTINCT FROM state")

    # Each transition closes the previous interval and opens the next; grouping by version pairs the bounds.
    interval_bounds = transitions.selectExpr(
        "job_id",
        """stack(2,
                 if(state.deleted, run, run - 1), previous, NULL, changed_at,
                 run, state, changed_at, NULL) AS (version, attributes, valid_from, valid_to)""",
    )
    return (
        interval_bounds.filter("NOT attributes.deleted")
        .groupBy(
            "job_id",
            F.col("version").cast("int").alias("version"),
            *(f"attributes.{a}" for a in JOB_ATTRIBUTES),
        )
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )


def company_spend_as_of(
    event_log: DataFrame, jobs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate daily clicks, applications and spend by the company that owned each job at event time.

    Events and changes are unioned into one timeline per job and day, with at most two rows per second,
    and the owner is forward-filled. Events before the day's first change fall back to the owner from
    an earlier day, then to the job table. This avoids a range join, which would compare every event
    of a hot job with every one of its changes.
    """
    measures = ("clicks", "conversions", "spend")
    events = (
        get_funnel_events(event_log, CLICK, CONVERSION)
        .groupBy("job_id", F.col("event_second").alias("second"))
        .agg(*event_counts(CLICK, CONVERSION), spend())
    )
    effective_second_sql = (
        "unix_seconds(changed_at) + int(pmod(unix_micros(changed_at), 1000000) > 0)"
    )
    owner_changes = (
        changes_to_states(changes)
        .groupBy(
            F.col("id").alias("job_id"), F.expr(effective_second_sql).alias("second")
        )
        .agg(
            F.max(F.struct("changed_at", "last_change_id", "company_id")).alias(
                "change"
            )
        )
    )
    intraday_window = Window.partitionBy("job_id", "day").orderBy("second")
    prior_days_window = (
        Window.partitionBy("job_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = (
        events.unionByName(owner_changes, allowMissingColumns=True)
        .withColumn("day", slot("second", DAY))
        .withColumn("seen", F.max("change").over(intraday_window))
        .groupBy(
            "job_id",
            "day",
            F.expr("if(seen IS NULL, NULL, struct(seen.company_id))").alias("owner"),
        )
        .agg(*sum_columns(*measures), F.max("change").alias("change"))
        .withColumn("earlier", F.max("change").over(prior_days_window))
        .filter("clicks IS NOT NULL")
    )
    company_sql = """
        CASE WHEN owner IS NOT NULL THEN owner.company_id
             WHEN earlier IS NOT NULL THEN earlier.company_id
             ELSE company_id
        END"""
    return (
        enrich_company(daily_totals, jobs)
        .groupBy(
            F.expr(company_sql).alias("company_id"),
            utc_date(f"day * {DAY}").alias("dates"),
        )
        .agg(*sum_columns(*measures))
    )
