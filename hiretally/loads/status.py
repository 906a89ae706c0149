"""Load status of a running deployment, computed from its event log and warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.measures import total
from hiretally.loads.warehouse import FACTS, Backlog, Mark
from hiretally.operators.events import get_funnel_events, project_tracking
from hiretally.operators.facts import enrich_company
from hiretally.schemas import FACT_COUNTS
from hiretally.sources.scratch import materialize, snapshot
from hiretally.sources.store import Store

_KEY = ("job_id", "dates")


def _count_daily_events(log: DataFrame, count_col: str) -> DataFrame:
    return get_funnel_events(log).groupBy(*_KEY).agg(F.count("*").alias(count_col))


def load_status(store: Store, log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return stored, pending and missed event counts per company and event date.

    Pending events are those the next load would process; missed events were skipped by earlier loads.
    Facts and watermark are read from the same commit, and nothing is written. A day with more stored
    events than logged events, such as one no longer retained in the log, reports no missed events.
    """
    log = snapshot(project_tracking(log))

    def read_warehouse() -> tuple[Mark, bool, DataFrame]:
        mark = Mark.of(store)
        pending = mark.untaken(store, log)
        event_count_sql = " + ".join(f"coalesce({name}, 0)" for name in FACT_COUNTS)
        stored = (
            store.read(FACTS)
            .groupBy(*_KEY)
            .agg(
                total(event_count_sql).alias("stored"),
                total("spend_hour").alias("spend"),
            )
        )
        stored_and_pending = stored.unionByName(
            _count_daily_events(pending, "pending"), allowMissingColumns=True
        )
        return (
            mark,
            Backlog.of(pending).is_ahead_of(mark),
            materialize(stored_and_pending),
        )

    mark, has_new_events, stored_and_pending = store.at_one_commit(read_warehouse)
    daily_counts = stored_and_pending.unionByName(
        _count_daily_events(log, "logged"), allowMissingColumns=True
    )
    per_job = daily_counts.groupBy(*_KEY).agg(
        *(total(name).alias(name) for name in ("stored", "spend", "pending", "logged"))
    )
    return (
        enrich_company(per_job, jobs)
        .groupBy("company_id", "dates")
        .agg(
            total("stored").alias("stored_events"),
            total("spend").alias("stored_spend"),
            total("pending").alias("pending_events"),
            total("greatest(logged - stored - pending, 0)").alias("missed_events"),
        )
        .withColumns(
            {
                "warehouse_mark": F.lit(mark.time),
                "has_new_events": F.lit(has_new_events),
            }
        )
    )
