"""Streaming jobs that correlate a visitor's events for a job: clicks, applications and verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretally.functions.clock import HOUR, utc_date
from hiretally.functions.measures import is_event_type
from hiretally.operators.events import get_candidate_events, get_timed_events
from hiretally.operators.facts import enrich_company
from hiretally.operators.visitors import match_clicks_to_conversions
from hiretally.schemas import (
    BOOLEAN,
    CANDIDATE_KEY,
    CLICK,
    CONVERSION,
    DATE,
    LONG,
    QUALIFIED,
    STRING,
    TIMESTAMP,
    UNQUALIFIED,
    struct,
)
from hiretally.sources.scratch import materialize
from hiretally.sources.store import UpsertKey, Store, Table
from hiretally.streaming.batches import BatchResult, ReadJobs, batch_writer
from hiretally.streaming.clocks import ALLOWED_LATENESS_SECONDS, arrival_clock, is_late

MATCH_WINDOW_SECONDS = HOUR
VERDICT_TIMEOUT_SECONDS = 72 * HOUR

MATCHABLE_EVENTS = Table(
    "matchable_events",
    struct(
        event_id=STRING,
        visitor_id=LONG,
        job_id=LONG,
        custom_track=STRING,
        event_second=LONG,
    ),
)
CLICK_CONVERSIONS = Table(
    "click_conversions",
    struct(
        click_id=STRING,
        conversion_id=STRING,
        visitor_id=LONG,
        job_id=LONG,
        lag_seconds=LONG,
    ),
)
# Partitioned by deadline date.
UNANSWERED_APPLICATIONS = Table(
    "unanswered_applications",
    struct(
        visitor_id=LONG,
        job_id=LONG,
        company_id=LONG,
        applied_at=TIMESTAMP,
        deadline=TIMESTAMP,
        verdict_at=TIMESTAMP,
        overdue=BOOLEAN,
        dates=DATE,
    ),
    partition_by="dates",
    key=UpsertKey((*CANDIDATE_KEY, "dates"), keep="deadline IS NOT NULL"),
)


def click_conversions_writer(
    log: DataFrame,
    store: Store,
    checkpoint: str,
    match_seconds: int = MATCH_WINDOW_SECONDS,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataStreamWriter:
    """Append each click-conversion pair within ``match_seconds`` exactly once, whichever event arrives first.

    The log must arrive in ``write_time`` order; events beyond the allowed lateness are dropped. An
    event is retained only while a matching event or a duplicate can still arrive on time.
    """
    columns = MATCHABLE_EVENTS.schema.names

    def process_batch(batch: DataFrame) -> BatchResult:
        clock = arrival_clock(store, batch)
        on_time_events = (
            get_candidate_events(batch, CLICK, CONVERSION)
            .filter(~is_late(allowance_seconds))
            .withColumn("event_id", F.lower("create_time"))
        )
        events = materialize(
            on_time_events.select(*columns, F.lit(True).alias("fresh"))
            .union(store.read(MATCHABLE_EVENTS).withColumn("fresh", F.lit(False)))
            .groupBy(*columns)
            .agg(F.every("fresh").alias("fresh"))
        )
        matches = match_clicks_to_conversions(events, match_seconds)
        can_match = F.col("event_second") >= clock - allowance_seconds - match_seconds
        return BatchResult(
            [
                CLICK_CONVERSIONS.append(matches),
                MATCHABLE_EVENTS.overwrite(events.filter(can_match)),
            ],
            {"arrival_clock": clock},
        )

    return batch_writer(log, store, checkpoint, process_batch)


def _aggregate_candidate_events(log: DataFrame) -> DataFrame:
    """Collect each candidate's ``applications`` and ``verdicts`` times and ``latest`` event time, in epoch seconds.

    All other events are grouped under null keys and only advance the event clock.
    """
    is_application_or_verdict = F.col("custom_track").isin(
        CONVERSION, QUALIFIED, UNQUALIFIED
    )
    is_candidate_event = is_application_or_verdict & F.expr(
        "visitor_id IS NOT NULL AND job_id != 0"
    )
    event_second = F.col("event_second")
    return (
        get_timed_events(log)
        .groupBy(
            *(
                F.when(is_candidate_event, F.col(name)).alias(name)
                for name in CANDIDATE_KEY
            )
        )
        .agg(
            F.collect_set(
                F.when(is_candidate_event & is_event_type(CONVERSION), event_second)
            ).alias("applications"),
            F.collect_set(
                F.when(is_candidate_event & ~is_event_type(CONVERSION), event_second)
            ).alias("verdicts"),
            F.max(event_second).alias("latest"),
        )
    )


def overdue_applications_writer(
    log: DataFrame,
    read_jobs: ReadJobs,
    store: Store,
    checkpoint: str,
    verdict_seconds: int = VERDICT_TIMEOUT_SECONDS,
) -> DataStreamWriter:
    """Maintain the table of applications with no on-time verdict, and flag those past their deadline.

    A late-arriving application can make an earlier verdict valid, so the times of both stay in Spark's keyed
    state, which emits only the candidates updated by each batch. The batch upserts their rows, plus
    any rows whose deadline has expired since the previous batch.
    """

    def process_batch(batch: DataFrame) -> BatchResult:
        previous_clock, (max_event_second,) = (
            store.notes.get("event_clock"),
            batch.agg(F.max("latest")).first(),
        )
        if max_event_second is None:
            return BatchResult([])
        clock = (
            max_event_second
            if previous_clock is None
            else max(max_event_second, previous_clock)
        )
        applicants = batch.filter("size(applications) > 0")
        unanswered = (
            applicants.withColumn("first_at", F.array_min("applications"))
            .withColumn(
                "then_at",
                F.expr("array_min(filter(verdicts, second -> second >= first_at))"),
            )
            .filter(f"then_at IS NULL OR then_at > first_at + {verdict_seconds}")
            .selectExpr(
                *CANDIDATE_KEY,
                "timestamp_seconds(first_at) AS applied_at",
                f"timestamp_seconds(first_at + {verdict_seconds}) AS deadline",
                "timestamp_seconds(then_at) AS verdict_at",
            )
        )
        if previous_clock is not None and clock > previous_clock:
            partition_filter = F.col("dates").between(
                utc_date(f"{previous_clock}L"), utc_date(f"{clock}L")
            )
            is_newly_overdue = F.expr(
                f"deadline >= timestamp_seconds({previous_clock}) AND deadline < timestamp_seconds({clock})"
            )
            newly_overdue = (
                store.read(UNANSWERED_APPLICATIONS)
                .filter(partition_filter & is_newly_overdue)
                .join(applicants, list(CANDIDATE_KEY), "left_anti")
            )
            unanswered = unanswered.union(newly_overdue.select(*unanswered.columns))
        unanswered = enrich_company(unanswered, read_jobs()).withColumns(
            {
                "overdue": F.unix_seconds("deadline") < clock,
                "dates": utc_date("unix_seconds(deadline)"),
            }
        )
        # Cover every partition an earlier batch may have written the candidate to; a null deadline deletes the stale row.
        application_times = applicants.select(
            *CANDIDATE_KEY, F.explode("applications").alias("second")
        )
        affected_keys = application_times.select(
            *CANDIDATE_KEY, utc_date(f"second + {verdict_seconds}").alias("dates")
        ).distinct()
        return BatchResult(
            [
                UNANSWERED_APPLICATIONS.upsert(
                    affected_keys.join(unanswered, affected_keys.columns, "full")
                )
            ],
            {"event_clock": clock},
        )

    return batch_writer(
        _aggregate_candidate_events(log), store, checkpoint, process_batch, "update"
    )


def overdue_applications(store: Store) -> DataFrame:
    """Return the applications whose deadline passed without a verdict, as of the last batch."""
    return (
        store.read(UNANSWERED_APPLICATIONS).filter("overdue").drop("overdue", "dates")
    )
