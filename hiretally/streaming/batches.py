"""The shared write path for all streams: each micro-batch is a single commit to a store.

Most of these jobs must accept arbitrarily late events, so a batch can affect any historical hour. Each
batch therefore upserts its own aggregates by key, without reading or rewriting the rest of those hours.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hiretally.sources.scratch import materialize
from hiretally.sources.store import Change, Store, Table

TRIGGER_INTERVAL = "30 seconds"

ReadJobs = Callable[[], DataFrame]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class BatchResult:
    """A micro-batch's table changes and the commit metadata that the next batch needs."""

    changes: Sequence[Change]
    notes: dict[str, Any] = field(default_factory=dict)


def _get_query_id(store: Store) -> str:
    return store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextmanager
def _materialize_batch(batch: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Materialize the batch, then temporarily restore the AQE setting, which Spark disables in stateful queries."""
    materialized_df = materialize(batch)
    conf = batch.sparkSession.conf
    previous_aqe = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, store.spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield materialized_df
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_aqe)


def batch_writer(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    process_batch: Callable[[DataFrame], BatchResult],
    stateful_output_mode: str | None = None,
) -> DataStreamWriter:
    """Return a writer that triggers every 30 seconds and commits ``process_batch(batch)`` exactly once.

    After a restart, Spark retries the last batch. The batch ID is recorded in the commit, so a batch that
    is already committed is skipped. Stateful streams must set ``stateful_output_mode``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            _materialize_batch(batch, store)
            if stateful_output_mode
            else nullcontext(batch)
        ) as df:
            store.refresh()
            if not store.has_load(_get_query_id(store), batch_id):
                result = process_batch(df)
                store.commit(
                    *result.changes,
                    notes={
                        **result.notes,
                        **store.load_note(_get_query_id(store), batch_id),
                    },
                )

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(stateful_output_mode or "append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER_INTERVAL)
    )


@contextmanager
def running(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start the query with a short trigger interval and stop it on exit."""
    query = writer.trigger(processingTime="100 milliseconds").start()
    try:
        yield query
    finally:
        query.stop()


def process_available_data(query: StreamingQuery) -> None:
    """Block until a running query has committed all data currently available in its sources.

    Use this for sources that do not support the ``availableNow`` trigger.
    """
    # The first call can return based on a source poll that started before this function was called.
    query.processAllAvailable()
    query.processAllAvailable()


def read_buckets(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Read a superset of the table rows whose ``dates`` and ``bucket`` match a row in ``df``."""
    dates, buckets = df.selectExpr(
        "collect_set(string(dates))", "collect_set(string(bucket))"
    ).first()
    return store.read(table, dates).filter(
        f"bucket IN ({', '.join(buckets) or 'NULL'})"
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires ``update`` output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. Each batch has a single
    timestamp that is stable across retries, so a key is new as long as it has only one distinct timestamp.
    """
    max_row = F.max(
        F.struct(*(name for name in stream.columns if name not in key_cols))
    ).alias("row")
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    aggregated_df = timestamped_df.groupBy(*key_cols).agg(
        max_row, F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return aggregated_df.filter("is_new").select(*key_cols, "row.*")


def drop_previously_written(
    store: Store, table: Table, df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Drop ``deduplicate_stream`` rows that an earlier query wrote, and return the rest with commit metadata.

    Streaming state only covers the current query's rows. The batch's hours are therefore checked against
    the table, up to the last date it held when this query took over. Later dates are never read.
    """
    note_key = f"{table.name}_writer"
    last_query_id, last_date = store.notes.get(note_key, (None, None))
    if last_query_id != _get_query_id(store):
        last_date = max(store.partitions(table), default=None)
    hours = (
        table.slices_of(df.filter(F.col(table.partition_by) <= last_date))
        if last_date
        else []
    )
    if hours:
        # Semi join first so a small batch can be broadcast; a direct anti join would shuffle the stored rows.
        existing_df = store.read(table, hours).join(
            df.select(*key_cols), list(key_cols), "left_semi"
        )
        df = materialize(
            df.join(existing_df.select(*key_cols), list(key_cols), "left_anti")
        )
    return df, {note_key: [_get_query_id(store), last_date]}
