"""Replay stored tables through a streaming job, to backfill history or test a change."""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hiretally.sources.files import Folder
from hiretally.sources.scratch import new_scratch_path
from hiretally.sources.tables import parquet

DEFAULT_NUM_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with one shuffle partition per core, unless the session sets its own count.

    Spark cannot coalesce small state store partitions, and checkpoints each one in every batch.
    A query copies the session config on start, so the override can be unset immediately afterwards.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        return writer.start()
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def _stage_batches(
    df: DataFrame, arrival_col: str, path: str, num_batches: int
) -> None:
    position = F.col(arrival_col).cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    batch_index = sum(
        ((position > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(path)


def replay_tables(
    tables: Mapping[str, DataFrame],
    make_writer: Callable[..., DataStreamWriter],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream all rows of ``tables``, unchanged, through ``make_writer(*streams, checkpoint=...)``.

    Each table is keyed by its arrival column and split on that column into batches of roughly equal size.
    Tables are replayed round-robin. Each batch is moved atomically into a landing directory and is
    processed as one micro-batch.
    """
    spark = next(iter(tables.values())).sparkSession
    work_dir = Folder(spark, new_scratch_path(spark, "replay"))
    streams = []
    for arrival_col, df in tables.items():
        _stage_batches(
            df, arrival_col, f"{work_dir.path}/{arrival_col}/waiting", num_batches
        )
        work_dir.make_folder(f"{arrival_col}/landing")
        streams.append(
            parquet(
                f"{work_dir.path}/{arrival_col}/landing", recursiveFileLookup="true"
            ).stream(spark, df.schema)
        )
    writer = make_writer(*streams, checkpoint=f"{work_dir.path}/checkpoint").trigger(
        availableNow=True
    )
    for batch_index, arrival_col in product(range(num_batches), tables):
        if work_dir.exists(f"{arrival_col}/waiting/delivery={batch_index}"):
            work_dir.rename(
                f"{arrival_col}/waiting/delivery={batch_index}",
                f"{arrival_col}/landing/{batch_index}",
            )
            _start_query(spark, writer).awaitTermination()


def replay(
    df: DataFrame, arrival_col: str, make_writer: Callable[..., DataStreamWriter]
) -> None:
    """Replay one table through a single-stream job. See ``replay_tables``."""
    replay_tables({arrival_col: df}, make_writer)
