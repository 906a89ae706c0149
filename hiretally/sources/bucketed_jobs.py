"""Bucketed snapshots of the job table that loads can join without shuffling or sorting it.

Once the job table is too large to broadcast, a regular join shuffles all of it for every batch, however
small the batch is. A snapshot is bucketed and sorted by id once, so joins shuffle only the batch side.
Each snapshot is a new versioned folder, so a running load keeps its snapshot and picks up the next one afterwards.
"""

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from hiretally.schemas import JOB
from hiretally.sources.files import Folder
from hiretally.sources.scratch import snapshot
from hiretally.sources.tables import conform_to_schema

JOBS_PER_BUCKET = 2_000_000


def _list_snapshots(root: Folder) -> list[str]:
    return root.children("") if root.exists("") else []


def publish_jobs(jobs_df: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write ``jobs_df`` as the latest bucketed snapshot under ``path``.

    A join runs one task per bucket, so the default bucket count is at least the number of cluster cores.
    """
    spark = jobs_df.sparkSession
    jobs_df = snapshot(conform_to_schema(jobs_df, JOB))
    buckets = buckets or max(
        math.ceil(jobs_df.count() / JOBS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    root = Folder(spark, path)
    staging_name = f"draft_{uuid.uuid4().hex}"
    writer = (
        jobs_df.repartition(buckets, "id")
        .write.format("parquet")
        .bucketBy(buckets, "id")
        .sortBy("id")
    )
    # Spark can only write bucketed data through the catalog. Dropping an external table keeps its files.
    writer.option("path", root.uri(f"_{staging_name}")).saveAsTable(
        f"hiretally_{staging_name}"
    )
    spark.sql(f"DROP TABLE hiretally_{staging_name}")
    version = (
        max((int(name.partition("-")[0]) for name in _list_snapshots(root)), default=0)
        + 1
    )
    root.rename(f"_{staging_name}", f"{version:010}-{buckets}-buckets")


def read_latest_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot under ``path``, registering it in the session catalog so Spark uses its bucketing."""
    root = Folder(spark, path)
    if not (snapshots := _list_snapshots(root)):
        raise FileNotFoundError(f"no job table has been published under {path}")
    location = root.uri(snapshots[-1])
    buckets = int(snapshots[-1].split("-")[1])
    table = f"hiretally_jobs_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
    escaped_location = location.replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({JOB.toDDL()}) USING parquet "
        f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    return spark.table(table)
