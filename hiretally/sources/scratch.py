"""Working space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def is_single_machine(spark: SparkSession) -> bool:
    """Whether all executors are sure to run on this machine, and so see one another's file locks."""
    return is_single_process(spark) or spark.sparkContext.master.startswith(
        "local-cluster["
    )


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hiretally-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/hiretally/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Return a snapshot of ``df`` for jobs that scan it repeatedly while the source table grows.

    File-based sources are already pinned by their file listing. Other sources are read once and checkpointed.
    """
    return df if df.inputFiles() else materialize(df)
