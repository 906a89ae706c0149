"""Run the file-writing operators in a session whose Python workers crash on every task's first attempt.

This needs a session with task retries enabled, so it runs in its own process. It prints each result,
with and without crashes, as JSON.
"""

import json
import os
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from hiretally.llm import plans, token_files, warc
from hiretally.session import build_session


def rows_until_the_crash(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, killing the worker after three on a task's first attempt to leave a partial file."""
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    yield from islice(rows, 3)
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)
    yield from rows


def collect_job_results(spark: SparkSession, data_dir: str) -> list[list[str]]:
    jobs = (plans.stored_token_ids, plans.archived_pages)
    return [sorted(map(str, job(spark, data_dir).collect())) for job in jobs]


def main(data_dir: str, checkpoint_dir: str) -> None:
    settings = {
        "spark.master": "local[2,3]",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": checkpoint_dir,
    }
    spark = build_session("crashing-workers", settings)
    spark.sparkContext.setLogLevel("OFF")
    baseline_results = collect_job_results(spark, data_dir)
    token_files.small_batches = warc.small_batches = rows_until_the_crash
    print(
        json.dumps(
            {
                "undisturbed": baseline_results,
                "crashed": collect_job_results(spark, data_dir),
            }
        )
    )
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
