"""Tests for the file writers under task failures and data skew."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hiretally.llm import workers
from hiretally.llm.token_files import read_token_files, write_token_files
from hiretally.llm.warc import read_archives, write_archives
from tests.llm.corpora import create_documents_df, generate_text

# These settings make Spark plan small test tables as if they were large.
MULTI_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def flooded(spark):
    """Yield a skewed DataFrame: 600 copies of one row, plus 40 rows in which each text appears twice."""
    for name, value in MULTI_PARTITION_CONF.items():
        spark.conf.set(name, value)
    yield create_documents_df(
        spark,
        [(50, generate_text(50, 200))] * 600
        + [(n, generate_text(n // 2, 5)) for n in range(40)],
        partitions=6,
    )
    for name in MULTI_PARTITION_CONF:
        spark.conf.unset(name)


def test_skewed_doc_id_is_split_across_token_files(
    spark, flooded, byte_tokenizer, tmp_path
):
    write_token_files(flooded, str(tmp_path), byte_tokenizer, end_id=0)
    assert (
        spark.read.parquet(f"{tmp_path}/index")
        .filter("doc_id = 50")
        .select("shard")
        .distinct()
        .count()
        > 2
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [*range(40), *[50] * 600]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(rows, rows[1:])
    )


def test_skewed_page_id_is_split_across_archives(spark, flooded, tmp_path):
    pages_df = flooded.select(
        F.col("doc_id").alias("page_id"),
        F.lit("").alias("url"),
        F.col("text").alias("html"),
    )
    index_df = write_archives(pages_df, str(tmp_path))
    assert index_df.filter("page_id = 50").select("file").distinct().count() > 2
    type_counts_df = read_archives(spark, str(tmp_path)).groupBy("record_type").count()
    assert dict(type_counts_df.collect()) == {"response": 620, "revisit": 20}


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), workers.create(f"file:{tmp_path}/part") as file:
        file.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())


def test_worker_crash_during_write_does_not_change_results(tmp_path):
    ids = list(range(200))
    texts = [generate_text(n % 150, 40) for n in range(200)]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": [""] * 200, "html": texts}),
        tmp_path / "pages.parquet",
    )
    command = [
        sys.executable,
        "-m",
        "tests.llm.crashing_workers",
        str(tmp_path),
        str(tmp_path / "shared"),
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr
    results = json.loads(process.stdout.splitlines()[-1])
    assert results["crashed"] == results["undisturbed"]
    assert [len(rows) for rows in results["crashed"]] == [200, 200]
    # A crashed worker cannot delete its temp file, so the leftover files confirm that both writers crashed.
    crashed_writers = {
        temp_file.parent.name.rpartition("-")[0]
        for temp_file in tmp_path.rglob(".draft-*")
    }
    assert crashed_writers == {"token-files", "archives"}
