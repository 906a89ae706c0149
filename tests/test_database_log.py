"""Tests for streaming from a SQLite log and for idempotent log appends. The corrupted IDs are synthetic."""

import sqlite3
from contextlib import closing

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiretally.loads.warehouse import FACTS
from hiretally.operators.facts import consolidate_facts, build_hourly_facts
from hiretally.schemas import ARRIVALS, TRACKING, select_fields
from hiretally.sources import database_log
from hiretally.sources.database_log import (
    DatabaseLog,
    LogWriter,
    merge_ranges,
    subtract_ranges,
)
from hiretally.sources.jdbc import Database
from hiretally.sources.scratch import get_shared_folder
from hiretally.sources.tables import database_log_table, parquet
from hiretally.streaming.batches import process_available_data, running
from tests.tables import MAX_LONG, create_arrow_table, write_data_folder

JOB_ID_SCHEMA = select_fields(TRACKING, "job_id")


@pytest.fixture
def log(spark, tmp_path):
    options = {
        "module": "sqlite3",
        "database": str(tmp_path / "log.db"),
        "timeout": "60",
        "rows_per_task": "2",
    }
    return database_log_table(spark, "tracking", options)


@pytest.fixture
def sql(log):
    def execute(statement, *params):
        with closing(
            sqlite3.connect(log.options["database"])
        ) as connection, connection:
            return connection.execute(statement, params).fetchall()

    return execute


def create_log_writer(log):
    return DatabaseLog(log.with_options(append_id="nightly").options).writer(
        JOB_ID_SCHEMA, overwrite=False
    )


def make_record_batches(*job_ids):
    return iter(
        create_arrow_table(
            [{"job_id": job_id} for job_id in job_ids], JOB_ID_SCHEMA
        ).to_batches(1)
    )


def read_staged_rows(sql):
    ((table,),) = sql(
        "SELECT name FROM sqlite_master WHERE type = 'table' AND name LIKE '%staged%'"
    )
    return sql(f"SELECT * FROM {table}")


@given(st.sets(st.integers(-9, 20)), st.sets(st.integers(-9, 20)))
def test_range_operations_match_set_operations(ids, other_ids):
    def to_ranges(values):
        return merge_ranges((value, value + 1) for value in values)

    assert subtract_ranges(to_ranges(ids), to_ranges(other_ids)) == to_ranges(
        ids - other_ids
    )
    assert [
        value for id_range in to_ranges(ids) for value in range(*id_range)
    ] == sorted(ids)


def test_stream_reader_tracks_id_gaps_and_detects_deleted_rows(log, sql, monkeypatch):
    sql("CREATE TABLE tracking (log_id INTEGER PRIMARY KEY, job_id BIGINT)")
    sql("INSERT INTO tracking VALUES (-5, 0), (1, 0), (2, 0), (6, 0), (?, 0)", MAX_LONG)
    reader = DatabaseLog(log.options).streamReader(JOB_ID_SCHEMA)
    start_offset = reader.latestOffset()
    assert (
        start_offset
        == reader.latestOffset()
        == {"runs": [(-5, -4), (1, 3), (6, 7), (MAX_LONG, MAX_LONG + 1)]}
    )
    sql("INSERT INTO tracking VALUES (3, 0), (5, 0), (7, 0)")
    partitions = reader.partitions(start_offset, reader.latestOffset())
    assert [partition.value for partition in partitions] == [[(3, 4), (5, 6)], [(7, 8)]]

    sql("DELETE FROM tracking WHERE log_id = 5")
    with pytest.raises(RuntimeError, match="1 rows left"):
        list(reader.read(partitions[0]))
    monkeypatch.setattr(database_log, "MAX_GAPS", 2)
    with pytest.raises(ValueError, match="gaps"):
        DatabaseLog(log.options).streamReader(JOB_ID_SCHEMA).latestOffset()


def test_commit_appends_only_rows_from_successful_task_attempt(log, sql):
    writer = create_log_writer(log)
    _discarded_attempt, successful_attempt = (
        writer.write(make_record_batches(1, 1, 2)) for _ in range(2)
    )
    assert sql("SELECT * FROM tracking") == []
    writer.commit([successful_attempt, writer.write(make_record_batches())])
    assert (
        sorted(sql("SELECT job_id FROM tracking")) == [(1,), (1,), (2,)]
        and read_staged_rows(sql) == []
    )


def test_retry_completes_partially_committed_append(log, sql, monkeypatch):
    writer = create_log_writer(log)
    messages = [writer.write(make_record_batches(*range(5)))]
    monkeypatch.setattr(
        writer, "_move", lambda chunk: LogWriter._move(writer, chunk) or 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        writer.commit(messages)
    writer.abort(messages)
    assert 0 < len(sql("SELECT * FROM tracking")) < 5

    retry_writer = create_log_writer(log)
    retry_writer.commit([retry_writer.write(make_record_batches(*range(5)))])
    assert sorted(sql("SELECT job_id FROM tracking")) == [
        (job_id,) for job_id in range(5)
    ]


def test_rejects_local_database_file_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        database_log_table(spark, "tracking")


@pytest.fixture
def local_cluster(spark, monkeypatch):
    """Return the session with a shared folder and its master URL patched to a three-executor local cluster."""
    get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3, 2, 1024]")
    return spark


def test_rejects_embedded_database_on_local_cluster(local_cluster):
    with pytest.raises(ValueError, match="all executors"):
        Database.from_session(local_cluster)
