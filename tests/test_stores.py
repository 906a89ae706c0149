import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hiretally.loads.maintenance import compact
from hiretally.loads.warehouse import FACTS
from hiretally.schemas import DATE, JOB, LONG, STORED_FACTS, STRING, struct
from hiretally.sources import folder_store, scratch
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.jdbc import Database, read_jobs
from hiretally.sources.store import Table
from tests.compare import assert_rows_equal
from tests.tables import MAX_LONG, make_fact, create_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
PARTITIONED_TABLE = Table(
    "daily", struct(amount=LONG, dates=DATE), partition_by="dates"
)
UNPARTITIONED_TABLE = Table("plain", PARTITIONED_TABLE.schema)


def daily(spark, *rows):
    return create_df(
        spark,
        [dict(zip(PARTITIONED_TABLE.schema.names, row)) for row in rows],
        PARTITIONED_TABLE.schema,
    )


def test_folder_store_loads_latest_commit(spark, store):
    for commit_number in range(1, 12):
        store.commit(notes={"number": commit_number})
        assert FolderStore(spark, store.root.path).notes == {"number": commit_number}


def test_deleting_unused_folders_preserves_table_data(spark, store):
    store.commit(PARTITIONED_TABLE.append(daily(spark, (1, MONDAY))))
    store.commit(PARTITIONED_TABLE.overwrite(daily(spark, (2, MONDAY), (3, TUESDAY))))
    store.commit(PARTITIONED_TABLE.replace(daily(spark, (4, MONDAY)), ["2025-03-03"]))
    uncommitted_dir = Path(store.root.path, "daily", "write=v4-0")
    uncommitted_dir.mkdir()

    assert [
        len(store.unused_folders(PARTITIONED_TABLE, keep_commits))
        for keep_commits in (3, 2, 1)
    ] == [0, 1, 2]
    for path in store.unused_folders(PARTITIONED_TABLE, keep_commits=1):
        shutil.rmtree(path)
    assert_rows_equal(store.read(PARTITIONED_TABLE), [(4, MONDAY), (3, TUESDAY)])
    assert uncommitted_dir.exists()


def test_partitioned_jdbc_read_returns_each_job_once_in_balanced_partitions(
    spark, database
):
    job_ids = [
        -MAX_LONG - 1,
        -7,
        *range(1, 40),
        *(2**power for power in range(6, 63)),
        MAX_LONG,
    ]
    rows = [{"id": job, "company_id": None, "title": "wide"} for job in job_ids]
    database.append(create_df(spark, rows, struct(JOB, title=STRING)), "job")

    jobs_df = read_jobs(database, rows_per_task=10)
    assert_rows_equal(jobs_df, [(job, None, None, None) for job in job_ids])
    assert (
        max(
            size
            for _, size in jobs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 10
    )


def test_jdbc_read_splits_hot_key_across_partitions(spark, database):
    rows = [
        make_fact("2025-03-03", hour, company_id=company)
        for hour in range(24)
        for company in (None, 5)
    ]
    facts_df = create_df(
        spark,
        [
            *rows,
            make_fact("2025-03-04", job_id=None),
            make_fact("2025-03-04", job_id=2),
        ],
        STORED_FACTS,
    )
    database.append(facts_df, "events")

    actual_df = database.read("events", STORED_FACTS, rows_per_task=6)
    assert_rows_equal(actual_df, facts_df)
    assert_rows_equal(
        actual_df.filter(FACTS.in_partitions(["2025-03-04"])).select("job_id"),
        [(None,), (2,)],
    )
    assert (
        max(
            size
            for _, size in actual_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 6
    )


def test_connection_options_are_read_from_session_config(spark):
    url = "jdbc:derby:memory:configured;create=true"
    spark.conf.set("spark.hiretally.jdbc.url", url)
    try:
        assert Database.from_session(spark).options["url"] == url
    finally:
        spark.conf.unset("spark.hiretally.jdbc.url")


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        Database.from_session(spark)


def test_local_scratch_folder_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)


def test_folder_count_stays_bounded_without_explicit_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(folder_store, "MERGED_FOLDERS", 3)
    for amount in range(14):
        store.commit(
            PARTITIONED_TABLE.append(daily(spark, (amount, MONDAY))),
            UNPARTITIONED_TABLE.append(daily(spark, (amount, None))),
        )
        assert (
            max(
                len(store.folders(PARTITIONED_TABLE)),
                len(store.folders(UNPARTITIONED_TABLE)),
            )
            <= 4
        )
    assert_rows_equal(
        store.read(PARTITIONED_TABLE), [(amount, MONDAY) for amount in range(14)]
    )
    assert_rows_equal(
        store.read(UNPARTITIONED_TABLE), [(amount, None) for amount in range(14)]
    )


def test_mysql_ddl_preserves_microsecond_precision(spark, database):
    mysql = Database(spark, {"url": "jdbc:mysql://example.invalid/warehouse"})
    with database.connect() as connection:
        assert '"last_updated_time" DATETIME(6)' in mysql.table_definition(
            connection, "facts", STORED_FACTS
        )
        assert mysql.copy_definition(
            connection, "staged", "facts", UNPARTITIONED_TABLE.schema
        ).endswith("FROM facts WHERE 1 = 0")


def test_jdbc_string_filter_does_not_ignore_trailing_spaces(spark, database):
    with database.connect() as connection:
        connection.execute('CREATE TABLE kinds ("kind" VARCHAR(10))')
        connection.execute("INSERT INTO kinds VALUES 'click', 'click '")
    assert_rows_equal(
        database.read("kinds", struct(kind=STRING)).filter("kind = 'click'"),
        [("click",)],
    )
