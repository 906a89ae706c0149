from hiretally.loads import job_table
from hiretally.loads.job_capture import CAPTURED_CHANGES, POLLED_JOBS, capture_changes
from hiretally.schemas import JOB
from tests.tables import at, create_df


def jobs(spark, *rows):
    return create_df(spark, [dict(zip(JOB.names, row)) for row in rows], JOB)


def test_bucket_count_scales_with_table_and_single_change_rewrites_one_bucket(
    spark, store, monkeypatch
):
    monkeypatch.setattr(job_table, "JOBS_PER_BUCKET", 10)
    job_rows = [(job_id, 5, 6, 7) for job_id in range(320)]
    capture_changes(store, jobs(spark, job_rows[0]), at("2025-03-03"))
    assert capture_changes(store, jobs(spark, *job_rows), at("2025-03-04")) == 319
    folders_before = set(store.folders(POLLED_JOBS))
    assert capture_changes(store, jobs(spark, *job_rows[1:]), at("2025-03-05")) == 1
    assert (
        len(folders_before) == 32
        and len(folders_before - set(store.folders(POLLED_JOBS))) == 1
    )
