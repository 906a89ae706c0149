"""Test the physical plan properties that determine whether a Spark job scales."""

import pytest
from pyspark.sql import functions as F
from hiretally.operators import hot_keys
from hiretally.operators.audiences import build_job_baskets
from hiretally.operators.events import filter_since_watermark
from hiretally.operators.facts import enrich_company, build_hourly_facts
from hiretally.operators.sampling import stratified_sample
from hiretally.operators.sketches import heavy_hitter_visitors
from hiretally.operators.visitors import visitor_sessions
from hiretally.schemas import TRACKING
from hiretally.sources.bucketed_jobs import read_latest_jobs, publish_jobs
from hiretally.sources.tables import DataFolder
from tests.compare import assert_rows_equal


@pytest.fixture
def data(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_hourly_facts_use_one_pruned_scan_and_one_shuffle(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        build_hourly_facts(
            filter_since_watermark(data.tracking(), "2025-03-10 00:00:00"), data.jobs()
        )
    )
    assert plan.count("tracking.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(ts,2025-03-10 00:00:00)" in plan
    assert "page_url" not in plan
    assert "Python" not in plan


def test_bucketed_job_table_avoids_shuffle_and_reads_latest_version(
    spark, data, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with pytest.raises(FileNotFoundError):
        read_latest_jobs(spark, str(tmp_path))
    publish_jobs(data.jobs().limit(0), str(tmp_path))
    assert read_latest_jobs(spark, str(tmp_path)).isEmpty()
    publish_jobs(data.jobs(), str(tmp_path), buckets=3)

    facts_df = build_hourly_facts(
        data.tracking(), read_latest_jobs(spark, str(tmp_path))
    )
    plan = get_final_plan(facts_df)
    assert "Bucketed: true" in plan and "Exchange hashpartitioning(id#" not in plan
    assert (
        plan.count("Exchange")
        == get_final_plan(build_hourly_facts(data.tracking(), data.jobs())).count(
            "Exchange"
        )
        - 1
    )
    assert_rows_equal(facts_df, build_hourly_facts(data.tracking(), data.jobs()))


def test_heavy_hitters_reuse_exchange_for_total(data):
    assert "ReusedExchange" in get_final_plan(heavy_hitter_visitors(data.tracking()))


def test_sessionization_reuses_exchanges_and_sorts_only_slot_bounds_by_visitor(
    data, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plan = get_final_plan(visitor_sessions(data.tracking()))
    assert plan.count("tracking.parquet") == 2 and plan.count("ReusedExchange") == 2
    window_subplan = plan.split("Window", 1)[1].split("tracking.parquet", 1)[0]
    assert "collect_set" not in window_subplan


def test_window_group_limit_is_applied_before_shuffle(data):
    for ranked_df in (
        stratified_sample(data.tracking(), 5, seed=1),
        build_job_baskets(data.tracking()),
    ):
        limit_nodes = [
            line
            for line in get_final_plan(ranked_df).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert any(line.endswith("Partial") for line in limit_nodes)


@pytest.mark.parametrize("join", ["company", "lookup"])
def test_skew_join_splits_hot_key_when_too_large_to_broadcast(
    spark, settings, monkeypatch, join
):
    monkeypatch.setattr(hot_keys, "BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id % 500) AS job_id", "xxhash64(id) AS payload"
    )
    jobs_df = spark.range(500).withColumn("company_id", F.col("id") % 7)
    if join == "company":
        joined_df = enrich_company(skewed_df, jobs_df)
    else:
        joined_df = hot_keys.lookup(
            skewed_df, skewed_df.groupBy("job_id").count(), "job_id"
        )
    assert "skew=true" in get_final_plan(joined_df)
