from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiretally.operators.facts import consolidate_facts, build_hourly_facts
from hiretally.operators.funnel import hourly_funnel, merge_metrics, build_metric_tables
from hiretally.schemas import JOB
from tests.compare import assert_rows_equal
from tests.tables import event, create_df, create_jobs_df

NULL_DIMENSIONS = dict.fromkeys(("job_id", "campaign_id", "group_id", "publisher_id"))
LOG = [
    event("2024-01-01 10:00:00"),
    event("2024-01-01 10:15:00", bid=None),
    event("2024-01-01 10:59:59.999999", bid=2.0, ts="2024-01-01 11:00:00"),
    event("2024-01-01 10:30:00", "conversion", bid=5.0),
    event("2024-01-01 11:00:00", "qualified"),
    event("2024-01-01 10:20:00", **NULL_DIMENSIONS),
    event("2024-01-01 10:25:00", "unqualified", **dict.fromkeys(NULL_DIMENSIONS, 0)),
    event("2024-01-01 10:40:00", "view", job_id=2),
    event("2024-01-01 10:41:00", "Click", job_id=2),
    event("2024-01-01 10:42:00", None, job_id=2),
    event(
        "2024-01-02 00:00:00",
        job_id=3,
        bid=None,
        campaign_id=30,
        group_id=300,
        publisher_id=8,
    ),
]
FACTS = [
    (0, date(2024, 1, 1), 10, 0, None, 0, 0, 1, None, None, 1, 1.0, 1.0, "Cassandra"),
    (1, date(2024, 1, 1), 10, 7, 500, 10, 100, None, None, 1, 3, 1.0, 3.0, "Cassandra"),
    (
        1,
        date(2024, 1, 1),
        11,
        7,
        500,
        10,
        100,
        None,
        1,
        None,
        None,
        None,
        None,
        "Cassandra",
    ),
    (
        3,
        date(2024, 1, 2),
        0,
        8,
        None,
        30,
        300,
        None,
        None,
        None,
        1,
        0.0,
        0.0,
        "Cassandra",
    ),
]


def test_hourly_facts_match_hand_computed_values(spark):
    jobs_df = create_df(
        spark, [{"id": 1, "company_id": 500, "group_id": 999, "campaign_id": 99}], JOB
    )
    assert_rows_equal(build_hourly_facts(create_df(spark, LOG), jobs_df), FACTS)


def test_duplicate_row_is_counted_twice(spark):
    facts_df = build_hourly_facts(
        create_df(spark, LOG[:1] * 2), create_jobs_df(spark, {})
    )
    assert_rows_equal(facts_df.select("clicks", "spend_hour"), [(2, 2.0)])


def test_merged_metric_tables_match_single_pass_aggregation(spark):
    log_df = create_df(spark, LOG)
    assert_rows_equal(
        merge_metrics(*build_metric_tables(log_df).values()), hourly_funnel(log_df)
    )


@settings(max_examples=4, deadline=None)
@given(st.permutations(LOG), st.integers(0, len(LOG)))
def test_consolidating_two_loads_matches_single_load(spark, rows, split):
    jobs_df = create_jobs_df(spark, {1: 500})
    facts_df = build_hourly_facts(create_df(spark, rows[:split]), jobs_df).union(
        build_hourly_facts(create_df(spark, rows[split:]), jobs_df)
    )
    consolidated_df = consolidate_facts(
        facts_df.withColumn("last_updated_time", F.lit(None).cast("timestamp"))
    )
    assert_rows_equal(consolidated_df.drop("last_updated_time"), FACTS)
    assert_rows_equal(consolidate_facts(consolidated_df), consolidated_df)
