"""Edge-case tests for reports and data quality checks, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from hiretally.plans.catalog import PLANS
from tests.compare import assert_rows_equal
from tests.tables import at, change, event, make_fact, write_data_folder

START = at("2025-03-03 10:00:00")
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)
SECONDS_PER_DAY = 86_400
JOBS = [
    {"id": job, "company_id": 500, "campaign_id": 10, "group_id": 100}
    for job in (1, 2, 3, 4)
]


def after(seconds, kind="click", **columns):
    return event(START + timedelta(seconds=seconds), kind, **columns)


def time(seconds):
    return datetime(2025, 3, 3, 10) + timedelta(seconds=seconds)


def make_spend_fact(day, spend, clicks=1, **columns):
    return make_fact(
        day, spend_hour=spend, clicks=clicks, bid_set=spend / clicks, **columns
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan_name, **tables: PLANS[plan_name](
        spark, write_data_folder(tmp_path, **tables)
    )


def test_session_ends_after_more_than_30_minutes_of_inactivity(run):
    events = [
        after(0, publisher_id=9),
        after(0, "view", publisher_id=8),
        after(1800, "conversion", job_id=2),
        after(3601),
    ]
    expected = [
        (1, time(0), time(1800), 3, 1, 1, 2, 1.0, 8),
        (1, time(3601), time(3601), 1, 1, 0, 1, 1.0, 7),
    ]
    assert_rows_equal(
        run("visitor_sessions", tracking=[*events, after(5, visitor_id=None)]), expected
    )


def test_short_and_long_sessions_handle_duplicates_and_null_keys_consistently(run):
    def make_initial_events(visitor):
        null_key_event = after(
            0, None, visitor_id=visitor, job_id=None, publisher_id=None
        )
        return [
            null_key_event,
            null_key_event,
            *(after(1, visitor_id=visitor, job_id=job) for job in (0, 1, 1, 2)),
        ]

    later_events = [
        after(1800, visitor_id=2, job_id=None, bid=None),
        after(3600, visitor_id=2, job_id=2, publisher_id=-1),
    ]
    events = [
        *make_initial_events(1),
        *make_initial_events(2),
        *later_events,
        after(0, visitor_id=3, job_id=0),
        after(0, visitor_id=3, create_time=None),
    ]
    expected = [
        (1, time(0), time(1), 6, 4, 0, 2, 4.0, 0),
        (2, time(0), time(3600), 8, 6, 0, 2, 5.0, 0),
        (3, time(0), time(0), 1, 1, 0, 0, 1.0, 7),
    ]
    assert_rows_equal(run("visitor_sessions", tracking=events), expected)


def test_repeat_click_within_30_seconds_is_refunded(run):
    events = [
        after(0, bid=1.0),
        after(0, bid=2.0),
        after(30, bid=4.0),
        after(61, bid=8.0),
        *[after(0, visitor_id=None)] * 2,
    ]
    assert_rows_equal(
        run("billable_clicks", tracking=events), [(1, MONDAY, 6, 2, 12.0, 5.0)]
    )


def test_last_click_attribution_window_is_exactly_seven_days(run):
    events = [
        after(0, publisher_id=5),
        after(0, publisher_id=3),
        after(604_800, "conversion"),
        after(604_801, "conversion"),
    ]
    expected = [
        (1, NEXT_MONDAY, 3, 1, 1, 604_800.0),
        (1, NEXT_MONDAY, None, 1, 0, None),
    ]
    assert_rows_equal(run("last_click_attribution", tracking=events), expected)


def test_candidate_funnel_requires_prior_click_and_resolves_ties_as_rejected(run):
    tied = [
        after(0),
        after(10, "conversion"),
        after(20, "qualified"),
        after(20, "unqualified"),
    ]
    pending = [
        after(0, visitor_id=2),
        after(4, "qualified", visitor_id=2),
        after(5, "conversion", visitor_id=2),
    ]
    out_of_order = [after(1, visitor_id=3), after(0, "conversion", visitor_id=3)]
    assert_rows_equal(
        run("candidate_funnel", tracking=tied + pending + out_of_order),
        [(1, 3, 2, 0, 1, 1, 7.5)],
    )


def test_related_jobs_excludes_crawlers_with_more_than_50_jobs(run):
    baskets = {1: range(1, 51), 2: range(1, 52), 3: (1, 2), 4: (1,)}
    events = [
        after(0, visitor_id=visitor, job_id=job)
        for visitor, jobs in baskets.items()
        for job in jobs
    ]
    assert_rows_equal(
        run("related_jobs", tracking=events), [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)]
    )


def test_click_ring_membership_requires_ten_clicks_in_one_day(run):
    click_counts = [
        (1, 1, 10),
        (2, 1, 10),
        (2, 2, 10),
        (3, 2, 10),
        (4, 2, 9),
        (5, 3, 10),
    ]
    events = [
        after(0, visitor_id=visitor, job_id=job)
        for visitor, job, clicks in click_counts
        for _ in range(clicks)
    ]
    events += [
        after(SECONDS_PER_DAY, visitor_id=4, job_id=2),
        after(SECONDS_PER_DAY, visitor_id=1, job_id=1),
    ]
    assert_rows_equal(
        run("click_rings", tracking=events),
        [(1, 1, 3, 2, 11, 11.0), (2, 1, 3, 2, 20, 20.0), (3, 1, 3, 2, 10, 10.0)],
    )


OWNERSHIP_CHANGES = [
    change(1, "2025-03-03 10:00:00", "update", company_id=500),
    change(3, "2025-03-03 11:00:00", "update", company_id=502),
    change(2, "2025-03-03 11:00:00", "update", company_id=501),
    change(4, "2025-03-03 12:00:00", "delete"),
    change(5, "2025-03-03 13:00:00", "insert", company_id=502),
]


def test_job_history_keeps_last_change_per_timestamp_and_skips_no_op_updates(run):
    history_df = run(
        "job_history", job=[{"id": 1, "company_id": 500}], job_changes=OWNERSHIP_CHANGES
    )
    expected = [
        (1, 500, None, time(3600)),
        (2, 502, time(3600), time(7200)),
        (3, 502, time(10_800), None),
    ]
    assert_rows_equal(
        history_df.select("version", "company_id", "valid_from", "valid_to"), expected
    )


def test_click_at_ownership_change_is_charged_to_new_company(run):
    events = [after(3599, bid=1.0), after(3600, bid=2.0), after(7200, bid=4.0)]
    spend_df = run(
        "company_spend_as_of", tracking=events, job=JOBS, job_changes=OWNERSHIP_CHANGES
    )
    assert_rows_equal(
        spend_df,
        [(500, MONDAY, 1, 0, 1.0), (502, MONDAY, 1, 0, 2.0), (None, MONDAY, 1, 0, 4.0)],
    )


def test_late_event_emits_update_with_new_total(run):
    events = [after(0), after(1, "conversion", write_time=at("2025-03-04 00:00:00"))]
    feed_df = run("fact_change_feed", tracking=events).select(
        "load_date", "op", "clicks", "conversion"
    )
    assert_rows_equal(feed_df, [(MONDAY, "insert", 1, None), (TUESDAY, "update", 1, 1)])


def test_late_event_is_missed_only_when_it_arrives_in_a_later_poll(run):
    def make_event(event_offset, write_offset, **columns):
        return after(
            event_offset, write_time=START + timedelta(seconds=write_offset), **columns
        )

    events = [
        make_event(20, 20),
        make_event(10, 30),
        make_event(19, 31, bid=3.0),
        make_event(20, 31),
    ]
    assert_rows_equal(
        run("events_missed_by_polling", tracking=events), [(MONDAY, 4, 1, 1, 1, 3.0)]
    )


def test_daily_rates_are_null_when_denominator_is_zero(run):
    events = [
        after(0, bid=3.0),
        after(0, "conversion"),
        after(1, "conversion"),
        after(SECONDS_PER_DAY, "qualified"),
    ]
    expected = [
        (1, MONDAY, 500, 1, 2, 0, 0, 3.0, 2.0, None, 1.5),
        (1, TUESDAY, 500, 0, 0, 1, 0, 0.0, None, 1.0, None),
    ]
    assert_rows_equal(run("job_daily_funnel", tracking=events, job=JOBS), expected)


def test_top_jobs_breaks_ties_by_conversions_then_job_id(run):
    events = [after(0, "qualified", job_id=job) for job in (1, 2, 3, 4, 4)] + [
        after(0, "conversion", job_id=3)
    ]
    top_jobs_df = run("top_jobs_per_company", tracking=events, job=JOBS).select(
        "job_rank", "job_id", "share_of_company"
    )
    assert_rows_equal(top_jobs_df, [(1, 4, 0.4), (2, 3, 0.2), (3, 1, 0.2)])


def test_best_publisher_requires_ten_clicks_and_breaks_ties_by_volume(run):
    traffic = [(1, 9, 9), (2, 10, 1), (3, 20, 2)]
    events = [
        after(0, event_type, publisher_id=p)
        for p, clicks, conversions in traffic
        for event_type in ["click"] * clicks + ["conversion"] * conversions
    ]
    assert_rows_equal(
        run("best_publisher_per_job", tracking=events),
        [(1, 3, 20, 2, 0.1, 10.0, 2, 12 / 39)],
    )


def test_week_ends_on_sunday_at_midnight(run):
    events = [
        event("2025-03-09 23:59:59"),
        event("2025-03-10 00:00:00"),
        event("2025-03-17 00:59:59"),
    ]
    profile_df = run("hour_of_week_profile", tracking=events)
    assert profile_df.count() == 168
    assert_rows_equal(
        profile_df.filter("clicks > 0").select("weekday", "hours", "click_share"),
        [(7, 23, 1 / 3), (1, 0, 2 / 3)],
    )


def test_spike_threshold_is_ten_times_trailing_24_hour_mean(run):
    events = [
        after(SECONDS_PER_DAY, job_id=job, publisher_id=publisher)
        for job in (1, 2)
        for publisher in (8, 9)
        for _ in range(5)
    ]
    events += [
        after(3600 * hour, job_id=job) for job in (1, 2) for hour in range(-1, 24)
    ] + [after(0, job_id=2)]
    assert_rows_equal(
        run("click_spikes", tracking=events),
        [(1, time(SECONDS_PER_DAY), 10, 24, 10.0, 8, 5)],
    )


def test_reverted_bid_starts_new_period_but_time_gap_does_not(run):
    events = [
        after(0),
        after(9 * SECONDS_PER_DAY, bid=2.0),
        after(9 * SECONDS_PER_DAY),
        after(9 * SECONDS_PER_DAY + 1, bid=None),
        after(9 * SECONDS_PER_DAY + 2),
    ]
    periods_df = run("bid_periods", tracking=events).select(
        "period", "bid", "previous_bid", "clicks"
    )
    assert_rows_equal(
        periods_df, [(1, 1.0, None, 2), (2, 2.0, 1.0, 1), (3, 1.0, 2.0, 1)]
    )


def test_spend_before_conversion_includes_clicks_in_the_same_second(run):
    events = [
        after(0),
        after(5, bid=2.0),
        after(5, "conversion"),
        after(6, bid=4.0),
        after(0, job_id=2),
        after(0, "qualified", job_id=3),
    ]
    lifecycle_df = run("job_lifecycle", tracking=events, job=JOBS).select(
        "job_id", "spend_before_conversion", "seconds_to_conversion", "status"
    )
    assert_rows_equal(
        lifecycle_df,
        [
            (1, 3.0, 5, "applied"),
            (2, 1.0, None, "clicked"),
            (3, 0.0, None, "qualified"),
            (4, 0.0, None, "idle"),
        ],
    )


def test_job_age_is_measured_from_its_first_click(run):
    events = [
        after(0),
        after(SECONDS_PER_DAY),
        after(SECONDS_PER_DAY, job_id=2),
        after(0, "conversion", job_id=2),
        after(3 * SECONDS_PER_DAY, "conversion", job_id=2),
    ]
    expected = [
        (MONDAY, 0, 2, 2, 2, 0, 2.0, 1.0),
        (MONDAY, 1, 2, 1, 1, 0, 1.0, 0.5),
        (MONDAY, 2, 2, 0, 0, 1, 0.0, 0.0),
    ]
    assert_rows_equal(run("job_age_decay", tracking=events), expected)


def test_monthly_statement_computes_weighted_mean_bid_and_cumulative_spend(run):
    facts = [
        make_spend_fact("2025-02-28", 2.0),
        make_spend_fact("2025-03-01", 1.0),
        make_spend_fact("2025-03-02", 5.0, 3),
        make_spend_fact("2025-03-02", 2.0, company_id=None),
    ]
    actual_df = run("company_monthly_statement", warehouse_facts=facts)
    actual_df = actual_df.selectExpr(
        "company_id",
        "month(month_start)",
        "active_days",
        "mean_bid",
        "spend_share",
        "spend_to_date",
    )
    assert_rows_equal(
        actual_df,
        [
            (500, 2, 1, 2.0, 1.0, 2.0),
            (500, 3, 2, 1.5, 0.75, 8.0),
            (None, 3, 1, 2.0, 0.25, 2.0),
        ],
    )


def test_week_over_week_tracks_company_status_transitions(run):
    facts = [
        make_spend_fact("2025-03-09", 2.0),
        make_spend_fact("2025-03-10", 3.0),
        make_spend_fact("2025-03-24", 1.0),
    ]
    weekly_df = run("company_week_over_week", warehouse_facts=facts).selectExpr(
        "day(week_start)", "spend_ratio", "status"
    )
    assert_rows_equal(
        weekly_df,
        [
            (3, None, "new"),
            (10, 1.5, "kept"),
            (17, 0.0, "stopped"),
            (24, None, "returned"),
        ],
    )


def test_rollup_distinguishes_null_company_from_grand_total(run):
    facts = [
        make_spend_fact("2025-03-03", 1.0),
        make_spend_fact("2025-03-03", 2.0, company_id=None),
    ]
    rollup_df = run("campaign_rollup", warehouse_facts=facts).filter(
        "campaign_id IS NULL"
    )
    expected = [
        ("company", 500, 1, 1.0),
        ("company", None, 1, 2.0),
        ("total", None, 1, 3.0),
    ]
    assert_rows_equal(
        rollup_df.select("rollup_level", "company_id", "publishers", "spend"), expected
    )


def test_rolling_spend_window_covers_seven_days(run):
    daily_df = run(
        "campaign_running_spend",
        warehouse_facts=[
            make_spend_fact("2025-03-01", 1.0),
            make_spend_fact("2025-03-08", 2.0),
        ],
    )
    expected = [(day, 1.0, 1.0) for day in range(1, 8)] + [(8, 3.0, 2.0)]
    assert_rows_equal(
        daily_df.selectExpr("day(dates)", "running_spend", "spend_7d"), expected
    )


def test_scorecard_deduplicates_publishers(run):
    publishers = [
        {"id": 7, "publisher_name": "b"},
        {"id": 7, "publisher_name": "Z"},
        {"id": 8},
        {"id": None},
    ]
    facts = [
        make_spend_fact("2025-03-03", 6.0, 2),
        make_spend_fact("2025-03-03", 1.0, publisher_id=9),
    ]
    scorecard_df = run(
        "publisher_scorecard", warehouse_facts=facts, master_publisher=publishers
    )
    expected = [(7, "Z", True, 3.0), (8, None, True, None), (9, None, False, 1.0)]
    assert_rows_equal(
        scorecard_df.select(
            "publisher_id", "publisher_name", "listed", "cost_per_click"
        ),
        expected,
    )


def test_audit_counts_each_type_of_data_quality_issue(run):
    day = "2025-03-03"
    facts = [
        make_fact(day),
        make_fact(day, last_updated_time=None),
        make_fact(day, company_id=501),
        make_fact(day, 11, conversion=0),
    ]
    facts += [
        make_fact(day, 12, spend_hour=1.004),
        make_fact(day, 13, spend_hour=1.006),
        make_fact(day, 14, bid_set=None),
    ]
    assert_rows_equal(
        run("audit_warehouse", warehouse_facts=facts),
        [(MONDAY, 7, 5, 1, 1, 1, 1, 1, 2)],
    )


def test_reconciliation_tolerance_is_half_a_cent(run):
    facts = [
        make_spend_fact("2025-03-03", spend, job_id=job)
        for job, spend in ((1, 1.004), (2, 1.006), (4, 1.0))
    ]
    events = [after(0, job_id=job) for job in (1, 2, 3)] + [after(SECONDS_PER_DAY)]
    actual_df = run(
        "reconcile_warehouse", tracking=events, warehouse_facts=facts
    ).select("job_id", "status")
    assert_rows_equal(
        actual_df,
        [(1, "match"), (2, "differs"), (3, "log_only"), (4, "warehouse_only")],
    )


def test_unknown_dimension_ids_include_zero_but_not_null(run):
    events = [after(0, job_id=0, publisher_id=8), after(0, job_id=None)]
    actual_df = run(
        "unknown_dimension_ids",
        tracking=events,
        job=JOBS,
        master_publisher=[{"id": 7}, {"id": None}],
    )
    assert_rows_equal(
        actual_df.select("dimension", "id", "spend"),
        [("job", 0, 1.0), ("publisher", 8, 1.0)],
    )


def test_null_campaign_id_counts_as_mismatch(run):
    events = [
        after(0),
        after(0, campaign_id=None, bid=2.0),
        after(0, "conversion", campaign_id=11, group_id=5),
        after(0, job_id=2),
    ]
    assert_rows_equal(
        run("job_attribute_mismatches", tracking=events, job=JOBS),
        [(1, 3, 2, 1, 0, 2.0)],
    )


def test_clock_skew_ignores_unparseable_timestamps(run):
    events = [
        after(0, ts=ts)
        for ts in (
            "2025-03-03 09:59:59",
            "2025-03-03 10:00:04",
            "2025-02-30 10:00:00",
            None,
        )
    ]
    assert_rows_equal(
        run("clock_skew_by_node", tracking=events),
        [("000000000001", 4, 2, -1, 4, 1.5, 1)],
    )


def test_outage_requires_gap_of_at_least_six_hours(run):
    events = [
        after(0),
        after(21_599),
        after(43_199),
        after(21_599, publisher_id=8),
        after(21_600, publisher_id=9),
    ]
    expected = [
        (7, time(21_599), time(43_199), 21_600),
        (8, time(21_599), None, 21_600),
    ]
    assert_rows_equal(run("publisher_outages", tracking=events), expected)
