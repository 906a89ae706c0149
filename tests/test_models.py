"""Test the models against brute-force reference implementations or by their accuracy on the holdout week."""

import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hiretally.functions.event_ids import extract_epoch_seconds
from hiretally.models import attribution, budget, forecast, fraud, rates, segments
from hiretally.operators.events import get_funnel_events
from hiretally.plans import modelling
from hiretally.plans.modelling import CUTOFF
from hiretally.plans.reports import reviewed_invalid_clicks
from hiretally.schemas import JOB, STORED_FACTS
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.tables import DataFolder
from tests.compare import assert_rows_equal, collect_rows
from tests.events import read_events
from tests.tables import at, event, make_fact, create_df


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_prediction_quality(labels, probabilities, least_auc, most_loss):
    labels, probabilities = np.array(labels, dtype=bool), np.array(probabilities)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(probabilities).rank().to_numpy()
    assert (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= least_auc

    def log_loss(predicted):
        return -np.where(labels, np.log(predicted), np.log(1 - predicted)).mean()

    assert log_loss(probabilities) <= most_loss * log_loss(labels.mean())


def test_publisher_effects_match_reference_implementation(spark, data_dir):
    events = read_events(data_dir, "click", "conversion")
    counts = Counter(
        (e.job_id or 0, e.publisher_id or 0, e.custom_track) for e in events
    )
    pairs = {
        (j, p): (n, counts[j, p, "conversion"])
        for (j, p, event_type), n in counts.items()
        if event_type == "click"
    }
    base_rate = sum(conversions for _, conversions in pairs.values()) / sum(
        clicks for clicks, _ in pairs.values()
    )
    factors = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    totals = [{}, {}]
    for axis in (0, 1) * 10:
        totals[axis] = defaultdict(lambda: np.zeros(3))
        for pair, (clicks, conversions) in pairs.items():
            totals[axis][pair[axis]] += (
                clicks,
                conversions,
                base_rate * clicks * factors[1 - axis][pair[1 - axis]],
            )
        factors[axis] = {
            key: (conversions + 5) / (expected + 5)
            for key, (_, conversions, expected) in totals[axis].items()
        }
    expected = [
        (dimension, key, int(clicks), int(conversions), float(factors[axis][key]))
        for axis, dimension in enumerate(["job", "publisher"])
        for key, (clicks, conversions, _) in totals[axis].items()
    ]
    assert_rows_equal(modelling.publisher_effects(spark, data_dir), expected)


def test_markov_attribution_matches_brute_force_removal_effects(spark, data_dir):
    events_by_visitor, paths = defaultdict(list), []
    for e in read_events(data_dir, "click", "conversion"):
        events_by_visitor[e.visitor_id].append(e)
    events_by_visitor.pop(None, None)
    for events in events_by_visitor.values():
        converted_at = min(
            (e.second for e in events if e.custom_track == "conversion"),
            default=math.inf,
        )
        clicks = sorted(
            (e.second, e.publisher_id or 0) for e in events if e.custom_track == "click"
        )
        path = [publisher for second, publisher in clicks if second <= converted_at]
        if path:
            paths.append(
                ["start", *path, "lost" if converted_at == math.inf else "applied"]
            )
    publishers = sorted({publisher for path in paths for publisher in path[1:-1]})
    state_index = {
        state: n for n, state in enumerate(["start", *publishers, "lost", "applied"])
    }
    transition_counts = np.zeros((len(state_index) - 2, len(state_index)))
    for source, target in itertools.chain.from_iterable(map(itertools.pairwise, paths)):
        transition_counts[state_index[source], state_index[target]] += 1

    def conversion_probability(removed_state):
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        transitions[:, state_index[removed_state]] = 0
        return np.linalg.solve(
            np.eye(len(transitions)) - transitions[:, :-2], transitions[:, -1]
        )[0]

    effects = {
        publisher: float(
            1 - conversion_probability(publisher) / conversion_probability("lost")
        )
        for publisher in publishers
    }
    credit_scale = sum(path[-1] == "applied" for path in paths) / sum(effects.values())
    expected = [
        (p, sum(p in path for path in paths), effect, effect * credit_scale)
        for p, effect in effects.items()
    ]
    assert_rows_equal(modelling.markov_attribution(spark, data_dir), expected)
    blockwise_df = attribution.markov_attribution(
        DataFolder(spark, data_dir).tracking(), block_states=len(state_index) // 3 + 1
    )
    assert_rows_equal(blockwise_df, expected)


def test_markov_attribution_scales_to_many_publishers(spark):
    """Each visitor clicks on one shared publisher, then on a unique one; every third visitor converts."""
    publishers = range(1, 5_101)
    start = at("2025-03-03 10:00:00")
    events = [event(start, visitor_id=p, publisher_id=0) for p in publishers]
    events += [
        event(start + timedelta(days=1), visitor_id=p, publisher_id=p)
        for p in publishers
    ]
    events += [
        event(start + timedelta(days=2), "conversion", visitor_id=p)
        for p in publishers
        if p % 3 == 0
    ]
    conversions = len(publishers) // 3
    expected = [
        (p, 1, (p % 3 == 0) / conversions, (p % 3 == 0) / 2) for p in publishers
    ]
    actual_df = attribution.markov_attribution(create_df(spark, events))
    assert_rows_equal(
        actual_df, [(0, len(publishers), 1.0, conversions / 2), *expected]
    )


def test_markov_attribution_assigns_no_credit_without_conversions(spark):
    assert_rows_equal(
        attribution.markov_attribution(
            create_df(spark, [event("2025-03-03 10:00:00")])
        ),
        [(7, 1, 0.0, 0.0)],
    )


def test_click_labels_match_brute_force_search(spark, odd_dir, store):
    events = [
        e
        for e in read_events(odd_dir, "click", "conversion")
        if e.visitor_id is not None
    ]
    conversion_times = defaultdict(list)
    for e in events:
        if e.custom_track == "conversion":
            conversion_times[e.visitor_id, e.job_id or 0].append(e.second)
    cutoff = at("2025-03-09 05:30:00")
    expected = {
        (
            e.event_id,
            *key,
            any(0 <= second - e.second <= 3600 for second in conversion_times[key]),
        )
        for e in events
        for key in [(e.visitor_id, e.job_id or 0)]
        if e.custom_track == "click" and e.time >= cutoff
    }
    tracking_df = DataFolder(spark, odd_dir).tracking()
    rates.train_conversion_model(store, tracking_df, cutoff)
    scored_df = rates.score_clicks(
        FolderStore(spark, store.root.path), tracking_df, cutoff
    )
    assert_rows_equal(scored_df.drop("probability"), expected)
    assert scored_df.where("NOT (probability > 0 AND probability < 1)").isEmpty()


def test_conversion_model_predicts_holdout_week(spark, sample_dir):
    *_, converted, probabilities = zip(
        *collect_rows(modelling.conversion_model(spark, sample_dir))
    )
    assert_prediction_quality(converted, probabilities, least_auc=0.64, most_loss=0.96)


def test_qualification_model_predicts_holdout_week(spark, sample_dir):
    rows = collect_rows(modelling.qualification_model(spark, sample_dir))
    predictions = [
        (n < qualified, probability)
        for *_, count, qualified, probability in rows
        for n in range(count)
    ]
    assert len(predictions) == sum(
        e.time >= CUTOFF for e in read_events(sample_dir, "qualified", "unqualified")
    )
    assert_prediction_quality(*zip(*predictions), least_auc=0.65, most_loss=0.95)


@pytest.mark.parametrize(
    ("train", "model"),
    [
        (rates.train_conversion_model, rates.CONVERSION_MODEL),
        (rates.train_qualification_model, rates.QUALIFICATION_MODEL),
    ],
)
def test_holdout_data_does_not_leak_into_training(
    spark, sample_dir, store, train, model
):
    tracking_df = DataFolder(spark, sample_dir).tracking()
    train(store, tracking_df, CUTOFF)
    full_data_model_df = store.read(model)
    train(
        store, tracking_df.where(extract_epoch_seconds() < CUTOFF.timestamp()), CUTOFF
    )
    assert_rows_equal(store.read(model), full_data_model_df)


def test_forecast_covers_holdout_week_and_beats_flat_baseline(spark, data_dir):
    clicks = read_events(data_dir, "click")
    train_counts = Counter(e.publisher_id or 0 for e in clicks if e.time < CUTOFF)
    hourly_counts = Counter(
        (e.publisher_id or 0, e.time.replace(minute=0, second=0, tzinfo=None))
        for e in clicks
    )
    hours = [CUTOFF.replace(tzinfo=None) + timedelta(hours=n) for n in range(168)]
    rows = collect_rows(modelling.click_forecast(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(p, hour, hourly_counts[p, hour]) for p in train_counts for hour in hours],
    )
    assert all(0 <= predicted < math.inf for *_, predicted in rows)

    if sum(count for _, _, count, _ in rows) >= 3000:
        train_hours = (CUTOFF.date() - min(e.time for e in clicks).date()).days * 24
        baseline_error = sum(
            (count - train_counts[p] / train_hours) ** 2 for p, _, count, _ in rows
        )
        assert (
            sum((count - predicted) ** 2 for *_, count, predicted in rows)
            < 0.97 * baseline_error
        )


def test_high_volume_forecast_error_is_under_two_thirds_of_baseline(
    spark, large_sample_dir
):
    clicks_df = get_funnel_events(
        DataFolder(spark, large_sample_dir).tracking(), "click"
    )
    train_counts = dict(
        clicks_df.where(f"event_second < {CUTOFF.timestamp()}")
        .groupBy("publisher_id")
        .count()
        .collect()
    )
    train_hours = (
        CUTOFF.date() - clicks_df.selectExpr("min(dates)").first()[0]
    ).days * 24
    rows = collect_rows(modelling.click_forecast(spark, large_sample_dir))
    assert sum(count for _, _, count, _ in rows) >= 30_000
    baseline_error = sum(
        (count - train_counts[p] / train_hours) ** 2 for p, _, count, _ in rows
    )
    assert (
        sum((count - predicted) ** 2 for *_, count, predicted in rows)
        <= 0.65 * baseline_error
    )


def test_forecast_applies_exponential_decay_to_older_clicks(spark):
    weeks_ago = {1: range(6, 12), 2: range(1, 7)}
    events = [
        event(CUTOFF - timedelta(weeks=week), publisher_id=p)
        for p in weeks_ago
        for week in weeks_ago[p]
    ]
    totals = dict(
        forecast.click_forecast(create_df(spark, events), CUTOFF)
        .groupBy("publisher_id")
        .sum("forecast")
        .collect()
    )
    assert (
        totals[1] == pytest.approx(totals[2] * 0.5 ** (5 / forecast.HALF_LIFE_WEEKS))
        and totals[1] > 0
    )


def test_job_segments_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        segments.job_segments(
            DataFolder(spark, sample_dir).tracking(), modelling.SEED, max_iterations=1
        )


def test_segments_are_compact_and_deterministic(spark, data_dir):
    bids = defaultdict(list)
    conversions = Counter(e.job_id for e in read_events(data_dir, "conversion"))
    for e in read_events(data_dir, "click"):
        bids[e.job_id].append(e.cost if math.isfinite(e.cost) else 0.0)
    expected_features = [
        (
            job,
            len(job_bids),
            conversions[job] / len(job_bids),
            statistics.median(job_bids),
        )
        for job, job_bids in bids.items()
        if job and len(job_bids) >= 10
    ]
    rows = collect_rows(modelling.job_segments(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected_features)

    points = np.array(
        [(math.log(clicks), rate, bid) for _, clicks, rate, bid, _ in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    distances = (
        (points[:, None] - [points[labels == n].mean(axis=0) for n in range(5)]) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[range(len(rows)), labels].sum() <= 0.5 * (points**2).sum()
    assert_rows_equal(
        segments.job_segments(
            DataFolder(spark, data_dir).tracking().repartition(3), modelling.SEED
        ),
        rows,
    )


def test_identical_jobs_share_a_segment(spark):
    tracking_df = create_df(
        spark,
        [event("2025-03-03 10:00:00", job_id=job, bid=0.1) for job in (1, 2, 3)] * 10,
    )
    assert_rows_equal(
        segments.job_segments(tracking_df, seed=1).select("segment"), [(0,)] * 3
    )


def collect_recommendations_and_clicks(spark, data_dir):
    """Return ranked recommendations, pre-cutoff jobs (eligible visitors only) and holdout jobs, keyed by visitor."""
    recommended = defaultdict(list)
    train_jobs = defaultdict(set)
    holdout_jobs = defaultdict(set)
    for e in read_events(data_dir, "click"):
        if e.visitor_id is not None and e.job_id:
            (train_jobs if e.time < CUTOFF else holdout_jobs)[e.visitor_id].add(
                e.job_id
            )
    for visitor, rank, job in sorted(
        collect_rows(modelling.job_recommendations(spark, data_dir))
    ):
        recommended[visitor].append(job)
        assert rank == len(recommended[visitor])
    return (
        recommended,
        {visitor: jobs for visitor, jobs in train_jobs.items() if len(jobs) <= 50},
        holdout_jobs,
    )


def test_recommends_ten_unseen_jobs_per_eligible_visitor(spark, data_dir):
    recommended, train_jobs, _ = collect_recommendations_and_clicks(spark, data_dir)
    candidate_jobs = set().union(*train_jobs.values())
    assert set(recommended) == set(train_jobs)
    for visitor, jobs in recommended.items():
        assert (
            len(set(jobs)) == 10 and set(jobs) <= candidate_jobs - train_jobs[visitor]
        )


def test_recommendations_match_brute_force_cooccurrence(spark, sample_dir):
    recommended, train_jobs, _ = collect_recommendations_and_clicks(spark, sample_dir)
    visitor_counts = Counter(job for jobs in train_jobs.values() for job in jobs)
    cooccurrences = defaultdict(Counter)
    for job, other in (
        pair for jobs in train_jobs.values() for pair in itertools.permutations(jobs, 2)
    ):
        cooccurrences[job][other] += 1
    popular_jobs = sorted(visitor_counts, key=lambda job: (-visitor_counts[job], job))
    for visitor, jobs in train_jobs.items():
        candidates = sorted(
            (-n / (visitor_counts[job] + 10), -visitor_counts[other], other)
            for job in jobs
            for other, n in cooccurrences[job].items()
        )
        ranked_jobs = dict.fromkeys([other for *_, other in candidates] + popular_jobs)
        assert (
            recommended[visitor] == [job for job in ranked_jobs if job not in jobs][:10]
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommended, train_jobs, holdout_jobs = collect_recommendations_and_clicks(
        spark, sample_dir
    )
    visitor_counts = Counter(job for jobs in train_jobs.values() for job in jobs)
    popular_jobs = sorted(visitor_counts, key=lambda job: (-visitor_counts[job], job))
    baseline_hits = sum(
        bool(
            holdout_jobs[v]
            & set([job for job in popular_jobs if job not in train_jobs[v]][:10])
        )
        for v in train_jobs
    )
    assert (
        sum(
            bool(holdout_jobs[visitor] & set(jobs))
            for visitor, jobs in recommended.items()
        )
        >= 1.25 * baseline_hits
    )


def generate_baseline_traffic():
    """Generate five days of events for four publishers, each with 96 evenly spaced clicks and 32 conversions a day."""
    start = at("2025-03-03 00:00:00")
    return [
        event(
            start + timedelta(minutes=15 * n),
            event_type,
            publisher_id=publisher,
            visitor_id=1000 * publisher + n,
        )
        for publisher in (1, 2, 3, 4)
        for n in range(5 * 96)
        for event_type in (["click", "conversion"] if n % 3 == 0 else ["click"])
    ]


def test_each_fraud_pattern_triggers_its_own_signal(spark):
    excluded_key = (3, "conversion", "2025-03-06")
    events = [
        e
        for e in generate_baseline_traffic()
        if (e["publisher_id"], e["custom_track"], e["ts"][:10]) != excluded_key
    ]
    events += [
        e for e in events if e["publisher_id"] == 1 and e["ts"].startswith("2025-03-04")
    ]
    events += [
        event("2025-03-05 03:00:00", publisher_id=2, visitor_id=-n)
        for n in range(1, 100)
    ]
    scores = {
        (r.publisher_id, r.dates.day): r
        for r in fraud.click_fraud_scores(create_df(spark, events)).collect()
    }

    assert len(scores) == 20
    assert {key for key, row in scores.items() if row.fraud_score > 0} == {
        (1, 4),
        (2, 5),
        (3, 6),
    }
    assert (
        min(
            scores[1, 4].repetition,
            scores[2, 5].burst,
            scores[3, 6].missing_applications,
        )
        > 0.1
    )
    assert scores[1, 4].burst == scores[2, 5].repetition == scores[3, 6].repetition == 0


def test_fraud_scores_stay_in_range_and_cover_every_click(spark, data_dir):
    scores = modelling.click_fraud_scores(spark, data_dir).collect()
    assert sum(row.clicks for row in scores) == len(read_events(data_dir, "click"))
    assert all(0 <= row.fraud_score <= 1 for row in scores)


def test_most_sample_traffic_is_not_flagged_as_fraud(spark, sample_dir):
    scores_df = modelling.click_fraud_scores(spark, sample_dir)
    assert 0 < scores_df.where("fraud_score > 0.05").count() < 0.1 * scores_df.count()


def test_reallocation_preserves_budgets_without_reducing_expected_qualified(
    spark, data_dir
):
    proposal_pdf = modelling.budget_reallocation(spark, data_dir).toArrow().to_pandas()
    campaign_totals = proposal_pdf.groupby("campaign_id").sum()
    assert len(campaign_totals) and (proposal_pdf.proposed_spend > 0).all()
    assert np.allclose(campaign_totals.proposed_spend, campaign_totals.current_spend)
    assert (
        campaign_totals.expected_qualified_proposed
        >= campaign_totals.expected_qualified_now - 1e-9
    ).all()


def test_high_fraud_score_days_have_higher_invalid_click_rate(spark, large_sample_dir):
    scores_df = modelling.click_fraud_scores(spark, large_sample_dir)
    reviewed_df = reviewed_invalid_clicks(spark, large_sample_dir).join(
        scores_df, ["publisher_id", "dates"]
    )
    invalid_rates_df = reviewed_df.groupBy(F.col("fraud_score") >= 0.1).agg(
        F.expr("sum(invalid_clicks) / sum(reviewed_clicks)")
    )
    invalid_rates = dict(invalid_rates_df.collect())
    assert invalid_rates[True] > 3 * invalid_rates[False], invalid_rates


def test_reallocation_beats_current_spend_on_holdout_week(spark, large_sample_dir):
    data = DataFolder(spark, large_sample_dir)
    is_before_cutoff = F.col("write_time") < CUTOFF
    proposal_df = budget.budget_reallocation(
        data.tracking().where(is_before_cutoff), data.facts(), data.jobs()
    )
    holdout_by_publisher = get_funnel_events(
        data.tracking().where(~is_before_cutoff)
    ).groupBy("publisher_id")
    yields_df = holdout_by_publisher.agg(
        F.expr(
            "try_divide(count_if(custom_track = 'qualified'), sum(cost)) AS achieved"
        )
    )
    # The square root is the model's own diminishing-returns assumption; the yields come from the holdout week.
    current_qualified, proposed_qualified = (
        proposal_df.join(yields_df, "publisher_id")
        .selectExpr(
            "sum(achieved * current_spend)",
            "sum(achieved * sqrt(current_spend * proposed_spend))",
        )
        .first()
    )
    assert proposed_qualified > 1.02 * current_qualified


@pytest.mark.parametrize(
    "stray",
    [[], [event("1970-01-01 00:00:00", bid=0.0, write_time=at("2025-03-10 10:00:00"))]],
)
def test_reallocation_favors_publisher_with_higher_historical_yield(spark, stray):
    tracking_df = create_df(
        spark,
        [
            event("2025-03-10 10:00:00", bid=50.0, publisher_id=publisher)
            for publisher in (1, 2)
        ]
        + stray,
    )
    historical_facts = [
        make_fact(
            "2025-02-03", publisher_id=1, spend_hour=500.0, qualified_application=90
        ),
        make_fact(
            "2025-02-03", publisher_id=2, spend_hour=500.0, qualified_application=30
        ),
        # The tracking log covers this date, so the row is ignored.
        make_fact("2025-03-10", publisher_id=2, qualified_application=9000),
    ]
    jobs_df = create_df(spark, [{"id": 1, "campaign_id": 77}], JOB)
    proposal_df = budget.budget_reallocation(
        tracking_df, create_df(spark, historical_facts, STORED_FACTS), jobs_df
    ).orderBy("publisher_id")
    high_yield, low_yield = proposal_df.collect()
    assert (
        high_yield.campaign_id,
        high_yield.current_spend,
        low_yield.current_spend,
    ) == (77, 50.0, 50.0)
    assert (
        high_yield.proposed_spend > 80
        and high_yield.proposed_spend + low_yield.proposed_spend == pytest.approx(100)
    )
