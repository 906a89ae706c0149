"""Reports on spend, jobs, publishers and visitors."""

from pyspark.sql import DataFrame, SparkSession

from hiretally.loads import publish
from hiretally.operators import (
    audiences,
    job_changes,
    job_reports,
    sketches,
    spend_controls,
    spend_reports,
    visitors,
)
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.tables import Tables, open_tables


def company_monthly_statement(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Write and return each company's monthly statement."""
    store = FolderStore.scratch(spark, "statements")
    publish.publish_statements(store, open_tables(spark, inputs).facts())
    return store.read(publish.STATEMENTS)


def company_week_over_week(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compare each company's weekly metrics with the previous week's."""
    return spend_reports.company_week_over_week(open_tables(spark, inputs).facts())


def company_spend_as_of(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute daily spend, attributed to the company that owned the job at click time."""
    tables = open_tables(spark, inputs)
    return job_changes.company_spend_as_of(
        tables.tracking(), tables.jobs(), tables.job_changes()
    )


def campaign_rollup(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Roll up the facts at every level, from job to grand total."""
    return spend_reports.campaign_rollup(open_tables(spark, inputs).facts())


def campaign_running_spend(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return each campaign's gap-filled daily spend, with cumulative and rolling seven-day totals."""
    return spend_reports.campaign_running_spend(open_tables(spark, inputs).facts())


def publisher_scorecard(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compare publishers by volume, cost and candidate quality."""
    tables = open_tables(spark, inputs)
    return spend_reports.publisher_scorecard(tables.facts(), tables.publishers())


def job_daily_funnel(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute spend and funnel metrics per job and day."""
    tables = open_tables(spark, inputs)
    return job_reports.job_daily_funnel(tables.tracking(), tables.jobs())


def top_jobs_per_company(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the top three jobs per company and week."""
    tables = open_tables(spark, inputs)
    return job_reports.top_jobs_per_company(tables.tracking(), tables.jobs())


def best_publisher_per_job(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the best-converting publisher for each job."""
    return job_reports.best_publisher_per_job(open_tables(spark, inputs).tracking())


def hour_of_week_profile(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Aggregate each publisher's clicks and applications by hour of the week."""
    return job_reports.hour_of_week_profile(open_tables(spark, inputs).tracking())


def click_spikes(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Detect hours in which a job's clicks far exceed its baseline from the preceding day."""
    return job_reports.click_spikes(open_tables(spark, inputs).tracking())


def bid_periods(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the periods of constant bid for each job and publisher."""
    return job_reports.bid_periods(open_tables(spark, inputs).tracking())


def job_lifecycle(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute each job's time and spend to first application."""
    tables = open_tables(spark, inputs)
    return job_reports.job_lifecycle(tables.tracking(), tables.jobs())


def job_age_decay(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Measure the decay in job ad performance by weekly cohort and age in days."""
    return job_reports.job_age_decay(open_tables(spark, inputs).tracking())


def visitor_sessions(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Group each visitor's events into sessions."""
    return visitors.visitor_sessions(open_tables(spark, inputs).tracking())


def billable_clicks(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute billable spend and the refund for repeat clicks, per job and day."""
    return visitors.billable_clicks(open_tables(spark, inputs).tracking())


def last_click_attribution(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Attribute applications to the publisher of the visitor's last click."""
    return visitors.last_click_attribution(open_tables(spark, inputs).tracking())


def candidate_funnel(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Count the distinct candidates per job who clicked, applied and received a qualification outcome."""
    return visitors.candidate_funnel(open_tables(spark, inputs).tracking())


def related_jobs(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Return the top five related jobs for each job, ranked by audience overlap."""
    return audiences.related_jobs(open_tables(spark, inputs).tracking())


def click_rings(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Detect click fraud rings: groups of visitors with high click volumes on the same jobs."""
    return audiences.click_rings(open_tables(spark, inputs).tracking())


def approx_campaign_reach(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Write daily visitor sketches and use them to estimate each campaign's daily and weekly reach."""
    store = FolderStore.scratch(spark, "reach")
    publish.publish_reach_sketches(store, open_tables(spark, inputs).tracking())
    return sketches.campaign_reach(store.read(publish.REACH_SKETCHES))


def approx_bid_quantiles(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Estimate the median and upper quantiles of click bids per publisher and week."""
    return sketches.bid_quantiles(open_tables(spark, inputs).tracking())


def approx_audience_overlap(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Estimate the audience overlap for each pair of publishers."""
    return sketches.audience_overlap(open_tables(spark, inputs).tracking())


def heavy_hitter_visitors(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Find visitors who each account for at least 0.1% of all clicks."""
    return sketches.heavy_hitter_visitors(open_tables(spark, inputs).tracking())


def campaign_budget_pacing(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compare each campaign's weekly spend with its budget and report the date the budget was exhausted."""
    tables = open_tables(spark, inputs)
    return spend_controls.campaign_budget_pacing(tables.tracking(), tables.budgets())


def reviewed_invalid_clicks(spark: SparkSession, inputs: str | Tables) -> DataFrame:
    """Compute each publisher's daily invalid click rate from spot-check reviews."""
    tables = open_tables(spark, inputs)
    return spend_controls.reviewed_invalid_clicks(
        tables.tracking(), tables.click_reviews()
    )
