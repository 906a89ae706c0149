"""Build warehouse fact rows from events and merge them across loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.functions.clock import utc_date
from hiretally.functions.measures import mean_bid, sum_columns, total
from hiretally.operators.events import get_funnel_events
from hiretally.operators.funnel import hourly_funnel
from hiretally.schemas import (
    CLICK,
    CONVERSION,
    FACT_KEY,
    FACT_MEASURES,
    HOURLY_FACTS,
    QUALIFIED,
    SOURCE_LABEL,
    STORED_FACTS,
    UNQUALIFIED,
)

# Maps funnel column names to warehouse column names where they differ.
WAREHOUSE_COLUMN_NAMES = {
    "date": "dates",
    "hour": "hours",
    "unqualified": "disqualified_application",
    "qualified": "qualified_application",
    "conversions": "conversion",
}
EVENT_TYPE_BY_MEASURE = {
    "disqualified_application": UNQUALIFIED,
    "qualified_application": QUALIFIED,
    "conversion": CONVERSION,
    "clicks": CLICK,
}


def enrich_company(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left join ``company_id`` from the job table (null for unknown jobs). Rows keep their own campaign.

    There is no broadcast hint because the job table can grow indefinitely. Spark broadcasts it while
    it is under the session threshold, and otherwise splits hot job keys with a skew join.
    For frequent small loads, pass a copy from ``bucketed_jobs``, which is not shuffled at any size.
    """
    return df.join(jobs.selectExpr("id AS job_id", "company_id"), "job_id", "left")


def to_fact_schema(funnel: DataFrame) -> DataFrame:
    """Rename and reorder the columns of a company-enriched funnel to match the warehouse schema."""
    columns = [name for name in HOURLY_FACTS.names if name != "sources"]
    return funnel.withColumnsRenamed(WAREHOUSE_COLUMN_NAMES).select(*columns)


def tag_source(facts: DataFrame, label: str = SOURCE_LABEL) -> DataFrame:
    """Add a ``sources`` column identifying the source system."""
    return facts.withColumn("sources", F.lit(label))


def finalize_facts(funnel: DataFrame, jobs: DataFrame) -> DataFrame:
    """Convert hourly aggregates to fact rows: add the company, apply the warehouse schema and tag the source."""
    return tag_source(to_fact_schema(enrich_company(funnel, jobs)))


def build_hourly_facts(event_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate spend and funnel counts by job, hour, publisher, campaign and group, and add the company."""
    return finalize_facts(hourly_funnel(event_log), jobs)


def to_event_measures(events: DataFrame, *key_columns: str) -> DataFrame:
    """Map each funnel event to the additive fact measures so it can be summed with stored facts."""
    count_exprs = (
        f"if(custom_track = '{event_type}', 1L, NULL) AS {name}"
        for name, event_type in EVENT_TYPE_BY_MEASURE.items()
    )
    return events.selectExpr(*key_columns, *count_exprs, "cost AS spend_hour")


def sum_measures(df: DataFrame, *key_columns: str) -> DataFrame:
    """Sum the additive fact measures per key. A measure stays null if all its values for the key are null."""
    return df.groupBy(*key_columns).agg(*sum_columns(*FACT_MEASURES))


def merge_events(
    stored_facts: DataFrame, events: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Merge funnel events into stored facts, returning one row per key with the job's current company."""
    combined = stored_facts.select(*FACT_KEY, *FACT_MEASURES).unionByName(
        to_event_measures(events, *FACT_KEY)
    )
    return finalize_facts(
        sum_measures(combined, *FACT_KEY).withColumn("bid_set", mean_bid()), jobs
    )


def consolidate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per key, summing measures and keeping the latest load's attributes."""
    latest_attributes = F.max(
        F.struct("last_updated_time", "company_id", "sources")
    ).alias("latest")
    return (
        facts.groupBy(*FACT_KEY)
        .agg(*sum_columns(*FACT_MEASURES), latest_attributes)
        .select("*", "latest.*", mean_bid().alias("bid_set"))
        .select(*STORED_FACTS.names)
    )


def find_stale_companies(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return row counts and spend by job, date and stored company where the company differs from the job table."""
    stored_totals = facts.groupBy(
        "job_id", "dates", F.col("company_id").alias("old_company_id")
    ).agg(F.count("*").alias("fact_rows"), total("spend_hour").alias("spend"))
    enriched = enrich_company(stored_totals, jobs).withColumnRenamed(
        "company_id", "new_company_id"
    )
    return enriched.filter("old_company_id IS DISTINCT FROM new_company_id")


def fact_changes(event_log: DataFrame) -> DataFrame:
    """Build a change feed with one insert or update per fact key and load date, with cumulative totals.

    Pre-aggregation limits the window input to one row per key per day, regardless of event volume.
    """
    events = get_funnel_events(event_log).withColumn(
        "load_date", utc_date("unix_seconds(write_time)")
    )
    key_columns = ("load_date", *FACT_KEY)
    cumulative_window = Window.partitionBy(*FACT_KEY).orderBy("load_date")
    return sum_measures(to_event_measures(events, *key_columns), *key_columns).select(
        "load_date",
        F.when(F.row_number().over(cumulative_window) == 1, "insert")
        .otherwise("update")
        .alias("op"),
        *FACT_KEY,
        *(F.sum(name).over(cumulative_window).alias(name) for name in FACT_MEASURES),
    )
