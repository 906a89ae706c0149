"""Table schemas and constants shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


# The values of custom_track that make up the hiring funnel, in funnel order.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
EVENT_TYPES = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Warehouse conventions: the watermark before the first load, and the lineage label.
INITIAL_WATERMARK = "1998-01-01 23:59:59"
SOURCE_LABEL = "Cassandra"

DIMENSION_ID_COLUMNS = ("job_id", "publisher_id", "campaign_id", "group_id")
CANDIDATE_KEY = ("visitor_id", "job_id")
JOB_ATTRIBUTES = ("company_id", "group_id", "campaign_id")
FUNNEL_KEY = ("job_id", "date", "hour", "publisher_id", "campaign_id", "group_id")
FACT_KEY = ("job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id")
FACT_COUNTS = (
    "disqualified_application",
    "qualified_application",
    "conversion",
    "clicks",
)
FACT_MEASURES = (*FACT_COUNTS, "spend_hour")

TRACKING = struct(
    create_time=STRING,
    ts=STRING,
    job_id=LONG,
    custom_track=STRING,
    bid=DOUBLE,
    campaign_id=LONG,
    group_id=LONG,
    publisher_id=LONG,
)
WRITTEN_LOG = struct(TRACKING, write_time=TIMESTAMP)
ARRIVALS = struct(TRACKING, visitor_id=LONG, write_time=TIMESTAMP)
FULL_TRACKING = struct(TRACKING, visitor_id=LONG, page_url=STRING, write_time=TIMESTAMP)

FEED = struct(feed_id=LONG, occurred_at=TIMESTAMP, line=STRING)
EXTERNAL_EVENTS = struct(event_id=LONG, ts=TIMESTAMP)

JOB = struct(id=LONG, company_id=LONG, group_id=LONG, campaign_id=LONG)
JOB_CHANGES = struct(
    change_id=LONG,
    changed_at=TIMESTAMP,
    op=STRING,
    job_id=LONG,
    company_id=LONG,
    group_id=LONG,
    campaign_id=LONG,
)
CAMPAIGN_BUDGET = struct(campaign_id=LONG, weekly_budget=DOUBLE)
CLICK_REVIEWS = struct(
    review_id=LONG, click_id=STRING, verdict=STRING, reviewed_at=TIMESTAMP
)
PUBLISHER = struct(id=LONG, publisher_name=STRING)

HOURLY_FACTS = struct(
    job_id=LONG,
    dates=DATE,
    hours=INT,
    publisher_id=LONG,
    company_id=LONG,
    campaign_id=LONG,
    group_id=LONG,
    disqualified_application=LONG,
    qualified_application=LONG,
    conversion=LONG,
    clicks=LONG,
    bid_set=DOUBLE,
    spend_hour=DOUBLE,
    sources=STRING,
)
STORED_FACTS = struct(HOURLY_FACTS, last_updated_time=TIMESTAMP)


# Stored types that can be cast losslessly to the expected type. Timestamps without a time zone are UTC.
_COMPATIBLE_TYPES = {"int": "bigint", "float": "double", "timestamp_ntz": "timestamp"}


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise ValueError unless ``actual`` has every column of ``expected`` with a compatible type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name, "missing")
        expected_type = field.dataType.simpleString()
        if expected_type not in (actual_type, _COMPATIBLE_TYPES.get(actual_type)):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise ValueError(
            "the table does not have the declared schema: " + "; ".join(errors)
        )
