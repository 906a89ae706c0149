"""UTC date and time arithmetic on integer Unix epoch seconds.

Spark's built-in date functions depend on the session time zone. These do not, so a job produces the
same hours on every cluster. Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def slot(epoch_seconds: str, window_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``window_seconds`` that contains ``epoch_seconds``."""
    return F.expr(f"floor(({epoch_seconds}) / {window_seconds})")


def utc_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(CAST(floor(({epoch_seconds}) / {DAY}) AS INT))")


def utc_hour(epoch_seconds: str) -> Column:
    """Extract the UTC hour of day, 0 to 23, from epoch seconds."""
    return F.expr(f"CAST(pmod({epoch_seconds}, {DAY}) DIV {HOUR} AS INT)")


def format_utc_timestamp(epoch_seconds: str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.expr(
        f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({epoch_seconds} AS INTERVAL SECOND) AS STRING)"
    )


def parse_epoch_seconds(timestamp_str: str) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string to epoch seconds; null if it is not a valid timestamp."""
    return F.expr(
        f"CASE WHEN {timestamp_str} RLIKE r'{_TIMESTAMP_PATTERN}' "
        f"THEN unix_seconds(try_cast(concat({timestamp_str}, 'Z') AS TIMESTAMP)) END"
    )


def is_valid_timestamp(timestamp_str: str) -> Column:
    """Check whether ``parse_epoch_seconds`` accepts a string; false for null. Cheaper, as no time zone is parsed."""
    return F.expr(
        f"if({timestamp_str} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({timestamp_str} AS TIMESTAMP_NTZ), NULL) IS NOT NULL"
    )


def weekday(date: str) -> Column:
    """Return the ISO day of week: 1 for Monday to 7 for Sunday."""
    return F.expr(f"weekday({date}) + 1")


def week_start(date: str) -> Column:
    """Return the Monday on or before a date."""
    return F.expr(f"date_sub({date}, weekday({date}))")
