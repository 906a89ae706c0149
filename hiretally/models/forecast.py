"""Week-ahead forecast of each publisher's hourly clicks.

The forecast is the publisher's share of clicks, times the average clicks for that weekday, times the
average share of that hour. Day-of-week and hour-of-day seasonality are pooled across publishers, because
a single publisher's hourly counts are mostly noise. All history is used, with exponentially decaying
weights, so the model adapts slowly to changes.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import HOUR, HOURS_PER_WEEK, slot
from hiretally.functions.measures import total
from hiretally.operators.events import get_funnel_events
from hiretally.schemas import CLICK
from hiretally.sources.scratch import materialize

HALF_LIFE_WEEKS = 4.0


def _compute_weekly_profile(history: DataFrame) -> np.ndarray:
    """Return each forecast hour's expected clicks per weighted past click. Days without clicks count as missing."""
    day = F.floor(F.col("offset") / 24).alias("day")
    daily = history.groupBy(day, "weight").agg(F.sum("weighted").alias("weighted"))
    by_weekday = daily.groupBy(F.pmod("day", F.lit(7))).agg(
        F.try_divide(F.sum("weighted"), F.sum("weight"))
    )
    weekday_means = np.full(7, np.nan)
    hour_totals = np.zeros(24)
    for weekday, mean_clicks in by_weekday.collect():
        weekday_means[weekday] = mean_clicks
    for hour, weighted_clicks in (
        history.groupBy(F.pmod("offset", F.lit(24))).agg(F.sum("weighted")).collect()
    ):
        hour_totals[hour] = weighted_clicks
    if not hour_totals.any():
        return np.zeros(HOURS_PER_WEEK)
    return (
        np.outer(
            np.nan_to_num(weekday_means, nan=np.nanmean(weekday_means)),
            hour_totals / hour_totals.sum(),
        ).ravel()
        / hour_totals.sum()
    )


def click_forecast(
    log: DataFrame, cutoff: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return each publisher's ``forecast`` and ``actual_clicks`` for the 168 hours starting at ``cutoff``.

    ``cutoff`` must be on the hour. The weight of past weeks halves every ``half_life_weeks``.
    """
    cutoff_seconds = int(cutoff.timestamp())
    weight = F.expr(
        f"if(offset < 0, pow(2, floor(offset / {HOURS_PER_WEEK}) / {half_life_weeks}D), 0)"
    )
    hourly = materialize(
        get_funnel_events(log, CLICK)
        .groupBy(
            "publisher_id",
            slot(f"event_second - {cutoff_seconds}", HOUR).alias("offset"),
        )
        .agg(F.count("*").alias("clicks"))
        .withColumns({"weight": weight, "weighted": weight * F.col("clicks")})
    )
    profile = F.lit(_compute_weekly_profile(hourly.filter("offset < 0")))
    actual_entry_sql = (
        f"if(offset BETWEEN 0 AND {HOURS_PER_WEEK - 1}, (offset, clicks), NULL)"
    )
    return (
        hourly.groupBy("publisher_id")
        .agg(
            F.min("offset").alias("first_offset"),
            total("weighted").alias("weighted"),
            F.expr(f"map_from_entries(collect_list({actual_entry_sql}))").alias(
                "actual"
            ),
        )
        .filter("first_offset < 0")
        .select("*", F.posexplode(profile).alias("offset", "share"))
        .selectExpr(
            "publisher_id",
            f"timestamp_seconds({cutoff_seconds}L + offset * {HOUR}) AS hour_start",
            "coalesce(actual[offset], 0) AS actual_clicks",
            "weighted * share AS forecast",
        )
    )
