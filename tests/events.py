"""Pure-Python event log parsing for brute-force reference implementations of the jobs."""

import math
import re
import uuid
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import GREGORIAN_START

VALID_ID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}")


def parse_events(log: pa.Table) -> list[SimpleNamespace]:
    """Return the rows with a valid id, adding the lowercase ``event_id``, its ``time`` and ``second``, and ``cost``."""
    events = []
    for row in log.to_pylist():
        event_id = (row["create_time"] or "").lower()
        if VALID_ID.fullmatch(event_id):
            event_time = GREGORIAN_START + timedelta(
                seconds=uuid.UUID(event_id).time // 10**7
            )
            cost = 0.0 if row["bid"] is None or math.isnan(row["bid"]) else row["bid"]
            events.append(
                SimpleNamespace(
                    **row,
                    event_id=event_id,
                    time=event_time,
                    second=int(event_time.timestamp()),
                    cost=cost,
                )
            )
    return events


def read_events(data_dir: str, *event_types: str) -> list[SimpleNamespace]:
    return [
        e
        for e in parse_events(pq.read_table(f"{data_dir}/tracking.parquet"))
        if e.custom_track in event_types
    ]


def get_week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())
