"""Test data builders. All rows, including the corrupted ones, are synthetic."""

import math
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiretally import schemas

SCHEMAS = {
    "tracking": schemas.FULL_TRACKING,
    "tracking_feed": schemas.FEED,
    "warehouse_facts": schemas.STORED_FACTS,
    "job": schemas.JOB,
    "job_changes": schemas.JOB_CHANGES,
    "master_publisher": schemas.PUBLISHER,
    "events": schemas.EXTERNAL_EVENTS,
    "campaign_budget": schemas.CAMPAIGN_BUDGET,
    "click_reviews": schemas.CLICK_REVIEWS,
}
GREGORIAN_START = datetime(1582, 10, 15, tzinfo=UTC)
MAX_LONG = 2**63 - 1


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")


def make_time_uuid(timestamp: datetime, node: int = 1) -> str:
    """Build a version 1 UUID for a timestamp using Python's uuid module."""
    ticks = (timestamp - GREGORIAN_START) // timedelta(microseconds=1) * 10
    return str(
        uuid.UUID(
            fields=(ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48, 0, 0, node),
            version=1,
        )
    )


def event(
    timestamp: str | datetime, kind: str | None = "click", node: int = 1, **overrides
) -> dict:
    """Build a valid log row with no ingestion delay, then apply the column ``overrides``."""
    event_time = at(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "create_time": make_time_uuid(event_time, node),
        "ts": format_timestamp(event_time),
        "job_id": 1,
        "custom_track": kind,
        "bid": 1.0,
        "campaign_id": 10,
        "group_id": 100,
        "publisher_id": 7,
        "visitor_id": 1,
        "write_time": event_time,
        **overrides,
    }


def make_fact(day: str, hour: int = 10, **overrides) -> dict:
    """Build a stored fact row with one click."""
    return {
        "job_id": 1,
        "dates": date.fromisoformat(day),
        "hours": hour,
        "publisher_id": 7,
        "company_id": 500,
        "campaign_id": 10,
        "group_id": 100,
        "clicks": 1,
        "bid_set": 1.0,
        "spend_hour": 1.0,
        "sources": "Cassandra",
        "last_updated_time": at(f"{day} {hour:02}:30:00"),
        **overrides,
    }


def change(
    change_id: int,
    changed_at: str,
    op: str,
    job_id: int = 1,
    company_id: int | None = None,
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(changed_at),
        "op": op,
        "job_id": job_id,
        "company_id": company_id,
    }


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.FULL_TRACKING,
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_jobs_df(
    spark: SparkSession, company_by_job: Mapping[int, int | None]
) -> DataFrame:
    return create_df(
        spark,
        [{"id": job, "company_id": company} for job, company in company_by_job.items()],
        schemas.JOB,
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


# Time gaps in seconds, at and around every threshold used by the Spark jobs.
_GAPS = (
    0,
    0,
    1,
    29,
    30,
    31,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    21599,
    21600,
    86400,
    259200,
    259201,
    604800,
    604801,
)
_DELAYS = (0, 0, 0, 0.5, 29, 30, 7199, 7200, 7200.000001, 90_000, -5, -20_000)
_START_TIMES = (
    "2025-03-02 23:59:45",
    "2025-03-09 05:29:30",
    "2025-03-10 10:20:30",
    "2025-03-16 23:30:00",
)
_JOBS = (1, 1, 1, 2, 3, 4, 0, None, -5, MAX_LONG, 999)
_PUBLISHERS = (1, 1, 2, 3, 0, None, -MAX_LONG - 1, MAX_LONG)
_VISITORS = (1, 1, 1, 2, 3, 4, 5, 0, -1, MAX_LONG, None)
_EVENT_TYPES = (
    ("click",) * 8
    + ("conversion",) * 3
    + ("qualified", "unqualified") * 2
    + ("view", "Click", "click ", "", None)
)
_BIDS = (0.0, -0.0, 0.25, 0.25, 0.5, 1.0, 7.5, 19.75, -2.0, None, math.nan)


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    event_id, ts = row["create_time"], row["ts"]
    overrides = rng.choice(
        [
            {
                "create_time": rng.choice(
                    [
                        None,
                        "",
                        "junk",
                        f" {event_id}",
                        f"{event_id}\n",
                        event_id[:-1],
                        "-" * 36,
                    ]
                )
            },
            {"create_time": f"{event_id[:14]}4{event_id[15:]}"},
            {"create_time": event_id.replace("0", "０")},
            {"create_time": event_id.upper()},
            {
                "ts": rng.choice(
                    [
                        None,
                        "",
                        "undefined",
                        f"{ts}.250",
                        f"{ts}\n",
                        f" {ts}",
                        ts.replace(" ", "T"),
                    ]
                )
            },
            {
                "ts": rng.choice(
                    [
                        "0000-01-01 00:00:00",
                        "2025-02-30 10:00:00",
                        "2025-03-03 24:00:00",
                    ]
                )
            },
            {
                "ts": rng.choice(
                    [
                        "2025-03-03 23:59:60",
                        "1998-01-01 23:59:59",
                        "1998-01-01 23:59:58",
                    ]
                )
            },
            {
                "ts": format_timestamp(
                    at(ts) + timedelta(seconds=rng.choice([-18_000, -1, 1, 18_000]))
                )
            },
            {
                "page_url": rng.choice(
                    ["", "https://jobs.example/stellen/bäcker", "x" * 40_000]
                )
            },
        ]
    )
    return {**row, **overrides}


def _generate_edge_case_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(220):
        event_time = at(rng.choice(_START_TIMES)) + timedelta(seconds=rng.choice(_GAPS))
        keys = {"visitor_id": rng.choice(_VISITORS), "job_id": rng.choice(_JOBS)}
        if rng.random() < 0.5:
            keys["visitor_id"] = rng.randrange(10, 60)
        for _ in range(rng.randrange(1, 9)):
            event_time += timedelta(
                seconds=rng.choice(_GAPS[: rng.choice([6, 12, 12, len(_GAPS)])])
            )
            row = event(
                event_time + timedelta(microseconds=rng.choice([0, 999_999])),
                rng.choice(_EVENT_TYPES),
                node=rng.choice([1, 0xABCDEF]),
                bid=rng.choice(_BIDS),
                publisher_id=rng.choice(_PUBLISHERS),
                campaign_id=rng.choice([10, 10, 11, 0, None]),
                group_id=rng.choice([100, 100, 100, None]),
                write_time=event_time + timedelta(seconds=rng.choice(_DELAYS)),
                **keys,
            )
            rows.append(_corrupt_row(rng, row) if rng.random() < 0.2 else row)
            if rng.random() < 0.1:
                rows.append(row)
            if rng.random() < 0.1:
                rows.append(
                    {
                        **row,
                        "bid": rng.choice(_BIDS),
                        "write_time": row["write_time"] + timedelta(hours=1),
                    }
                )

    start = at(_START_TIMES[0])
    for visitor, job in [
        (70, 71),
        (71, 71),
        (71, 72),
        (72, 72),
        (72, 73),
        (69, 73),
        (74, 74),
        (75, 2),
        (76, 2),
    ]:
        rows += [
            event(start + timedelta(hours=1, seconds=n), visitor_id=visitor, job_id=job)
            for n in range(10)
        ]
    rows += [
        event(start, visitor_id=v, job_id=200 + n)
        for v in (80, 81, 82)
        for n in range(49 + v - 80)
    ]
    rows += [
        event(start, bid=math.inf, job_id=300, campaign_id=30, publisher_id=9)
        for _ in range(2)
    ]
    for timestamp in (
        "1969-12-31 23:59:59.5",
        "1582-10-15 00:00:00",
        "4000-01-01 00:00:00",
    ):
        for event_type in ("click", "conversion"):
            rows.append(
                event(
                    timestamp,
                    event_type,
                    ts=format_timestamp(start),
                    write_time=start,
                    campaign_id=40,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_edge_case_facts(rng: random.Random) -> list[dict]:
    counts, rows = (None, None, 0, -1, 1, 1, 2, 5), []
    for _ in range(300):
        day = rng.choice(
            [
                "2024-12-30",
                "2025-01-01",
                "2025-02-28",
                "2025-03-02",
                "2025-03-03",
                "2025-03-10",
            ]
        )
        row = make_fact(
            day,
            rng.choice([0, 10, 12, 23]),
            job_id=rng.choice(_JOBS) or 0,
            publisher_id=rng.choice([1, 2, 0, MAX_LONG]),
            company_id=rng.choice([500, 500, 501, 0, None, 600 + int(day[-2:])]),
            campaign_id=rng.choice([10, 10, 0]),
            bid_set=rng.choice([None, 1.0, 0.5]),
            spend_hour=rng.choice([None, 1.0, 1.0, 2.5, -1.0, 0.0]),
            sources=rng.choice(["Cassandra", "Cassandra", "", "édité"]),
            last_updated_time=rng.choice(
                [None, at("2025-03-01 00:00:00"), at("2025-03-10 10:20:30.5")]
            ),
            **{name: rng.choice(counts) for name in schemas.FACT_COUNTS},
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_edge_case_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(-20, 400), 120):
        offset = timedelta(
            seconds=rng.choice(_GAPS), microseconds=rng.choice([0, 0, 1])
        )
        row = {
            "change_id": change_id,
            "changed_at": at(rng.choice(_START_TIMES)) + offset,
            "op": rng.choice(
                ["insert", "update", "update", "update", "delete", "DELETE", "truncate"]
            ),
            "job_id": rng.choice([1, 1, 1, 2, 0, 999, MAX_LONG, 50 + change_id % 7]),
            "company_id": rng.choice([500, 500, 501, None]),
            "group_id": rng.choice([100, 100, 100, None]),
            "campaign_id": 10,
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_edge_case_feed(rng: random.Random) -> list[dict]:
    lines = [
        None,
        "",
        ",,,,,",
        "1,2,click,3,4",
        "1,2,click,3,4,5,6",
        "1;2;click;3;4;5",
        "1,2,click,3,4,5\n",
    ]
    lines += [
        f"{bid},10,click,100,1,7"
        for bid in ("", "0", "1.50", "007", "1.", ".5", "-1", "nan", "1e3", " 1", "１")
    ]
    lines += [
        f"1,10,{kind},100,2,7"
        for kind in ("conversion", "qualified", "unqualified", "Click", "", "a\nb")
    ]
    lines += [
        f"2.5,,click,,{job},"
        for job in ("", "0", "9" * 18, "9" * 19, "1.0", "-1", "+1")
    ]
    timestamps = [
        at(text)
        for text in (
            *_START_TIMES,
            "2025-03-31 23:59:59.999999",
            "1969-12-31 23:59:59.5",
        )
    ]
    feed_ids = [0, -1, MAX_LONG, -MAX_LONG - 1, 2**48, 2**62, *range(1, 200)]
    rows = [
        {"feed_id": n, "occurred_at": rng.choice(timestamps), "line": rng.choice(lines)}
        for n in feed_ids
    ]
    rows.append(
        {
            "feed_id": 500,
            "occurred_at": at("1500-01-01 00:00:00"),
            "line": "1,10,click,100,1,7",
        }
    )
    return rows + rng.sample(rows, 40)


def _generate_edge_case_reviews(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    event_ids = [row["create_time"] for row in log_rows[::5]]
    reviews = [
        {
            "review_id": review_id,
            "click_id": click_id and rng.choice([click_id, click_id.upper()]),
            "verdict": rng.choice(
                ["valid", "valid", "invalid", "Invalid", "unsure", None]
            ),
            "reviewed_at": at(rng.choice(["2025-04-01", "2025-04-02"])),
        }
        for review_id, click_id in enumerate(
            rng.choices(event_ids, k=2 * len(event_ids))
        )
    ]
    return reviews + reviews[:20]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small version of every input table, covering the edge cases allowed in its data."""
    rng = random.Random(seed)
    jobs = [
        (1, 500, 100, 10),
        (2, 500, None, 11),
        (3, None, 100, None),
        (0, 502, 0, 0),
        (-5, 500, -1, 10),
    ]
    jobs += [
        (MAX_LONG, 501, 100, 10),
        (4, 500, 100, 10),
        (8, 503, 101, 12),
        (-MAX_LONG - 1, None, None, None),
    ]
    publishers = [
        (1, "Zeta"),
        (1, "Älpha"),
        (1, None),
        (1, "Zeta"),
        (2, None),
        (None, "Nobody"),
        (44, "Idle"),
    ]
    timestamps = [
        None,
        GREGORIAN_START,
        GREGORIAN_START - timedelta(microseconds=1),
        at("5237-01-01 00:00:00"),
    ]
    timestamps += [at("1969-12-31 23:59:59.999999"), at("2025-03-09 02:30:00.000001")]
    log_rows = _generate_edge_case_log(rng)
    budgets = {10: 30.0, 11: 0.0, 0: math.nan, 12: -1.0, 99: None}
    return {
        "tracking": log_rows,
        "warehouse_facts": _generate_edge_case_facts(rng),
        "job_changes": _generate_edge_case_changes(rng),
        "tracking_feed": _generate_edge_case_feed(rng),
        "job": [dict(zip(schemas.JOB.names, job)) for job in jobs],
        "master_publisher": [
            dict(zip(schemas.PUBLISHER.names, publisher)) for publisher in publishers
        ],
        "events": [
            {"event_id": n, "ts": ts}
            for n in (0, 0, -1, 2**48 + 5, MAX_LONG)
            for ts in timestamps
        ],
        "campaign_budget": [
            {"campaign_id": key, "weekly_budget": budget}
            for key, budget in budgets.items()
        ],
        "click_reviews": _generate_edge_case_reviews(rng, log_rows),
    }
