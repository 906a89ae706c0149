"""Tests for log ingestion, validation and archiving, and for the stored job table. Malformed rows are synthetic."""

import re
import uuid
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from hiretally.plans.loading import ingest_tracking
from hiretally.schemas import FEED, JOB_CHANGES, TRACKING
from hiretally.sources.tables import parquet
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import GREGORIAN_START, format_timestamp, at

VALID_LINE = re.compile(
    r"([0-9]+(?:\.[0-9]+)?)?,([0-9]{1,18})?,([^,]+)?" + r",([0-9]{1,18})?" * 3
)


def expected_receipt(row):
    match = VALID_LINE.fullmatch(row["line"] or "")
    if not match or row["occurred_at"] < GREGORIAN_START:
        return (row["feed_id"], False, *[None] * 7)
    field_types = (float, int, str, int, int, int)
    bid, campaign, kind, group, job, publisher = (
        text and cast(text) for cast, text in zip(field_types, match.groups())
    )
    return (
        row["feed_id"],
        True,
        format_timestamp(row["occurred_at"]),
        job,
        kind,
        bid,
        campaign,
        group,
        publisher,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_ingest_matches_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed_by_id = {
        row["feed_id"]: row
        for row in pq.read_table(f"{data_dir}/tracking_feed.parquet").to_pylist()
    }
    receipts_df = ingest_tracking(spark, data_dir)
    assert_rows_equal(
        receipts_df.drop("create_time"), map(expected_receipt, feed_by_id.values())
    )

    feed_id_by_event_id = dict(
        collect_rows(receipts_df.filter("accepted").select("create_time", "feed_id"))
    )
    assert len(feed_id_by_event_id) == receipts_df.filter("accepted").count()
    for event_id, feed_id in feed_id_by_event_id.items():
        assert (
            GREGORIAN_START + timedelta(microseconds=uuid.UUID(event_id).time // 10)
            == feed_by_id[feed_id]["occurred_at"]
        )
