import uuid
from datetime import UTC, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from hiretally.functions.clock import (
    is_valid_timestamp,
    parse_epoch_seconds,
    format_utc_timestamp,
)
from hiretally.functions.event_ids import (
    extract_epoch_micros,
    extract_serial,
    make_serial_id,
)
from hiretally.operators.events import decode_event_time
from hiretally.schemas import LONG, STRING, struct
from tests.compare import collect_rows
from tests.tables import GREGORIAN_START, create_df

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
GREGORIAN_START_MICROS = (GREGORIAN_START - EPOCH) // timedelta(microseconds=1)


def decode_event_times(spark, event_ids):
    decoded_df = decode_event_time(
        create_df(spark, [{"create_time": event_id} for event_id in event_ids])
    )
    return dict(collect_rows(decoded_df.select("create_time", "event_time")))


def test_decodes_known_ids(spark):
    # All but the first three IDs are deliberately invalid.
    expected = {
        "C232AB00-9414-11EC-B3C8-9F6BDECED846": datetime(2022, 2, 22, 19, 22, 22),
        "13814000-1dd2-11b2-8000-000000000000": datetime(1970, 1, 1),
        "13813fff-1dd2-11b2-8000-000000000000": datetime(
            1969, 12, 31, 23, 59, 59, 999_999
        ),
        "919108f7-52d1-4320-9bac-f847db4148a8": None,
        "13814000-1dd2-11b2-8000-000000000000\n": None,
        "１3814000-1dd2-11b2-8000-000000000000": None,
        "junk": None,
        None: None,
    }
    assert decode_event_times(spark, expected) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 2**60 - 1), min_size=40, max_size=40))
def test_decoding_matches_uuid_module(spark, tick_counts):
    ids = [
        uuid.UUID(
            fields=(t & 0xFFFFFFFF, t >> 32 & 0xFFFF, t >> 48, 0, 0, 1), version=1
        )
        for t in tick_counts
    ]
    expected = {
        str(i): datetime(1582, 10, 15) + timedelta(microseconds=i.time // 10)
        for i in ids
    }
    assert decode_event_times(spark, expected) == expected


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, (2**60 - 1) // 10), st.integers(-(2**63), 2**63 - 1)),
        min_size=40,
    )
)
def test_serial_id_round_trips_timestamp_and_serial(spark, pairs):
    rows = [
        {"micros": GREGORIAN_START_MICROS + elapsed, "serial": serial}
        for elapsed, serial in pairs
    ]
    df = create_df(spark, rows, struct(micros=LONG, serial=LONG)).withColumn(
        "id", make_serial_id("micros", "serial")
    )
    for micros, serial, event_id, *decoded in collect_rows(
        df.select("*", extract_epoch_micros("id"), extract_serial("id"))
    ):
        assert decoded == [micros, serial]
        assert str(uuid.UUID(event_id)) == event_id
        assert uuid.UUID(event_id).version == 1


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "0001-01-01 00:00:00",
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "0000-01-01 00:00:00",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2016-12-31 23:59:60",
    ]
    invalid += [
        "2025-1-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.0",
        " 2025-01-01 00:00:00",
        "",
        None,
    ]
    df = create_df(
        spark, [{"ts": ts} for ts in valid + invalid], struct(ts=STRING)
    ).withColumn("second", parse_epoch_seconds("ts"))
    actual = collect_rows(
        df.select(is_valid_timestamp("ts"), format_utc_timestamp("second"))
    )
    assert actual == [(True, ts) for ts in valid] + [(False, None)] * len(invalid)
