"""Tests for keyed upserts against both store implementations."""

import random
from datetime import date

import pytest

from hiretally.schemas import DATE, LONG, struct
from hiretally.sources import overlay
from hiretally.sources.overlay import pending_table
from hiretally.sources.store import UpsertKey, Table
from tests.compare import assert_rows_equal
from tests.faults import stopped_at
from tests.tables import create_df

DAYS = MONDAY, TUESDAY, WEDNESDAY = [date(2025, 3, day) for day in (3, 4, 5)]
BALANCES = Table(
    "balances",
    struct(account=LONG, dates=DATE, amount=LONG, label=LONG),
    partition_by="dates",
    key=UpsertKey(("account", "dates"), added=("amount",), keep="amount != 0"),
)


def balances(spark, *rows):
    return create_df(
        spark, [dict(zip(BALANCES.schema.names, row)) for row in rows], BALANCES.schema
    )


def test_compaction_rewrites_only_changed_partitions_and_loses_no_data_if_interrupted(
    spark, store, monkeypatch
):
    monkeypatch.setattr(overlay, "UPSERTS_PER_FOLD", 2)
    store.commit(
        BALANCES.upsert(balances(spark, (1, MONDAY, 1, 0), (1, TUESDAY, 1, 0)))
    )
    initial_folders = set(store.folders(BALANCES))
    with stopped_at(store, commit=2):
        store.commit(BALANCES.upsert(balances(spark, (1, MONDAY, 1, 1))))
    assert set(store.folders(BALANCES)) == initial_folders and store.folders(
        pending_table(BALANCES)
    )

    store.commit(BALANCES.upsert(balances(spark, (1, MONDAY, 1, 2))))
    assert len(
        initial_folders & set(store.folders(BALANCES))
    ) == 1 and not store.folders(pending_table(BALANCES))
    assert_rows_equal(
        store.read_written(BALANCES), [(1, MONDAY, 3, 2), (1, TUESDAY, 1, 0)]
    )
