"""Warehouse table definitions and the watermark that tracks incremental loads from the event log."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import is_valid_timestamp, parse_epoch_seconds
from hiretally.functions.measures import has_infinite_bid
from hiretally.operators.events import (
    filter_since_watermark,
    filter_invalid_ids,
    project_tracking,
)
from hiretally.operators.marks import warehouse_high_water
from hiretally.schemas import (
    FACT_KEY,
    FACT_MEASURES,
    STORED_FACTS,
    STRING,
    TRACKING,
    struct,
)
from hiretally.sources.store import Change, UpsertKey, Store, Table

FACTS = Table(
    "facts",
    STORED_FACTS,
    partition_by="dates",
    slice_by="hours",
    key=UpsertKey(
        FACT_KEY,
        FACT_MEASURES,
        {"bid_set": "try_divide(spend_hour, clicks)"},
        latest_by=("last_updated_time",),
    ),
)
INFINITE_BIDS = Table("infinite_bids", TRACKING)
QUARANTINE = Table(
    "quarantine", struct(TRACKING, reason=STRING), partition_by="reason", regroup=False
)
LOADED_ROWS = Table(
    "taken_rows", struct(TRACKING, kind=STRING), partition_by="kind", regroup=False
)


class LoadRefused(ValueError):
    """Raised when a load fails a precondition. Nothing has been written."""


class InvalidEventIdsError(LoadRefused):
    """Raised when a strict load encounters rows without a valid id."""


def build_quarantine_rows(log: DataFrame) -> DataFrame:
    """Return the events without a valid id as quarantine rows."""
    return project_tracking(filter_invalid_ids(log)).withColumn(
        "reason", F.lit("invalid_id")
    )


def build_quarantine_overwrite(log: DataFrame) -> Change:
    """Return a change that overwrites the ``invalid_id`` quarantine partition, for jobs that read the full log."""
    return QUARANTINE.replace(build_quarantine_rows(log), ["invalid_id"])


def with_last_updated_time(facts: DataFrame, mark: str) -> DataFrame:
    """Set ``last_updated_time`` to the load's watermark."""
    with_watermark = facts.withColumn("last_updated_time", F.lit(mark))
    return with_watermark.withColumn(
        "last_updated_time",
        F.timestamp_seconds(parse_epoch_seconds("last_updated_time")),
    )


def normalize_nan_bids(store: Store, log: DataFrame) -> DataFrame:
    """Replace NaN bids with null for finite-only stores, matching the rows read back from a database."""
    return (
        log.withColumn("bid", F.nanvl("bid", F.lit(None))) if store.finite_only else log
    )


def zero_infinite_bids(store: Store, log: DataFrame) -> DataFrame:
    """Null out infinite bids for finite-only stores, so that they count as 0 in aggregates."""
    return (
        log.withColumn("bid", F.when(~has_infinite_bid(), F.col("bid")))
        if store.finite_only
        else log
    )


def infinite_bids(store: Store, loaded_rows: DataFrame) -> list[Change]:
    """Return the change, if the store needs one, that records the rows affected by ``zero_infinite_bids``."""
    return (
        [INFINITE_BIDS.append(loaded_rows.filter(has_infinite_bid()))]
        if store.finite_only
        else []
    )


@dataclass(frozen=True)
class Backlog:
    """The maximum ``ts`` and the maximum valid ``ts`` in a slice of the log."""

    greatest: str | None
    greatest_real: str | None

    @staticmethod
    def aggregates() -> list[Column]:
        return [
            F.max("ts").alias("greatest"),
            F.max(F.when(is_valid_timestamp("ts"), F.col("ts"))).alias("greatest_real"),
        ]

    @classmethod
    def of(cls, log: DataFrame) -> "Backlog":
        return cls(*log.agg(*cls.aggregates()).first())

    def is_ahead_of(self, mark: "Mark") -> bool:
        return (self.greatest or "") > mark.time


@dataclass(frozen=True)
class Mark:
    """The load watermark: the maximum valid ``ts`` that has been loaded.

    Loads compare ``ts`` as a string. The watermark alone cannot tell whether a row is loaded if its ``ts``
    equals the watermark, or is a malformed value that sorts above it, such as ``undefined``. Loads therefore
    record such rows in ``LOADED_ROWS``, in the same commit as their facts, and the next load excludes them.

    A watermark derived from imported facts is not ``tracked``: the rows loaded in its own second are unknown.
    """

    time: str
    tracked: bool = False

    @classmethod
    def of(cls, store: Store) -> "Mark":
        """Return the last commit's watermark, or derive it from the facts if they were populated externally."""
        if saved_mark := store.notes.get("mark"):
            return cls(saved_mark["time"], saved_mark.get("tracked", False))
        latest = store.greatest(FACTS, "last_updated_time")
        return cls(warehouse_high_water(latest).first().warehouse_mark)

    def notes(self) -> dict[str, Any]:
        return {"mark": asdict(self)}

    def advanced(self, backlog: Backlog) -> "Mark":
        """Return the watermark after ``backlog`` has been loaded."""
        return (
            Mark(backlog.greatest_real, True)
            if (backlog.greatest_real or "") > self.time
            else self
        )

    def taken(self, store: Store) -> DataFrame:
        """Return the rows at or above this watermark that are recorded as loaded."""
        return project_tracking(
            filter_since_watermark(store.read(LOADED_ROWS), self.time)
        )

    def untaken(self, store: Store, log: DataFrame) -> DataFrame:
        """Return the log rows at or above this watermark that are not yet loaded. Duplicates count individually."""
        rows = normalize_nan_bids(
            store, project_tracking(filter_since_watermark(log, self.time))
        )
        if store.is_empty(LOADED_ROWS):
            return rows
        # Shuffle only the few boundary and malformed rows, which the watermark alone cannot classify.
        is_definitely_new = (F.col("ts") > self.time) & is_valid_timestamp("ts")
        return rows.filter(is_definitely_new).union(
            rows.filter(~is_definitely_new).exceptAll(self.taken(store))
        )

    def remembered(self, rows: DataFrame) -> DataFrame:
        """Return the loaded rows that this watermark cannot classify, in the ``LOADED_ROWS`` schema."""
        kind = F.when(F.col("ts") == self.time, "boundary").otherwise("malformed")
        return project_tracking(filter_since_watermark(rows, self.time)).withColumn(
            "kind", kind
        )

    def taking(self, rows: DataFrame, new_mark: "Mark") -> Change:
        """Return the ``LOADED_ROWS`` change for a load of ``rows`` that advances this watermark to ``new_mark``."""
        return LOADED_ROWS.replace(
            new_mark.remembered(rows), ["boundary"] if new_mark.time > self.time else []
        )


def import_facts(store: Store, facts: DataFrame) -> None:
    """Initialize an empty store with the unmodified fact rows of an existing warehouse."""
    if store.version:
        raise LoadRefused("facts can be imported only into a new store")
    store.commit(FACTS.append(facts))


def append_facts(store: Store, facts: DataFrame, writer: str, number: int) -> bool:
    """Idempotently append final fact rows as load ``number`` of ``writer``. Return False if already committed.

    The rows are computed once and become visible atomically, regardless of row count. In a database,
    retrying an interrupted load resumes with the missing chunks.
    """
    if store.has_load(writer, number):
        return False
    store.commit(
        FACTS.append(facts).named(f"{writer}/{number}"),
        notes=store.load_note(writer, number),
    )
    return True
