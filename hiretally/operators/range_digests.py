"""Checksum-based change detection that handles arbitrarily late data without a full row comparison.

``write_time`` does not indicate when a row becomes visible: clocks are skewed, and a transaction or a
replica can lag for days. A job therefore stores a *digest* of the rows read for each minute of ``write_time``:
a row count and two hash sums. Digests are additive, so minutes roll up into days and a deleted row
contributes a negated digest. They are compared by day, then by minute within the days that differ.
In a high-volume log, late rows affect nearly every minute, so rows in those minutes are compared by hash first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.functions.clock import DAY, MINUTE
from hiretally.operators.hot_keys import broadcast_if_small
from hiretally.operators.sieve import Sieve
from hiretally.schemas import LONG, TIMESTAMP, WRITTEN_LOG, struct
from hiretally.sources.scratch import materialize

DIGEST = struct(write_time=TIMESTAMP, row_count=LONG, time_sum=LONG, row_sum=LONG)
# Maximum time spans pushed down to a source. The closest spans are merged, and Spark filters out the extra rows.
MAX_SPANS = 32

_MODULUS = 1 << 62
_CHECKSUM_COLUMNS = ("time_sum", "row_sum")


def _range_start(width_seconds: int) -> Column:
    """Return ``write_time`` in epoch seconds, rounded down to a multiple of ``width_seconds``."""
    return F.expr(
        f"unix_seconds(write_time) - pmod(unix_seconds(write_time), {width_seconds})"
    )


def _compute_row_digests(log: DataFrame, *key: str) -> DataFrame:
    hashes = F.xxhash64("write_time").alias("time_sum"), _row_hash().alias("row_sum")
    return log.select(
        "write_time", F.lit(1).cast("bigint").alias("row_count"), *hashes, *key
    )


def _row_hash() -> Column:
    # Spark's hash skips nulls, so include null flags to detect a value that moves into a null column.
    return F.xxhash64(*WRITTEN_LOG.names, *map(F.isnull, WRITTEN_LOG.names))


def _aggregate_digests(
    digests: DataFrame,
    width_seconds: int,
    key: Sequence[str] = (),
    sums: Sequence[str] = _CHECKSUM_COLUMNS,
) -> DataFrame:
    checksums = (
        F.expr(f"bigint(pmod(sum(CAST({name} AS DECIMAL(19))), {_MODULUS})) AS {name}")
        for name in sums
    )
    grouped = digests.groupBy(
        F.timestamp_seconds(_range_start(width_seconds)).alias("write_time"), *key
    )
    aggregated = grouped.agg(F.sum("row_count").alias("row_count"), *checksums)
    return aggregated.filter(
        " OR ".join(f"{name} != 0" for name in ("row_count", *sums))
    )


def _subtract_digests(log: DataFrame, known: DataFrame, *key: str) -> DataFrame:
    negated = known.withColumns(
        {name: -F.col(name) for name in ("row_count", *_CHECKSUM_COLUMNS)}
    )
    return _compute_row_digests(log, *key).union(negated.select(*DIGEST.names, *key))


def compute_digest_deltas(log: DataFrame, known: DataFrame, *key: str) -> DataFrame:
    """Return the deltas, per minute and ``key``, to add to the ``known`` digests so that they match ``log``."""
    return _aggregate_digests(_subtract_digests(log, known, *key), MINUTE, key)


@dataclass(frozen=True)
class WriteTimeRanges:
    """A set of ``write_time`` ranges, each ``width`` seconds long, and the coarser ``spans`` that cover them."""

    starts: DataFrame
    width: int
    spans: Sequence[tuple[int, int]]

    def covering(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the spans, using a predicate that can be pushed down to the source."""
        bounds = (
            [F.timestamp_seconds(F.lit(second)) for second in span]
            for span in self.spans
        )
        write_time = F.col("write_time")
        return rows.filter(
            reduce(
                or_,
                ((write_time >= start) & (write_time < end) for start, end in bounds),
            )
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter rows or digests to exactly these ranges."""
        return self.covering(rows).join(
            self.starts, _range_start(self.width) == F.col("range_start"), "left_semi"
        )


def _coalesce_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans into at most ``MAX_SPANS``, preserving only the widest gaps."""
    gap_indices = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_points = [0, *sorted(gap_indices[: MAX_SPANS - 1]), len(spans)]
    return [
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(split_points, split_points[1:])
    ]


def differing_minutes(
    log: DataFrame, known: DataFrame, whole_rows: bool = False
) -> WriteTimeRanges | None:
    """Return the minutes in which ``log`` differs from its ``known`` digests, or None if there are none.

    ``write_time`` must not be null. It is enough to detect inserts and deletes, so only that column is read.
    With ``whole_rows``, all columns are read, which also detects in-place updates. The log is never
    shuffled, and the driver collects one row for each day that differs.
    """
    checksum_columns = _CHECKSUM_COLUMNS if whole_rows else _CHECKSUM_COLUMNS[:1]
    ranges = None
    for width_seconds in (DAY, MINUTE):
        deltas = (
            _subtract_digests(log, known)
            if ranges is None
            else ranges.covering(_subtract_digests(log, known))
        )
        starts = materialize(
            _aggregate_digests(deltas, width_seconds, sums=checksum_columns).select(
                F.unix_seconds("write_time").alias("range_start")
            )
        )
        days = starts.groupBy(F.floor(F.col("range_start") / DAY).alias("day"))
        days = sorted(
            days.agg(
                F.min("range_start"), F.max("range_start") + width_seconds, F.count("*")
            )
            .drop("day")
            .collect()
        )
        if not days:
            return None
        range_count = sum(day[2] for day in days)
        ranges = WriteTimeRanges(
            broadcast_if_small(starts, range_count),
            width_seconds,
            _coalesce_spans([day[:2] for day in days]),
        )
    return ranges


def surplus(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each distinct row whose counts differ, with ``surplus`` as its log count minus its snapshot count."""
    signed_rows = log.withColumn("surplus", F.lit(1)).unionByName(
        snapshot.withColumn("surplus", F.lit(-1))
    )
    return (
        signed_rows.groupBy(*log.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def split_added_and_removed(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``surplus`` into added and removed rows, preserving duplicates."""
    exploded = counted.withColumn(
        "repeat", F.expr("explode(sequence(1L, abs(surplus)))")
    )
    return tuple(
        exploded.filter(condition).drop("surplus", "repeat")
        for condition in ("surplus > 0", "surplus < 0")
    )


def build_diff_bloom_filter(log: DataFrame, snapshot: DataFrame) -> Sieve:
    """Build a Bloom filter that matches the rows whose counts differ between ``log`` and ``snapshot``.

    Only each row's minute and hash are shuffled. As with the digests, a change is missed only if the
    64-bit hashes of rows added and removed in the same minute cancel out.
    """
    hashes = (
        df.select(_range_start(MINUTE).alias("minute"), _row_hash().alias("hash"))
        for df in (log, snapshot)
    )
    return Sieve.of(surplus(*hashes).select("hash"), _row_hash())
