"""Skew-resistant window operations and lookup joins for data with hot keys.

A window partitioned by key sends all of that key's rows to one task. These functions split each
key's rows into blocks, usually days, process the blocks in parallel, and run the per-key window over
just one summary row per block. Callers pre-aggregate rows to whole seconds so that block size stays
bounded even when an event has millions of duplicates.

Keys and blocks must be non-null, and block values must be non-decreasing in row order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hiretally.sources.scratch import materialize

# At this row count, a table with a few numeric columns uses tens of megabytes per executor.
BROADCAST_ROWS = 500_000

_BLOCKS_PER_LOG_UNIT = 256


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a derived lookup table that has one or a few narrow rows per key.

    The table is materialized first. If small, it is broadcast to avoid shuffling ``rows``. Otherwise
    both sides get a fresh shuffle, which Spark's skew join optimization needs to split a hot key.
    """
    table = materialize(table)
    return rows.join(broadcast_if_small(table, table.count()), on, how)


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``; leave larger tables to a shuffle join."""
    return F.broadcast(table) if row_count <= BROADCAST_ROWS else table


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _blockwise_prefix_scan(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Add the running aggregate within each block as ``name``, and that of all earlier blocks as ``_carried``."""
    rows = rows.withColumn("_block", block)
    apply_frame = _frame_through_current_row if inclusive else _frame_before_current_row
    block_window = apply_frame(Window.partitionBy(*keys, "_block").orderBy(*order))
    cross_block_window = _frame_before_current_row(
        Window.partitionBy(*keys).orderBy("_block")
    )
    block_prefixes = (
        rows.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(cross_block_window))
        .filter("_carried IS NOT NULL")
    )
    local_scan = rows.withColumn(name, agg_func(value).over(block_window))
    return local_scan.join(block_prefixes, [*keys, "_block"], "left").drop("_block")


def running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, ignoring nulls.

    If ``value`` is a struct whose first field is a time, this picks the latest one and acts as an as-of join.
    """
    scanned = _blockwise_prefix_scan(
        rows, name, F.max, value, keys, block, order, inclusive
    )
    return scanned.withColumn(name, F.greatest(name, "_carried")).drop("_carried")


def number_rows(
    rows: DataFrame,
    name: str,
    unique_column: str,
    row_count: int,
    block_rows: int = 10_000,
) -> DataFrame:
    """Assign zero-based row numbers in a deterministic order based on ``unique_column``."""
    block = F.pmod(F.xxhash64(unique_column), F.lit(row_count // block_rows + 1))
    if row_count < block_rows:
        # All rows fit in a single block, so no cross-block offset is needed.
        return rows.withColumn(
            name,
            F.row_number().over(Window.partitionBy(block).orderBy(unique_column)) - 1,
        )
    scanned = _blockwise_prefix_scan(
        rows, name, F.sum, F.lit(1), [], block, [unique_column], inclusive=True
    )
    return scanned.withColumn(name, F.expr(f"{name} + coalesce(_carried, 0) - 1")).drop(
        "_carried"
    )


def number_runs(
    rows: DataFrame,
    value: str,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    counted: Callable[[Column], Column] = Column.isNotNull,
) -> DataFrame:
    """Number runs of consecutive rows with the same ``value`` (gaps and islands). Values must be non-null.

    Adds ``previous``, the preceding row's value, and ``run``, the cumulative count of run starts.
    Only runs whose value satisfies the ``counted`` predicate increment ``run``.
    """

    def flag_run_start(value_column: str, previous_value: Column) -> Column:
        return (
            counted(F.col(value_column))
            & ~previous_value.eqNullSafe(F.col(value_column))
        ).cast("bigint")

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    previous = F.col("previous")
    local_runs = (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": F.lag(value).over(block_window),
                "_ends": F.lead(value).over(block_window).isNull(),
            }
        )
        .withColumn(
            "_begins",
            F.when(previous.isNull(), 0).otherwise(flag_run_start(value, previous)),
        )
        .withColumn(
            "_inner", F.sum("_begins").over(_frame_through_current_row(block_window))
        )
    )
    # A block's first row starts a run only if the previous block ended with a different value.
    block_offsets = (
        local_runs.groupBy(*keys, "_block")
        .agg(
            F.max(F.when(previous.isNull(), F.col(value))).alias("_first"),
            F.max(F.when(F.col("_ends"), F.col(value))).alias("_last"),
            F.sum("_begins").alias("_inner"),
        )
        .withColumn("_before", F.lag("_last").over(cross_block_window))
        .withColumn(
            "_runs", flag_run_start("_first", F.col("_before")) + F.col("_inner")
        )
        .select(
            *keys,
            "_block",
            "_before",
            (F.sum("_runs").over(cross_block_window) - F.col("_inner")).alias(
                "_offset"
            ),
        )
    )
    return (
        local_runs.join(block_offsets, [*keys, "_block"])
        .withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "run": F.expr("_offset + _inner"),
            }
        )
        .select(*rows.columns, "previous", "run")
    )


def match_ordered_events(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    first: Column,
    then: Column,
    **max_columns: Column,
) -> DataFrame:
    """Find each key's earliest ``first`` (``first_at``) and the earliest ``then`` at or after it (``then_at``).

    Both inputs are whole seconds or null, so a daily block collects at most 86,400 values and no
    pre-aggregation is needed. Each entry in ``max_columns`` adds a column with its maximum per key.
    """
    block_summaries = (
        rows.groupBy(*keys, block.alias("_block"))
        .agg(
            F.min(first).alias("_first"),
            F.collect_set(then).alias("_seconds"),
            *(F.max(value).alias(name) for name, value in max_columns.items()),
        )
        .selectExpr(
            *keys,
            *max_columns,
            "_first",
            "array_min(_seconds) AS _earliest",
            "array_min(filter(_seconds, second -> second >= _first)) AS _following",
        )
        .withColumn("first_at", F.min("_first").over(Window.partitionBy(*keys)))
    )
    return block_summaries.groupBy(*keys, "first_at").agg(
        F.expr("min(if(_earliest >= first_at, _earliest, _following))").alias(
            "then_at"
        ),
        *(F.max(name).alias(name) for name in max_columns),
    )


def exact_median(counts: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Compute the exact median per key from a frequency table of non-null ``value`` and ``count``.

    Spark's built-in median holds all of a key's distinct values in one task. This groups values into
    narrow log-scale blocks and sorts only the one or two blocks that contain the middle values.
    """
    counts = counts.withColumn(
        "_block",
        F.expr(
            f"floor(signum({value}) * log1p(abs({value})) * {_BLOCKS_PER_LOG_UNIT})"
        ),
    )
    cross_block_window = Window.partitionBy(key).orderBy("_block")
    # _lower and _upper are the ranks of the two middle values; they are equal when the count is odd.
    median_blocks = (
        counts.groupBy(key, "_block")
        .agg(F.sum("count").alias("_size"))
        .select(
            "*",
            (F.sum("_size").over(cross_block_window) - F.col("_size")).alias("_before"),
            F.sum("_size").over(Window.partitionBy(key)).alias("_all"),
        )
        .selectExpr("*", "(_all + 1) DIV 2 AS _lower", "_all DIV 2 + 1 AS _upper")
        .filter("_before < _upper AND _before + _size >= _lower")
    )
    rank = F.col("_before") + F.sum("count").over(
        Window.partitionBy(key, "_block").orderBy(value)
    )
    return (
        counts.join(median_blocks, [key, "_block"])
        .withColumn("_rank", rank)
        .groupBy(key)
        .agg(
            F.expr(
                f"min(if(_rank >= _lower, {value}, NULL)) / 2 + min(if(_rank >= _upper, {value}, NULL)) / 2"
            ).alias(name)
        )
    )
