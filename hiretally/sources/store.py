"""The output store interface: a set of tables with atomic multi-table commits.

A load must persist its rows and its progress atomically. Otherwise a failure between the two would
lose or double-count events. A job therefore describes its changes and passes them to
``Store.commit``, along with ``notes``, the commit metadata that records its progress.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partitions are identified by their value as a string, such as "2025-03-10"; None is the null partition.
# A slice (sub-partition) appends the value of the table's slice_by column, such as "2025-03-10/7" for an hour.
Partitions = Collection[str | None]
Result = TypeVar("Result")


def whole_partition(name: str | None) -> str | None:
    """Return the partition name with any slice suffix removed."""
    return name and name.partition("/")[0]


class ConcurrentCommit(RuntimeError):
    """Raised when another writer committed first. Nothing was changed; refresh the store and retry."""


@dataclass(frozen=True)
class UpsertKey:
    """An upsert key and its merge rules. ``columns`` must include the columns that partition the table.

    The ``added`` columns are summed, and the ``derived`` columns are recomputed from them with SQL expressions.
    All other columns come from the row with the greatest ``latest_by``, with ties going to the most recent
    upsert. Merged rows that fail the SQL predicate ``keep`` are deleted.
    """

    columns: tuple[str, ...]
    added: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)
    latest_by: tuple[str, ...] = ()
    keep: str = "true"

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` to one row per key. Its ``revision`` column must increase with each upsert."""
        handled_cols = {
            *self.columns,
            *self.added,
            *self.derived,
            *self.latest_by,
            "revision",
        }
        latest = F.max(
            F.struct(
                *self.latest_by,
                "revision",
                *(name for name in df.columns if name not in handled_cols),
            )
        )
        merged_df = df.groupBy(*self.columns).agg(
            latest.alias("latest"), *(F.sum(n).alias(n) for n in self.added)
        )
        derived_exprs = {name: F.expr(sql) for name, sql in self.derived.items()}
        return (
            merged_df.select("*", "latest.*")
            .withColumns(derived_exprs)
            .filter(self.keep)
        )


@dataclass(frozen=True)
class Table:
    """A stored table's definition. ``partition_by`` must be a low-cardinality column, such as a date.

    With ``regroup``, rows are repartitioned by that column before writing, so each partition gets a
    few large files. The shuffle is not worthwhile for a column with only two or three values.

    ``slice_by`` is a non-null integer column, such as the hour, that divides partitions into slices. Slices
    can be read and replaced independently, so a small batch need not touch whole days.

    A partitioned table with a ``key`` supports upserts. Its partition column must never be null.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    regroup: bool = True
    slice_by: str | None = None
    key: UpsertKey | None = None

    def append(self, df: DataFrame) -> "Change":
        return Change(self, df, replaces=())

    def replace(self, df: DataFrame, partitions: Partitions) -> "Change":
        """Return a change that deletes the existing rows in ``partitions`` and appends ``df``."""
        return Change(self, df, replaces=tuple(partitions))

    def overwrite(self, df: DataFrame) -> "Change":
        return Change(self, df, replaces=None)

    def upsert(self, df: DataFrame) -> "Change":
        """Return a change that upserts ``df``, which must be unique by key. Other rows are not rewritten."""
        return Change(self, df, replaces=(), by_key=True)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partitions in ``df``."""
        distinct_df = df.select(self.partition_by).distinct()
        return [
            value
            for (value,) in distinct_df.select(
                F.col(self.partition_by).cast("string")
            ).collect()
        ]

    def slices_of(self, df: DataFrame) -> list[str]:
        """Return the distinct slices in ``df``."""
        distinct_df = df.select(self.partition_by, self.slice_by).distinct()
        return [
            name
            for (name,) in distinct_df.select(
                F.concat_ws("/", *distinct_df.columns)
            ).collect()
        ]

    def by_partition(
        self, partitions: Partitions
    ) -> dict[str | None, list[int] | None]:
        """Map each partition to its requested slices, or to None if the whole partition is requested."""
        slices_by_partition: dict[str | None, list[int] | None] = {}
        for name in partitions:
            partition = whole_partition(name)
            if partition == name:
                slices_by_partition[partition] = None
            elif (slices := slices_by_partition.setdefault(partition, [])) is not None:
                slices.append(int(name.partition("/")[2]))
        return slices_by_partition

    def in_partitions(self, partitions: Partitions) -> Column:
        """Return a predicate that matches rows in the given partitions and slices."""
        partition_col = F.col(self.partition_by)
        requested = self.by_partition(partitions)
        in_partition = partition_col.isin(
            [value for value in requested if value is not None]
        )
        in_partition = (
            in_partition | partition_col.isNull() if None in requested else in_partition
        )
        if not any(requested.values()):
            return in_partition
        slices = [name for name in partitions if name != whole_partition(name)]
        in_slice = F.concat_ws("/", self.partition_by, self.slice_by).isin(slices)
        if None in requested.values():
            return in_partition & (
                in_slice
                | self.in_partitions(
                    [value for value in requested if requested[value] is None]
                )
            )
        # The plain IN filter can be pushed down, letting the Parquet reader skip row groups.
        return (
            in_partition
            & F.col(self.slice_by).isin(sorted(set().union(*requested.values())))
            & in_slice
        )


@dataclass(frozen=True)
class Change:
    """Rows to write to a table and the partitions they replace. ``replaces=None`` overwrites the whole table."""

    table: Table
    rows: DataFrame
    replaces: tuple[str | None, ...] | None
    check: Callable[[DataFrame], None] | None = None
    by_key: bool = False
    name: str | None = None

    def named(self, name: str) -> "Change":
        """Return a named copy, which lets a store resume an interrupted write with the same name."""
        return replace(self, name=name)

    def checked(self, check: Callable[[DataFrame], None]) -> "Change":
        """Return a copy that validates the written rows with ``check``. If it raises, nothing is committed."""
        return replace(self, check=check)


class Store(ABC):
    """A set of tables with atomic commits, supporting one writer at a time.

    ``version`` is the number of commits. ``notes`` holds the metadata accumulated by those commits, such
    as watermarks and batch IDs. A ``finite_only`` store cannot hold infinite sums.
    """

    spark: SparkSession
    version: int
    notes: dict[str, Any]
    finite_only = False

    @abstractmethod
    def refresh(self) -> None:
        """Load any commits made by other writers since this store was opened."""

    @abstractmethod
    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written reads as empty."""

    @abstractmethod
    def _apply(self, changes: Collection[Change], notes: Mapping[str, Any]) -> None:
        """Persist the changes and the full commit metadata as ``version + 1``."""

    def commit(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically apply the changes, at most one per table, and record ``notes``."""
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("a commit takes at most one change per table")
        merged_notes = {**self.notes, **(notes or {})}
        self._apply(changes, merged_notes)
        self.version, self.notes = self.version + 1, merged_notes

    def partitions(self, table: Table) -> list[str | None]:
        """Return the table's non-empty partitions."""
        return table.partitions_of(self.read(table))

    def changed_since(self, table: Table, version: int) -> list[str | None]:
        """Return the partitions that may have received rows after ``version``, or all if the store cannot tell."""
        return self.partitions(table) if self.version > version else []

    def at_one_commit(self, read_fn: Callable[[], Result]) -> Result:
        """Run ``read_fn`` against a consistent snapshot. It must finish all reads before returning."""
        self.refresh()
        return read_fn()

    def is_empty(self, table: Table) -> bool:
        return self.read(table).isEmpty()

    def greatest(self, table: Table, column: str) -> DataFrame:
        """Return a single-row DataFrame with the column's maximum value."""
        return self.read(table).agg(F.max(column).alias(column))

    def has_load(self, writer_id: str, load_id: int) -> bool:
        """Return whether the load is already committed. Load IDs must increase monotonically per writer."""
        return load_id <= self.notes.get("loads", {}).get(writer_id, -1)

    def load_note(self, writer_id: str, load_id: int) -> dict[str, Any]:
        """Return the commit metadata that marks the load as committed for ``has_load``."""
        return {"loads": {**self.notes.get("loads", {}), writer_id: load_id}}

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in table.schema
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)
