"""Merge-on-read upserts for stores that can only add and replace whole files.

Rewriting a partition for a few changed keys would make a small batch as expensive as the history it
touches. Instead, upserted rows are appended to a regular side table, ``<name>_pending``, and merged by
key with the base rows at read time. Periodic compaction moves them into the base table.
"""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.schemas import LONG, struct
from hiretally.sources.scratch import materialize
from hiretally.sources.store import Change, Partitions, Store, Table, whole_partition
from hiretally.sources.tables import conform_to_schema

# Compact once an hour, assuming one batch every 30 seconds.
UPSERTS_PER_FOLD = 120


def pending_table(table: Table) -> Table:
    """Return the side table of uncompacted upserts, where each row carries its commit version."""
    return replace(
        table,
        name=f"{table.name}_pending",
        schema=struct(table.schema, revision=LONG),
        key=None,
    )


class MergeOnReadStore(Store):
    """A store that merges a table's pending upserts with its base rows at read time."""

    @abstractmethod
    def read_written(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table's own files, without applying pending upserts."""

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        base_df = self.read_written(table, partitions)
        dirty_partitions = (
            set(self.partitions(pending_table(table))) if table.key else set()
        )
        if partitions is not None:
            dirty_partitions &= set(map(whole_partition, partitions))
        if not dirty_partitions:
            return base_df
        pending_df = self.read_written(pending_table(table), partitions)
        keys_df = pending_df.select(
            *(F.col(name).alias(f"pending_{name}") for name in table.key.columns)
        )
        join_cond = [
            F.col(name).eqNullSafe(F.col(f"pending_{name}"))
            for name in table.key.columns
        ]
        dirty_df = base_df.filter(table.in_partitions(dirty_partitions))
        matched_df = dirty_df.join(keys_df, join_cond, "left_semi").withColumn(
            "revision", F.lit(0)
        )
        unchanged_df = base_df.filter(~table.in_partitions(dirty_partitions)).union(
            dirty_df.join(keys_df, join_cond, "left_anti")
        )
        return unchanged_df.union(
            conform_to_schema(
                table.key.merge(matched_df.union(pending_df)), table.schema
            )
        )

    def _as_written(self, change: Change) -> list[Change]:
        """Translate a change into appends and replacements on the base table and its pending table."""
        table = change.table
        pending = pending_table(change.table)
        if not change.by_key:
            drops_pending = (
                table.key and change.replaces != () and self.partitions(pending)
            )
            return (
                [change, Change(pending, self.empty(pending), change.replaces)]
                if drops_pending
                else [change]
            )
        if not (
            existing_partitions := {*self.partitions(table), *self.partitions(pending)}
        ):
            return [table.append(change.rows.filter(table.key.keep))]
        # New partitions have nothing to merge with, so a backlog is written directly to the base table.
        df = materialize(conform_to_schema(change.rows, table.schema))
        in_existing = table.in_partitions(existing_partitions)
        return [
            table.append(df.filter(~in_existing).filter(table.key.keep)),
            pending.append(
                df.filter(in_existing).withColumn("revision", F.lit(self.version + 1))
            ),
        ]

    def commit(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        upserted_tables, counts = [
            change.table for change in changes if change.by_key
        ], self.notes.get("unfolded", {})
        if upserted_tables:
            counts = counts | {
                table.name: counts.get(table.name, 0) + 1 for table in upserted_tables
            }
            notes = {**(notes or {}), "unfolded": counts}
        super().commit(
            *(write for change in changes for write in self._as_written(change)),
            notes=notes,
        )
        for table in upserted_tables:
            if counts[table.name] >= UPSERTS_PER_FOLD:
                self.fold(table)

    def fold(self, table: Table) -> None:
        """Compact the partitions that have pending upserts. Read results are unchanged."""
        dirty_partitions = self.partitions(pending_table(table))
        counts = self.notes.get("unfolded", {})
        self.commit(
            table.replace(self.read(table, dirty_partitions), dirty_partitions),
            notes={"unfolded": counts | {table.name: 0}},
        )
