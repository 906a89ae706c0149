"""A versioned table store backed by Parquet folders.

Spark's overwrite mode deletes the old files before the new ones are in place, so a crash can lose rows.
Here every write goes to a new folder, and a commit manifest then lists the active folders::

    facts/write=v3-5f1c.../dates=2025-03-10/part-....parquet
    _commits/3.json

Nothing is ever deleted, so DataFrames that were read earlier stay valid.

Two rules keep a commit's cost roughly proportional to the data it changes. When a partition accumulates
eight folders of one generation, the commit compacts them into one folder of the next generation, so the
manifest grows only logarithmically with the number of commits. And when slices (sub-partitions) of a
large partition are replaced, each slice gets its own folder.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hiretally.sources.files import Folder
from hiretally.sources.overlay import MergeOnReadStore
from hiretally.sources.scratch import new_scratch_path
from hiretally.sources.store import (
    Change,
    ConcurrentCommit,
    Partitions,
    Table,
    whole_partition,
)
from hiretally.sources.tables import conform_to_schema

MERGED_FOLDERS = 8
# Below this size, rewriting a partition is cheaper than keeping one folder per slice.
SLICED_BYTES = 32 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition(folder: str) -> str | None:
    """Return the partition or slice stored in a folder, or an empty string for an unpartitioned table."""
    name = "/".join(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
    return None if name == _NULL_PARTITION else name


def _is_slice(folder: str) -> bool:
    return folder.count("/") == 2


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=v").partition("-")[0])


def _parse_generation(folder: str) -> int:
    """Return the number of times a folder's rows have been compacted."""
    return int(folder.partition("/")[0].partition("-g")[2] or 0)


class FolderStore(MergeOnReadStore):
    """A Parquet store rooted at ``path``, opened at its latest commit."""

    def __init__(
        self, spark: SparkSession, path: str, sliced_bytes: int = SLICED_BYTES
    ):
        self.spark = spark
        self._sliced_bytes = sliced_bytes
        self.root = Folder(spark, path)
        self.version = 0
        self.notes = {}
        self._folders = {}
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "FolderStore":
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def _commit(self, version: int) -> dict[str, Any]:
        return json.loads(self.root.read_text(f"_commits/{version}.json"))

    def refresh(self) -> None:
        # Versions are contiguous, so an exponential search finds the latest without listing the whole commit log.
        version, step = self.version, 1
        while step:
            if self.root.exists(f"_commits/{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.version:
            manifest = self._commit(version)
            self.version, self.notes, self._folders = (
                version,
                manifest["notes"],
                manifest["folders"],
            )

    def folders(self, table: Table) -> list[str]:
        """Return a table's active folders, relative to the table root."""
        return list(self._folders.get(table.name, []))

    def unused_folders(self, table: Table, keep_commits: int) -> list[str]:
        """Return the paths not referenced by the last ``keep_commits`` commits, for a retention job to delete.

        Folders written for the next commit are excluded, since that commit may be in progress.
        """
        if not self.root.exists(table.name):
            return []
        retained_versions = range(max(self.version - keep_commits, 0) + 1, self.version)
        referenced = set(self.folders(table)).union(
            *(self._commit(v)["folders"].get(table.name, []) for v in retained_versions)
        )
        referenced_writes = {folder.partition("/")[0] for folder in referenced}
        unused = []
        for write_folder in self.root.children(table.name):
            if write_folder in referenced_writes and table.partition_by:
                unused += [
                    folder
                    for folder in self._partition_folders(table, write_folder)
                    if folder not in referenced
                ]
            elif (
                write_folder not in referenced_writes
                and _parse_version(write_folder) <= self.version
            ):
                unused.append(write_folder)
        return [f"{self.root.path}/{table.name}/{folder}" for folder in unused]

    def _partition_folders(self, table: Table, write_folder: str) -> list[str]:
        folders = [
            f"{write_folder}/{child}"
            for child in self.root.children(f"{table.name}/{write_folder}")
        ]
        if "-sliced" not in write_folder:
            return folders
        return [
            f"{folder}/{child}"
            for folder in folders
            for child in self.root.children(f"{table.name}/{folder}")
        ]

    def partitions(self, table: Table) -> list[str | None]:
        return self.changed_since(table, 0)

    def changed_since(self, table: Table, version: int) -> list[str | None]:
        return list(
            {
                whole_partition(_parse_partition(f))
                for f in self.folders(table)
                if _parse_version(f) > version
            }
        )

    def _folders_in(self, table: Table, partitions: Partitions) -> list[str]:
        """Return the folders containing these partitions and slices. They may also contain other rows."""
        requested = set(partitions)
        parents = set(map(whole_partition, partitions))
        parsed = ((folder, _parse_partition(folder)) for folder in self.folders(table))
        return [
            folder
            for folder, name in parsed
            if name in parents
            or name in requested
            or whole_partition(name) in requested
        ]

    def read_written(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        if partitions is None:
            return self.read_folders(table, self.folders(table))
        return self.read_folders(table, self._folders_in(table, partitions)).filter(
            table.in_partitions(partitions)
        )

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given ``folders`` of a table, such as those added by one commit."""
        base_path = f"{self.root.path}/{table.name}"
        paths_by_depth = defaultdict(list)
        for folder in folders:
            paths_by_depth[_is_slice(folder)].append(f"{base_path}/{folder}")
        dfs = [
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*table.schema.names)
            for paths in paths_by_depth.values()
        ]
        return reduce(DataFrame.union, dfs) if dfs else self.empty(table)

    def _write(
        self, table: Table, rows: DataFrame, sliced: bool = False, generation: int = 0
    ) -> list[str]:
        """Write rows to new folders, invisible to readers until committed, and return those folders."""
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex}{'-sliced' * sliced}-g{generation}"
        path = f"{self.root.path}/{table.name}/{folder}"
        if table.partition_by is None:
            (rows.hint("rebalance") if generation else rows).write.parquet(path)
            return [folder]
        partition_cols = (
            [table.partition_by, table.slice_by] if sliced else [table.partition_by]
        )
        if table.regroup or generation:
            # Unlike a repartition, a rebalance splits a skewed partition across many tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if table.slice_by:
            rows = rows.sortWithinPartitions(table.partition_by, table.slice_by)
        rows.write.partitionBy(*partition_cols).parquet(path)
        return self._partition_folders(table, folder)

    def _worth_slicing(self, table: Table, folders: Collection[str]) -> bool:
        partition_sizes: dict[str | None, int] = defaultdict(int)
        for folder in folders:
            if _is_slice(folder):
                return True
            partition_sizes[_parse_partition(folder)] += self.root.size(
                f"{table.name}/{folder}"
            )
        return max(partition_sizes.values(), default=0) >= self._sliced_bytes

    def _changed_folders(self, change: Change) -> list[str]:
        """Write a change and return the table's full folder list with the change applied."""
        table = change.table
        df = conform_to_schema(change.rows, change.table.schema)
        sliced = False
        replaced_folders = set(
            self.folders(table)
            if change.replaces is None
            else self._folders_in(table, change.replaces)
        )
        slices_by_partition = table.by_partition(change.replaces or ())
        if any(slices_by_partition.values()):
            sliced = self._worth_slicing(
                table, self._folders_in(table, slices_by_partition)
            )
            # A whole-partition folder also contains slices that are not being replaced, so rewrite those rows.
            partially_replaced = [
                folder
                for folder in replaced_folders
                if not _is_slice(folder)
                and slices_by_partition[_parse_partition(folder)]
            ]
            df = df.union(
                self.read_folders(table, partially_replaced).filter(
                    ~table.in_partitions(change.replaces)
                )
            )
        new_folders = self._write(table, df, sliced)
        if change.check:
            change.check(self.read_folders(table, new_folders))
        return self._merged(
            table,
            [folder for folder in self.folders(table) if folder not in replaced_folders]
            + new_folders,
        )

    def _merged(self, table: Table, folders: list[str]) -> list[str]:
        """Compact same-generation folders in each partition or slice that has at least ``MERGED_FOLDERS`` of them."""
        groups = defaultdict(list)
        for folder in folders:
            groups[
                _parse_generation(folder), _is_slice(folder), _parse_partition(folder)
            ].append(folder)
        keys_to_compact = [
            key for key, group in groups.items() if len(group) >= MERGED_FOLDERS
        ]
        if not keys_to_compact:
            return folders
        generation, sliced = min(key[:2] for key in keys_to_compact)
        source_folders = {
            folder
            for key in keys_to_compact
            if key[:2] == (generation, sliced)
            for folder in groups[key]
        }
        compacted_folders = self._write(
            table, self.read_folders(table, source_folders), sliced, generation + 1
        )
        return self._merged(
            table,
            [folder for folder in folders if folder not in source_folders]
            + compacted_folders,
        )

    def _apply(self, changes: Collection[Change], notes: Mapping[str, Any]) -> None:
        with ThreadPoolExecutor() as pool:
            in_job_group = inheritable_thread_target(self.spark)
            futures = {
                change.table.name: pool.submit(
                    in_job_group(self._changed_folders), change
                )
                for change in changes
            }
        folders = self._folders | {
            name: future.result() for name, future in futures.items()
        }

        temp_manifest_path = f"_commits/_draft-{uuid.uuid4().hex}"
        self.root.write_text(
            temp_manifest_path, json.dumps({"notes": notes, "folders": folders})
        )
        try:
            self.root.rename(temp_manifest_path, f"_commits/{self.version + 1}.json")
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"version {self.version + 1} exists already"
            ) from error
        self._folders = folders
