"""Test helpers for simulating a crash at a chosen commit and recording what a job reads."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from hiretally.sources.store import Store


@contextmanager
def stopped_at(store: Store, commit: int = 1, after: bool = False) -> Iterator[Store]:
    """Inject a failure just before (or just ``after``) the n-th commit to ``store``, and expect the block to raise it."""
    original_commit = store.commit
    failure_version = store.version + commit

    def failing_commit(*changes, **kwargs):
        if store.version + 1 < failure_version or after:
            original_commit(*changes, **kwargs)
            if store.version < failure_version:
                return
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(store, "commit", failing_commit)
        yield store


@contextmanager
def watching(store: Store) -> Iterator[dict[str, list]]:
    """Record the sorted partitions of each read in the block, keyed by table name; None means a full table read."""
    reads, original_read = {}, store.read

    def recording_read(table, partitions=None):
        reads.setdefault(table.name, []).append(partitions and sorted(partitions))
        return original_read(table, partitions)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "read", recording_read)
        yield reads


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting how many Spark computes across all scans."""
    row_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_count
