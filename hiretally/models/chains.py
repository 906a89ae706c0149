"""Expected visits in an absorbing Markov chain, by block Gauss-Jordan elimination on the executors.

Expected visits are given by the fundamental matrix, the inverse of ``I - M``, where ``M`` is the transition
matrix. ``I - M`` is split into square blocks, one per DataFrame row, and inverted with one shuffle per
pivot block. No task holds more than four blocks, and all-zero blocks are never created.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.sources.scratch import materialize

# States per block side; a square block of this size takes 8 MB.
BLOCK_STATES = 1_024

_BLOCK_SCHEMA = "i int, j int, cells binary"


def _build_block_matrix(
    transitions: DataFrame, num_blocks: int, block_size: int
) -> DataFrame:
    """Build ``I - M`` as a block matrix. The last block is padded with states that have no transitions."""

    def build_block(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        cells = np.eye(block_size) * (i == j)
        source, target, probability = (
            entries[name].to_numpy() for name in ("source", "target", "chance")
        )
        np.subtract.at(cells, (source % block_size, target % block_size), probability)
        return pa.table(
            {
                "i": pa.array([i], pa.int32()),
                "j": pa.array([j], pa.int32()),
                "cells": [cells.tobytes()],
            }
        )

    diagonal = transitions.sparkSession.range(
        0, num_blocks * block_size, block_size
    ).selectExpr("id AS source", "id AS target", "0D AS chance")
    indexed_entries = transitions.unionByName(diagonal).selectExpr(
        "*", f"int(source DIV {block_size}) AS i", f"int(target DIV {block_size}) AS j"
    )
    return indexed_entries.groupBy("i", "j").applyInArrow(build_block, _BLOCK_SCHEMA)


def _make_block_eliminator(
    pivot: int, block_size: int
) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Return a function that updates block (i, j) from itself and blocks (pivot, pivot), (i, pivot) and (pivot, j)."""

    def eliminate(key: tuple[pa.Scalar, ...], operands: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        blocks = {
            (row["i"], row["j"]): np.frombuffer(row["cells"]).reshape(
                block_size, block_size
            )
            for row in operands.to_pylist()
        }
        # Every state is transient, so a pivot block is never singular.
        cells = np.linalg.inv(blocks[pivot, pivot])
        if j != pivot:
            cells = cells @ blocks[pivot, j]
        if i != pivot:
            cells = (blocks.get((i, j), 0) if j != pivot else 0) - blocks[
                i, pivot
            ] @ cells
        return pa.table(
            {
                "i": pa.array([i], pa.int32()),
                "j": pa.array([j], pa.int32()),
                "cells": [cells.tobytes()],
            }
        )

    return eliminate


def _run_elimination_step(blocks: DataFrame, pivot: int, block_size: int) -> DataFrame:
    """Update each block (i, j) for which (i, pivot) and (pivot, j) exist. Their indices are few enough to collect."""
    pivot_indices = (
        blocks.filter(f"i = {pivot} OR j = {pivot}").select("i", "j").collect()
    )
    rows = [i for i, j in pivot_indices if j == pivot]
    columns = [j for i, j in pivot_indices if i == pivot]
    is_affected = F.col("i").isin(rows) & F.col("j").isin(columns)
    replicated = (
        blocks.filter(is_affected)
        .withColumn(
            "to_i",
            F.explode(F.when(F.col("i") == pivot, F.lit(rows)).otherwise(F.array("i"))),
        )
        .withColumn(
            "to_j",
            F.explode(
                F.when(F.col("j") == pivot, F.lit(columns)).otherwise(F.array("j"))
            ),
        )
    )
    updated = replicated.groupBy("to_i", "to_j").applyInArrow(
        _make_block_eliminator(pivot, block_size), _BLOCK_SCHEMA
    )
    return materialize(blocks.filter(~is_affected).union(updated))


def expected_visits(
    transitions: DataFrame,
    num_states: int,
    start_state: int,
    end_state: int,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Return one row, one column and the diagonal of the fundamental matrix, keyed by ``state``.

    ``from_first`` is the expected visits to the state from ``start_state``, ``to_last`` the expected
    visits to ``end_state`` from the state, and ``stays`` the expected visits to the state from itself.

    ``transitions`` has a ``source``, a ``target`` and a probability, ``chance``; states are numbered from 0.
    A state's remaining probability mass goes to absorption, which must be reachable from every state.
    """
    block_size = min(num_states, block_states)
    num_blocks = math.ceil(num_states / block_size)
    blocks = materialize(_build_block_matrix(transitions, num_blocks, block_size))
    for pivot in range(num_blocks):
        blocks = _run_elimination_step(blocks, pivot, block_size)

    def extract_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            i = row["i"]
            j = row["j"]
            cells = np.frombuffer(row["cells"]).reshape(block_size, block_size)
            slices = {
                "from_first": (
                    i == start_state // block_size,
                    j,
                    cells[start_state % block_size],
                ),
                "to_last": (
                    j == end_state // block_size,
                    i,
                    cells[:, end_state % block_size],
                ),
                "stays": (i == j, i, cells.diagonal()),
            }
            for name, (is_in_block, block_index, values) in slices.items():
                if is_in_block:
                    yield pa.record_batch(
                        {
                            "state": block_index * block_size + np.arange(block_size),
                            "name": [name] * block_size,
                            "value": values.copy(),
                        }
                    )

    vector_names = ["from_first", "to_last", "stays"]
    required_blocks = blocks.filter(
        f"i = j OR i = {start_state // block_size} OR j = {end_state // block_size}"
    )
    entries = required_blocks.mapInArrow(
        extract_vectors, "state bigint, name string, value double"
    ).filter(F.col("state") < num_states)
    return entries.groupBy("state").agg(
        *(
            F.expr(f"sum(if(name = '{name}', value, 0))").alias(name)
            for name in vector_names
        )
    )
