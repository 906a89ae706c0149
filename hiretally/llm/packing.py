"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.llm import bin_search
from hiretally.llm.corpus import stored, select_id_and_text
from hiretally.llm.text_arrays import binary_array, concat_ranges, small_batches
from hiretally.llm.tokenizer import encoder_for, broadcast_tokenizer
from hiretally.llm.workers import ship_package

_PLACEMENT_SCHEMA = (
    "key bigint, length bigint, sequence_id bigint, offset bigint, full boolean"
)
# Stop repacking once a pass eliminates no more than this fraction of the underfull sequences.
_MIN_IMPROVEMENT = 1e-4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, little-endian uint32). A null or empty text yields only ``end_id``. Each
    row is split independently, including rows with null or duplicate ids. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            token_ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            boundaries = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": binary_array(token_ids, boundaries),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _make_group_packer(
    capacity: int, from_scratch: bool
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that bin-packs one group. Each sequence's id is the smallest key among its pieces."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        keys = group["key"].to_numpy()
        lengths = group["length"].to_numpy()
        sizes = lengths.tolist()
        if from_scratch:
            bins = bin_search.best_fit_decreasing(sizes, capacity)
        else:
            bins_by_sequence: dict[int, bin_search.Bin] = {}
            for piece, sequence_id in enumerate(group["sequence_id"].to_pylist()):
                bins_by_sequence.setdefault(sequence_id, []).append(piece)
            bins = list(bins_by_sequence.values())
        sequence_ids = np.empty_like(keys)
        offsets = np.empty_like(keys)
        is_full = np.empty(len(keys), bool)
        for pieces in map(sorted, bin_search.improve_packing(bins, sizes, capacity)):
            end_offsets = np.cumsum(lengths[pieces])
            sequence_ids[pieces], offsets[pieces] = (
                keys[pieces[0]],
                end_offsets - lengths[pieces],
            )
            is_full[pieces] = end_offsets[-1] == capacity
        return pa.table(
            {
                "key": keys,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "full": is_full,
            }
        )

    return pack_group


def _compute_placements(
    lengths: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Bin-pack hash-partitioned groups of pieces, then repeatedly regroup and repack the underfull sequences."""
    remaining = lengths.withColumn("sequence_id", F.col("key"))
    num_pieces = lengths.count()
    full_by_pass: list[DataFrame] = []
    num_underfull = num_pieces
    while True:
        num_groups = max(1, math.ceil(num_pieces / group_pieces))
        bucketed = remaining.withColumn(
            "group",
            F.pmod(
                F.xxhash64("sequence_id", F.lit(len(full_by_pass))), F.lit(num_groups)
            ),
        )
        placements = stored(
            bucketed.groupBy("group").applyInArrow(
                _make_group_packer(capacity, not full_by_pass), _PLACEMENT_SCHEMA
            ),
            "places",
        )
        full_by_pass.append(placements.filter("full"))
        remaining = placements.filter("NOT full")
        sequences_before = num_underfull
        num_pieces, num_tokens, num_underfull, sequences_after = placements.selectExpr(
            "count_if(NOT full)",
            "sum(if(full, 0, length))",
            "count_if(offset = 0 AND NOT full)",
            "count_if(offset = 0)",
        ).first()
        converged = (
            len(full_by_pass) > 1
            and sequences_before - sequences_after
            <= sequences_before * _MIN_IMPROVEMENT
        )
        if (
            num_groups == 1
            or converged
            or num_underfull == math.ceil((num_tokens or 0) / capacity)
        ):
            return reduce(DataFrame.union, full_by_pass, remaining)


def pack_pieces(
    pieces: DataFrame, *, capacity: int, group_pieces: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, heuristically minimizing the sequence count.

    Pieces in a sequence are contiguous from offset 0. Each task holds the lengths of about ``group_pieces``
    pieces, never their token ids. Every row is placed, including duplicates, and all other columns pass
    through; existing ``sequence_id`` and ``offset`` columns are overwritten. Both are null for rows whose
    length is null, non-positive or above ``capacity``. Empty input gives empty output.
    """
    ship_package(pieces.sparkSession)
    row_struct = F.struct("*").alias("row")
    keyed_pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("key"), row_struct
        ),
        "pieces",
    )
    lengths = keyed_pieces.select(
        "key", F.col("row.length").cast("bigint").alias("length")
    )
    placements = _compute_placements(
        lengths.filter(F.col("length").between(1, capacity)), capacity, group_pieces
    )
    return keyed_pieces.join(placements, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
