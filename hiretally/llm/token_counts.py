"""Exact map-side token counts, using a broadcast table of frequent pre-tokens with a per-worker cache as fallback."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.llm.corpus import bounded_sample, select_id_and_text
from hiretally.llm.text_arrays import (
    ByteReader,
    mix64,
    small_batches,
    segment_sums,
    utf8_bytes,
)
from hiretally.llm.tokenizer import Encoder, encoder_for, broadcast_tokenizer

_MAX_KEY_BYTES = 15
_SAMPLE_CHARS = 4096


def _pack_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and its length (capped at 16) into two 64-bit integers."""
    data, offsets = utf8_bytes(pre_tokens)
    reader = ByteReader(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    length_tag = np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(np.uint64) << 56
    return (
        reader.read(starts, lengths),
        reader.read(starts + 8, np.minimum(lengths, _MAX_KEY_BYTES) - 8) | length_tag,
    )


def _hash_to_slots(low: np.ndarray, high: np.ndarray, num_slots: int) -> np.ndarray:
    return (mix64(low + high * 0x9E3779B97F4A7C15) & (num_slots - 1)).astype(np.intp)


def _count_tokens_by_encoding(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode_parts(pre_tokens)).to_numpy() // 4


@dataclass(frozen=True)
class LengthTable:
    """Hash table mapping short pre-tokens to their token counts, using 17 bytes per slot.

    Each slot stores the full key, so there are no false hits. On a collision, the most frequent key is kept.
    """

    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @classmethod
    def fit(cls, encoder: Encoder, sample: pa.Array, slot_bits: int) -> "LengthTable":
        pre_tokens, _ = encoder.pre_tokens(sample)
        frequencies = pc.value_counts(
            pre_tokens.filter(
                pc.less_equal(pc.binary_length(pre_tokens), _MAX_KEY_BYTES)
            )
        )
        ranked = frequencies.field("values").take(
            np.argsort(-frequencies.field("counts").to_numpy(), kind="stable")
        )
        num_slots = 1 << slot_bits
        table = cls(
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint8),
        )
        low, high = _pack_keys(ranked)
        slots, first_indices = np.unique(
            _hash_to_slots(low, high, num_slots), return_index=True
        )
        table.low[slots], table.high[slots] = low[first_indices], high[first_indices]
        table.lengths[slots] = _count_tokens_by_encoding(
            encoder, ranked.take(first_indices)
        )
        return table

    def look_up(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's token count and the indices of lookup misses, whose counts are not valid."""
        low, high = _pack_keys(pre_tokens)
        slots = _hash_to_slots(low, high, len(self.lengths))
        misses = np.flatnonzero((self.low[slots] != low) | (self.high[slots] != high))
        return self.lengths[slots].astype(np.int64), misses


def count_tokens(
    docs: DataFrame, tokenizer: str, *, sample_docs: int = 4096, slot_bits: int = 18
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, excluding special tokens.

    ``tokenizer`` is the path to a tokenizer file. The lookup table has ``2 ** slot_bits`` slots and is
    populated from the prefixes of ``sample_docs`` documents. It is only an optimisation: misses are
    encoded, so all counts are exact. No shuffle is required.

    Null and duplicate ids pass through, null or empty texts count as zero, and other columns are ignored.
    An empty input returns no rows. Time and memory are linear in text length.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    sample = bounded_sample(
        docs.select(F.substring("text", 1, _SAMPLE_CHARS).alias("text")), sample_docs
    )
    length_table = LengthTable.fit(
        encoder_for(tokenizer_broadcast.value),
        sample["text"].combine_chunks(),
        slot_bits,
    )
    table_broadcast = spark.sparkContext.broadcast(length_table)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in small_batches(batches):
            pre_tokens, offsets = encoder.pre_tokens(batch["text"])
            token_counts, misses = table_broadcast.value.look_up(pre_tokens)
            token_counts[misses] = _count_tokens_by_encoding(
                encoder, pre_tokens.take(misses)
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": segment_sums(token_counts, offsets),
                }
            )

    return docs.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
