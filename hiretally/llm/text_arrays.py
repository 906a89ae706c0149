"""Vectorised NumPy operations on the bytes and words of text batches, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


WHITE_SPACE = make_byte_lookup(b" \t\n\v\f\r")


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts totalling about ``target_bytes`` each, to keep intermediate arrays small.

    Texts must not be null.
    """
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 64) // target_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1)).tolist()
    return map(slice, boundaries, boundaries[1:])


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must be ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class ByteReader:
    """Reads up to eight bytes at arbitrary offsets of an array as little-endian integers."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        self._loads = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))

    def read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._loads[offsets] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    reader, lengths = ByteReader(data), ends - starts
    hashes = mix64(reader.read(starts, lengths)) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        hashes[pending] = mix64(
            hashes[pending]
            ^ reader.read(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]]) for span in pending
    ]
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> "Words":
        data, text_offsets = utf8_bytes(texts)
        in_word = ~separators.take(data)
        same_word = np.zeros(len(data) + 1, bool)
        same_word[1:-1] = in_word[:-1] & in_word[1:]
        same_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return cls(
            data,
            starts,
            ends,
            hash_spans(data, starts, ends),
            np.searchsorted(starts, text_offsets),
        )

    def spelled(self, start_word: int, end_word: int) -> list[bytes]:
        """Return the bytes of each word from index ``start_word`` to ``end_word`` (exclusive)."""
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return [self.data[start:stop].tobytes() for start, stop in spans]
