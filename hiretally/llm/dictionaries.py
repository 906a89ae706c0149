"""Zstandard dictionaries for efficiently compressing small records individually."""

from collections.abc import Sequence

import zstandard

DICTIONARY_BYTES = 110 << 10


def train_dictionary(samples: Sequence[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary of at most ``size`` bytes. Return ``b""`` (no dictionary) if there is too little data."""
    size = min(size, sum(map(len, samples)) // 4)
    if len(samples) < 8 or size < 256:
        return b""
    return zstandard.train_dictionary(
        size, list(samples), k=min(size, 1024), d=8, split_point=1.0
    ).as_bytes()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, a checksum and the dictionary ID."""
    return zstandard.ZstdCompressor(
        level=level, dict_data=_load_dictionary(dictionary), write_checksum=True
    )


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))
