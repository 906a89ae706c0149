"""Batch tokenization that encodes each distinct pre-token only once.

A tokenizer first splits text into pre-tokens and never merges across them. Text can therefore be
split at any guaranteed pre-token boundary, and the token ids of the parts cached and concatenated.
``.model`` files are loaded with ``sentencepiece``; all other files are loaded as JSON with ``tokenizers``.
"""

import os
import string
from abc import ABC, abstractmethod
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hiretally.llm.text_arrays import binary_array, make_byte_lookup, utf8_bytes
from hiretally.llm.workers import ship_package

CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 48
_ENCODE_BATCH_SIZE = 8192

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

_LETTERS = make_byte_lookup(string.ascii_letters.encode())
_PROBE_TEXT = "It's  3.14,isn't it?\n\n Yes:\tÉté   x! 'a' (b)... 12 345   end. "


def _build_trailing_white_space_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it might end in whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, :0x21] = True
    for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(character.encode()[-2:])] = True
    return table


_ENDS_IN_WHITE_SPACE = _build_trailing_white_space_table()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder(ABC):
    """Base tokenizer with a bounded pre-token cache. Does not add special tokens, truncate or pad."""

    def __init__(self, vocabulary_size: int, spans_cuts: bool):
        self.vocabulary_size = vocabulary_size
        self._cache: dict[bytes, bytes] = {}
        if (
            spans_cuts
            or self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._library_ids([_PROBE_TEXT])[0]
        ):
            raise ValueError(
                "this tokenizer merges across white space or punctuation, which is not supported"
            )

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens, and return them with the offset of each text's first pre-token."""

    @abstractmethod
    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        """Encode each text directly with the underlying tokenizer library."""

    def encode_parts(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as a binary value of little-endian uint32s."""
        dict_array = pc.dictionary_encode(pre_tokens)
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._cache.get, distinct))
        misses = [index for index, ids in enumerate(token_ids) if ids is None]
        # Frequent pre-tokens are cached early, so only evict from a full cache when the hit rate drops below 50%.
        if len(self._cache) >= CACHE_ENTRIES and 2 * len(misses) > len(distinct):
            self._cache = {
                pre_token: ids
                for pre_token, ids in zip(distinct, token_ids)
                if ids is not None
            }
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            indices = misses[start : start + _ENCODE_BATCH_SIZE]
            for index, ids in zip(
                indices, self._encode_new([distinct[index] for index in indices])
            ):
                token_ids[index] = ids
                if (
                    len(distinct[index]) <= _MAX_CACHED_LENGTH
                    and len(self._cache) < CACHE_ENTRIES
                ):
                    self._cache[distinct[index]] = ids
        return pa.array(token_ids, pa.binary()).take(dict_array.indices)

    def _encode_new(self, pre_tokens: list[bytes]) -> list[bytes]:
        ids = pa.array(
            self._library_ids([pre_token.decode() for pre_token in pre_tokens]),
            pa.list_(pa.uint32()),
        )
        return binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()).to_pylist()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        pre_tokens, pre_token_offsets = self.pre_tokens(texts)
        data, byte_offsets = utf8_bytes(self.encode_parts(pre_tokens))
        ids = data.view("<u4")
        offsets = byte_offsets[pre_token_offsets] // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, but by default the library starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = make_byte_lookup(
            set(b".,;:!?#$%&*") - set(added_token_chars.encode())
        )
        super().__init__(
            self._tokenizer.get_vocab_size(), spans_cuts=" " in added_token_chars
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split where whitespace follows non-whitespace, and where punctuation follows a letter."""
        data, text_offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._marks.take(data[1:]) & _LETTERS.take(data[:-1])
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        spaces = spaces[spaces > 1]
        is_split[spaces[~_ENDS_IN_WHITE_SPACE[data[spaces - 2], data[spaces - 1]]]] = (
            True
        )
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        return binary_array(data, splits), np.searchsorted(splits, text_offsets)

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model that prepends a space to each text (``add_dummy_prefix``), as most do."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        super().__init__(
            len(pieces),
            spans_cuts=any(
                _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
            ),
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on the first space after each word and drop it, since the library prepends it to the next pre-token."""
        data, text_offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        spaces = np.flatnonzero((data == ord(" ")) & ~is_split[:-1] & ~is_split[1:])
        spaces = spaces[
            ~np.isin(data[spaces - 1], (ord(" "), _SPACE_MARK.encode()[-1]))
        ]
        is_split[spaces] = True
        splits = np.flatnonzero(is_split)
        return binary_array(
            np.delete(data, spaces), splits - np.searchsorted(spaces, splits)
        ), np.searchsorted(splits, text_offsets)

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def read_tokenizer_file(path: str) -> str | bytes:
    """Read a tokenizer file, as bytes for a ``.model`` file and as text otherwise."""
    file = Path(path)
    return (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str | bytes) -> Encoder:
    """Return the encoder for this process. Spark reuses Python workers, so its cache persists across tasks."""
    return (
        SentencePieceEncoder(definition)
        if isinstance(definition, bytes)
        else JsonEncoder(definition)
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file (a few megabytes) so executors do not need a local copy."""
    ship_package(spark)
    definition = read_tokenizer_file(path)
    encoder_for(definition)
    return spark.sparkContext.broadcast(definition)
