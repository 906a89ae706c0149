"""Read and write binary token id files, compressing each document separately with a shared Zstandard dictionary.

Folder layout:

- ``dictionary.zstd``: the dictionary, trained on serialised id arrays;
- ``part-NNNNN.ids``: a skippable frame with the dictionary's SHA-256, then one frame per document;
- ``index/``: a Parquet table with each document's shard, byte offset and size;
- ``manifest.json``: the token id dtype and the dictionary's hash. It is written last as a commit
  marker, so a folder without it is incomplete.

Reading a document takes one index row and one frame, regardless of file size.
"""

import hashlib
import json
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretally.llm import dictionaries, workers
from hiretally.llm.corpus import bounded_sample, stored, select_id_and_text
from hiretally.llm.text_arrays import binary_array, small_batches
from hiretally.llm.tokenizer import Encoder, encoder_for, broadcast_tokenizer

_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, size bigint, start bigint, n_tokens bigint"
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SAMPLE_CHARS = 4096
_TOKENS_PER_BATCH = 1 << 20


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/part-{shard:05d}.ids"


def _build_header(dictionary: bytes) -> bytes:
    return (
        struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 32)
        + hashlib.sha256(dictionary).digest()
    )


def _encode_and_serialise(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> tuple[list[bytes], np.ndarray]:
    ids, offsets = encoder.encode(texts, end_id)
    return binary_array(ids.astype(id_type), offsets).to_pylist(), np.diff(offsets)


def _with_global_starts(index: DataFrame) -> DataFrame:
    """Convert ``start`` from a per-shard to a corpus-wide token offset. Only one row per shard is sorted."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "shard",
            F.coalesce(F.sum("total").over(preceding_shards), F.lit(0)).alias("before"),
        )
    )
    return (
        index.join(shard_offsets, "shard")
        .withColumn("start", F.expr("start + before"))
        .select(*index.columns)
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    sample_docs: int = 2048,
    level: int = 3,
) -> None:
    """Encode each text with the ``tokenizer`` file, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``folder`` must be new and accessible to all executors. One file is written per shuffle partition. The
    dictionary is trained on the prefixes of ``sample_docs`` documents and only affects the compressed size.

    Every row is written. Null ids sort first, and rows with the same id are ordered by a hash of their text.
    A null or empty text is encoded as just ``end_id``. An empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    folder = workers.require_empty_folder(spark, folder)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    encoder = encoder_for(tokenizer_broadcast.value)
    id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    sample = bounded_sample(
        docs.select(F.substring("text", 1, _SAMPLE_CHARS).alias("text")), sample_docs
    )
    dictionary = dictionaries.train_dictionary(
        _encode_and_serialise(
            encoder, sample["text"].combine_chunks(), end_id, id_type
        )[0]
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = small_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        compress = dictionaries.make_compressor(dictionary, level).compress
        with workers.create(_shard_path(folder, shard)) as file:
            byte_offset, token_offset = file.write(_build_header(dictionary)), 0
            for batch in chain([first_batch], batches):
                payloads, counts = _encode_and_serialise(
                    encoder_for(tokenizer_broadcast.value),
                    batch["text"],
                    end_id,
                    id_type,
                )
                sizes = np.array(
                    [file.write(compress(payload)) for payload in payloads]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": byte_offset + np.cumsum(sizes) - sizes,
                        "size": sizes,
                        "start": token_offset + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + sizes.sum(),
                    token_offset + counts.sum(),
                )

    # Identical rows can be written in any order, so salt with the input partition id to spread a hot key across files.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    docs = docs.withColumn("origin", F.spark_partition_id())
    index = (
        docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _INDEX_SCHEMA)
    )
    _with_global_starts(stored(index, "token-index")).sortWithinPartitions(
        "start"
    ).write.parquet(f"{folder}/index")
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest(),
    }
    for name, content in (
        ("dictionary.zstd", dictionary),
        ("manifest.json", json.dumps(manifest).encode()),
    ):
        with workers.create(f"{folder}/{name}") as file:
            file.write(content)


def _rebatch_by_token_count(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches of index rows so that each covers a bounded number of tokens."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_PER_BATCH
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1)).tolist()
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (corpus-wide token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. ``where`` filters the index, for example by
    ``doc_id`` or ``start``, and only matching frames are read. Raises an error if a frame is corrupt or a
    file was written with a different dictionary.
    """
    workers.ship_package(spark)
    folder = workers.qualified(spark, folder)
    with workers.open_file(f"{folder}/manifest.json") as file, workers.open_file(
        f"{folder}/dictionary.zstd"
    ) as dict_file:
        manifest = json.loads(file.read())
        dictionary = dict_file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )

    def read_frames(batch: pa.RecordBatch) -> Iterator[bytes]:
        locations = zip(
            *(batch[name].to_pylist() for name in ("shard", "size", "offset"))
        )
        header = _build_header(dictionary)
        for shard, shard_locations in groupby(
            locations, key=lambda location: location[0]
        ):
            with workers.open_file(_shard_path(folder, shard)) as file:
                if file.read_at(len(header), 0) != header:
                    raise ValueError(
                        f"{_shard_path(folder, shard)} was written with another dictionary"
                    )
                yield from (
                    file.read_at(size, offset) for _, size, offset in shard_locations
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = dictionaries.make_decompressor(dictionary).decompress
        for batch in _rebatch_by_token_count(batches):
            arrays = [
                np.frombuffer(decompress(frame), manifest["id_type"])
                for frame in read_frames(batch)
            ]
            offsets = np.cumsum([0, *map(len, arrays)])
            ids = binary_array(np.concatenate(arrays, dtype="<u4"), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": batch["start"],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    index = index if where is None else index.filter(where)
    # Index rows are small but expensive to process, so repartition by shard and token range to balance the load.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = index.repartition(
        num_partitions, "shard", F.shiftright("start", 20)
    ).sortWithinPartitions("start")
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
