"""Read and write web pages as WARC 1.1 archives in the IIPC ``.warc.zst`` format.

Each file starts with a skippable frame containing a Zstandard dictionary. Every record is compressed as
a separate frame, which allows random access by offset. Payloads are deduplicated: later pages with the
same payload are written as ``revisit`` records that reference the first.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretally.llm import dictionaries, workers
from hiretally.llm.corpus import bounded_sample, filter_possible_matches, stored
from hiretally.llm.text_arrays import SLICE_BYTES, small_batches

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_SAMPLE_BYTES = 8192
_INDEX_SCHEMA = "page_id bigint, file string, offset bigint, size bigint"
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _encode_uri(url: str | None) -> str:
    """Percent-encode line breaks, spaces and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _make_record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_encode_uri(url)} {digest.hex()}').urn}>"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _build_warcinfo_record(path: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path).urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: hiretally\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if the page has an ``original``."""
    payload = page["payload"]
    digest = page["digest"]
    original = page.get("original")
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return _record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _record(headers, http_headers.encode())


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original`` to pages that duplicate an earlier payload, without shuffling payloads by digest alone."""
    eligible = pages.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    digests = stored(eligible.select("page_id", "url", "digest"), "payload-digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    originals = stored(originals.drop("count"), "original-pages")
    revisits = (
        filter_possible_matches(digests, originals, "digest")
        .join(originals, "digest")
        .filter("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )
    # Spark can split the skewed partition of a heavily duplicated page only if the join itself triggers the shuffle.
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_pages: int = 1024,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes the
    response and the rest become revisits. ``folder`` must be missing or empty, and accessible to all
    executors. Each task writes one archive, then the index (``page_id``, ``file``, ``offset``, ``size``)
    is saved as the Parquet table ``_index``. The compression dictionary is trained on records built from
    the leading bytes of ``sample_pages`` pages.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Every row is written: rows
    with a null id are always responses, and rows with the same id and payload get the same record type.
    Empty input produces no archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    workers.ship_package(spark)
    folder = workers.require_empty_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    digest = F.unhex(F.sha1("payload"))
    truncated_pages = pages.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    ).withColumn("digest", digest)
    sample = bounded_sample(truncated_pages, sample_pages).to_pylist()
    dictionary = dictionaries.train_dictionary(
        [_build_page_record(page, warc_date) for page in sample]
    )

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = small_batches(batches, "payload")
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
        compress = dictionaries.make_compressor(dictionary, level).compress
        with workers.create(f"{folder}/{filename}") as file:
            offset = (
                file.write(
                    struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary))
                    + dictionary
                )
                if dictionary
                else 0
            )
            offset += file.write(
                compress(_build_warcinfo_record(f"{folder}/{filename}", warc_date))
            )
            for batch in chain([first_batch], batches):
                offsets, sizes = [], []
                for page in batch.to_pylist():
                    offsets.append(offset)
                    sizes.append(
                        file.write(compress(_build_page_record(page, warc_date)))
                    )
                    offset += sizes[-1]
                yield pa.record_batch(
                    {
                        "page_id": batch["page_id"],
                        "file": [filename] * len(batch),
                        "offset": offsets,
                        "size": sizes,
                    }
                )

    marked_pages = _mark_duplicate_payloads(
        pages.withColumn("digest", digest), min_revisit_bytes
    )
    # A deterministic order makes a retried task write identical bytes, so the index from either attempt is valid.
    sorted_pages = marked_pages.sortWithinPartitions("page_id", "digest", "url")
    sorted_pages.mapInArrow(write_archive, _INDEX_SCHEMA).write.parquet(
        f"{folder}/_index"
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/_index")


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    """Open an archive as a single decompressed stream. Its dictionary may be absent, raw or compressed."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
    dictionary = file.read(size) if magic == DICTIONARY_FRAME_MAGIC else b""
    if dictionary.startswith(struct.pack("<I", _ZSTD_FRAME_MAGIC)):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return io.BufferedReader(
        dictionaries.make_decompressor(dictionary).stream_reader(
            file, read_across_frames=True
        ),
        1 << 16,
    )


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _iter_page_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    while version_line := stream.readline():
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        if not version_line.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} has a malformed or cut record")
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if headers["warc-type"] == "revisit":
            payload = None
            size = _fields(http_headers.split(b"\r\n")).get("content-length")
        else:
            expected_digest = digest
            digest = _base32(hashlib.sha1(payload).digest())
            size = len(payload)
            if len(expected_digest) == len(digest) and expected_digest != digest:
                raise ValueError(f"{path} has a payload that does not match its digest")
        int_fields = {
            "page_id": headers.get("page-id"),
            "refers_to": headers.get("refers-to-page-id"),
            "payload_bytes": size,
        }
        yield {
            name: None if value is None else int(value)
            for name, value in int_fields.items()
        } | {
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "payload_digest": digest,
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder of ``.warc.zst`` files, streaming each file in one task.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (page id of the original response),
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``payload`` (null for revisits). A malformed
    record or a payload digest mismatch raises an error.
    """
    workers.ship_package(spark)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with workers.open_file(path) as file:
                pages, buffered_bytes = [], 0
                for page in _iter_page_records(_open_decompressed(file), path):
                    pages.append(page)
                    buffered_bytes += len(page["payload"] or b"") + 256
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, _RECORDS_ARROW_SCHEMA)
                        pages, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(pages, _RECORDS_ARROW_SCHEMA)

    # Select only the path column so Spark lists and distributes the files without loading their content.
    files = spark.read.load(
        workers.qualified(spark, folder),
        format="binaryFile",
        pathGlobFilter="*.warc.zst",
    )
    return files.select("path").mapInArrow(read_partition, _RECORDS_SCHEMA)
