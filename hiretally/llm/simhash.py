"""SimHash near-duplicate detection, using Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. By the pigeonhole principle, two fingerprints within
a small Hamming distance match the pattern in ``_LAYOUTS`` for some rotation of the segments: each
listed segment is either equal or differs in at most one bit. A segment that may differ is replaced
by the indices of nearby codewords, one of which the pair shares. Candidates are joined on equal keys
and verified by Hamming distance, so there are no false negatives or false positives.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hiretally.llm import golay
from hiretally.llm.corpus import (
    filter_definite_non_matches,
    document_key,
    with_document_key,
    filter_possible_matches,
    stored,
    sanitize_text,
)
from hiretally.llm.workers import ship_package
from hiretally.operators.components import connected_components

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Maps max_distance to the bit errors tolerated in each segment of a key. Unlisted segments are not in the key.
_LAYOUTS = {0: (0, 0), 1: (0, 1), 2: (0, 1), 3: (1, 1), 4: (1,), 5: (1,)}


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are lowercased.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def compute_lsh_keys(fingerprints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return LSH bucket keys as rows of ``fingerprint``, ``key`` and ``home``.

    ``home`` flags the primary key of each rotation. For any two fingerprints within ``max_distance``,
    the keys of each include a home key of the other.
    """
    segments = [
        (fingerprints >> bit_offset) & ((1 << width) - 1)
        for bit_offset, width in _SEGMENTS
    ]
    keys_by_rotation = []
    for rotation in range(len(segments)):
        keys = np.full((len(fingerprints), 1), rotation)
        for step, tolerance in enumerate(_LAYOUTS[max_distance]):
            segment = segments[(rotation + step) % len(segments)]
            probes = (
                golay.find_nearby_codeword_indices(segment)
                if tolerance
                else segment[:, None]
            )[:, None, :]
            # Missing probes are -1, which makes the key negative so it is filtered out below.
            keys = ((keys[:, :, None] << golay.BITS) | probes).reshape(len(keys), -1)
        keys_by_rotation.append(keys)
    keys = np.stack(keys_by_rotation, axis=1)
    row, rotation, probe = np.nonzero(keys >= 0)
    return pa.record_batch(
        {
            "fingerprint": fingerprints[row],
            "key": keys[row, rotation, probe],
            "home": probe == 0,
        }
    )


def _link_oversized_buckets(oversized_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that exactly connect the fingerprints in oversized buckets, without pairwise comparison.

    Any two fingerprints within ``max_distance`` have a midpoint within half that distance of each.
    Fingerprints that share a midpoint are near-duplicates, so each only needs an edge to the smallest one.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flips = [
        sum(1 << bit for bit in bits)
        for weight in range(outer_radius + 1)
        for bits in combinations(range(64), weight)
    ]
    masks = F.lit(np.array(flips, np.uint64).view(np.int64))
    midpoints = oversized_df.select(
        "fingerprint", F.explode(masks).alias("flip")
    ).selectExpr(
        "fingerprint",
        "fingerprint ^ flip AS midpoint",
        f"bit_count(flip) <= {inner_radius} AS inner",
    )
    hubs = (
        midpoints.groupBy("midpoint")
        .agg(
            F.expr("min(if(inner, fingerprint, NULL))").alias("hub"),
            F.count("*").alias("members"),
        )
        .filter("members > 1 AND hub IS NOT NULL")
    )
    return midpoints.join(hubs, "midpoint").select("fingerprint", "hub")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return an edge list with the same connected components as the graph of all pairs within ``max_distance``."""

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_lsh_keys(batch["fingerprint"].to_numpy(), max_distance)
            for batch in batches
            if len(batch)
        )

    keys = distinct_fingerprints.mapInArrow(
        generate_keys, "fingerprint bigint, key bigint, home boolean"
    )
    bucket_sizes = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.max("home").alias("has_home")
    )
    buckets = stored(
        bucket_sizes.filter("size > 1 AND has_home").select("key", "size"),
        "simhash-buckets",
    )
    members = stored(
        filter_possible_matches(keys, buckets, "key").join(buckets, "key"),
        "simhash-members",
    )
    small_buckets = members.filter(F.col("size") <= bucket_limit)
    verified_pairs = (
        small_buckets.filter("home")
        .select("key", F.col("fingerprint").alias("other"))
        .join(small_buckets, "key")
        .filter(
            f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
    )
    oversized_df = (
        members.filter(F.col("size") > bucket_limit).select("fingerprint").distinct()
    )
    return verified_pairs.select("fingerprint", "other").union(
        _link_oversized_buckets(oversized_df, max_distance)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``first``, the key of the first document in its component."""
    if max_distance not in _LAYOUTS or shingle_words < 1:
        raise ValueError(
            f"max_distance must be from 0 to {max(_LAYOUTS)}, and shingle_words at least 1"
        )
    ship_package(docs.sparkSession)

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(values, pa.int64())}
            )

    source = docs.select(
        document_key().alias("doc"), sanitize_text().cast("binary").alias("text")
    )
    schema = "doc struct<doc_id: bigint, version: bigint>, fingerprint bigint"
    fingerprints = stored(
        source.mapInArrow(compute_fingerprints, schema), "fingerprints"
    )
    # Deduplicate fingerprints first so that exact duplicates add no cost to the search.
    rank = F.struct(F.col("doc.doc_id").isNull().alias("anonymous"), "doc")
    distinct_df = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank")),
        "distinct-fingerprints",
    )
    edges = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, bucket_limit
    )
    components = (
        connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .join(distinct_df, "fingerprint")
    )
    components = stored(components, "simhash-components")
    representatives = stored(
        components.groupBy("component").agg(F.min("rank").alias("first")),
        "simhash-firsts",
    )
    component_labels = components.join(representatives, "component").select(
        "fingerprint", "first"
    )
    labels = distinct_df.join(component_labels, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first, rank).doc AS first"
    )
    return fingerprints.join(stored(labels, "simhash-labels"), "fingerprint")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Buckets larger than
    ``bucket_limit`` use a different exact algorithm, so the limit does not affect the result. Keys are
    33 bits wide for distances up to 2, 24 bits for 3, and 12 bits beyond that, which only suits small corpora.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Every input row is
    returned, including duplicates. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and an empty input returns no rows. Fingerprinting is linear in text length,
    and only the fingerprint is shuffled, never the text.
    """
    components = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    return components.selectExpr(
        "doc.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Text is shuffled only for rows that might be dropped.
    """
    duplicate_keys = stored(
        _assign_components(docs, shingle_words, max_distance, bucket_limit)
        .groupBy("doc", F.expr("doc = first").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays"),
        "contested-documents",
    )
    rows = with_document_key(docs)
    retained = filter_possible_matches(rows, duplicate_keys, "doc").join(
        duplicate_keys.filter("NOT stays"), "doc", "left_anti"
    )
    return (
        retained.dropDuplicates(["doc"])
        .union(filter_definite_non_matches(rows, duplicate_keys, "doc"))
        .select("row.*")
    )
