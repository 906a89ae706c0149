import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hiretally.llm import golay, plans, simhash
from hiretally.llm.workers import ship_package
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_rows(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for (other_id, _), other_fp in zip(rows, fingerprints)
                    if other_fp in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_words_one_bit_apart_share_a_codeword_index():
    words = np.random.default_rng(0).integers(0, 1 << golay.BITS, 20_000)
    codeword_indices = golay.find_nearby_codeword_indices(words)
    assert set((codeword_indices >= 0).sum(axis=1)) == {1, 6}
    for bit in range(golay.BITS):
        assert (
            (
                golay.find_nearby_codeword_indices(words ^ (1 << bit))[:, :1]
                == codeword_indices
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize(
    "distance, bucket_limit",
    [(0, 32), (1, 2), (2, 1), (2, 8), (2, 10**6), (3, 8), (5, 10**6)],
)
def test_connected_components_match_brute_force(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [120, *[4] * 50]:
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            for _ in range(cluster_size)
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    ship_package(spark)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_edge_case_rows_and_near_duplicates_match_reference(spark):
    rng = random.Random(5)
    rows = EDGE_CASE_ROWS + [
        (
            100 + n,
            " ".join(apply_random_edits(generate_text(n % 3, 500).split(), n % 4, rng)),
        )
        for n in range(45)
    ]
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in simhash.find_near_duplicates(
            create_documents_df(spark, rows)
        ).collect()
    ]
    assert_rows_equal(actual, expected_rows(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 5, 6, 8, 8, None, -9, 2**40, 11, 12)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).count() == 0


def test_plan_hex_fingerprint_matches_spark_xxhash64(spark, tmp_path):
    create_documents_df(spark, [(1, "A b\tC"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64
    assert_rows_equal(
        plans.near_duplicate_groups(spark, str(tmp_path)),
        [(1, f"{expected:016x}", 1), (2, "0" * 16, 2)],
    )
