"""Tests for Merkle tree manifests. All documents and corruptions are synthetic."""

import pytest
from pyspark.sql import functions as F

from hiretally.llm.merkle import Manifest, TreeShape, fold, write_manifest
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.llm.plain_versions import hash_leaf, expected_manifest_rows, sha256

# Row counts at and around run and superblock boundaries. The last two source names sort differently in UTF-16.
SOURCE_ROW_COUNTS = {
    None: 3,
    "": 1,
    "a": 16,
    "b": 17,
    "hot": 257,
    "é": 2,
    "\uffff": 9,
    "😀": 10,
}
ROWS = [
    (2**62 + 1000 * row_count - 7 * n, source, None if n % 3 else "en", n, f"Text {n}")
    for source, row_count in SOURCE_ROW_COUNTS.items()
    for n in range(row_count)
] + [(doc_id, "odd", "-", None, text) for doc_id, text in EDGE_CASE_ROWS]


def documents(spark, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, source string, lang string, n_chars bigint, text string"
    )
    return docs_df.withColumns(
        dict.fromkeys(
            ["tree", "digest", "position", "copy", "key", "root"], F.lit("clash")
        )
    )


def build_manifest(spark, output_dir, rows, shape=TreeShape()):
    write_manifest(documents(spark, rows), str(output_dir), shape=shape)
    return Manifest(spark, str(output_dir))


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(16, 1), TreeShape(2, 2)], ids=str
)
def test_matches_reference_tree_for_any_superblock_size(spark, tmp_path, shape):
    modified_rows = {row: (*row[:4], row[4].lower()) for row in ROWS[:300:7]}
    replica_df = documents(
        spark, [modified_rows.get(row, row) for row in reversed(ROWS)]
    )
    assert_rows_equal(
        build_manifest(spark, tmp_path, ROWS, shape).verify(replica_df),
        expected_manifest_rows(ROWS, modified_rows, shape.fanout),
    )


def test_detects_missing_moved_and_added_rows_and_proofs_verify_against_root(
    spark, tmp_path
):
    unchanged, missing, moved, added = (
        (doc_id, "web", "en", 1, "x") for doc_id in range(4)
    )
    manifest = build_manifest(spark, tmp_path, [unchanged, missing, moved])
    replica_df = documents(
        spark, [unchanged, unchanged, (2, "books", "en", 1, "x"), added]
    )
    results_by_id = {
        row.doc_id: row
        for row in manifest.verify(replica_df, with_proofs=True).collect()
    }
    assert [
        (results_by_id[doc_id].verified, results_by_id[doc_id].folded_root is None)
        for doc_id in range(3)
    ] == [
        (True, False),
        (False, True),
        (False, False),
    ]
    assert (
        fold(hash_leaf(missing), results_by_id[1].proof)
        == manifest.root
        != fold(hash_leaf(added), results_by_id[1].proof)
    )
    assert_rows_equal(
        manifest.unlisted(replica_df).select("doc_id"), [(0,), (2,), (3,)]
    )
    with pytest.raises(FileExistsError):
        write_manifest(replica_df, str(tmp_path))


def test_single_leaf_is_root(spark, tmp_path):
    row, leaf_hash = (None,) * 5, sha256("-----")
    result_df = build_manifest(spark, tmp_path, [row]).verify(documents(spark, [row]))
    assert_rows_equal(
        result_df,
        [(None, leaf_hash, leaf_hash, leaf_hash, sha256(""), leaf_hash, True)],
    )


def test_empty_input_has_no_root(spark, tmp_path):
    manifest = build_manifest(spark, tmp_path, [])
    assert (
        manifest.root is None and manifest.verify(documents(spark, ROWS)).count() == 0
    )


def test_diffs_releases_using_only_manifests(spark, tmp_path):
    unchanged, removed, edited, moved, duplicated, added, null_id_row = (
        (doc_id, "web", "en", 1, "x") for doc_id in (*range(100, 106), None)
    )
    old_rows = [*ROWS[:40], unchanged, removed, edited, moved, duplicated]
    new_rows = [
        *ROWS[:40],
        unchanged,
        (*edited[:4], None),
        (103, "books", *moved[2:]),
        duplicated,
        duplicated,
        added,
        null_id_row,
    ]
    old_manifest = build_manifest(spark, tmp_path / "1", old_rows)
    new_manifest = build_manifest(spark, tmp_path / "2", new_rows)
    expected = [
        (101, "removed"),
        (102, "changed"),
        (103, "changed"),
        (104, "added"),
        (105, "added"),
        (None, "added"),
    ]
    assert_rows_equal(new_manifest.changes_since(old_manifest), expected)
    assert new_manifest.changes_since(new_manifest).isEmpty()

    write_manifest(documents(spark, []), str(tmp_path / "3"), fields=["text"])
    with pytest.raises(ValueError, match="fields"):
        new_manifest.changes_since(Manifest(spark, str(tmp_path / "3")))
