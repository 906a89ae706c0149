"""Merkle manifest of a corpus: a root hash that commits to every row, with an inclusion proof for each.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Until a level
has a single node, each group of ``fanout`` nodes is hashed into a parent: the SHA-256 of their
concatenated hex digests.

Trees are partitioned into *superblocks*, aligned subtrees of a fixed size. Their roots are the leaves of
the next tier, and so on up to the root. In the top-down pass, each superblock is cogrouped with its outer
nodes, the few siblings on its path to the root. A single task then hashes the superblock, concatenates the
inner and outer parts of its proofs, and recomputes the root from each. No task holds more than one
superblock, regardless of source size.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hiretally.llm.corpus import stored
from hiretally.llm.workers import ship_package, require_empty_folder
from hiretally.operators.hot_keys import lookup

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof path has two strings per level, bottom-up: a node's concatenated left siblings, then its right siblings.
Path = list[str]

_NODES_SCHEMA = "tree binary, position bigint, width bigint, digest string"
_PATHS_SCHEMA = (
    "tree binary, block bigint, path array<string>, subroot string, root string"
)
_PROOFS_SCHEMA = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, path: Sequence[str]) -> str:
    """Compute the root from a leaf digest and its proof path. Nothing else is needed to verify a proof."""
    for left, right in zip(path[::2], path[1::2]):
        digest = _sha256(left + digest + right)
    return digest


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = (F.col(f"`{name}`").cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree ``fanout`` and number of ``levels`` per superblock. Only ``fanout`` affects the digests."""

    fanout: int = 16
    levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.levels < 1:
            raise ValueError(
                "a tree needs a fanout of 2 or more, and a superblock at least one level"
            )

    @property
    def size(self) -> int:
        return self.fanout**self.levels

    def reduce(self, digests: list[str], width: int) -> list[list[str]]:
        """Hash a superblock bottom-up and return its levels. ``width`` is the tree's node count in this tier."""
        levels = [digests]
        while width > 1 and len(levels) <= self.levels:
            group_starts = range(0, len(levels[-1]), self.fanout)
            levels.append(
                [
                    _sha256("".join(levels[-1][start : start + self.fanout]))
                    for start in group_starts
                ]
            )
            width = math.ceil(width / self.fanout)
        return levels

    def paths(self, digests: list[str], width: int, outer_path: Path) -> list[Path]:
        """Return the proof path of each leaf in a superblock, given the path of the superblock's root."""
        paths = [outer_path]
        for level in self.reduce(digests, width)[-2::-1]:
            sibling_groups = (
                level[start : start + self.fanout]
                for start in range(0, len(level), self.fanout)
            )
            paths = [
                [
                    "".join(siblings[:index]),
                    "".join(siblings[index + 1 :]),
                    *parent_path,
                ]
                for siblings, parent_path in zip(sibling_groups, paths)
                for index in range(len(siblings))
            ]
        return paths

    def superblocks(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("block", F.expr(f"position DIV {self.size}")).groupBy(
            "tree", "block"
        )


def _with_tree_positions(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, and the tree's ``width``.

    A global sort spreads a large tree across partitions, so the window only sums per-partition counts.
    """
    row_id = F.monotonically_increasing_id()
    df = stored(
        df.orderBy("tree", *order_cols).withColumns(
            {"part": F.spark_partition_id(), "serial": row_id}
        ),
        "nodes",
    )
    partition_stats = df.groupBy("tree", "part").agg(
        F.count("*").alias("count"), F.max("serial").alias("last")
    )
    tree_window = Window.partitionBy("tree")
    offset = F.sum("count").over(tree_window.orderBy("part")) - 1 - F.col("last")
    offsets = partition_stats.select(
        "tree",
        "part",
        offset.alias("shift"),
        F.sum("count").over(tree_window).alias("width"),
    )
    indexed = df.join(offsets, ["tree", "part"]).withColumn(
        "position", F.col("serial") + F.col("shift")
    )
    return indexed.drop("part", "serial", "shift")


def _build_tiers(leaves: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Return the leaves followed by successive tiers of superblock roots. The last tier has one node per tree."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        first_row = block.iloc[0]
        (digest,) = shape.reduce(
            block.sort_values("position")["digest"].tolist(), first_row["width"]
        )[-1]
        return pd.DataFrame(
            [
                (
                    first_row["tree"],
                    first_row["block"],
                    math.ceil(first_row["width"] / shape.size),
                    digest,
                )
            ]
        )

    tiers = [leaves]
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    while max_width > 1 or len(tiers) == 1:
        nodes = tiers[-1].select("tree", "position", "width", "digest")
        tiers.append(
            stored(
                shape.superblocks(nodes).applyInPandas(
                    compute_block_root, _NODES_SCHEMA
                ),
                "superblock-tops",
            )
        )
        max_width = math.ceil(max_width / shape.size)
    return tiers


def _propagate_paths(
    tiers: Sequence[DataFrame], paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate proof paths top-down, from the last tier's nodes to the first tier's."""

    def extend_paths(block: pd.DataFrame, outer_nodes: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        block_root = outer_nodes.iloc[0]
        node_paths = shape.paths(
            block["digest"].tolist(), block["width"].iloc[0], list(block_root["path"])
        )
        return block[["tree"]].assign(
            block=block["position"],
            path=node_paths,
            subroot=block_root["subroot"],
            root=block_root["root"],
        )

    for nodes in tiers[-2::-1]:
        cogrouped = shape.superblocks(nodes).cogroup(paths.groupBy("tree", "block"))
        paths = stored(
            cogrouped.applyInPandas(extend_paths, _PATHS_SCHEMA), "outer-nodes"
        )
    return paths


def _build_subroot_paths(subroots: DataFrame, shape: TreeShape) -> DataFrame:
    sources = stored(
        _with_tree_positions(
            subroots.selectExpr("tree AS source", "X'' AS tree", "digest"), "source"
        ),
        "subroots",
    )
    tiers = _build_tiers(sources, shape)
    root_path = tiers[-1].selectExpr(
        "tree",
        "position AS block",
        "CAST(array() AS array<string>) AS path",
        "digest AS subroot",
        "digest AS root",
    )
    paths = _propagate_paths(tiers, root_path, shape).selectExpr(
        "block AS position", "path", "root"
    )
    return sources.join(paths, "position").selectExpr(
        "source AS tree", "0L AS block", "path", "digest AS subroot", "root"
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> None:
    """Write the manifest of ``docs`` to a new folder: its ``leaves`` and each superblock's ``outer_nodes``.

    Within a source, rows are sorted by ``doc_id`` (nulls first) and then by digest. Sources are sorted by
    their UTF-8 bytes (nulls first). Every row becomes a leaf, including duplicates. Null and empty fields
    hash differently, and columns outside ``fields`` are not hashed. Each text is read once and never
    shuffled, regardless of length. Empty input produces an empty manifest with no root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = require_empty_folder(spark, folder)
    leaves = docs.select(
        F.expr("coalesce(concat(X'01', binary(string(source))), X'00')").alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        leaf_digest(fields).alias("digest"),
        # Tiebreaker that lets the sort split any number of identical rows across partitions.
        F.monotonically_increasing_id().alias("copy"),
    )
    _with_tree_positions(stored(leaves, "leaves"), "doc_id", "digest", "copy").drop(
        "copy"
    ).write.parquet(f"{folder}/leaves")
    tiers = _build_tiers(spark.read.parquet(f"{folder}/leaves"), shape)
    paths = _propagate_paths(tiers[1:], _build_subroot_paths(tiers[-1], shape), shape)
    paths.write.parquet(f"{folder}/outer_nodes")
    # Write the summary last so that an incomplete manifest cannot be opened.
    metadata = {
        "fields": F.lit(list(fields)),
        "fanout": F.lit(shape.fanout),
        "levels": F.lit(shape.levels),
    }
    paths.agg(F.max("root").alias("root")).withColumns(metadata).write.parquet(
        f"{folder}/summary"
    )


class Manifest:
    """Reader for a saved manifest. Anyone who trusts its published ``root`` can verify a row with ``fold``."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        summary = spark.read.parquet(f"{folder}/summary").first()
        self.root = summary.root
        self._fields = summary.fields
        self._shape = TreeShape(summary.fanout, summary.levels)
        self._leaves, self._outer = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "outer_nodes")
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            leaf_digest(self._fields).alias("digest"),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``digest`` for rows not in the manifest: new rows, changed rows and extra duplicates."""
        return self._digests(docs).exceptAll(self._leaves.select("doc_id", "digest"))

    def changes_since(self, older: "Manifest") -> DataFrame:
        """Return each ``doc_id`` that differs between two releases, with its ``change``: added, removed or changed.

        No text is read, and the leaves of sources with an unchanged subroot are not shuffled. An id that
        both lost and gained a row counts as changed, and an extra duplicate counts as added. Null ids are
        treated as a single id. Both manifests must cover the same fields; their shapes may differ.
        """
        if self._fields != older._fields:
            raise ValueError("manifests of different fields cannot be compared")

        def get_changed_tree_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_trees = manifest._outer.select("tree", "subroot").subtract(
                other._outer.select("tree", "subroot")
            )
            leaves = lookup(
                manifest._leaves, changed_trees.select("tree"), "tree", "left_semi"
            )
            return leaves.select("doc_id", "digest", F.lit(sign).alias("copies"))

        signed_leaves = get_changed_tree_leaves(self, older, 1).union(
            get_changed_tree_leaves(older, self, -1)
        )
        deltas = (
            signed_leaves.groupBy("doc_id", "digest")
            .agg(F.sum("copies").alias("copies"))
            .where("copies != 0")
        )
        change_type = (
            F.when(F.min("copies") > 0, "added")
            .when(F.max("copies") < 0, "removed")
            .otherwise("changed")
        )
        return deltas.groupBy("doc_id").agg(change_type.alias("change"))

    def _with_presented(self, docs: DataFrame) -> DataFrame:
        """Return the leaves with ``presented``, the digest of the corresponding row in ``docs``."""
        digests = stored(self._digests(docs), "presented-leaves")
        join_key = F.struct("doc_id").alias("key")
        distinct_digests = digests.select(
            "digest", F.lit(True).alias("intact")
        ).distinct()
        min_digest_by_id = digests.groupBy(join_key).agg(F.min("digest").alias("other"))
        leaves = (
            self._leaves.select("*", join_key)
            .join(distinct_digests, "digest", "left")
            .join(min_digest_by_id, "key", "left")
        )
        # Cast ids to string: pandas converts an integer column with nulls to float, which loses precision.
        return leaves.selectExpr(
            "tree",
            "position",
            "width",
            "digest",
            "string(doc_id) AS doc_id",
            "if(intact, digest, other) AS presented",
        )

    def verify(self, docs: DataFrame, *, with_proofs: bool = False) -> DataFrame:
        """Verify a copy of the corpus against the manifest and return one row per leaf.

        ``doc_id``, ``leaf``, ``subroot`` and ``root`` come from the manifest, and ``proof_sha256`` is the digest
        of the leaf's siblings, level by level. ``folded_root`` is the root recomputed from the row in ``docs``,
        and ``verified`` is whether it equals ``root``. ``with_proofs`` adds the ``proof`` itself.

        Each leaf is checked against an identical row if one exists, and otherwise against the row with the
        same id and the smallest digest. If neither exists, ``folded_root`` is null. Use ``unlisted`` to find
        added rows.
        """
        shape = self._shape

        def verify_block(
            block: pd.DataFrame, outer_nodes: pd.DataFrame
        ) -> pd.DataFrame:
            block, block_root = block.sort_values("position"), outer_nodes.iloc[0]
            paths = shape.paths(
                block["digest"].tolist(),
                block["width"].iloc[0],
                list(block_root["path"]),
            )
            computed_roots = [
                None if pd.isna(leaf) else fold(leaf, path)
                for leaf, path in zip(block["presented"], paths)
            ]
            results = block[["doc_id"]].assign(
                leaf=block["digest"],
                subroot=block_root["subroot"],
                root=block_root["root"],
                proof_sha256=[_sha256("".join(path)) for path in paths],
                folded_root=computed_roots,
                verified=[root == block_root["root"] for root in computed_roots],
            )
            return results.assign(proof=paths) if with_proofs else results

        cogrouped = shape.superblocks(self._with_presented(docs)).cogroup(
            self._outer.groupBy("tree", "block")
        )
        results = cogrouped.applyInPandas(
            verify_block,
            f"{_PROOFS_SCHEMA}, proof array<string>" if with_proofs else _PROOFS_SCHEMA,
        )
        return results.withColumn("doc_id", F.col("doc_id").cast("bigint"))
