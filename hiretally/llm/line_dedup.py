"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Two lines within ``k`` edits share a deletion variant, obtained by deleting at most ``k`` words from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Variant hashes serve as join keys,
and the edit distance of each candidate pair is verified on the actual words. A one-word edit is too
large a change for a short line, so short lines go through the same join at the character level.

A line has as many variants as words, so two lossless filters run first. Exact duplicates are reduced to
their first occurrence. Each line is then split into ``k + 1`` segments, at least one of which is unchanged
by ``k`` edits, so a line that shares no segment with another has no near duplicate and needs no variants.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.llm.corpus import (
    WORD_PATTERN,
    filter_definite_non_matches,
    document_key,
    with_document_key,
    filter_possible_matches,
    stored,
    sanitize_text,
)
from hiretally.llm.edit_distance import is_within_edit_distance
from hiretally.llm.text_arrays import Words, mix64, small_batches
from hiretally.llm.workers import ship_package
from hiretally.operators.hot_keys import BROADCAST_ROWS

# Minimum line length, in words or characters, for near-duplicate matching.
MIN_LENGTH = 4

_HASH_BASE = 0x9E3779B97F4A7C15
_DELETION_BATCH_SIZE = 1 << 18
_VARIANTS_SCHEMA = "line_id bigint, variant bigint, signature bigint, deleted int, first_gap int, last_gap int"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its ``place``, a struct that sorts by document key and line number."""
    # Compute the key in a separate select; alongside the explode, the full text would be rehashed for every line.
    split_docs = docs.select(
        document_key().alias("doc"), F.split(sanitize_text(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "doc", F.posexplode_outer("lines").alias("number", "line")
    )
    return lines.select(F.struct("doc", "number").alias("place"), "line")


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines as single-spaced ``spelled`` text with ``n_words``, avoiding per-word allocations."""
    needs_normalization = F.col("line").contains("  ") | F.col("line").rlike(
        r"[\x09-\x0D]"
    )
    normalized = F.when(
        needs_normalization, F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")
    ).otherwise(F.col("line"))
    lines = (
        _explode_lines(docs)
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select("place", F.trim(normalized).alias("spelled"))
    )
    return lines.withColumn(
        "n_words",
        F.expr("octet_length(spelled) - octet_length(replace(spelled, ' ')) + 1"),
    )


def _segment_hashes_sql(
    size: str, substring_template: str, max_edits: int, min_length: int
) -> str:
    """Build SQL that hashes a line's segments and the substrings that could match those of a line no longer than it.

    ``size`` is a SQL expression for the line length. ``substring_template`` is a SQL template for the ``{count}``
    words or characters ending at position ``{end}``. The shift bounds follow Li et al., "Pass-Join" (2011):
    segment ``j`` has at most ``j`` edits before it.
    """
    hash_exprs, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        length = f"({size} - {length_diff})"
        for segment in range(num_segments):
            start, end = (
                f"int({length} * {boundary}L DIV {num_segments})"
                for boundary in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                substring = substring_template.format(
                    end=f"({end} + {shift})", count=f"({end} - {start})"
                )
                hash_exprs.append(
                    f"if({length} >= {min_length}, xxhash64({length}, {segment}, {substring}), NULL)"
                )
    return f"array({', '.join(hash_exprs)})"


def _segment_keys(max_edits: int, min_length: int) -> Column:
    word_template = (
        "substring_index(substring_index(spelled, ' ', {end}), ' ', -{count})"
    )
    char_template = "substr(spelled, {end} - {count} + 1, {count})"
    word_hashes = _segment_hashes_sql("n_words", word_template, max_edits, min_length)
    char_hashes = _segment_hashes_sql(
        "length(spelled)", char_template, max_edits, min_length
    )
    keys = f"concat({word_hashes}, if(n_words <= {min_length}, {char_hashes}, array()))"
    # array_except drops nulls and duplicates and, unlike array_compact, supports codegen.
    return F.expr(f"array_except({keys}, array(bigint(NULL)))")


def _iter_deletion_positions(length: int, deleted: int) -> Iterator[np.ndarray]:
    """Yield every combination of ``deleted`` out of ``length`` positions as ascending rows, in bounded batches."""
    if deleted <= 1:
        yield np.arange(length)[:, None] if deleted else np.empty((1, 0), int)
        return
    combos = combinations(range(length), deleted)
    while len(
        batch := np.fromiter(
            chain.from_iterable(islice(combos, _DELETION_BATCH_SIZE)), int
        )
    ):
        yield batch.reshape(-1, deleted)


def variants(hashes: np.ndarray, max_edits: int) -> Iterator[dict[str, np.ndarray]]:
    """Yield a line's hashed deletion variants and their gap positions, given its word hashes.

    ``signature`` hashes all the sets of deleted positions that produce the variant. Lines with the same
    variant and signature differ only in the deleted words, so they are interchangeable when matching a third line.
    """
    powers = np.cumprod(np.full(len(hashes) + max_edits, _HASH_BASE, np.uint64))
    # prefix_sums[d][i] hashes the first i words, shifted as if d preceding words had been deleted.
    shifted_powers = (
        powers[max_edits - shift :][: len(hashes)] for shift in range(max_edits + 1)
    )
    prefix_sums = [
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * weights)])
        for weights in shifted_powers
    ]
    for deleted in range(max_edits + 1):
        for positions in _iter_deletion_positions(len(hashes), deleted):
            variant_hashes = np.full(len(positions), prefix_sums[deleted][-1])
            position_hashes = np.zeros(len(positions), np.uint64)
            for shift, position in enumerate(positions.T):
                variant_hashes += (
                    prefix_sums[shift][position] - prefix_sums[shift + 1][position + 1]
                )
                position_hashes = mix64(
                    position_hashes + position.astype(np.uint64) + 1
                )
            gaps = positions - np.arange(deleted) if deleted else np.zeros((1, 1), int)
            order = np.argsort(variant_hashes)
            unique_variants, group_starts = np.unique(
                variant_hashes[order], return_index=True
            )
            yield {
                "variant": unique_variants.view(np.int64),
                "signature": np.add.reduceat(position_hashes[order], group_starts).view(
                    np.int64
                ),
                "deleted": np.full(len(unique_variants), deleted, np.int32),
                "first_gap": np.minimum.reduceat(gaps[order, 0], group_starts).astype(
                    np.int32
                ),
                "last_gap": np.maximum.reduceat(gaps[order, -1], group_starts).astype(
                    np.int32
                ),
            }


def _join_words(words: Sequence[bytes]) -> str:
    return b" ".join(words).decode()


def _iter_word_and_char_hashes(
    words: Words, first: int, end: int, min_length: int
) -> Iterator[np.ndarray]:
    """Yield a line's word hashes, character hashes, or both, depending on its length."""
    if end - first >= min_length:
        yield words.hashes[first:end]
    if (
        end - first <= min_length
        and len(text := _join_words(words.spelled(first, end))) >= min_length
    ):
        yield mix64(
            np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(_HASH_BASE)
        )


def _are_near_duplicates(
    words: Sequence[bytes],
    other_words: Sequence[bytes],
    max_edits: int,
    min_length: int,
) -> bool:
    pairs = [(words, other_words)]
    if max(len(words), len(other_words)) <= min_length:
        pairs.append((_join_words(words), _join_words(other_words)))
    return any(
        min(map(len, pair)) >= min_length and is_within_edit_distance(*pair, max_edits)
        for pair in pairs
    )


def _find_candidate_pairs(
    candidates: DataFrame, max_edits: int, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return the (``line_id``, ``earlier_id``) pairs that share a deletion variant.

    Each line is joined only to the earliest line per signature, so a million lines generated from one
    template produce a million pairs rather than a quadratic number.
    """

    def generate_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "line"):
            words = Words.of(batch["line"])
            chunks = []
            num_rows = 0
            for line_id, first, end in zip(
                batch["line_id"].to_pylist(), words.offsets, words.offsets[1:]
            ):
                hash_arrays = _iter_word_and_char_hashes(words, first, end, min_length)
                for chunk in chain.from_iterable(
                    variants(hashes, max_edits) for hashes in hash_arrays
                ):
                    chunks.append(
                        {"line_id": np.full(len(chunk["variant"]), line_id), **chunk}
                    )
                    num_rows += len(chunk["variant"])
                    if num_rows >= _DELETION_BATCH_SIZE:
                        yield _concat_to_record_batch(chunks)
                        chunks, num_rows = [], 0
            if chunks:
                yield _concat_to_record_batch(chunks)

    line_variants = stored(
        candidates.select("line_id", "line").mapInArrow(
            generate_variants, _VARIANTS_SCHEMA
        ),
        "line-variants",
    )
    shared_variants = stored(
        line_variants.groupBy("variant").count().filter("count > 1").select("variant"),
        "shared-variants",
    )
    possible_matches = filter_possible_matches(
        line_variants, shared_variants, "variant"
    )
    by_signature = possible_matches.groupBy(
        "variant", "signature", "deleted", "first_gap", "last_gap"
    )
    earliest = by_signature.agg(F.min("line_id").alias("line_id"))
    # A deletion from each line counts as a single substitution only if both leave the same gap.
    edit_condition = f"a.deleted + b.deleted <= {max_edits} OR (a.first_gap <= b.last_gap AND b.first_gap <= a.last_gap)"
    pairs = possible_matches.alias("a").join(
        earliest.alias("b"),
        F.expr(
            f"a.variant = b.variant AND b.line_id < a.line_id AND ({edit_condition})"
        ),
    )
    return pairs.selectExpr("a.line_id", "b.line_id AS earlier_id").distinct()


def _concat_to_record_batch(chunks: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]}
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is within ``max_edits`` of an earlier one."""
    segments = distinct_lines.select("place", F.explode("segments").alias("segment"))
    shared_segments = stored(
        segments.groupBy("segment").count().filter("count > 1").select("segment"),
        "shared-segments",
    )
    matched_segments = filter_possible_matches(
        segments, shared_segments, "segment"
    ).join(shared_segments, "segment", "left_semi")
    line_keys = stored(matched_segments.select("place").distinct(), "suspect-places")
    lines = (
        filter_possible_matches(_explode_lines(docs), line_keys, "place")
        .join(line_keys, "place", "left_semi")
        .dropDuplicates(["place"])
    )
    # Assign ids in ``place`` order so that the many variant rows carry a single integer key instead of the struct.
    sorted_lines = stored(lines, "suspect-lines").orderBy("place")
    candidates = stored(
        sorted_lines.withColumn("line_id", F.monotonically_increasing_id()),
        "numbered-lines",
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.cast(pa.binary()), other_lines.cast(pa.binary()))
        return pa.array(
            [
                _are_near_duplicates(
                    a.as_py().split(), b.as_py().split(), max_edits, min_length
                )
                for a, b in pairs
            ],
            pa.bool_(),
        )

    earlier_lines = candidates.selectExpr("line_id AS earlier_id", "line AS earlier")
    pairs = (
        _find_candidate_pairs(candidates, max_edits, min_length)
        .join(candidates, "line_id")
        .join(earlier_lines, "earlier_id")
    )
    return pairs.filter(is_near_duplicate("line", "earlier")).select("place")


def repeated_lines(
    docs: DataFrame, *, max_edits: int = 1, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return the key (``doc``) and duplicate line ``numbers`` of each document that repeats an earlier line."""
    if max_edits < 0 or min_length <= max_edits:
        raise ValueError(
            "max_edits must not be negative, and min_length must be above it"
        )
    ship_package(docs.sparkSession)
    digest = F.unhex(F.md5("spelled")).alias("digest")
    segments = _segment_keys(max_edits, min_length).alias("segments")
    lines = stored(_normalize_lines(docs).select("place", digest, segments), "lines")
    duplicate_groups = (
        lines.groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    duplicate_groups = stored(duplicate_groups.drop("count"), "copied-lines")
    occurrences = filter_possible_matches(lines, duplicate_groups, "digest").join(
        duplicate_groups, "digest"
    )
    duplicates = stored(
        occurrences.filter("place != first").select("place"), "line-copies"
    )
    if max_edits:
        distinct_lines = _keep_first_occurrences(lines, duplicate_groups)
        duplicates = duplicates.union(
            _find_near_duplicate_lines(docs, distinct_lines, max_edits, min_length)
        )
    return stored(
        duplicates.groupBy("place.doc").agg(
            F.collect_set("place.number").alias("numbers")
        ),
        "repeated-lines",
    )


def _keep_first_occurrences(lines: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the first occurrence of each line."""
    return lines.join(duplicate_groups, "digest", "left").filter(
        "first IS NULL OR place = first"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given line numbers from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def dedupe_lines(
    docs: DataFrame, *, max_edits: int = 1, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove duplicate lines from ``text`` and count them in ``n_lines_removed``, preserving all rows and columns.

    A line is removed if an earlier one, by ``doc_id`` and then line number, has the same words or is within
    ``max_edits`` insertions, deletions or substitutions. Word-level edits apply if both lines have at least
    ``min_length`` words. Character-level edits apply if both have at most ``min_length`` words and at least
    that many characters. The earlier line counts even if it is itself removed. Matching is case-sensitive
    and ignores differences in whitespace.

    Blank lines are always kept, null and empty texts are unchanged, and empty input gives empty output.
    Null ids sort first. Rows with the same id and text are treated as one document and get the same
    result. An existing ``n_lines_removed`` column is overwritten. Time per text is linear in its line count,
    and a candidate line of length ``n`` has about ``n ** max_edits`` variants. Only texts that may lose
    a line are shuffled, and only if the removals are too large to broadcast.
    """
    keyed_docs = with_document_key(docs)
    duplicates = repeated_lines(docs, max_edits=max_edits, min_length=min_length)
    # Estimate the broadcast size in rows: four line numbers take about as much space as one narrow row.
    (estimated_rows,) = duplicates.agg(
        F.expr("count(*) + coalesce(sum(size(numbers)), 0) DIV 4")
    ).first()
    if estimated_rows <= BROADCAST_ROWS:
        joined = keyed_docs.join(F.broadcast(duplicates), "doc", "left")
    else:
        affected = filter_possible_matches(keyed_docs, duplicates, "doc").join(
            duplicates, "doc", "left"
        )
        joined = affected.unionByName(
            filter_definite_non_matches(keyed_docs, duplicates, "doc"),
            allowMissingColumns=True,
        )
    updated_row = (
        F.col("row")
        .withField("text", _remove_lines(F.col("row.text"), F.col("numbers")))
        .withField(
            "n_lines_removed",
            F.coalesce(F.array_size("numbers"), F.lit(0)).cast("bigint"),
        )
    )
    return joined.select(updated_row.alias("row")).select("row.*")
