"""Detect exact and near-duplicate occurrences of benchmark items in training documents.

Items and item-length document windows are hashed with ``cgk`` on the executors and joined on their LSH
keys. Each candidate match is then verified by exact edit distance. This takes two scans of the
documents, regardless of benchmark size.

Two bounded-size prefilters reduce work without introducing false negatives. One edit changes at most two
word bigrams, so the bigram filter skips embedding windows that share too few bigrams with the items. The
key filter drops keys that cannot match any item before the shuffle.

Texts are compared as lowercase words, with whitespace and ASCII punctuation treated as separators.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.llm import cgk
from hiretally.llm.corpus import (
    document_key,
    with_document_key,
    filter_possible_matches,
    stored,
    sanitize_text,
)
from hiretally.llm.edit_distance import substring_edit_distance
from hiretally.llm.text_arrays import (
    Words,
    make_byte_lookup,
    mix64,
    concat_ranges,
    small_batches,
)
from hiretally.llm.workers import ship_package
from hiretally.operators.hot_keys import broadcast_if_small

# Shorter items, such as "Yes." or "None of the above", also occur in clean documents.
MIN_ITEM_WORDS = 8

_SEPARATORS = make_byte_lookup((string.whitespace + string.punctuation).encode())
# Longer items are split into chunks: if an item is within the edit rate, so is at least one of its chunks.
_CHUNK_WORDS = 64
# Windows that start in the same region of a document are verified together.
_REGION_WORDS = 64
# Caps each prefilter at 32 MB.
_MAX_SLOTS = 1 << 22
_WINDOW_BATCH_SIZE = 1 << 12
_EMBED_BATCH_SIZE = 256
_DOC_KEY_DDL = "doc struct<doc_id: bigint, version: bigint>"


def _split_normalized_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _SEPARATORS)


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return bigram hashes along the last axis, or unigram hashes if the chunk ``length`` is 1."""
    return hashes if length == 1 else mix64(hashes[..., :-1]) + hashes[..., 1:]


def _allowed_edits(length: int, max_edit_rate: float) -> int:
    return math.floor(length * max_edit_rate + 1e-9)


def _iter_item_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length item chunks as ``item`` IDs and word hashes, with one row per chunk."""
    for batch in small_batches(batches):
        words = _split_normalized_words(batch["text"])
        chunks_by_length = defaultdict(list)
        for item, item_offset, length in zip(
            batch["item"].to_pylist(), words.offsets, np.diff(words.offsets).tolist()
        ):
            num_chunks = math.ceil(length / _CHUNK_WORDS)
            for chunk_idx in range(num_chunks):
                start = length * chunk_idx // num_chunks
                end = length * (chunk_idx + 1) // num_chunks
                chunks_by_length[end - start].append((item, item_offset + start))
        for length, chunks in chunks_by_length.items():
            for offset in range(0, len(chunks), _EMBED_BATCH_SIZE):
                items, starts = np.array(chunks[offset : offset + _EMBED_BATCH_SIZE]).T
                yield items, words.hashes[starts[:, None] + np.arange(length)]


def _build_bit_table(entries: DataFrame, slots_per_mark: int) -> np.ndarray:
    """Build a table of 64-bit slots, setting each entry's ``bit`` in the slot selected by its ``hash``."""
    num_slots = min(1 << (slots_per_mark * entries.count()).bit_length(), _MAX_SLOTS)
    slots = (
        entries.groupBy(F.col("hash").bitwiseAND(num_slots - 1))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit)))"))
        .toArrow()
    )
    table = np.zeros(num_slots, np.int64)
    table[slots[0].to_numpy()] = slots[1].to_numpy()
    return table.view(np.uint64)


def _lookup_slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[(hashes & (len(table) - 1)).astype(np.intp)]


@dataclass(frozen=True)
class _BenchmarkPrefilter:
    """Benchmark state broadcast to the document scan: CGK walks per chunk length, plus the bigram and key filters.

    In ``pairs``, bit ``n - 1`` of a slot is set if an ``n``-word chunk has a bigram that hashes to that slot.
    """

    rate: float
    walks: Mapping[int, cgk.Walks]
    pairs: np.ndarray
    keys: np.ndarray

    def _window_starts(self, hits: np.ndarray, length: int) -> np.ndarray:
        """Return the starts of windows with enough ``hits``, the positions of bigrams seen in chunks of this length."""
        num_ngrams = max(length - 1, 1)
        min_hits = num_ngrams - 2 * _allowed_edits(length, self.rate)
        first_hits = hits[: max(len(hits) - min_hits + 1, 0)]
        last_hits = hits[min_hits - 1 :]
        fits_window = last_hits - first_hits < num_ngrams
        max_starts = first_hits[fits_window]
        min_starts = np.maximum(
            last_hits[fits_window] - num_ngrams + 1,
            np.append(0, max_starts[:-1] + 1)[: len(max_starts)],
        )
        return concat_ranges(min_starts, max_starts - min_starts + 1)

    def _keys_at(
        self, words: Words, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        regions = (starts - words.offsets[rows]) // _REGION_WORDS
        positions = starts[:, None] + np.arange(length)
        windows = np.where(
            positions < words.offsets[rows + 1, None],
            words.hashes.take(positions, mode="clip"),
            0,
        )
        # Deduplicate windows within each region, since repetitive text produces many identical ones.
        window_hashes = windows @ mix64(np.arange(1, length + 1, dtype=np.uint64))
        unique_idx = np.unique(
            window_hashes + mix64(((rows << 32) + regions).astype(np.uint64)),
            return_index=True,
        )[1]
        for offset in range(0, len(unique_idx), _EMBED_BATCH_SIZE):
            batch_idx = unique_idx[offset : offset + _EMBED_BATCH_SIZE]
            keys = self.walks[length].keys(windows[batch_idx])
            window_idx, key_idx = np.nonzero(
                _lookup_slots(self.keys, keys) >> (keys >> 58) & 1
            )
            yield rows[batch_idx[window_idx]], regions[batch_idx[window_idx]], keys[
                window_idx, key_idx
            ].view(np.int64)

    def window_keys(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(rows, regions, keys)`` batches for the window keys that may match a benchmark item."""
        length_masks = _lookup_slots(self.pairs, _hash_ngrams(words.hashes, 2))
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        for length in self.walks:
            if length == 1:
                hits = np.flatnonzero(_lookup_slots(self.pairs, words.hashes) & 1)
            else:
                hits = hit_positions[(length_masks & np.uint64(1 << (length - 1))) != 0]
            starts = self._window_starts(hits, length)
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield from self._keys_at(
                    words, starts[offset : offset + _WINDOW_BATCH_SIZE], length
                )


def _embed_items(
    items: DataFrame, max_edit_rate: float, recall: float
) -> tuple[DataFrame, _BenchmarkPrefilter]:
    """Return one row per ``item`` and LSH key, along with the prefilter built from all items."""

    def emit_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _iter_item_chunks(batches):
            hashes = _hash_ngrams(chunks, chunks.shape[1]).ravel().view(np.int64)
            yield pa.record_batch(
                {"hash": hashes, "bit": np.full(len(hashes), chunks.shape[1] - 1)}
            )

    ngrams = stored(
        items.mapInArrow(emit_ngrams, "hash bigint, bit bigint"), "item-pairs"
    )
    lengths = sorted(bit + 1 for (bit,) in ngrams.select("bit").distinct().collect())
    walks = {
        length: cgk.walks_for_recall(
            length, _allowed_edits(length, max_edit_rate), recall
        )
        for length in lengths
    }

    def emit_item_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, chunks in _iter_item_chunks(batches):
            keys = walks[chunks.shape[1]].keys(chunks)
            yield pa.record_batch(
                {
                    "key": keys.ravel().view(np.int64),
                    "item": np.repeat(item_ids, keys.shape[1]),
                }
            )

    item_keys = stored(
        items.mapInArrow(emit_item_keys, "key bigint, item bigint"), "item-keys"
    )
    key_entries = item_keys.selectExpr(
        "key AS hash", "shiftrightunsigned(key, 58) AS bit"
    )
    return item_keys, _BenchmarkPrefilter(
        max_edit_rate,
        walks,
        _build_bit_table(ngrams, slots_per_mark=64),
        _build_bit_table(key_entries, slots_per_mark=4),
    )


def _compute_window_keys(texts: DataFrame, prefilter: _BenchmarkPrefilter) -> DataFrame:
    prefilter_bc = texts.sparkSession.sparkContext.broadcast(prefilter)

    def emit_window_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for rows, regions, keys in prefilter_bc.value.window_keys(
                _split_normalized_words(batch["text"])
            ):
                key_table = pa.table({"row": rows, "region": regions, "key": keys})
                for grouped in (
                    key_table.group_by(["row", "region"], False)
                    .aggregate([("key", "distinct")])
                    .to_batches()
                ):
                    doc_keys = batch["doc"].take(grouped["row"])
                    yield pa.record_batch(
                        {
                            "doc": doc_keys,
                            "region": grouped["region"],
                            "keys": grouped["key_distinct"],
                        }
                    )

    window_keys = stored(
        texts.mapInArrow(
            emit_window_keys, f"{_DOC_KEY_DDL}, region bigint, keys array<bigint>"
        ),
        "window-keys",
    )
    prefilter_bc.destroy()
    return window_keys


def _find_candidates(window_keys: DataFrame, item_keys: DataFrame) -> DataFrame:
    """Return each ``doc`` and ``item`` pair that shares an LSH key, with the matching ``regions``.

    A passage quoted by many documents has the same keys in each, so passages are deduplicated before the join.
    """
    window_keys = window_keys.withColumn("passage", F.xxhash64(F.sort_array("keys")))
    passages = window_keys.select("passage", "keys").dropDuplicates(["passage"])
    passage_items = (
        passages.select("passage", F.explode("keys").alias("key"))
        .join(item_keys, "key")
        .drop("key")
        .distinct()
    )
    candidates = window_keys.drop("keys").join(passage_items, "passage")
    return stored(
        candidates.groupBy("doc", "item").agg(F.collect_set("region").alias("regions")),
        "item-candidates",
    )


def _merged(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. The input must be in ascending order."""
    merged: list[list[int]] = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, max_edit_rate: float
) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, candidate_items = _split_normalized_words(
                batch["text"]
            ), pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            patterns = _split_normalized_words(candidate_items["text"])
            rows = pc.list_parent_indices(batch["wanted"])
            distances = []
            for i, (row, regions) in enumerate(
                zip(rows.to_pylist(), candidate_items["regions"].to_pylist())
            ):
                pattern = patterns.spelled(*patterns.offsets[i : i + 2])
                max_edits, (doc_start, doc_end) = (
                    _allowed_edits(len(pattern), max_edit_rate),
                    words.offsets[row : row + 2],
                )
                starts, margin = (
                    doc_start + region * _REGION_WORDS for region in sorted(regions)
                ), len(pattern) + max_edits
                spans = _merged(
                    (
                        max(start - margin, doc_start),
                        min(start + _REGION_WORDS + margin, doc_end),
                    )
                    for start in starts
                )
                distance = min(
                    substring_edit_distance(pattern, words.spelled(*span))
                    for span in spans
                )
                distances.append(distance if distance <= max_edits else None)
            key_columns = {
                "doc": batch["doc"].take(rows),
                "item_id": candidate_items["item_id"],
            }
            metric_columns = {
                "item_words": np.diff(patterns.offsets),
                "edits": pa.array(distances, pa.int32()),
            }
            yield pa.record_batch(key_columns | metric_columns)

    items_by_doc = candidates.join(items, "item").groupBy("doc")
    items_by_doc = items_by_doc.agg(
        F.collect_list(F.struct("item_id", "text", "regions")).alias("wanted")
    )
    candidate_docs = (
        filter_possible_matches(texts, candidates, "doc")
        .dropDuplicates(["doc"])
        .join(items_by_doc, "doc")
    )
    return candidate_docs.mapInArrow(
        verify_batches, f"{_DOC_KEY_DDL}, item_id bigint, item_words bigint, edits int"
    ).dropna(subset="edits")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
) -> DataFrame:
    """Return one row per document-item match: ``doc`` (the document key), ``item_id``, ``item_words`` and ``edits``.

    An ``n``-word item matches if some passage is within ``floor(n * max_edit_rate)`` word edits of it.
    Every match is verified. Exact matches are always found, and matches with the maximum number of edits are
    found with probability ``recall``. ``benchmark`` must have ``item_id`` and ``text``; every item is searched.

    Items and documents with no words never match, and empty inputs produce no rows. Duplicate rows on either
    side count once. Each text is processed in linear time and is shuffled only if it has a candidate match.
    """
    if not 0 <= max_edit_rate <= 0.3 or not 0 < recall < 1:
        raise ValueError(
            "max_edit_rate must be from 0 to 0.3, and recall between 0 and 1"
        )
    ship_package(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    item_keys, prefilter = _embed_items(items, max_edit_rate, recall)
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    matches = _verify_candidates(
        texts,
        _find_candidates(_compute_window_keys(texts, prefilter), item_keys),
        items,
        max_edit_rate,
    )
    return stored(
        matches.groupBy("doc", "item_id", "item_words").agg(
            F.min("edits").alias("edits")
        ),
        "item-matches",
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = MIN_ITEM_WORDS,
    **options: float,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, and the ``closest_item`` with its ``edits`` for each row.

    Only items with at least ``min_words`` words count; ``compute_item_exposure`` also reports shorter ones.
    ``options`` are passed to ``find_benchmark_matches``. Ties for the closest item go to the smallest ID. Null and
    duplicate IDs are preserved, other columns are ignored, and all rows are clean if the benchmark is empty.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, **options)
        .filter(F.col("item_words") >= min_words)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("edits", "item_id")).alias("closest"),
        )
    )
    return (
        docs.select(document_key().alias("doc"))
        .join(match_stats, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.edits",
        )
    )


def compute_item_exposure(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``item_id``, ``item_words``, ``n_docs`` and the minimum ``edits`` for each matched item of any length."""
    matches_by_item = find_benchmark_matches(docs, benchmark, **options).groupBy(
        "item_id", "item_words"
    )
    return matches_by_item.agg(
        F.count("*").alias("n_docs"), F.min("edits").alias("edits")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = MIN_ITEM_WORDS,
    **options: float,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags as contaminated, preserving all columns."""
    contaminated = (
        find_benchmark_matches(docs, benchmark, **options)
        .filter(F.col("item_words") >= min_words)
        .select("doc")
    )
    return (
        with_document_key(docs)
        .join(
            broadcast_if_small(contaminated, contaminated.count()), "doc", "left_anti"
        )
        .select("row.*")
    )
