"""Document quality classifier: gradient-boosted trees over features derived only from the text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.llm.boosting import BoostingTrainer, Forest
from hiretally.llm.corpus import select_id_and_text, sanitize_text
from hiretally.llm.stop_words import STOP_WORDS
from hiretally.llm.text_arrays import (
    Words,
    hash_spans,
    mix64,
    iter_slices,
    segment_sums,
    utf8_bytes,
)
from hiretally.llm.workers import ship_package

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&<>@^~\\",
    b"|",
    b'()[]{}=/_"',
    bytes(range(0x80, 0x100)),
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
_STOP_WORD_HASHES = np.sort(Words.of(pa.array(sorted(STOP_WORDS))).hashes)
NUM_FEATURES = len(_BYTE_CLASSES) + 12


def _compute_repetition_ratios(
    hashes: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per document, the fraction of duplicate items and the relative frequency of the most common item."""
    keys, key_counts = np.unique(
        (doc_indices.astype(np.uint64) << 44) | (hashes >> 20), return_counts=True
    )
    key_doc_indices = (keys >> 44).astype(np.intp)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, key_doc_indices, key_counts)
    total = np.maximum(np.bincount(doc_indices, minlength=n_docs), 1)
    return (
        np.bincount(key_doc_indices, key_counts - 1, n_docs) / total,
        max_counts / total,
    )


def _compute_slice_features(batch: pa.Array) -> np.ndarray:
    n_docs, (data, offsets), words = len(batch), utf8_bytes(batch), Words.of(batch)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(n_docs) * n_classes, n_bytes
    ) + _CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(bin_indices, minlength=n_docs * n_classes).reshape(
        n_docs, n_classes
    )

    doc_indices = np.repeat(np.arange(n_docs), n_words)
    lengths = words.ends - words.starts
    hashes = words.hashes
    is_stop_word = (
        _STOP_WORD_HASHES.take(np.searchsorted(_STOP_WORD_HASHES, hashes), mode="clip")
        == hashes
    )
    is_same_doc = doc_indices[:-2] == doc_indices[2:]
    trigram_hashes = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[
        is_same_doc
    ]

    lines = pc.split_pattern(batch, "\n")
    line_data, line_offsets = utf8_bytes(lines.flatten())
    non_empty = np.flatnonzero(np.diff(line_offsets))
    line_doc_indices = pc.list_parent_indices(lines).to_numpy()[non_empty]
    line_hashes = hash_spans(
        line_data, line_offsets[non_empty], line_offsets[non_empty + 1]
    )

    word_denominator = np.maximum(n_words, 1)
    return np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            n_bytes,
            n_words,
            n_words / np.maximum(np.bincount(line_doc_indices, minlength=n_docs), 1),
            *(
                segment_sums(value, words.offsets) / word_denominator
                for value in (lengths, lengths <= 3, lengths > 15, is_stop_word)
            ),
            *_compute_repetition_ratios(hashes, doc_indices, n_docs),
            _compute_repetition_ratios(
                trigram_hashes, doc_indices[2:][is_same_doc], n_docs
            )[0],
            _compute_repetition_ratios(line_hashes, line_doc_indices, n_docs)[0],
        ]
    )


def extract_text_features(batch: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per sanitized text: character classes, lengths, stop words and repetition."""
    return np.concatenate(
        [
            np.empty((0, NUM_FEATURES)),
            *(
                _compute_slice_features(batch[chunk])
                for chunk in iter_slices(batch, 1 << 20)
            ),
        ]
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> Forest:
    """Fit a forest on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low). Null ids and null or other
    labels are ignored. Multiple labels for a document are averaged. If there are no labelled
    documents, the model scores everything 0.5.
    """
    ship_package(docs.sparkSession)
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    @F.arrow_udf("array<double>")
    def featurize(batch: pa.Array) -> pa.Array:
        values = extract_text_features(batch).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, NUM_FEATURES, np.int32), values
        )

    # The broadcast is bounded by max_rows. Rows with the same id are deduplicated to one training example.
    features_df = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", featurize("text").alias("row"))
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["row"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def _quality_score(docs: DataFrame, model: Forest) -> Column:
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(batch)))

    return score(sanitize_text())


def score_documents(docs: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, for each row. Requires no shuffle.

    Null and duplicate ids pass through, null text is scored as empty text, and other columns are ignored.
    """
    return docs.select("doc_id", _quality_score(docs, model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: Forest, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_quality_score(docs, model) >= threshold)
