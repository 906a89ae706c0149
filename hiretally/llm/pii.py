"""Detect and mask PII using fixed patterns, plus additional spans from a weakly supervised classifier.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-
maximisation estimates their accuracies from their agreement, which turns the votes into soft
labels. These train the span classifier, whose features are only each span's shape, characters and
context, not the votes. A span's final score combines the weighted votes with the classifier output.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretally.llm.boosting import sigmoid
from hiretally.llm.corpus import stored, select_id_and_text
from hiretally.llm.pii_labelers import (
    KINDS,
    LABELERS,
    find_candidate_spans,
    features,
    votes,
)
from hiretally.llm.pii_patterns import DIGIT, Span, find_base_spans
from hiretally.llm.text_arrays import small_batches
from hiretally.llm.weak_supervision import estimate_accuracies, fit_logistic, log_odds
from hiretally.llm.workers import ship_package

DEFAULT_SPAN_SAMPLE_SIZE = 20_000

_NUM_FEATURE_SLOTS = 1 << 18
# Prior log odds that a candidate is PII; negative because most candidates are not.
_PRIOR_MARGIN = -1.0
# Spans with no votes are treated as negatives, but many are actually PII, so they get a low sample weight.
_UNVOTED_WEIGHT = 0.1
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)
_EXAMPLE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


def _to_vote_matrix(spans: pa.Table) -> np.ndarray:
    return pc.list_flatten(spans["votes"]).to_numpy().reshape(-1, len(LABELERS))


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler ``accuracies`` by name, their log odds (``trust``), and the span classifier's ``weights``."""

    accuracies: dict[str, float]
    trust: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, vote_counts: pa.Table, examples: pa.Table) -> "SpanModel":
        """Fit on the ``count`` per ``votes`` pattern and examples with ``features``. With no examples, only votes apply."""
        accuracies = estimate_accuracies(
            _to_vote_matrix(vote_counts), vote_counts["count"].to_numpy()
        )
        labeler_weights = log_odds(accuracies)
        vote_matrix = _to_vote_matrix(examples)
        has_votes = vote_matrix.any(axis=1)
        feature_indices = examples["features"].combine_chunks()
        weights = fit_logistic(
            pc.list_parent_indices(feature_indices).to_numpy(),
            feature_indices.flatten().to_numpy(),
            targets=np.where(has_votes, sigmoid(vote_matrix @ labeler_weights), 0),
            counts=np.where(has_votes, 1, _UNVOTED_WEIGHT),
            size=_NUM_FEATURE_SLOTS,
            offset=_PRIOR_MARGIN,
        )
        return cls(dict(zip(LABELERS, accuracies.tolist())), labeler_weights, weights)

    def probability(self, text: str, span: Span) -> float:
        classifier_margin = self.weights[features(text, span, _NUM_FEATURE_SLOTS)].sum()
        return float(
            sigmoid(_PRIOR_MARGIN + classifier_margin + self.trust @ votes(text, span))
        )


def _extract_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans and the candidate spans that overlap none of them."""
    has_digit = DIGIT.search(text) is not None
    base_spans = find_base_spans(text, has_digit)
    starts = [span.start for span in base_spans]
    max_ends = [0, *accumulate((span.end for span in base_spans), max)]
    return base_spans, [
        span
        for span in find_candidate_spans(text, has_digit)
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        spans = (
            (text, span)
            for text in batch["text"].to_pylist()
            for span_list in _extract_spans(text)
            for span in span_list
        )
        examples = [
            (span.kind, votes(text, span), features(text, span, _NUM_FEATURE_SLOTS))
            for text, span in spans
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(examples, _EXAMPLE_TYPE))


def train_span_model(
    docs: DataFrame, sample_size: int = DEFAULT_SPAN_SAMPLE_SIZE
) -> SpanModel:
    """Train a span model on an unlabeled corpus.

    Labeler accuracies are estimated from all spans, aggregated by vote pattern, which has bounded cardinality.
    The classifier is fitted on a stratified sample of distinct spans: per kind, at most ``sample_size`` with
    votes and as many without. Sampling is hash-based, so the model does not depend on the input partitioning.
    """
    ship_package(docs.sparkSession)
    spans = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(
            _extract_examples, "kind string, votes array<tinyint>, features array<int>"
        )
    )
    spans = stored(spans, "span-examples")
    sample_window = Window.partitionBy(
        "kind", F.expr("array_max(votes) > 0 OR array_min(votes) < 0")
    ).orderBy("draw")
    distinct_spans = spans.distinct().withColumn(
        "draw", F.xxhash64("votes", "features")
    )
    examples = distinct_spans.withColumn(
        "place", F.row_number().over(sample_window)
    ).filter(F.col("place") <= sample_size)
    return SpanModel.fit(
        spans.groupBy("votes").count().toArrow(), examples.toArrow().sort_by("draw")
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share the first one's mask."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame, model: SpanModel, *, threshold: float = 0.5, mask: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, plus the masked ``text`` if ``mask`` is set.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``base`` flag that is true if a
    fixed pattern matched it. Base spans are always kept. A candidate is added if it scores at least ``threshold``
    and overlaps no base span or higher-scoring selected candidate. Spans are sorted by start, then by ``KINDS``.

    Null and duplicate ids pass through, null text is treated as empty and has no spans, empty input gives
    empty output, and other columns are ignored. Runs in time linear in the text length, with no shuffle.
    """
    ship_package(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def detect_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans_per_doc, masked_texts = [], []
            for text in batch["text"].to_pylist():
                base_spans, candidates = _extract_spans(text)
                scored_spans = [
                    (model_broadcast.value.probability(text, span), span)
                    for span in candidates
                ]
                selected_spans = _select_non_overlapping_spans(
                    [entry for entry in scored_spans if entry[0] >= threshold],
                    len(text),
                )
                spans = sorted(
                    base_spans + selected_spans,
                    key=lambda span: (span.start, KINDS.index(span.kind)),
                )
                base_span_set = set(base_spans)
                spans_per_doc.append([(*span, span in base_span_set) for span in spans])
                masked_texts.append(mask_spans(text, spans) if mask else None)
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans_per_doc, pa.list_(_SPAN_TYPE)),
            }
            yield pa.record_batch(
                columns
                | ({"text": pa.array(masked_texts, pa.string())} if mask else {})
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, base: boolean>>"
    return select_id_and_text(docs).mapInArrow(
        detect_spans, f"{schema}, text string" if mask else schema
    )


def _select_non_overlapping_spans(
    scored_spans: list[tuple[float, Span]], text_length: int
) -> list[Span]:
    """Greedily select non-overlapping spans by descending score, breaking ties by earliest start."""
    selected = []
    covered = np.zeros(text_length if scored_spans else 0, bool)
    for _, span in sorted(scored_spans, key=lambda entry: (-entry[0], entry[1].start)):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append(span)
    return selected
