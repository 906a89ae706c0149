"""Detect and redact credentials, which often consist of an identifier, a secret and an endpoint.

A short password or high-entropy string is weak evidence by itself, and a username or hostname is none.
A single scan therefore extracts all candidate parts. An interval join then links each secret to nearby
identifiers and endpoints in the same scope, such as a paragraph or config section. Low-confidence secrets
are reported only if such a part confirms them, and identifiers and endpoints only with a reported secret.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.llm import secret_patterns
from hiretally.llm.corpus import document_key, stored, select_id_and_text, sanitize_text
from hiretally.llm.pii import mask_spans
from hiretally.llm.pii_patterns import Span
from hiretally.llm.rewriting import rewrite_texts
from hiretally.llm.secret_patterns import (
    BASE_KINDS,
    KINDS_BY_CUE,
    ENDPOINT,
    IDENTIFIER,
    KINDS,
    RULES,
    SECRET,
    PREFILTER_PATTERN,
)
from hiretally.llm.workers import ship_package

# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 300
# Candidate texts are copied out of their batch for cue matching, so limit how many are copied at once.
_SCAN_BATCH_SIZE = 64

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_PART_FIELDS = {**_SPAN_FIELDS, "scope": pa.int32(), "covered": pa.bool_()}
_SCAN_SCHEMA = """doc_id {key}, base array<struct<kind: string, start: int, end: int>>,
    parts array<struct<kind: string, start: int, end: int, scope: int, covered: boolean>>"""


def _get_candidate_kinds(texts: pa.Array) -> list[set[str]]:
    """Return, for each text, the kinds whose cue pattern matches it."""
    candidate_kinds = [set() for _ in range(len(texts))]
    for cue, kinds in KINDS_BY_CUE.items():
        for row in _find_matching_rows(texts, cue).to_pylist():
            candidate_kinds[row].update(kinds)
    return candidate_kinds


def _find_matching_rows(column: pa.Array, pattern: str) -> pa.Array:
    return pc.indices_nonzero(pc.match_substring_regex(column, pattern))


def _scan_text(text: str, kinds: set[str]) -> tuple[list[tuple], list[tuple]]:
    """Return the base spans and credential parts, flagging each part that base spans fully cover."""
    base_spans = list(secret_patterns.find_base_spans(text, kinds))
    base_mask = bytearray(len(text))
    for _, start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    parts = secret_patterns.parts(text, kinds)
    return base_spans, [
        (*part, base_mask.find(0, part.start, part.end) < 0) for part in parts
    ]


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base_spans = [()] * len(batch)
        parts = [()] * len(batch)
        candidate_rows = _find_matching_rows(batch["text"], PREFILTER_PATTERN)
        for offset in range(0, len(candidate_rows), _SCAN_BATCH_SIZE):
            rows = candidate_rows.slice(offset, _SCAN_BATCH_SIZE)
            texts = batch["text"].take(rows)
            for row, text, kinds in zip(
                rows.to_pylist(), texts, _get_candidate_kinds(texts), strict=True
            ):
                base_spans[row], parts[row] = _scan_text(text.as_py(), kinds)
        result_columns = pa.array(
            base_spans, pa.list_(pa.struct(_SPAN_FIELDS))
        ), pa.array(parts, pa.list_(pa.struct(_PART_FIELDS)))
        yield pa.record_batch(
            [batch["doc_id"], *result_columns], ["doc_id", "base", "parts"]
        )


def _has_role(part: str, role: str) -> Column:
    return F.col(f"{part}.kind").isin(
        [rule.kind for rule in RULES if rule.role == role]
    )


def link_credential_parts(
    parts_df: DataFrame, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Link each reported ``secret`` to its nearest ``identifier`` and ``endpoint``.

    ``parts_df`` has the columns ``row`` and ``part``. Offsets are bucketed into bins of ``reach`` code
    points, and parts are joined only on the bins within their range. Parts never overlap, so the join
    fan-out per secret is bounded regardless of scope length. Ties in distance go to the earlier part.
    """

    def explode_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(part.start - {margin}, 0) DIV {reach}, (part.end + {margin}L) DIV {reach})"
        return df.selectExpr(
            "row", "part.scope", f"explode({bins_expr}) AS cell", f"part AS {alias}"
        )

    secrets_df = explode_bins(
        parts_df.filter(_has_role("part", SECRET)), "secret", reach
    )
    partners_df = explode_bins(
        parts_df.filter(~_has_role("part", SECRET)), "partner", 0
    )
    distance = F.expr(
        "greatest(partner.start - secret.end, secret.start - partner.end)"
    )
    confirming_pairs = [
        f"{rule.kind} {partner_kind}"
        for rule in RULES
        for partner_kind in rule.confirmed_by
    ]
    is_confirmed = (distance <= reach) & F.concat_ws(
        " ", "secret.kind", "partner.kind"
    ).isin(confirming_pairs)
    is_high_confidence = F.col("secret.kind").isin(
        [rule.kind for rule in RULES if not rule.confirmed_by]
    )

    def nearest_partner(role: str) -> Column:
        sort_key = F.when(
            (distance <= reach) & _has_role("partner", role),
            F.struct(distance, "partner.start", "partner"),
        )
        return F.min(sort_key)["partner"].alias(role)

    return (
        secrets_df.join(partners_df, ["row", "scope", "cell"], "left")
        .groupBy("row", "secret")
        .agg(
            F.bool_or(is_confirmed).alias("confirmed"),
            nearest_partner(IDENTIFIER),
            nearest_partner(ENDPOINT),
        )
        .filter(is_high_confidence | F.col("confirmed"))
        .drop("confirmed")
    )


def _to_span_struct(part: Column) -> Column:
    return F.when(
        part.isNotNull(), F.struct(*(part[name].alias(name) for name in _SPAN_FIELDS))
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by ``KINDS`` order, and add the ``base`` flag to each."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            span["start"],
            rank,
            span.withField("base", span["kind"].isin(*BASE_KINDS)).alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def find_secrets(docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id``, the ``spans`` to redact and the ``credentials`` they form for each row.

    A span has ``kind``, ``start`` and ``end`` (in code points), and a ``base`` flag for base pattern matches.
    Base spans are always included, along with any credential parts they do not fully cover. Spans are
    sorted by start, then by ``KINDS`` order. A credential holds the spans of its ``secret``, ``identifier``
    and ``endpoint``; the last two are nullable.

    Rows are scanned independently, so null and duplicate ids pass through. Null or empty text has no
    spans, empty input returns no rows, and other columns are ignored. Scanning is linear in the text
    length. Only part offsets are shuffled, and secret values are never persisted.
    """
    return _detect_secrets(select_id_and_text(docs), reach)


def _detect_secrets(docs: DataFrame, reach: int) -> DataFrame:
    """Implement ``find_secrets`` for rows with a sanitized ``text`` and a ``doc_id`` of any type."""
    if reach < 1:
        raise ValueError("reach must be at least 1")
    ship_package(docs.sparkSession)
    schema = _SCAN_SCHEMA.format(key=docs.schema["doc_id"].dataType.simpleString())
    scanned_df = docs.mapInArrow(_scan_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scanned_df = stored(scanned_df, "secret-parts")
    roles = (SECRET, IDENTIFIER, ENDPOINT)
    uncovered_parts = F.filter(F.array(*roles), lambda part: ~part["covered"])
    credential = F.struct(
        *(_to_span_struct(F.col(role)).alias(role) for role in roles)
    ).alias("credential")
    linked_df = (
        link_credential_parts(
            scanned_df.select("row", F.explode("parts").alias("part")), reach
        )
        .groupBy("row")
        .agg(
            F.array_distinct(
                F.flatten(F.collect_list(F.transform(uncovered_parts, _to_span_struct)))
            ).alias("added"),
            F.sort_array(F.collect_list(F.struct("secret.start", credential)))[
                "credential"
            ].alias("credentials"),
        )
    )
    has_parts = F.size("parts") > 0
    joined_df = scanned_df.filter(has_parts).join(linked_df, "row", "left")
    return joined_df.unionByName(
        scanned_df.filter(~has_parts), allowMissingColumns=True
    ).select(
        "doc_id",
        _sort_spans(F.concat("base", F.coalesce("added", F.array()))).alias("spans"),
        F.coalesce("credentials", F.array()).alias("credentials"),
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    return mask_spans(
        text, (Span(*(span[name] for name in _SPAN_FIELDS)) for span in spans)
    )


def redact_secrets(docs: DataFrame, *, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's mask. Text without spans, including null or empty
    text, is unchanged. Null and duplicate ids do not affect the result, and empty input returns no rows.
    Redaction is linear in the text length. Only texts that may contain a secret can be shuffled, and no
    text is written to shared scratch storage.
    """
    spans_df = _detect_secrets(
        docs.select(document_key().alias("doc_id"), sanitize_text().alias("text")),
        reach,
    )
    edits = (
        spans_df.filter(F.size("spans") > 0)
        .selectExpr("doc_id AS doc", "spans AS edits")
        .distinct()
    )
    return rewrite_texts(docs, edits, _redact_text)
