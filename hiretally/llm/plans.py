"""Pipelines that run the corpus operators on a directory of Parquet tables with production settings.

Each pipeline takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains ``documents``,
``labels``, ``benchmark`` and ``pages`` and is never modified. Files are written to shared scratch storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretally.llm import (
    decontamination,
    line_dedup,
    merkle,
    packing,
    pii,
    pii_patterns,
    quality_classifier,
    quality_rules,
    secret_patterns,
    secret_scan,
    simhash,
    spelling,
    token_counts,
    token_files,
    warc,
)
from hiretally.llm.boosting import Forest
from hiretally.llm.tokenizer import tokenizer_path
from hiretally.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train a classifier on ``labels.quality``, excluding the held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.train_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in a training sequence."""
    return packing.tokenize_into_pieces(
        docs, tokenizer_path(WORD_TOKENIZER), capacity=SEQUENCE_TOKENS, end_id=1
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether it passes all rules."""
    results_df = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    return decontamination.detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return token_files.read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's checksum and position."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the number of lines removed."""
    return line_dedup.dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = quality_classifier.score_documents(
        docs, train_quality_model(docs, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each record's type and payload digest."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all spans as a string."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.base AND span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_spans(
        pii.detect_pii(docs, pii.train_span_model(docs)), pii_patterns.BASE_KINDS
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets and linked credential parts, with counts and a digest of the base spans."""
    return _summarize_spans(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_patterns.BASE_KINDS,
    )


def write_and_verify_manifest(docs: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Write the Merkle manifest of ``docs`` to scratch storage and verify each leaf against ``replica_df``."""
    manifest_dir = new_scratch_path(docs.sparkSession, "manifest")
    merkle.write_manifest(docs, manifest_dir)
    return merkle.Manifest(docs.sparkSession, manifest_dir).verify(replica_df)


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word to the much more frequent word it is likely a spelling variant of."""
    return spelling.find_spelling_variants(read_table(spark, data_dir, "documents"))
