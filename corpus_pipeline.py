"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``; its output is written to Parquet and read back as the
next stage's ``docs``. All stages except the last preserve the input columns. Null text is treated as
empty, empty input yields empty output, and extra columns pass through regardless of their names.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretally.llm import (
    decontamination,
    line_dedup,
    packing,
    plans,
    quality_classifier,
    simhash,
)
from hiretally.llm.corpus import WORD_PATTERN, stored
from hiretally.session import build_session

MIN_RETENTION_RATIO = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table in ``data_dir``.

    Each row is scored independently on its text, regardless of id. If there are no labels, all rows are kept.
    """
    return quality_classifier.filter_by_quality_score(
        docs, plans.train_quality_model(docs, data_dir), plans.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and update ``n_chars``.

    A document that loses over half of its characters, or all its words, is dropped: it is mostly a copy, and
    the next stage could no longer match its few edited lines to the original. Documents that lose no lines are
    unchanged. Null ids sort first, and rows with the same id and text are treated identically.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("original")
    deduped_df = line_dedup.dedupe_lines(
        docs.select(
            "doc_id", "text", F.length("text").alias("before"), passthrough_struct
        )
    )
    is_unchanged = F.col("n_lines_removed") == 0
    text_length = F.length("text")
    output_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("original.n_chars")).otherwise(
            text_length.cast(docs.schema["n_chars"].dataType)
        )
        output_row = output_row.withField("n_chars", n_chars)
    should_keep = is_unchanged | (
        (text_length >= MIN_RETENTION_RATIO * F.col("before"))
        & F.col("text").rlike(WORD_PATTERN)
    )
    return (
        deduped_df.filter(should_keep).select(output_row.alias("row")).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicate rows form one cluster, as do all texts that contain no words.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=plans.SHINGLE_WORDS, max_distance=plans.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``, matching on text only."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``.

    Every row is packed, regardless of id; empty text yields only the end-of-text token.
    """
    return packing.pack_pieces(
        plans.build_training_pieces(docs), capacity=plans.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in the cluster's shared directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
