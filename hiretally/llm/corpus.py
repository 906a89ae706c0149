"""DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.sources.scratch import new_scratch_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BITMAP_WORDS = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Return a composite join key of ``doc_id`` and a text hash, which works even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("version"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the document key as ``doc`` and all input columns as a ``row`` struct; unpack with ``select("row.*")``."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the result supports column pruning and can be counted without a full scan.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a random sample of at most ``max_rows`` rows. Use only for tuning that affects speed or size."""
    return (
        df.sample(min(1.0, max_rows / max(df.count(), 1)), seed=0)
        .limit(max_rows)
        .toArrow()
    )


def _join_bitmap(df: DataFrame, keys_df: DataFrame, on: str, how: str) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({on}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)


def filter_possible_matches(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``df`` whose join key ``on`` may occur in ``keys_df``, to reduce a later join's shuffle.

    Keys are hashed into a bitmap of 2^19 words, which bounds the broadcast size regardless of key
    count. There are no false negatives, but the false positive rate grows with the number of keys.
    """
    return _join_bitmap(df, keys_df, on, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, on: str
) -> DataFrame:
    """Return the rows of ``df`` that ``filter_possible_matches`` excludes."""
    return _join_bitmap(df, keys_df, on, "left_anti")
