"""A Bloom filter for pre-filtering rows against a large key set without shuffling them.

A key set that is too large to broadcast can still be broadcast as a Bloom filter. There are no false
negatives, and the exact join or comparison that follows removes false positives. The false positive rate
is about 5% for five million keys; a more saturated filter prunes fewer rows but never changes the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.operators.hot_keys import BROADCAST_ROWS
from hiretally.sources.scratch import materialize

# Maximum number of 64-bit words in the filter table.
BLOOM_FILTER_WORDS = BROADCAST_ROWS


def _with_bit_positions(df: DataFrame, hash_expr: Column) -> DataFrame:
    """Add the word index (``_word``) and the mask of up to three bits (``_bits``) for each row's hash."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    position_columns = {
        "_word": F.pmod(F.shiftright("_hash", 18), F.lit(BLOOM_FILTER_WORDS)),
        "_bits": F.expr(bitmask),
    }
    return df.withColumn("_hash", hash_expr).withColumns(position_columns)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a table of ``words`` and probed with ``hashed``, a non-null 64-bit row hash."""

    words: DataFrame
    hashed: Column

    @classmethod
    def of(cls, hashes: DataFrame, hash_expr: Column) -> "Sieve":
        """Build a filter that matches every row whose hash is in the single-column DataFrame ``hashes``."""
        bit_positions = _with_bit_positions(hashes.toDF("_hash"), F.col("_hash"))
        return cls(
            materialize(
                bit_positions.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
            ),
            hash_expr,
        )

    def _where(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined = _with_bit_positions(df, self.hashed).join(
            F.broadcast(self.words), "_word", "left"
        )
        return joined.filter(
            F.expr("(_bits & ~coalesce(_set, 0L)) = 0") == keep_matches
        ).select(*df.columns)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may be in the set. Identical rows always get the same result."""
        return self._where(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that are definitely not in the set, the complement of ``passed``."""
        return self._where(df, False)
