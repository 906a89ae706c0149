"""Apply an operator's edits to document texts while shuffling as few documents as possible."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.llm.corpus import (
    filter_definite_non_matches,
    with_document_key,
    filter_possible_matches,
    stored,
    sanitize_text,
)
from hiretally.llm.workers import ship_package


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[str, Any], str]
) -> DataFrame:
    """Replace ``text`` with ``rewrite(text, edits)`` in rows that have edits, preserving all rows and columns.

    ``edits`` has the columns ``doc`` and ``edits``, with at most one row per ``document_key``. Rows excluded
    by a bitmap filter on those keys are neither shuffled nor sent to Python workers.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def apply_edits(texts: pa.Array, batch_edits: pa.Array) -> pa.Array:
        pairs = zip(texts, batch_edits)
        return pa.array(
            [rewrite(t.as_py(), e.as_py()) if e.is_valid else None for t, e in pairs],
            pa.string(),
        )

    keyed_df = with_document_key(docs)
    edits = stored(edits, "text-edits")
    new_text = F.coalesce(apply_edits(sanitize_text("row.text"), "edits"), "row.text")
    candidates_df = filter_possible_matches(keyed_df, edits, "doc").join(
        edits, "doc", "left"
    )
    updated_df = candidates_df.select(
        F.col("row").withField("text", new_text).alias("row")
    )
    return updated_df.select("row.*").union(
        filter_definite_non_matches(keyed_df, edits, "doc").select("row.*")
    )
