"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

The vocabulary grows with the corpus, so it is sharded, with one ``fm_index`` per shard. A *route* is the
partition key that co-locates a query with its possible matches. It fixes the query length and the number
of code points in the prefix (``head``) and suffix (``tail``) that must match exactly. The two initial
routes are the two halves of the word. A skewed route is split by halving the span that contains the
edit again, which does not lose any pairs.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.llm.corpus import (
    document_key,
    filter_possible_matches,
    stored,
    select_id_and_text,
    sanitize_text,
)
from hiretally.llm.fm_index import LEFT, RIGHT, WordIndex
from hiretally.llm.rewriting import rewrite_texts
from hiretally.llm.workers import ship_package
from hiretally.operators.hot_keys import broadcast_if_small

# ASCII letters and the upper range of Latin-1.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5
# Approximate number of code points per index. Building an index takes about 150 bytes per code point.
SHARD_SYMBOLS = 500_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_CAPITALS, _CAPITALS.lower())
_TO_UPPER = str.maketrans(_CAPITALS.lower(), _CAPITALS)


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows, duplicate rows are all counted, and other columns are ignored.
    Runtime is linear in text length.
    """
    return _explode_words(select_id_and_text(docs), min_length)


def _explode_words(docs: DataFrame, min_length: int) -> DataFrame:
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), F.lit(0)
    )
    # ASCII fast path: lower() gives the same result as translate() and is several times faster.
    lower_sql = f"if(octet_length(run) = length(run), lower(run), translate(run, '{_CAPITALS}', lower('{_CAPITALS}')))"
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", f"{lower_sql} AS word"
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = occurrences.filter(F.length("word") >= max(min_length, 1))
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _split_routes(routes: DataFrame) -> DataFrame:
    """Split each route in two, requiring an exact match on the left or right half of its unconstrained span."""
    left_length = "int((query_length - head - tail) DIV 2)"
    right_length = f"query_length - head - tail - {left_length}"
    halves = f"""stack(2, coalesce(exact_half, {LEFT}), head + {left_length}, tail,
                          coalesce(exact_half, {RIGHT}), head, tail + {right_length}) AS (exact_half, head, tail)"""
    split_df = routes.selectExpr("word", "n", "query_length", halves)
    return split_df.withColumn(
        "route", F.expr("xxhash64(head, left(word, head), right(word, tail))")
    )


def assign_word_shards(vocabulary: DataFrame, shard_symbols: int) -> DataFrame:
    """Return the words assigned to each ``shard``. ``exact_half`` is null for rows that are indexed but not queried.

    A route that cannot be split has at most two unconstrained code points, so the alphabet bounds its size.
    """
    lengths = "explode(sequence(greatest(length(word) - 1, 1), length(word) + 1)) AS query_length"
    pending = vocabulary.selectExpr(
        "word", "n", lengths, "int(NULL) AS exact_half", "0 AS head", "0 AS tail"
    )
    can_split = F.expr("query_length - head - tail > 1")
    symbols = F.length("word") + 1
    assigned_routes, total_symbols = [], 0
    while pending is not None:
        routes = _split_routes(pending)
        sizes = routes.groupBy("route").agg(
            F.sum(symbols).alias("symbols"), F.bool_or(can_split).alias("can_halve")
        )
        sizes = stored(sizes, "word-routes")
        is_skewed = F.col("can_halve") & (F.col("symbols") > shard_symbols)
        num_skewed, num_symbols = sizes.agg(
            F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("symbols")))
        ).first()
        pending = None
        total_symbols = total_symbols + (num_symbols or 0)
        if num_skewed:
            skewed_routes = broadcast_if_small(
                sizes.filter(is_skewed).select(F.col("route").alias("crowd")),
                num_skewed,
            )
            needs_split = (F.col("route") == F.col("crowd")) & can_split
            pending = stored(
                routes.join(skewed_routes, needs_split, "left_semi"), "crowded-words"
            )
            routes = routes.join(skewed_routes, needs_split, "left_anti")
        assigned_routes.append(routes)
    return reduce(DataFrame.union, assigned_routes).select(
        F.pmod("route", F.lit(total_symbols // shard_symbols + 1)).alias("shard"),
        "word",
        "n",
        F.expr("if(length(word) = query_length, exact_half, NULL)").alias("exact_half"),
    )


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = pa.Table.from_batches(batches)
    encoded = shard["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = np.zeros(len(words), np.int64)
    exact_halves = shard["exact_half"].fill_null(0).to_numpy()
    counts[word_ids] = shard["n"].to_numpy()
    index = WordIndex(words.to_pylist())
    for half in (LEFT, RIGHT):
        for queries, matches in index.near_words(
            np.unique(word_ids[exact_halves == half]), half
        ):
            yield pa.record_batch(
                {
                    "word": words.take(queries),
                    "near": words.take(matches),
                    "near_n": counts[matches],
                }
            )


def near_words(vocabulary: DataFrame, shard_symbols: int = SHARD_SYMBOLS) -> DataFrame:
    """Pair each ``word`` with every ``near`` word at edit distance 1, along with that word's count ``near_n``.

    An edit inserts, deletes or substitutes one code point. ``vocabulary`` must contain distinct, non-empty
    words with their counts ``n``. The number of neighbours per word is bounded by the alphabet size and
    word length, regardless of vocabulary size.
    """
    ship_package(vocabulary.sparkSession)
    shards = assign_word_shards(vocabulary, shard_symbols).groupBy("shard")
    return (
        shards.applyInArrow(_search_shard, "word string, near string, near_n bigint")
        .repartition("word")
        .distinct()
    )


def _resolve_roots(forms: DataFrame, dominance: float) -> DataFrame:
    """Resolve each chain of ``form`` links to its root by pointer jumping.

    Counts grow by at least a factor of ``dominance`` at each link, which bounds the chain length.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    (max_ratio,) = forms.agg(F.max("form_n") / F.min("n")).first()
    max_depth = math.log(max_ratio or 1, dominance)
    depth = 1
    while depth < max_depth:
        next_hop = roots.selectExpr("word AS root", "root AS next")
        roots = stored(
            roots.join(next_hop, "root", "left").selectExpr(
                "word", "coalesce(next, root) AS root"
            ),
            "roots",
        )
        depth *= 2
    return roots


def group_variants(
    vocabulary: DataFrame,
    *,
    dominance: float = MIN_FREQUENCY_RATIO,
    shard_symbols: int = SHARD_SYMBOLS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``count_words``.

    ``form`` is the word's most frequent neighbour, with ties broken by code point order, provided it occurs
    at least ``dominance`` times as often; otherwise it is null. ``root`` is the end of the chain of forms,
    or the word itself if it has no form. An empty vocabulary returns no rows, and ``shard_symbols`` does
    not affect the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could run in a circle")
    vocabulary = stored(
        vocabulary.select("word", F.col("n").cast("bigint")), "vocabulary"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    neighbours = (
        near_words(vocabulary, shard_symbols)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best)
    )
    is_dominant = -F.col("best.rank") >= dominance * F.col("n")
    forms = vocabulary.join(neighbours, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("best.near")).alias("form"),
        F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
    )
    forms = stored(forms, "word-forms")
    return forms.join(_resolve_roots(forms, dominance), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the vocabulary of ``docs`` and group its spelling variants with ``group_variants``."""
    return group_variants(
        count_words(extract_word_occurrences(docs, min_length), min_length, min_count)
    )


def _replace_variants(text: str, variants: list[dict]) -> str:
    root_by_word = {variant["word"]: variant["root"] for variant in variants}

    def replace_match(match: re.Match) -> str:
        word = match[0]
        if (root := root_by_word.get(word.translate(_TO_LOWER))) is None:
            return word
        num_upper = len(root) if word.isupper() else int(word[0] in _CAPITALS)
        return root[:num_upper].translate(_TO_UPPER) + root[num_upper:]

    return re.sub(f"{LETTER_PATTERN}+", replace_match, text)


def normalize_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each ``word`` from ``group_variants`` with its ``root`` in ``text``, keeping all rows and columns.

    A correctly spelled rare word can be one edit away from a frequent word, so pass only groups you trust.
    All-caps and capitalised words keep their casing, for A-Z only. Everything else is unchanged, including
    null or empty texts and empty inputs, and null or duplicate ids do not affect the result. Runtime is
    linear in text length, and only texts that might contain a variant can be shuffled.
    """
    variants = stored(groups.filter("word != root").select("word", "root"), "variants")
    (min_length,) = variants.agg(F.min(F.length("word"))).first()
    if min_length is None:
        return docs
    words = _explode_words(
        docs.select(document_key().alias("doc_id"), sanitize_text().alias("text")),
        min_length,
    )
    matches = filter_possible_matches(words, variants, "word").join(variants, "word")
    edits = matches.groupBy(F.col("doc_id").alias("doc")).agg(
        F.collect_set(F.struct("word", "root")).alias("edits")
    )
    return rewrite_texts(docs, edits, _replace_variants)
