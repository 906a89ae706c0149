"""Rule-based quality filtering: a table of thresholds compiled into a single projection without UDFs.

Most default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretally.llm.corpus import WORD_PATTERN, sanitize_text
from hiretally.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of a text's counts, or on its ratio to the count named by ``per``.

    A ratio with a zero denominator is undefined and never violates the rule.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None

    def broken(self, counts: Column) -> Column:
        value = (
            counts[self.count]
            if self.per is None
            else F.try_divide(counts[self.count], counts[self.per])
        )
        out_of_bounds = (value < F.lit(self.minimum)) | (value > F.lit(self.maximum))
        return F.coalesce(out_of_bounds, F.lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", maximum=0.5),
)

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("too_long", "n_words", maximum=100_000),
    Rule("word_length", "word_chars", per="n_words", minimum=2.5, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("capitals", "n_capitals", per="word_chars", maximum=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", minimum=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicates adjacent."""
    trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, pos: F.struct(
            F.concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("gram"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["gram"].isin(
                F.get(sorted_trigrams, index - 1)["gram"],
                F.get(sorted_trigrams, index + 1)["gram"],
            )

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate)["at"],
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return _let(F.sort_array(trigrams), count_covered_words)


def _build_counts_struct(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def evaluate_rules(
    text: Column,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of ``counts`` and the names of the ``failed_rules`` for a non-null text.

    Lines are split on line feeds, and lines without a word are ignored. A line is a duplicate if it
    equals an earlier one.
    """
    tokenized = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def build_result(counts: Column) -> Column:
        failed_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failed_names).alias("failed_rules")
        )

    return _let(
        _let(
            tokenized,
            lambda doc: _build_counts_struct(
                doc["text"], doc["words"], doc["lines"], stop_words
            ),
        ),
        build_result,
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``evaluate_rules`` counts, ``failed_rules`` and ``kept`` (no failures) for each row.

    Rows are evaluated independently, so null and duplicate ids pass through. Null or empty text has
    all-zero counts, and empty input returns no rows. Other columns are ignored. No shuffle is needed,
    but a document's words are held as arrays in one task, so very long texts need enough memory.
    """
    return docs.select(
        "doc_id", evaluate_rules(sanitize_text(), rules, stop_words).alias("found")
    ).select(
        "doc_id",
        "found.counts.*",
        "found.failed_rules",
        (F.size("found.failed_rules") == 0).alias("kept"),
    )
