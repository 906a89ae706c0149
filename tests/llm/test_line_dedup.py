import random
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiretally.llm import line_dedup, plans
from hiretally.llm.edit_distance import is_within_edit_distance
from hiretally.llm.line_dedup import dedupe_lines
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    levenshtein,
    generate_text,
    split_words,
)


def are_near_duplicates(words, other_words, max_edits, min_length):
    def is_within_threshold(left, right):
        lengths = sorted([len(left), len(right)])
        return (
            lengths[0] >= max(min_length, lengths[1] - max_edits)
            and levenshtein(left, right) <= max_edits
        )

    are_short = max(len(words), len(other_words)) <= min_length
    return (
        words == other_words
        or is_within_threshold(words, other_words)
        or are_short
        and is_within_threshold(" ".join(words), " ".join(other_words))
    )


def brute_force_dedup(rows, max_edits, min_length):
    seen_lines, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = split_words(line)
            if not (
                words
                and any(
                    are_near_duplicates(words, other_words, max_edits, min_length)
                    for other_words in seen_lines
                )
            ):
                retained_lines.append(line)
            seen_lines.append(words)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(text.split("\n")) - len(retained_lines),
            )
        )
    return result


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits, min_length", [(0, 4), (1, 4), (2, 5)])
def test_matches_brute_force(spark, max_edits, min_length):
    """A three-word vocabulary yields many repeats and transpositions; edited lines fall on both sides of the threshold."""
    rng = random.Random(max_edits)
    lines = [" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(260)]
    lines += [
        " ".join(
            apply_random_edits(generate_text(n % 25, 11).split(), rng.randrange(4), rng)
        )
        for n in range(160)
    ]
    lines += ["".join(rng.choices("aé😀 ", k=rng.randrange(9))) for _ in range(120)]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    deduped_df = dedupe_lines(
        create_documents_df(spark, rows), max_edits=max_edits, min_length=min_length
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines_removed"),
        brute_force_dedup(rows, max_edits, min_length),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_handles_edge_case_rows(odd_docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", broadcast_rows)
    deduped_df = dedupe_lines(odd_docs)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines_removed",
    ]
    expected = [
        (doc_id, "", 10, "numbers") if doc_id == 7 else (doc_id, text, 0, "numbers")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines_removed", "numbers"), expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert dedupe_lines(no_docs).count() == 0


def test_templated_lines_produce_one_candidate_pair_per_duplicate(spark):
    lines_df = spark.range(2000).selectExpr(
        "id AS line_id", "concat('posted by user', id, ' in the forum') AS line"
    )
    assert_rows_equal(
        line_dedup._find_candidate_pairs(lines_df, 1),
        [(line_id, 0) for line_id in range(1, 2000)],
    )


def test_repeated_word_produces_single_variant():
    assert [
        len(batch["variant"])
        for batch in line_dedup.variants(np.full(5000, 7, np.uint64), 1)
    ] == [1, 1]


def test_deduplicates_short_lines(spark):
    first_text = "Copyright 2023 Example Corporation all rights reserved\nPage 17\nGood morning\n1."
    second_text = "Copyright 2024 Example Corporation all rights reserved\nPage 18\nGood night\n2."
    deduped_df = dedupe_lines(
        create_documents_df(spark, [(1, first_text), (2, second_text)])
    )
    assert_rows_equal(deduped_df.select("text"), [(first_text,), ("Good night\n2.",)])


def test_document_with_many_lines_runs_in_linear_time(spark):
    lines = [f"a{n} b{n} c{n} d{n} e{n}" for n in range(190_000)]
    start_time = time.monotonic()
    row = dedupe_lines(
        create_documents_df(spark, [(1, "\n".join(lines + lines[:10_000]))])
    ).first()
    assert (row.text == "\n".join(lines), row.n_lines_removed) == (True, 10_000)
    assert time.monotonic() - start_time < 150


def test_plan_removes_duplicates_and_retains_most_distinct_lines_in_sample(
    spark, sample_dir
):
    def collect_lines(docs_df):
        return [
            words
            for doc in docs_df.collect()
            for line in doc.text.split("\n")
            if (words := tuple(split_words(line)))
        ]

    before = set(collect_lines(plans.read_table(spark, sample_dir, "documents")))
    after = collect_lines(plans.deduplicated_lines(spark, sample_dir))
    assert set(after) <= before and len(set(after)) == len(after) > 0.95 * len(before)
