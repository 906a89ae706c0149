import random

from hypothesis import given
from hypothesis import strategies as st

from hiretally.llm import plans
from hiretally.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_benchmark_matches,
    compute_item_exposure,
)
from hiretally.llm.edit_distance import substring_edit_distance
from tests.compare import assert_rows_equal
from tests.faults import with_row_counter
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    levenshtein,
    generate_text,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_substring_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == levenshtein(
        pattern, text, anywhere=True
    )


def collect_matches(spark, texts, patterns):
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        items(spark, list(enumerate(patterns))),
    )
    return set(
        map(tuple, matches_df.select("doc.doc_id", "item_id", "edits").collect())
    )


def test_high_recall_at_edit_threshold_with_no_false_positives(spark):
    rng = random.Random(0)
    lengths = (5, 12, 30, 64, 150)
    docs = []
    patterns = [
        generate_text(1000 * length + n, length).split()
        for length in lengths
        for n in range(20)
    ]
    for n in range(1200):
        max_edits = len(patterns[n % 100]) // 5
        edited_words = apply_random_edits(
            patterns[n % 100], max_edits if n < 1000 else 2 * max_edits + 1, rng
        )
        docs.append(
            generate_text(n, n % 97).split()
            + edited_words
            + generate_text(n + 1500, n % 5).split()
        )
    # Each item word missing from a document costs at least one edit, which prunes most pairs cheaply.
    distances = (
        (doc_id, item_id, levenshtein(pattern, words, anywhere=True))
        for doc_id, words in enumerate(docs)
        for item_id, pattern in enumerate(patterns)
        if len(set(pattern).difference(words)) <= len(pattern) // 5
    )
    expected = {
        match for match in distances if match[2] <= len(patterns[match[1]]) // 5
    }
    actual = collect_matches(spark, map(" ".join, docs), map(" ".join, patterns))
    assert actual <= expected
    for length in lengths:
        expected_for_length = {
            match for match in expected if len(patterns[match[1]]) == length
        }
        assert (
            len(actual & expected_for_length)
            >= 0.98 * len(expected_for_length)
            >= 0.98 * 200
        )


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    texts = [
        "x WHAT is the\ncapital of été and (why) is it so",
        "what is the capital of",
        "été and why is it so",
        "A Zebra!",
    ]
    benchmark_df = items(
        spark, [(1, "What is the capital of Été, and why is it so?"), (2, "zebra")]
    )
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts), partitions=1), benchmark_df
    )
    assert_rows_equal(
        matches_df.select("doc.doc_id", "item_id", "edits"), [(0, 1, 0), (3, 2, 0)]
    )


def test_short_item_is_reported_without_dropping_documents(spark):
    docs_df = create_documents_df(
        spark, [(n, f"A {generate_text(n, 30)}") for n in range(9)]
    )
    benchmark_df = items(spark, [(1, "A."), (2, generate_text(4, 8))])
    assert_rows_equal(
        compute_item_exposure(docs_df, benchmark_df), [(1, 1, 9, 0), (2, 8, 1, 0)]
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [(n,) for n in range(9) if n != 4],
    )


def test_multi_megabyte_benchmark_scans_documents_twice(spark):
    words_expr = "transform(sequence(1, 12), n -> sha1(concat(id, ' ', n)))"
    benchmark_df = spark.range(10_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df, rows_scanned = with_row_counter(
        benchmark_df.filter("item_id % 1000 = 0").selectExpr(
            "item_id AS doc_id", "text"
        )
    )
    assert (
        find_benchmark_matches(docs_df, benchmark_df)
        .filter("doc.doc_id = item_id")
        .count()
        == 10
        and rows_scanned.value == 2 * 10
    )


def test_handles_edge_case_rows(spark, odd_docs):
    passage = " ".join(generate_text(5, 30_000).split()[29_960:])
    benchmark_df = items(
        spark,
        [
            (1, passage),
            (1, passage),
            (2, None),
            (3, "?!"),
            (None, generate_text(4, 20)),
            (4, generate_text(2, 15)),
        ],
    )
    item_id_by_text = {
        generate_text(5, 30_000, 3_000): 1,
        generate_text(4, 60): None,
        generate_text(2, 70): 4,
    }
    expected = [
        (
            (doc_id, True, 1, item_id_by_text[text], 0)
            if text in item_id_by_text
            else (doc_id, False, 0, None, None)
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(detect_contamination(odd_docs, benchmark_df), expected)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, odd_docs):
    clean_df = drop_contaminated(odd_docs, items(spark, [(1, generate_text(2, 15))]))
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] != generate_text(2, 70)],
    )


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert detect_contamination(no_docs, items(spark, [(1, "a b c")])).count() == 0
    assert drop_contaminated(odd_docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)


def test_plan_flags_all_verbatim_matches_and_few_others_in_sample(spark, sample_dir):
    docs, benchmark_items = (
        plans.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text in doc.text for item in benchmark_items)
    }
    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
