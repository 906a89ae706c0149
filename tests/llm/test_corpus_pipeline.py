import pytest

import corpus_pipeline
from hiretally.llm.corpus import filter_possible_matches, stored
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

BENCHMARK_ITEM = generate_text(900, 25)
FOOTER = generate_text(901, 12)
LONG_DOC_WORDS = generate_text(902, 2000).split()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A corpus of 40 high-quality and 40 low-quality labeled documents, plus one targeted case for each stage."""
    high_quality_rows = [(n, generate_text(n, 60 + n, 15)) for n in range(40)]
    low_quality_rows = [
        (100 + n, generate_text(100 + n, 60 + n, 15).replace(" ", "$$$ "))
        for n in range(40)
    ]
    stage_cases = [
        (200, f"{generate_text(200, 70, 15)}\n{FOOTER}"),
        (201, f"{generate_text(201, 70, 15)}\n{FOOTER} more"),
        (202, high_quality_rows[3][1]),
        (203, " ".join(LONG_DOC_WORDS)),
        (204, " ".join(LONG_DOC_WORDS).replace(" the ", " The ", 5)),
        (
            205,
            f"{generate_text(205, 40, 15)} {BENCHMARK_ITEM}\n{generate_text(206, 20)}",
        ),
        (207, generate_text(207, 600, 15)),
        (208, generate_text(207, 600, 15).replace("\n", " with four new words\n", 2)),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(
        spark, high_quality_rows + low_quality_rows + stage_cases
    ).selectExpr("doc_id", "text", "'en' AS lang", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = docs.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        removed_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in result.collect()}
        )
        docs = result
    assert removed_ids == [set(range(100, 140)), {202, 208}, {204}, {205}]
    expected_text = generate_text(201, 70, 15)
    assert_rows_equal(
        docs.filter("doc_id = 201"), [(201, expected_text, "en", len(expected_text))]
    )


def test_main_writes_sequences_for_retained_documents(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        *range(40),
        200,
        201,
        203,
        207,
    }
    assert max(len(row.ids) for row in sequences) == 4 * 4096


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_cases_and_empty_input(
    spark, data_dir, odd_docs, no_docs, stage
):
    assert stage(spark, no_docs, data_dir).count() == 0
    result = stage(spark, odd_docs, data_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert result.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == odd_docs.dtypes
        assert {(row.doc_id, row.text) for row in result.collect()} <= set(
            EDGE_CASE_ROWS
        )
        assert (
            result.filter("doc_id = 8 AND `a.b` = 'a.b' AND row = 'row'").count() == 2
        )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in filter_possible_matches(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert set(range(0, 50_000, 10)) <= candidate_ids and len(candidate_ids) < 5_100
