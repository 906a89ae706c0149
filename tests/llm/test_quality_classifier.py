import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hiretally.llm import plans
from hiretally.llm.boosting import BoostingTrainer
from hiretally.llm.quality_classifier import (
    filter_by_quality_score,
    score_documents,
    extract_text_features,
    train_classifier,
)
from hiretally.llm.stop_words import STOP_WORDS
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_model_learns_feature_interaction_and_matches_manual_tree_traversal():
    samples = np.random.default_rng(0).random((4000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)).astype(float)
    model = BoostingTrainer(trees=30).fit(samples[:3000], labels[:3000])
    assert ((model.probabilities(samples[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert np.isclose(model.probabilities(samples[:1])[0], 1 / (1 + np.exp(-margin)))


def test_histogram_split_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    trainer = BoostingTrainer(trees=1, depth=1)
    for _ in range(20):
        samples = rng.integers(0, 8, (400, 5)).astype(float)
        labels = (rng.random(400) < samples @ rng.random(5) / 20).astype(float)
        model, prior = trainer.fit(samples, labels), (labels.sum() + 1) / 402

        def score_leaf(mask):
            return (prior - labels[mask]).sum() ** 2 / (
                prior * (1 - prior) * mask.sum() + trainer.l2
            )

        gains = {
            (feature, threshold): score_leaf(samples[:, feature] <= threshold)
            + score_leaf(samples[:, feature] > threshold)
            for feature in range(5)
            for threshold in range(7)
        }
        assert (model.features[0, 0], model.thresholds[0, 0]) == max(
            gains, key=gains.get
        )


def plain_statistics(text):
    def ratio(count, items):
        return count / max(len(items), 1)

    def duplicate_ratio(items):
        return ratio(len(items) - len(set(items)), items)

    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    char_classes = rb'a-z A-Z 0-9 \x20\t\r \n . ,;: !? #*$%&<>@^~\\ | ()\[\]{}=/_" \x80-\xff'.split()
    return [
        *(
            ratio(len(re.findall(b"[%b]" % char_class, data)), data)
            for char_class in (*char_classes, b"^" + b"".join(char_classes))
        ),
        *(len(data), len(words), ratio(len(words), lines)),
        ratio(sum(map(len, words)), words),
        ratio(sum(len(word) <= 3 for word in words), words),
        ratio(sum(len(word) > 15 for word in words), words),
        ratio(sum(word.decode() in STOP_WORDS for word in words), words),
        *(
            duplicate_ratio(words),
            ratio(max(Counter(words).values(), default=0), words),
        ),
        *(
            duplicate_ratio(list(zip(words, words[1:], words[2:]))),
            duplicate_ratio(lines),
        ),
    ]


def test_text_features_match_reference():
    texts = [
        *(text or "" for _, text in EDGE_CASE_ROWS),
        "".join(map(chr, range(200))),
        "the a b\nthe a b\n\nof it",
    ]
    assert np.allclose(
        extract_text_features(pa.array(texts)), list(map(plain_statistics, texts))
    )


def test_text_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    batch_features = extract_text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )


def test_handles_edge_case_rows_and_labels(spark):
    low_quality_rows = [
        (200 + n, generate_text(n, 80).replace(" ", "### ")) for n in range(40)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((100 + n, generate_text(n, 80)) for n in range(40)),
            *low_quality_rows,
        ],
    )
    label_rows = [(n, int(n < 200)) for n in (*range(100, 140), *range(200, 240))]
    model = train_classifier(
        docs_df,
        create_labels_df(
            spark, [*label_rows, (None, 1), (4, None), (5, 7), (6, 1), (6, 0), (999, 1)]
        ),
    )
    scores = score_documents(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1
    filtered_df = filter_by_quality_score(docs_df, model, 0.5)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 100 AND 300").collect()
    } == set(range(100, 140))


def test_handles_empty_labels_or_documents(spark, odd_docs, no_docs):
    model = train_classifier(odd_docs, create_labels_df(spark, []))
    assert {row.score for row in score_documents(odd_docs, model).collect()} == {0.5}
    assert (
        score_documents(
            no_docs, train_classifier(no_docs, create_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = plans.read_table(spark, sample_dir, "labels")
    scores_df = plans.quality_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.95
    )

    flipped_labels_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    plans.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(plans.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
