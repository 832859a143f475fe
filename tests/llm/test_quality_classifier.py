import numpy as np
import pyarrow as pa

from tests.llm.texts import documents, keeps_extra_columns, make_text
from tillroll.llm import quality_classifier as classifier
from tillroll.llm import queries
from tillroll.sources.tables import create_small_table


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, label int").selectExpr(
        "*", "'x' AS text"
    )


def make_spam_text(seed):
    """Generate synthetic spam text."""
    return make_text(30, seed).replace(" ", " $$$ ")


def test_held_out_accuracy_on_both_classes(spark, larger_shop):
    labels_df = spark.read.parquet(f"{larger_shop}/labels.parquet")
    rows = (
        queries.quality_scores(spark, larger_shop)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_log_count_ratios_count_each_feature_once_per_document(spark):
    texts = ["good good day", "good night", "bad day"]
    classes = [1, 1, 0]
    indicators = classifier.ngram_indicators(pa.array(texts))
    counts = np.ones((2, classifier.NUM_FEATURES))
    for row, feature in set(zip(indicators.rows, indicators.values)):
        counts[classes[row], feature] += 1
    expected = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    examples_df = create_small_table(
        spark, zip(classes, texts), "label int, text string"
    )
    assert np.allclose(classifier.log_count_ratios(examples_df), expected)


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.random((60, 6)) < 0.5
    scales = rng.normal(size=6)
    signs = np.sign(features @ rng.normal(size=6) + rng.normal(size=60))

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(
                0, 1 - signs * (features * scales @ params[:-1] + params[-1])
            ).sum()
        )

    fitted = np.append(
        *classifier.fit_linear_svm(
            list(map(np.flatnonzero, features)), signs, scales, 1.0, 5000, 1e-7
        )
    )
    assert all(
        objective(fitted + step) > objective(fitted) - 1e-5
        for step in rng.normal(0, 0.01, (500, 7))
    )


def test_handles_edge_case_rows_and_samples_independently_of_partitioning(spark):
    rows = [(i, make_text(30, i) if i % 2 else make_spam_text(i)) for i in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, make_text(60_000, 99)),
        (62, make_spam_text(62)),
        (62, make_spam_text(62)),
    ]
    docs = documents(spark, rows).selectExpr("*", "'x' AS label", "'x' AS score")
    edge_case_labels = [(1, 1), (61, None), (62, 7), (None, 0), (99, 1)]
    labels_df = labels(spark, [(i, i % 2) for i in range(61)] + edge_case_labels)
    model = classifier.train_quality_model(docs, labels_df, sample_rows=20)
    repartitioned_model = classifier.train_quality_model(
        docs.repartition(5), labels_df, sample_rows=20
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    scored_rows = classifier.score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[62] < 0.5 < scores[None] and 0 < scores[60] == scores[61] < 1
    assert len(scored_rows) == len(rows) and all(map(keeps_extra_columns, scored_rows))


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "word")])
    model = classifier.train_quality_model(docs, labels(spark, []))
    assert classifier.score_quality(docs, model)["score", "predicted"].collect() == [
        (0.5, 1)
    ]
    assert classifier.score_quality(documents(spark, []), model).isEmpty()
