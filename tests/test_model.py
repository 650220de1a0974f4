"""Test training, scoring and evaluation against hand-computed values and MLlib."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from tests.comparing import assert_rows
from tests.small_corpus import (
    TEST_ROWS,
    TRAIN_ROWS,
    make_corpus_df,
    make_docs_df,
    train_small_model,
)
from topicsieve import EmptyModelError, accuracy, class_scores, grade, predict, train
from topicsieve.plans.classification import classify_held_out
from topicsieve.plans.inputs import InputTables

# Log scores for CCAT, ECAT, GCAT and MCAT, keyed by doc_id. Documents without tokens are omitted.
EXPECTED_SCORES = {
    0: (-6.148468, -7.247081, -7.247081, -5.540101),
    1: (-7.416980, -10.137452, -10.137452, -10.179673),
    2: (-10.712816, -8.751158, -10.137452, -10.179673),
    4: (-4.356709, -4.356709, -3.663562, -4.601831),
    5: (-4.356709, -4.356709, -4.356709, -4.601831),
    6: (-15.970312, -15.918196, -15.918196, -16.450661),
}


@pytest.fixture(scope="module")
def test_docs(spark):
    return make_corpus_df(spark, TEST_ROWS).drop("labels")


def test_class_statistics(small_model):
    assert_rows(
        small_model.class_statistics(),
        [
            ("CCAT", 3, 9, 7, 9, 4, 15, -1.178655),
            ("ECAT", 2, 3, 3, 9, 4, 15, -1.466337),
            ("GCAT", 2, 3, 3, 9, 4, 15, -1.466337),
            ("MCAT", 2, 8, 6, 9, 4, 15, -1.466337),
        ],
    )


def test_duplicate_label_counts_document_twice_but_words_once(small_model):
    ecat_df = small_model.word_counts().where("label = 'ECAT'")
    assert_rows(
        ecat_df, [(w, "ECAT", 1, 2, 3, 15) for w in ("bond", "deficit", "inflation")]
    )


def test_scores(small_model, test_docs):
    expected = [
        (doc_id, label, score)
        for doc_id, scores in EXPECTED_SCORES.items()
        for label, score in zip(small_model.classes, scores)
    ]
    assert_rows(
        class_scores(small_model, test_docs)["doc_id", "label", "log_score"], expected
    )


def test_unseen_words_are_scored_and_ties_resolve_to_last_class(small_model, test_docs):
    assert_rows(
        predict(small_model, test_docs)["doc_id", "prediction"],
        zip(EXPECTED_SCORES, ["MCAT", "CCAT", "ECAT", "GCAT", "GCAT", "GCAT"]),
    )


def test_keep_empty_predicts_empty_documents_from_priors(small_model, test_docs):
    predictions_df = predict(small_model, test_docs, keep_empty=True)
    assert_rows(predictions_df.where("doc_id = 3"), [(3, 0, "CCAT", -1.178655)])


def test_gold_labels_are_not_normalized(spark, small_model, test_docs):
    graded_df = grade(predict(small_model, test_docs), make_corpus_df(spark, TEST_ROWS))
    assert_rows(accuracy(graded_df), [(3, 6, 0.5, 50.0)])


def test_accuracy_is_null_without_gold_labels(spark, small_model, test_docs):
    graded_df = grade(predict(small_model, test_docs), make_corpus_df(spark, []))
    assert_rows(accuracy(graded_df), [(0, 0, None, None)])


def test_training_includes_classes_without_tokens_but_not_without_documents(spark):
    model = train_small_model(spark, [("firm", "CCAT"), ("12", "GCAT"), ("vote", None)])
    scores_df = class_scores(model, make_docs_df(spark, ["vote"]))["label", "log_score"]
    assert_rows(scores_df, [("CCAT", math.log(1 / 4)), ("GCAT", math.log(1 / 2))])


@pytest.mark.parametrize(
    "rows", [[], [("the 42", "CCAT")], [("firm", "C15"), ("vote", None)]]
)
def test_training_without_tokens_raises_empty_model_error(spark, rows):
    with pytest.raises(EmptyModelError, match="no training token"):
        train_small_model(spark, rows)


@pytest.mark.parametrize("classes", [[], "CCAT", ["A,B"], [""]])
def test_train_rejects_invalid_class_sets(spark, classes):
    with pytest.raises(ValueError, match="class"):
        train(make_corpus_df(spark, TRAIN_ROWS), classes)


def test_supports_custom_column_and_class_names(spark):
    train_rows = [("goal", "it's"), ("opera", "{art}\\"), ("a", ""), ("b", "")]
    rows = [("?", None), *train_rows, ("opera", "")]
    df = make_corpus_df(spark, rows).toDF("key", "body", "desk")
    predictions_df = classify_held_out(df, "key", "body", "desk", ["It's", "{Art}\\"])
    assert_rows(predictions_df["key", "prediction"], [(0, "{ART}\\"), (5, "{ART}\\")])


def test_predict_passes_through_extra_columns_and_rejects_name_collisions(
    spark, small_model
):
    docs_df = make_docs_df(spark, ["stocks rally"])
    predictions_df = predict(
        small_model, docs_df.selectExpr("*", "7 AS value", "string(NULL) AS source")
    )
    assert_rows(predictions_df, [(0, 7, None, 2, "MCAT", EXPECTED_SCORES[0][3])])
    with pytest.raises(ValueError, match="prediction"):
        predict(small_model, docs_df.selectExpr("*", "'old' AS prediction"))


def test_probabilities_are_numerically_stable_for_long_documents(spark, small_model):
    scores_df = class_scores(
        small_model, make_docs_df(spark, ["stocks rally " * 100_000])
    )
    assert_rows(
        scores_df["place", "probability"], [(1, 1.0), (2, 0.0), (3, 0.0), (4, 0.0)]
    )


def test_likelihoods_sum_to_one_per_class(small_model):
    totals_df = (
        small_model.log_likelihoods().groupBy("label").agg(F.sum(exp("log_likelihood")))
    )
    assert_rows(totals_df, [(label, 1.0) for label in small_model.classes])


def test_scores_match_mllib_without_unseen_words(spark, odd_dir):
    corpus_df = (
        InputTables(spark, odd_dir)
        .docs("train_docs")
        .selectExpr("*", "pmod(doc_id, 3) AS label")
    )
    model = train(
        corpus_df.withColumn("labels", col("label").cast("string")), ["0", "1", "2"]
    )
    tokenized_df = model.tokenizer.tokenize(corpus_df)
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features").fit(
        tokenized_df
    )
    features_df = vectorizer.transform(tokenized_df)
    mllib_df = (
        NaiveBayes(smoothing=1.0)
        .fit(features_df)
        .transform(features_df.where("size(tokens) > 0"))
    )
    expected = [
        (row.doc_id, str(label), float(score))
        for row in mllib_df.collect()
        for label, score in enumerate(row.rawPrediction)
    ]
    actual_df = class_scores(model, corpus_df.drop("label"))
    assert_rows(actual_df["doc_id", "label", "log_score"], expected)
