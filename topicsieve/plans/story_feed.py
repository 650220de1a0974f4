"""Jobs on the story feed: model monitoring and semi-supervised learning from unlabelled text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, to_date, trunc

from topicsieve.operators import calibration, monitoring, sketches, unlabelled
from topicsieve.operators.scoring import predict
from topicsieve.plans.inputs import InputTables


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 unlabelled stories with the lowest prediction confidence in each class."""
    inputs = InputTables(spark, data_dir)
    labelled_ids = (
        inputs.table("label_feed").selectExpr("story_id AS doc_id").distinct()
    )
    unlabelled_stories = inputs.stories().join(labelled_ids, "doc_id", "left_anti")
    return monitoring.select_least_confident(
        inputs.model, unlabelled_stories
    ).withColumnRenamed("doc_id", "story_id")


def shortlist_story_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's candidate classes for editors: a prediction set with 98% coverage."""
    inputs = InputTables(spark, data_dir)
    shortlists = calibration.shortlist_classes(
        inputs.model, inputs.test_docs, inputs.gold_labels, inputs.stories()
    )
    return shortlists.withColumnRenamed("doc_id", "story_id")


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction margin quantiles per class, to help set thresholds for manual review."""
    inputs = InputTables(spark, data_dir)
    return sketches.margin_quantiles(inputs.model, inputs.stories())


def unseen_word_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's out-of-vocabulary rate and how many predictions those tokens flip."""
    inputs = InputTables(spark, data_dir)
    stories = inputs.stories("source").fillna({"source": ""})
    return monitoring.unseen_word_rates(inputs.model, stories)


def weekly_word_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each week's word distribution drifts from the training data, per class."""
    inputs = InputTables(spark, data_dir)
    week_start = trunc(to_date(coalesce("published_at", "received_at")), "week")
    stories = inputs.stories("published_at", "received_at").withColumn(
        "week_start", week_start
    )
    return monitoring.word_drift(inputs.model, stories, "week_start")


def estimate_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's class distribution, correcting for prior shift from the training data."""
    inputs = InputTables(spark, data_dir)
    return unlabelled.estimate_class_shares(inputs.model, inputs.stories())


def semi_supervised_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the model with EM on the unlabelled stories, then classify the test documents."""
    inputs = InputTables(spark, data_dir)
    refined_model = unlabelled.refine_by_expectation_maximisation(
        inputs.model, inputs.stories()
    )
    return predict(refined_model, inputs.test_docs).drop("n_tokens")


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-label the stories iteratively, retraining on the confident predictions each round."""
    inputs = InputTables(spark, data_dir)
    pseudo_labels = unlabelled.self_train(inputs.model, inputs.stories())
    return pseudo_labels.withColumnRenamed("doc_id", "story_id")
