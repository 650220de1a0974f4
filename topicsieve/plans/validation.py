"""Jobs for cross-validation, backtesting and hyperparameter sweeps."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators import backtest, holdout, sweeps
from topicsieve.plans.inputs import InputTables


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training corpus."""
    inputs = InputTables(spark, data_dir)
    return holdout.cross_validate(inputs.corpus(), NEWS_CLASSES, inputs.tokenizer)


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out predictions to show where the model disagrees with editors' labels."""
    inputs = InputTables(spark, data_dir)
    return holdout.leave_one_out(inputs.corpus(), NEWS_CLASSES, inputs.tokenizer)


def leave_source_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each source using a model trained on all other sources."""
    inputs = InputTables(spark, data_dir)
    corpus_df = inputs.corpus("source").fillna({"source": ""})
    return holdout.leave_group_out(corpus_df, "source", NEWS_CLASSES, inputs.tokenizer)


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the accuracy of nightly retraining, using only data received before each day."""
    inputs = InputTables(spark, data_dir)
    stories_df = inputs.stories("received_at")
    label_feed_df = inputs.table("label_feed")
    return backtest.daily_retrain_backtest(
        inputs.corpus(), stories_df, label_feed_df, NEWS_CLASSES, inputs.tokenizer
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and vocabulary size by training set size, to show if more labels help."""
    inputs = InputTables(spark, data_dir)
    return sweeps.learning_curve(
        inputs.corpus(),
        inputs.test_docs,
        inputs.gold_labels,
        NEWS_CLASSES,
        inputs.tokenizer,
    )


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out accuracy for several smoothing constants."""
    inputs = InputTables(spark, data_dir)
    return sweeps.smoothing_sweep(inputs.model, inputs.test_docs, inputs.gold_labels)


def token_filter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with the stop word and number filters each enabled and disabled."""
    inputs = InputTables(spark, data_dir)
    stop_list = inputs.tokenizer.stop_list
    return sweeps.token_filter_comparison(
        inputs.corpus(), inputs.test_docs, inputs.gold_labels, NEWS_CLASSES, stop_list
    )


def vocabulary_pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and accuracy as rare words are pruned from the vocabulary."""
    inputs = InputTables(spark, data_dir)
    return sweeps.vocabulary_pruning_sweep(
        inputs.word_usage, inputs.test_docs, inputs.gold_labels
    )
