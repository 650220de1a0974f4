"""Jobs that evaluate the classifier against the test documents' gold labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators import calibration, grading
from topicsieve.plans.inputs import InputTables


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of test documents whose prediction is one of their gold labels."""
    return grading.accuracy(InputTables(spark, data_dir).graded())


def grade_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its gold labels and a correctness flag, for error analysis."""
    graded = InputTables(spark, data_dir).graded()
    return graded.select("doc_id", "prediction", "gold", col("correct").cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, with separate rows for multi-label combinations."""
    return grading.confusion_matrix(InputTables(spark, data_dir).graded(), NEWS_CLASSES)


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class, with micro and macro averages."""
    return grading.precision_recall(InputTables(spark, data_dir).graded(), NEWS_CLASSES)


def accuracy_by_source_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by source, by length, by both and overall, to find weak segments."""
    return grading.accuracy_by_source_and_length(
        InputTables(spark, data_dir).graded("source")
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for accuracy and macro F1, to tell gains from noise."""
    return grading.bootstrap_intervals(
        InputTables(spark, data_dir).graded(), NEWS_CLASSES
    )


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each class."""
    inputs = InputTables(spark, data_dir)
    return calibration.ranking_quality(
        inputs.model, inputs.test_docs, inputs.gold_labels
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with observed accuracy, and report coverage per auto-labelling cut-off."""
    inputs = InputTables(spark, data_dir)
    return calibration.calibration_table(
        inputs.model, inputs.test_docs, inputs.gold_labels
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature (score divisor) that best corrects the classifier's overconfidence."""
    inputs = InputTables(spark, data_dir)
    return calibration.fit_temperature(
        inputs.model, inputs.test_docs, inputs.gold_labels
    )
