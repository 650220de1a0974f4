"""Jobs that train, inspect and apply the multinomial classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicsieve.operators import explanations
from topicsieve.operators.model import train
from topicsieve.operators.scoring import class_scores, predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.plans.inputs import InputTables

LANGUAGES = ("DE", "EN", "ES", "FR")


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return per-class word counts, class totals and the vocabulary size."""
    return InputTables(spark, data_dir).model.word_counts()


def class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's label count, token count and prior, with the exact vocabulary size."""
    return InputTables(spark, data_dir).model.class_statistics()


def token_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed log likelihood of every vocabulary word in every class."""
    return InputTables(spark, data_dir).model.log_likelihoods()


def top_words_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most discriminative words for each class."""
    return explanations.top_words(InputTables(spark, data_dir).model)


def lookup_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test document's bag of words to the training counts, keeping unseen words."""
    inputs = InputTables(spark, data_dir)
    return explanations.token_evidence(inputs.model, inputs.test_docs)


def document_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, probability and rank of every class for each test document."""
    inputs = InputTables(spark, data_dir)
    return class_scores(inputs.model, inputs.test_docs)


def predict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test document's most likely class and its log score."""
    inputs = InputTables(spark, data_dir)
    return predict(inputs.model, inputs.test_docs).drop("n_tokens")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test document's top three words favouring its prediction over the runner-up."""
    inputs = InputTables(spark, data_dir)
    return explanations.explain_predictions(inputs.model, inputs.test_docs)


def predict_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of a 20% holdout of ``documents`` after training on the rest."""
    documents = InputTables(spark, data_dir).docs("documents", "lang")
    return classify_held_out(documents, "doc_id", "text", "lang", LANGUAGES)


def classify_held_out(
    table: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    classes: Sequence[str],
    tokenizer: Tokenizer = Tokenizer(),
    holdout_modulus: int = 5,
) -> DataFrame:
    """Train and predict on any table with a unique integer id, text and comma-separated labels.

    Rows whose id is a multiple of ``holdout_modulus`` are predicted; the rest are training data.
    """
    corpus = table.select(id_column, text_column, label_column).toDF(
        "doc_id", "text", "labels"
    )
    is_held_out = col("doc_id") % holdout_modulus == 0
    model = train(corpus.where(~is_held_out), classes, tokenizer)
    predictions = predict(model, corpus.where(is_held_out).drop("labels"))
    return predictions.select(col("doc_id").alias(id_column), "prediction", "log_score")
