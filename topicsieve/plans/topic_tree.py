"""Jobs for hierarchical topic classification and topic discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators import clustering, topics
from topicsieve.operators.label_lines import extract_single_class
from topicsieve.plans.inputs import InputTables


def topic_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up document and token counts by topic to show which codes have enough training data."""
    inputs = InputTables(spark, data_dir)
    return topics.rollup_counts(
        inputs.corpus(), inputs.table("topic_codes"), inputs.tokenizer
    )


def predict_fine_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three highest-scoring non-root topic codes for each test document."""
    inputs = InputTables(spark, data_dir)
    fine_codes_df = inputs.table("topic_codes").where(isnotnull("parent_code"))
    train_dfs = inputs.docs("train_docs"), inputs.table("train_labels")
    return topics.suggest_codes(
        *train_dfs, inputs.test_docs, fine_codes_df, inputs.tokenizer
    )


def predict_topic_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test document's topic path top-down, choosing among siblings at each level."""
    inputs = InputTables(spark, data_dir)
    train_dfs = inputs.docs("train_docs"), inputs.table("train_labels")
    return topics.predict_path(
        *train_dfs, inputs.test_docs, inputs.table("topic_codes"), inputs.tokenizer
    )


def topic_path_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic path accuracy at each depth to show how deep predictions remain reliable."""
    inputs = InputTables(spark, data_dir)
    paths_df = predict_topic_path(spark, data_dir)
    return topics.path_accuracy(
        paths_df, inputs.gold_labels, inputs.table("topic_codes")
    )


def cluster_documents(
    spark: SparkSession, data_dir: str, n_features: int = clustering.HASH_WIDTH
) -> DataFrame:
    """Group the training documents into 16 clusters by text alone, then join their known classes.

    Words are hashed into ``n_features`` buckets.
    """
    inputs = InputTables(spark, data_dir)
    tokenized_df = inputs.tokenizer.tokenize(inputs.docs("train_docs"))
    clusters_df = clustering.cluster(tokenized_df, n_clusters=16, n_features=n_features)
    return clusters_df.join(inputs.table("train_labels"), "doc_id", "left").select(
        "doc_id", "cluster_no", extract_single_class(NEWS_CLASSES).alias("known_class")
    )


def discover_subtopics(
    spark: SparkSession, data_dir: str, n_features: int = clustering.HASH_WIDTH
) -> DataFrame:
    """Cluster each class's stories into subtopics and return their representative words.

    Each class's words are hashed into ``n_features`` buckets.
    """
    inputs = InputTables(spark, data_dir)
    return clustering.discover_subtopics(
        inputs.model, inputs.stories(), n_features=n_features
    )
