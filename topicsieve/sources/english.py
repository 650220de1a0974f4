"""Built-in stop words for English text from web pages or wire feeds."""

from html.entities import name2codepoint

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from topicsieve.sources.tables import create_local_dataframe


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words and named HTML entities (e.g. ``&amp;``) as ``word``."""
    html_entities = [f"&{name};" for name in name2codepoint]
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *html_entities]
    return create_local_dataframe(
        spark, [(word,) for word in stop_words], "word STRING"
    )
