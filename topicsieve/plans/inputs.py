"""Loads the standard tables of a data directory with the schemas the operators expect."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators.grading import grade
from topicsieve.operators.model import Model, train
from topicsieve.operators.scoring import predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.operators.word_usage import WordUsage
from topicsieve.sources.tables import read_table, repartition_if_small, table_bytes


@dataclass
class InputTables:
    """Reads input tables lazily. Values that trigger a Spark job are cached per instance."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def docs(self, name: str, *columns: str) -> DataFrame:
        """Read ``doc_id``, ``text`` and the given columns from a document table."""
        return self._spread(name, self.table(name).select("doc_id", "text", *columns))

    def stories(self, *columns: str) -> DataFrame:
        """Read the story feed as documents, deduplicated by story id."""
        feed = self.table("story_feed").selectExpr(
            "story_id AS doc_id", "text", *columns
        )
        return self._spread("story_feed", feed.dropDuplicates(["doc_id"]))

    def corpus(self, *columns: str) -> DataFrame:
        """Inner-join the training documents to their comma-separated ``labels``."""
        return self.docs("train_docs", *columns).join(
            self.table("train_labels"), "doc_id"
        )

    def graded(self, *columns: str) -> DataFrame:
        """Classify the test documents and compare the predictions with their gold labels."""
        return grade(
            predict(self.model, self.docs("test_docs", *columns)), self.gold_labels
        )

    @property
    def test_docs(self) -> DataFrame:
        """The documents to classify."""
        return self.docs("test_docs")

    @property
    def gold_labels(self) -> DataFrame:
        """The test documents' comma-separated gold labels."""
        return self.table("test_labels")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """A tokenizer that drops numbers and the words in the ``stop_words`` table."""
        return Tokenizer.ignoring(self.table("stop_words"))

    @cached_property
    def model(self) -> Model:
        """The multinomial model trained on the four news classes."""
        return train(self.corpus(), NEWS_CLASSES, self.tokenizer)

    @cached_property
    def word_usage(self) -> WordUsage:
        """The training corpus's word counts and document frequencies."""
        return WordUsage.of(self.corpus(), NEWS_CLASSES, self.tokenizer)

    def _spread(self, name: str, docs: DataFrame) -> DataFrame:
        return repartition_if_small(docs, table_bytes(self.spark, self.data_dir, name))
