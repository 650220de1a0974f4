"""Per-word count vectors and their totals, from which every model is built."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, zeroifnull

from topicsieve.functions.vectors import (
    Term,
    map_elementwise,
    array_elements,
    sum_elementwise,
    to_array_column,
)
from topicsieve.operators.lookup import (
    SizedFrame,
    estimate_row_bytes,
    estimate_vector_bytes,
)
from topicsieve.sources.folders import materialize


@dataclass(frozen=True, eq=False)
class WeightTable(SizedFrame):
    """A lookup table with one ``weights`` vector of length ``width`` per key."""

    width: int

    @classmethod
    def of(cls, df: DataFrame, n_bytes: int, width: int) -> "WeightTable":
        """Build the table from rows with a key, ``weights`` and the key's frequency as ``heat``."""
        return cls(df.drop("heat"), n_bytes, width, with_heat=df)


def sum_token_counts(
    df: DataFrame, increments: Sequence[Term], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``increments`` into one ``counts`` vector per token and ``group_cols`` value.

    Partial aggregation runs before the shuffle, so even the most frequent word shuffles only one
    row per task.
    """
    return df.groupBy(*group_cols, "token").agg(
        sum_elementwise(increments).alias("counts")
    )


def document_row_counts(count_exprs: Sequence[str]) -> list[str]:
    """Return expressions that keep the counts in the document row (null token), else null."""
    return map_elementwise("if(token IS NULL, {n}, NULL)", n=count_exprs)


def word_row_counts(count_exprs: Sequence[str]) -> list[str]:
    """Return expressions that keep the counts in word rows and are null in the document row."""
    return map_elementwise("if(token IS NULL, NULL, {n})", n=count_exprs)


@dataclass(frozen=True, eq=False)
class Tally:
    """A materialized table of word counts. Only its per-slot totals are collected to the driver.

    The caller defines what each vector slot counts: usually one class, sometimes one class under
    one of several settings. The row with a null token, if present, holds document counts.

    Attributes:
        words: ``token`` and its ``counts`` vector.
        documents: Per slot, the count in the document row.
        occurrences: Per slot, the sum over all words.
        distinct: Per slot, the number of words with a count above 0.
        vocabulary: The number of words.
        key_bytes: The estimated size of the table in bytes, excluding its vectors.
    """

    words: DataFrame
    documents: Sequence[float]
    occurrences: Sequence[float]
    distinct: Sequence[int]
    vocabulary: int
    key_bytes: int

    @classmethod
    def of(cls, df: DataFrame, increments: Sequence[Term]) -> "Tally":
        """Build a tally by aggregating rows by ``token`` with :func:`sum_token_counts`."""
        return cls.summarize(
            materialize(sum_token_counts(df, increments)), len(increments)
        )

    @classmethod
    def summarize(cls, counts_df: DataFrame, width: int) -> "Tally":
        """Build a tally from a DataFrame that has one row per token and is cheap to rescan."""
        count_exprs = array_elements("counts", width)
        totals = counts_df.agg(
            sum_elementwise(document_row_counts(count_exprs)),
            sum_elementwise(word_row_counts(count_exprs)),
            to_array_column(
                map_elementwise("count_if({n} > 0)", n=word_row_counts(count_exprs))
            ),
            count("token"),
            zeroifnull(F.sum(estimate_row_bytes(counts_df.select("token")))),
        ).first()
        return cls(counts_df.where("token IS NOT NULL"), *totals)

    @property
    def width(self) -> int:
        """The number of slots."""
        return len(self.documents)

    @property
    def counts(self) -> list[str]:
        """SQL expressions for the elements of the ``counts`` vector in ``words``."""
        return array_elements("counts", self.width)

    def with_documents(self, doc_counts: Sequence[float]) -> "Tally":
        """Return a copy with the document counts replaced."""
        return replace(self, documents=list(doc_counts))

    def plus(self, df: DataFrame, increments: Sequence[Term]) -> "Tally":
        """Return a new tally with the counts from ``df`` added."""
        increments_df = df.select("token", to_array_column(increments).alias("counts"))
        merged = Tally.of(self.words.unionByName(increments_df), self.counts)
        return merged.with_documents(list(map(add, self.documents, merged.documents)))

    def sized(self) -> SizedFrame:
        """Return the counts as a lookup table keyed by token, with a size estimate."""
        frequency_df = self.words.withColumn("heat", array_max("counts"))
        return SizedFrame(
            self.words, self._bytes_at(self.width), with_heat=frequency_df
        )

    def weights(self, terms: Sequence[Term]) -> WeightTable:
        """Compute each word's weight vector by evaluating ``terms`` on its row of ``words``."""
        frequency = array_max("counts").alias("heat")
        weights_df = self.words.select(
            "token", to_array_column(terms).alias("weights"), frequency
        )
        return WeightTable.of(weights_df, self._bytes_at(len(terms)), len(terms))

    def _bytes_at(self, width: int) -> int:
        return self.key_bytes + self.vocabulary * estimate_vector_bytes(width)
