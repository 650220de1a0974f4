"""Train the multinomial Naive Bayes model.

The model stores only counts, so it supports incremental updates and merging:

* ``n(w, c)``: occurrences of token ``w`` in documents of class ``c``. A multi-label document
  counts in full for each of its classes.
* ``T(c)``: the sum of ``n(w, c)`` over all tokens.
* ``N(c)``: label entries matching ``c``, including duplicates and documents without tokens.
* ``V``: distinct tokens in documents that have a class.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from topicsieve.functions.labels import (
    NEWS_CLASSES,
    class_count_increments,
    count_class_mentions,
    has_any_class,
)
from topicsieve.functions.text import string_sql
from topicsieve.functions.vectors import Term, map_elementwise, sql
from topicsieve.operators.tally import Tally
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.tables import create_local_dataframe


class EmptyModelError(ValueError):
    """Raised when no training token is left to learn from."""

    def __init__(self) -> None:
        super().__init__(
            "no training token survives: every document lacks a class "
            "or holds only stop words and numbers"
        )


@dataclass(frozen=True, eq=False)
class Model:
    """A trained model: word counts, class statistics and the tokenizer with its stop list.

    Index ``i`` of the count vectors corresponds to ``classes[i]``. A class is trained if it appears
    in any training label, even when its documents contain no tokens.
    """

    classes: tuple[str, ...]
    tokenizer: Tokenizer
    tally: Tally

    @property
    def trained_slots(self) -> list[int]:
        """The indices of the trained classes."""
        return [idx for idx, n_docs in enumerate(self.tally.documents) if n_docs > 0]

    @property
    def log_priors(self) -> list[float | None]:
        """The smoothed log prior of each class, or ``None`` for an untrained class."""
        return log_priors(self.tally.documents)

    def log_denominators(self, alpha: float = 1.0) -> list[float]:
        """Return ``ln(T(c) + alpha * V)`` for each class."""
        vocab_size = require_vocabulary(self.tally).vocabulary
        return [
            math.log(n_tokens + alpha * vocab_size)
            for n_tokens in self.tally.occurrences
        ]

    def word_counts(self) -> DataFrame:
        """Return the nonzero counts per token and class, with the totals needed for scoring."""
        tally = self.tally
        class_rows = self.per_trained_class(
            n=tally.counts, class_docs=tally.documents, class_tokens=tally.occurrences
        )
        vocab_size = lit(tally.vocabulary).cast("long").alias("vocabulary")
        return tally.words.select("token", class_rows, vocab_size).where(col("n") > 0)

    def log_likelihoods(self) -> DataFrame:
        """Return the smoothed log likelihood of every token in every trained class."""
        counts = self.tally.counts
        likelihoods = map_elementwise(
            "ln({n} + 1) - {below}", n=counts, below=self.log_denominators()
        )
        class_rows = self.per_trained_class(n=counts, log_likelihood=likelihoods)
        return self.tally.words.select("token", class_rows)

    def class_statistics(self) -> DataFrame:
        """Return one row per trained class with its totals, its prior and the model-wide totals."""
        tally = self.tally
        trained_indices = self.trained_slots
        model_totals = (sum(tally.documents), len(trained_indices), tally.vocabulary)
        class_totals = list(
            zip(self.classes, tally.documents, tally.occurrences, tally.distinct)
        )
        return create_local_dataframe(
            tally.words.sparkSession,
            [
                (*class_totals[idx], *model_totals, self.log_priors[idx])
                for idx in trained_indices
            ],
            "label STRING, class_docs BIGINT, class_tokens BIGINT, class_words BIGINT, "
            "total_docs BIGINT, n_classes INT, vocabulary BIGINT, log_prior DOUBLE",
        )

    def per_trained_class(self, **values: Sequence[Term]) -> Column:
        """Explode the vectors in ``values`` into one row per trained class, with its ``label``."""
        return explode_per_class(self.classes, self.trained_slots, **values)


def explode_per_class(
    classes: Sequence[str], chosen: Sequence[int], **values: Sequence[Term]
) -> Column:
    """Explode the vectors in ``values`` into one row per index in ``chosen``, with its ``label``."""
    values = {"label": list(map(string_sql, classes)), **values}
    struct_fields = (
        ", ".join(f"'{name}', {sql(terms[idx])}" for name, terms in values.items())
        for idx in chosen or [0]
    )
    array_sql = (
        f"array({', '.join(f'named_struct({fields})' for fields in struct_fields)})"
    )
    return expr(
        f"inline({array_sql})" if chosen else f"inline(slice({array_sql}, 1, 0))"
    )


def log_priors(class_docs: Sequence[float]) -> list[float | None]:
    """Return ``ln((N(c) + 1) / (N + K))`` for the ``K`` classes with documents, else ``None``."""
    smoothed_total = sum(n_docs + 1 for n_docs in class_docs if n_docs > 0)
    return [math.log((n + 1) / smoothed_total) if n > 0 else None for n in class_docs]


def normalize_classes(classes: Sequence[str]) -> tuple[str, ...]:
    """Validate, upper-case, deduplicate and sort classes for matching against training labels."""
    if isinstance(classes, str) or not classes:
        raise ValueError("classes must be a non-empty list of labels")
    if any(not label or "," in label for label in classes):
        raise ValueError("a class can neither be empty nor hold a comma")
    return tuple(sorted({label.upper() for label in classes}))


def require_vocabulary(tally: Tally) -> Tally:
    """Return ``tally``, or raise :class:`EmptyModelError` if its vocabulary is empty."""
    if tally.vocabulary == 0:
        raise EmptyModelError
    return tally


def select_training_documents(corpus: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Filter to documents that have a class and replace ``labels`` with per-class ``mentions``."""
    labelled_df = corpus.where(has_any_class("labels", classes))
    return labelled_df.withColumn(
        "mentions", count_class_mentions("labels", classes)
    ).drop("labels")


def count_words(
    corpus: DataFrame, classes: Sequence[str], tokenizer: Tokenizer
) -> Tally:
    """Compute ``n(w, c)`` and ``N(c)`` for a labelled corpus. The vocabulary may be empty."""
    tokens_df = tokenizer.occurrences(
        select_training_documents(corpus, classes), document_row=True
    )
    return Tally.of(tokens_df, class_count_increments(len(classes)))


def train(
    corpus: DataFrame,
    classes: Sequence[str] = NEWS_CLASSES,
    tokenizer: Tokenizer = Tokenizer(),
    allow_empty: bool = False,
) -> Model:
    """Train a model in a single pass over a labelled corpus.

    Args:
        corpus: Documents with ``doc_id``, ``text`` and the label string ``labels``.
        classes: The labels to learn. Documents with none of them are ignored.
        tokenizer: The tokenizer to apply, including its optional stop list.
        allow_empty: Allow an empty vocabulary. Such a model cannot score but can still be merged.

    Raises:
        EmptyModelError: If no training tokens remain after filtering.
    """
    classes = normalize_classes(classes)
    tally = count_words(corpus, classes, tokenizer)
    return Model(
        classes, tokenizer, tally if allow_empty else require_vocabulary(tally)
    )


def merge(first: Model, *others: Model) -> Model:
    """Merge models by summing their counts, equivalent to training on their combined corpora.

    Raises:
        ValueError: If the models' class sets, stop lists or token options differ, or if the
            merged vocabulary is empty.
    """
    for other in others:
        if other.classes != first.classes:
            raise ValueError(f"class sets differ: {first.classes} and {other.classes}")
        if not first.tokenizer.agrees_with(other.tokenizer):
            raise ValueError("stop lists or token options differ")
    tallies = [model.tally for model in (first, *others)]
    words_df = reduce(DataFrame.unionByName, (tally.words for tally in tallies))
    class_docs = [
        sum(per_model) for per_model in zip(*(tally.documents for tally in tallies))
    ]
    merged_tally = Tally.of(words_df, first.tally.counts).with_documents(class_docs)
    return Model(first.classes, first.tokenizer, require_vocabulary(merged_tally))
