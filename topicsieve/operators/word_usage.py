"""Document frequency statistics for feature selection and stop word analysis."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from topicsieve.functions.labels import class_count_increments, class_indicators
from topicsieve.functions.scores import round_score
from topicsieve.functions.vectors import array_sql, map_elementwise, to_array_column
from topicsieve.operators.lookup import filter_by_keys, estimate_size
from topicsieve.operators.model import (
    Model,
    normalize_classes,
    log_priors,
    explode_per_class,
    select_training_documents,
)
from topicsieve.operators.ranking import top_k_per_group
from topicsieve.operators.tally import Tally
from topicsieve.operators.tokenizer import StopList, Tokenizer, bags
from topicsieve.sources.folders import materialize


@dataclass(frozen=True, eq=False)
class WordUsage:
    """Word counts and document frequencies, computed in one pass over a labelled corpus.

    The tally has three parts: occurrences per class, documents per class, and documents overall.
    The last two count each document once, even if it repeats a word or a label.
    """

    classes: tuple[str, ...]
    tokenizer: Tokenizer
    tally: Tally

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        classes: Sequence[str],
        tokenizer: Tokenizer,
        amount: str = "tf",
    ) -> "WordUsage":
        """Aggregate a corpus. ``amount`` is a SQL expression that weights term frequency ``tf``."""
        classes = normalize_classes(classes)
        token_rows = bags(
            tokenizer.tokenize(select_training_documents(corpus, classes)),
            document_row=True,
        )
        increments = [
            *class_count_increments(len(classes), amount=amount),
            *class_indicators(len(classes)),
            1,
        ]
        return cls(classes, tokenizer, Tally.of(token_rows, increments))

    @property
    def counts(self) -> list[str]:
        """SQL expressions for a word's count in each class."""
        return self.tally.counts[: len(self.classes)]

    @property
    def class_docs_holding(self) -> list[str]:
        """SQL expressions for a word's document frequency in each class."""
        return self.tally.counts[len(self.classes) : -1]

    @property
    def docs_holding(self) -> str:
        """SQL expression for a word's document frequency in the whole training corpus."""
        return self.tally.counts[-1]

    @property
    def class_sizes(self) -> Sequence[int]:
        """The number of documents in each class."""
        return self.tally.documents[len(self.classes) : -1]

    @property
    def n_docs(self) -> int:
        """The number of training documents."""
        return self.tally.documents[-1]

    @property
    def trained_slots(self) -> list[int]:
        """The indices of the classes with at least one training document."""
        return [slot for slot, size in enumerate(self.class_sizes) if size]

    @property
    def log_priors(self) -> list[float | None]:
        """The log priors of the multinomial model."""
        return log_priors(self.tally.documents[: len(self.classes)])

    def model(self, selected_tokens: DataFrame | None = None) -> Model:
        """Build the multinomial model, optionally restricting its vocabulary.

        If given, ``selected_tokens`` must be a materialized DataFrame with a ``token`` column.
        """
        n_classes = len(self.classes)
        words = self.tally.words.withColumn("counts", to_array_column(self.counts))
        if selected_tokens is not None:
            words = materialize(
                filter_by_keys(
                    words, estimate_size(selected_tokens.select("token")), ["token"]
                )
            )
        tally = Tally.summarize(words, n_classes).with_documents(
            self.tally.documents[:n_classes]
        )
        return Model(self.classes, self.tokenizer, tally)


def select_by_chi_square(usage: WordUsage, k: int = 1000) -> DataFrame:
    """Return the top ``k`` words per class: ``label``, ``token``, ``chi_square`` and ``place``.

    Ranks by Pearson's chi-square for the contingency table of word presence and class membership.
    """
    chi_square = map_elementwise(
        """coalesce(try_divide({n} * pow({both} * {n} - {holding} * {size}, 2),
            {holding} * ({n} - {holding}) * {size} * ({n} - {size})), 0)""",
        n=float(usage.n_docs),
        both=usage.class_docs_holding,
        holding=f"double({usage.docs_holding})",
        size=usage.class_sizes,
    )
    scored_words = usage.tally.words.select(
        "token",
        explode_per_class(usage.classes, usage.trained_slots, chi_square=chi_square),
    ).withColumn("chi_square", round_score("chi_square"))
    top_words = top_k_per_group(
        scored_words, ["label"], [desc("chi_square"), asc("token")], k, "token"
    )
    return top_words.select("label", "token", "chi_square", "place")


def stop_word_candidates(
    usage: WordUsage,
    min_share: Fraction = Fraction(2, 100),
    max_rate_ratio: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Return words in at least ``min_share`` of the documents with similar rates in every class.

    A word's highest per-class rate may be at most ``max_rate_ratio`` times its lowest. Both
    thresholds are compared using integer arithmetic, so words exactly on a threshold are included.
    """
    class_stats = [
        pair for pair in zip(usage.class_docs_holding, usage.class_sizes) if pair[1]
    ]
    frequency_filter = f"{usage.docs_holding} >= {math.ceil(usage.n_docs * min_share)}"
    ratio_filters = [
        f"{high_freq} * {low_size * max_rate_ratio.denominator}BD "
        f"<= {low_freq} * {high_size * max_rate_ratio.numerator}BD"
        for (high_freq, high_size), (low_freq, low_size) in permutations(class_stats, 2)
    ]
    rates = array_sql(
        [None, *[f"{doc_freq} / {size}" for doc_freq, size in class_stats]]
    )
    return usage.tally.words.where(
        " AND ".join([frequency_filter, *ratio_filters])
    ).selectExpr(
        "token",
        f"{usage.docs_holding} AS n_docs",
        f"{usage.docs_holding} / {usage.n_docs} AS doc_share",
        f"array_min({rates}) AS lowest_rate",
        f"array_max({rates}) AS highest_rate",
    )


def stop_word_hits(docs: DataFrame, stop_list: StopList) -> DataFrame:
    """Return each stop word's occurrence count, document frequency and share of all raw tokens."""
    raw_tokens = stop_list.flag(Tokenizer(drop_numbers=False).bags(docs))

    # Group all non-stop words under a null token so they aggregate into a single row.
    raw_tokens = raw_tokens.withColumn("token", when(col("is_stop_word"), col("token")))
    tally = Tally.of(raw_tokens, ["tf", 1])
    n_raw_tokens = tally.occurrences[0] + tally.documents[0]
    n_matches, n_docs = (zeroifnull(expr(n)) for n in tally.counts)
    return stop_list.words.join(
        tally.words, col("word") == col("token"), "left"
    ).select(
        "word",
        n_matches.alias("occurrences"),
        n_docs.alias("n_docs"),
        try_divide(n_matches, lit(n_raw_tokens)).alias("corpus_share"),
    )
