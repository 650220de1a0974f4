"""Multiple models identified by a key column, such as one model per source, fold or day.

No step collects all documents or words of a key into one partition. Counts are partitioned by key
and token, and documents are matched to their model through lookup joins, so even a key that holds
a third of the corpus does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    size,
)

from topicsieve.functions.labels import class_count_increments
from topicsieve.functions.scores import naive_bayes_scores
from topicsieve.functions.vectors import (
    array_elements,
    sum_elementwise,
    to_array_column,
)
from topicsieve.operators.lookup import (
    SizedFrame,
    lookup,
    materialize_with_size,
    estimate_size,
)
from topicsieve.operators.model import (
    EmptyModelError,
    normalize_classes,
    select_training_documents,
)
from topicsieve.operators.scoring import select_best_class, log_counts, sum_weights
from topicsieve.operators.tally import (
    WeightTable,
    sum_token_counts,
    document_row_counts,
    word_row_counts,
)
from topicsieve.operators.tokenizer import Tokenizer, get_metadata_columns, occurrences
from topicsieve.sources.folders import materialize

GENERAL_MODEL = "general"


@dataclass(frozen=True, eq=False)
class ModelFamily:
    """Multinomial models over the same class set, each with its own counts and vocabulary.

    Attributes:
        key: The name of the column that identifies a model.
        counts: A table of the key, ``token`` and ``counts``.
        totals: A table of the key, the vectors ``class_docs`` and ``class_tokens``, and
            ``vocabulary``.
    """

    classes: tuple[str, ...]
    tokenizer: Tokenizer
    key: str
    counts: SizedFrame
    totals: SizedFrame

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each document with at least one token, using the model in its key column.

        The prediction is null if that model's vocabulary is empty.
        """
        width = len(self.classes)
        weights = to_array_column(log_counts(array_elements("counts", width))).alias(
            "weights"
        )
        frequency = array_max("counts").alias("heat")
        table = self.counts.frame.select(self.key, "token", weights, frequency)
        weight_sums = sum_weights(
            docs,
            self.tokenizer.occurrences,
            WeightTable.of(table, self.counts.n_bytes, width),
        )
        scored = lookup(weight_sums, self.totals, [self.key]).select(
            *get_metadata_columns(docs), naive_bayes_scores().alias("scores")
        )
        return select_best_class(scored, self.classes)


def class_total_aggregates(width: int) -> list[Column]:
    """Return the ``class_docs`` and ``class_tokens`` aggregates over ``token`` and ``counts``."""
    counts = array_elements("counts", width)
    return [
        sum_elementwise(document_row_counts(counts)).alias("class_docs"),
        sum_elementwise(word_row_counts(counts)).alias("class_tokens"),
    ]


def predict_per_source(
    corpus: DataFrame,
    docs: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    min_docs: int = 100,
) -> DataFrame:
    """Classify each document with a model trained only on its ``source``.

    A source gets its own model if it has at least ``min_docs`` training documents with a token.
    Other documents fall back to the general model, which is the sum of all sources' counts.
    ``own_model`` indicates whether a source-specific model was used.
    """
    classes = normalize_classes(classes)
    width = len(classes)
    examples = tokenizer.tokenize(select_training_documents(corpus, classes))
    rows = occurrences(
        examples.withColumn("has_token", size("tokens") > 0), document_row=True
    )
    increments = [*class_count_increments(width), "int(token IS NULL AND has_token)"]
    by_source = materialize(sum_token_counts(rows, increments, ["source"]))

    large_sources = materialize_with_size(
        by_source.where(isnull("token") & isnotnull("source"))
        .where(col("counts")[width] >= max(min_docs, 1))
        .select("source", concat(lit("source "), "source").alias("model"))
    )
    source_counts = (
        lookup(by_source, large_sources, ["source"])
        .where(isnotnull("model"))
        .drop("source")
    )
    general_counts = sum_token_counts(
        by_source, array_elements("counts", width)
    ).withColumn("model", lit(GENERAL_MODEL))
    counts = materialize(source_counts.unionByName(general_counts))
    word_counts = estimate_size(counts.where(isnotnull("token")))
    if word_counts.n_bytes == 0:
        raise EmptyModelError
    totals = counts.groupBy("model").agg(
        *class_total_aggregates(width), count("token").alias("vocabulary")
    )

    family = ModelFamily(
        classes, tokenizer, "model", word_counts, materialize_with_size(totals)
    )
    docs_with_model = lookup(docs, large_sources, ["source"]).fillna(
        {"model": GENERAL_MODEL}
    )
    return family.predict(docs_with_model.drop("source")).select(
        "doc_id",
        "prediction",
        "log_score",
        (col("model") != GENERAL_MODEL).alias("own_model"),
    )
