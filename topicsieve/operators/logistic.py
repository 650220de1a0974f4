"""Multinomial logistic regression on the same tokens, as a benchmark for Naive Bayes.

Spark tasks aggregate the gradient and L-BFGS updates the coefficients. Spark's built-in estimator
always scales each feature by its standard deviation, which on rare words makes it take several
times as many passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, col, sort_array

from topicsieve.functions.labels import class_indicators
from topicsieve.functions.scores import best_class, probabilities
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    sum_elementwise,
    to_array_column,
)
from topicsieve.operators.lookup import materialize_with_size
from topicsieve.operators.model import (
    EmptyModelError,
    normalize_classes,
    select_training_documents,
)
from topicsieve.operators.packing import pack, unpack
from topicsieve.operators.penalties import Examples, PenalizedFit
from topicsieve.operators.scoring import sum_weights
from topicsieve.operators.sparse import Batches, log_loss_sums
from topicsieve.operators.tally import WeightTable
from topicsieve.operators.tokenizer import Tokenizer, occurrences
from topicsieve.sources.folders import (
    LARGE_ROWS,
    materialize_as_table,
    short_lived_data,
)

NUM_HASH_FEATURES = 2**20

# Candidate L2 penalties on the summed loss, evaluated together and listed strongest first.
PENALTIES = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003, 0.001)

# A typical p * (1 - p). Multiplied by a feature's sum of squares, it approximates its curvature.
TYPICAL_VARIANCE = 0.02


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted logistic regression over the trained ``classes``, with the selected ``penalty``."""

    classes: tuple[str, ...]
    tokenizer: Tokenizer
    coefficients: WeightTable
    intercepts: Sequence[float]
    penalty: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``prediction`` and ``probability`` for each document with a token."""
        docs = self.tokenizer.tokenize(docs)
        distinct_tokens = docs.selectExpr("doc_id", "array_distinct(tokens) AS tokens")
        scores = map_elementwise(
            "{intercept} + {evidence} / sqrt(greatest(n_known, 1))",
            intercept=self.intercepts,
            evidence=array_elements("evidence", len(self.classes)),
        )
        return (
            sum_weights(distinct_tokens, occurrences, self.coefficients)
            .withColumn("scores", to_array_column(scores))
            .select(
                "doc_id",
                best_class(self.classes)["label"].alias("prediction"),
                array_max(probabilities()).alias("probability"),
            )
        )


def train_logistic(
    corpus: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    n_features: int = NUM_HASH_FEATURES,
    max_iterations: int = 500,
) -> LogisticModel:
    """Fit the regression to convergence. A multi-label document is an example of each class it has.

    The penalty is selected by validation loss on 20% of the documents, and the model is then refit
    on all of them. Each document is an L2-normalized binary bag of words, so long documents carry
    no more weight than short ones. Words are hashed into ``n_features`` buckets, which bounds the
    number of coefficients sent to the executors on each iteration. Only buckets that contain a
    training word get coefficients.
    """
    classes, tokenizer = normalize_classes(classes), replace(
        tokenizer, buckets=n_features
    )
    docs = tokenizer.tokenize(select_training_documents(corpus, classes))
    features = sort_array(array_distinct("tokens")).alias("features")
    docs = materialize_as_table(docs.select(features, "mentions"))
    active_features = (
        docs.selectExpr("size(features) AS length", "explode(features) AS token")
        .groupBy("token")
        .agg(F.sum(1 / col("length")).alias("heat"))
        .toArrow()
        .sort_by("token")
    )
    if not len(active_features):
        raise EmptyModelError
    class_docs = docs.agg(
        sum_elementwise(array_elements("mentions", len(classes)))
    ).first()[0]
    trained_indices = [index for index, n_docs in enumerate(class_docs) if n_docs]
    indicators = to_array_column(
        class_indicators(len(classes))[index] for index in trained_indices
    ).alias("members")

    examples = docs.select("features", indicators)
    with short_lived_data(corpus.sparkSession):
        penalty, coefficients = _fit_coefficients(
            examples, active_features, len(trained_indices), max_iterations
        )
    weight_rows = active_features.append_column(
        "weights", pa.array(list(coefficients[:, :-1].T))
    )
    materialized = materialize_with_size(
        corpus.sparkSession.createDataFrame(weight_rows)
    )
    table = WeightTable.of(
        materialized.frame, materialized.n_bytes, len(trained_indices)
    )
    labels = tuple(classes[index] for index in trained_indices)
    return LogisticModel(
        labels, tokenizer, table, coefficients[:, -1].tolist(), penalty
    )


def _fit_coefficients(
    examples: DataFrame, active_features: pa.Table, n_classes: int, max_iterations: int
) -> tuple[float, np.ndarray]:
    """Return the selected penalty and the fitted coefficients, one row per class."""

    def compute_loss_sums(batches: Batches, models: np.ndarray) -> np.ndarray:
        return log_loss_sums(batches, models, (range(n_active), np.ones(n_active)))

    n_active = len(active_features)
    packed = _pack_examples(Examples.of(examples), active_features["token"].to_numpy())
    sums_of_squares = np.append(active_features["heat"].to_numpy(), examples.count())
    curvatures = np.broadcast_to(
        TYPICAL_VARIANCE * sums_of_squares, (n_classes, n_active + 1)
    )
    regression = PenalizedFit(
        "the regression", packed, compute_loss_sums, curvatures, max_iterations
    )
    best = regression.compare(PENALTIES)
    return best.penalty, regression.fit(best.penalty, best.descent.point)


def _pack_examples(examples: Examples, active_features: np.ndarray) -> Examples:
    """Store the examples as one row per batch, with features as indices in ``active_features``."""

    def pack_batches(batches: Batches) -> Batches:
        feature_index = pd.Index(active_features)
        for batch in batches:
            features = batch["features"]
            indices = feature_index.get_indexer(features.values.to_numpy()).astype(
                np.int32
            )
            features = pa.ListArray.from_arrays(features.offsets, indices)
            batch = batch.drop_columns("features").append_column("features", features)
            yield pa.record_batch({"examples": [pack(batch)]})

    def unpack_batches(batches: Batches) -> Batches:
        return (unpack(value) for batch in batches for value in batch["examples"])

    packed_rows = materialize_as_table(
        examples.rows.mapInArrow(pack_batches, "examples BINARY"), **LARGE_ROWS
    )
    return Examples(packed_rows, examples.n_entries, unpack_batches)
