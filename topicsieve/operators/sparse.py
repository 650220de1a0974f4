"""NumPy kernels for iterative model fitting, run on executors over Arrow batches.

Each batch has a ``features`` column with each document's distinct feature indices. Centroids and
coefficients have one row per cluster or class, and one column per active feature.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from topicsieve.operators.packing import SLICE_DOCS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The active feature indices, in ascending order, and their weights.
FeatureSpace = tuple[np.ndarray | range, np.ndarray]
Batches = Iterable[pa.RecordBatch]

BLOCK_CELLS = 2**16
_BLOCK_SCHEMA = "start BIGINT, values BINARY"


def sum_partition_vectors(
    df: DataFrame, partition_func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the per-partition vectors from ``partition_func``, shuffling only nonzero entries."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        sums = partition_func(batches)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "value": sums[nonzero_idx]})

    totals_df = (
        df.mapInArrow(emit_nonzero_entries, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = totals_df.toArrow().columns
    vector = np.zeros(size)
    vector[indices.to_numpy()] = values.to_numpy()
    return vector


def sum_partition_vectors_in_blocks(
    df: DataFrame,
    partition_func: Callable[[Batches], np.ndarray],
    size: int,
    shuffle: bool,
) -> np.ndarray:
    """Like :func:`sum_partition_vectors`, but for long, dense vectors.

    Without ``shuffle``, every partition's vector is collected and summed on the driver.
    """

    def serialize_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def emit_blocks(batches: Batches) -> Batches:
        sums = partition_func(batches)
        return (
            serialize_block(offset, sums[offset : offset + BLOCK_CELLS])
            for offset in range(0, size, BLOCK_CELLS)
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(
                np.frombuffer(values.as_buffer()) for values in batch["values"]
            )
        yield serialize_block(batch["start"][0].as_py(), total)

    blocks_df = df.mapInArrow(emit_blocks, _BLOCK_SCHEMA)
    vector = np.zeros(size)
    if shuffle:
        blocks_df = blocks_df.groupBy("start").applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    for start, values in zip(*blocks_df.toArrow().columns):
        vector[start.as_py() :][:BLOCK_CELLS] += np.frombuffer(values.as_buffer())
    return vector


def assign(
    batch: pa.RecordBatch, feature_space: FeatureSpace, centroids: np.ndarray
) -> pa.RecordBatch:
    """Return the batch with ``cluster_no`` set to each document's most similar centroid."""
    row_idx, col_idx, values = _to_normalized_coo(batch, feature_space)
    similarities = [
        np.bincount(row_idx, values * centroid[col_idx], len(batch))
        for centroid in centroids
    ]
    nearest = pa.array(np.argmax(similarities, axis=0), pa.int32())
    return batch.set_column(
        batch.schema.get_field_index("cluster_no"), "cluster_no", nearest
    )


def cluster_sums(
    batches: Batches, feature_space: FeatureSpace, n_clusters: int
) -> np.ndarray:
    """Sum the document vectors by ``cluster_no`` into one flattened array."""
    sums = np.zeros(n_clusters * len(feature_space[0]))
    for batch in batches:
        row_idx, col_idx, values = _to_normalized_coo(batch, feature_space)
        cluster_offsets = batch["cluster_no"].to_numpy() * np.int64(
            len(feature_space[0])
        )
        np.add.at(sums, cluster_offsets[row_idx] + col_idx, values.view(float))
    return sums


def log_loss_sums(
    batches: Batches, models: np.ndarray, feature_space: FeatureSpace
) -> np.ndarray:
    """Return one row per regression model: its gradient, then its training and holdout losses.

    The last column of a model's coefficients holds the intercepts.
    """
    # Avoid zeros_like: np.add.at is many times slower on an array whose dtype was unpickled.
    gradients = np.zeros(models.shape)
    losses = np.zeros((len(models), 2))
    for batch in batches:
        row_idx, col_idx, values = _to_normalized_coo(batch, feature_space)
        targets = _to_class_matrix(batch["members"])
        is_holdout = np.asarray(batch["is_held"])
        for coefficients, gradient, loss in zip(models, gradients, losses):
            scores = [
                np.bincount(row_idx, values * class_coef[col_idx], len(batch))
                for class_coef in coefficients
            ]
            batch_losses, errors = _compute_losses_and_errors(
                scores + coefficients[:, -1:], targets, is_holdout
            )
            loss += batch_losses
            gradient[:, -1] += errors.sum(axis=1)
            for class_gradient, class_errors in zip(gradient, errors):
                np.add.at(class_gradient, col_idx, values * class_errors[row_idx])
    return np.hstack([gradients.reshape(len(models), -1), losses])


def word_weight_sums(
    batches: Batches,
    weights: np.ndarray,
    active_features: np.ndarray | range,
    log_priors: np.ndarray,
    denominators: np.ndarray,
) -> np.ndarray:
    """Like :func:`log_loss_sums`, where each row of ``weights`` holds Naive Bayes word weights.

    Each batch also has every feature's ``tf`` and its per-class training ``counts``. Holdout
    documents are scored leave-one-out: their own words are first subtracted from the counts. Every
    document must contain at least one word.

    If features and counts are dictionary-encoded with the same indices, a word's likelihoods are
    computed once per batch. Consecutive documents of equal length share one matrix multiplication.

    Args:
        log_priors: The log prior of each class.
        denominators: The token count of each class plus the vocabulary size.
    """
    sums = np.zeros((len(weights), len(active_features) + 2))
    feature_index = pd.Index(active_features)
    for batch in batches:
        (word_idx, features), (_, counts) = _dictionary_encode(
            batch["features"]
        ), _dictionary_encode(batch["counts"])
        col_idx, smoothed_counts = (
            feature_index.get_indexer(features.to_numpy()),
            _to_class_matrix(counts).T + 1.0,
        )
        targets, is_holdout = _to_class_matrix(batch["members"]), np.asarray(
            batch["is_held"]
        )
        log_probs, blocks = np.log(smoothed_counts / denominators), list(
            _iter_document_blocks(word_idx, batch["tf"], is_holdout)
        )
        train_blocks = [
            (docs, words, tf)
            for docs, words, tf in blocks
            if not is_holdout[docs.start]
        ]
        holdout_blocks = [
            (
                docs,
                words,
                _leave_one_out_evidence(
                    smoothed_counts.take(words, axis=0),
                    tf,
                    targets.T[docs],
                    denominators,
                ),
            )
            for docs, words, tf in blocks
            if is_holdout[docs.start]
        ]
        for word_weights, model_sums in zip(weights.take(col_idx, axis=1), sums):
            weighted_log_probs = log_probs * word_weights[:, None]
            scores = np.empty((len(batch), 1, len(denominators)))
            for docs, words, tf in train_blocks:
                scores[docs] = tf[:, None] @ weighted_log_probs.take(words, axis=0)
            for docs, words, evidence in holdout_blocks:
                scores[docs] = word_weights.take(words)[:, None] @ evidence
            scores = np.add(scores[:, 0].T, log_priors[:, None], order="C")
            losses, errors = _compute_losses_and_errors(
                scores, targets / targets.sum(0), is_holdout
            )
            errors = np.ascontiguousarray(errors.T)[:, :, None]
            gradient = np.zeros(len(word_weights))
            for docs, words, tf in train_blocks:
                gradient_terms = (
                    log_probs.take(words, axis=0) @ errors[docs]
                ).ravel() * tf.ravel()
                np.add.at(gradient, words.ravel(), gradient_terms.view(float))
            np.add.at(model_sums, col_idx, gradient)
            model_sums[-2:] += losses
    return sums


def _dictionary_encode(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the flattened lists as ``(indices, dictionary)``. Plain values are not deduplicated."""
    values = lists.flatten()
    if pa.types.is_dictionary(values.type):
        return values.indices.to_numpy(), values.dictionary
    return np.arange(len(values)), values


def _iter_document_blocks(
    word_idx: np.ndarray, tf: pa.ListArray, is_holdout: np.ndarray
) -> Iterator[tuple]:
    """Yield a row slice, word matrix and tf matrix per run of equal length and ``is_holdout``."""
    lengths = tf.value_lengths().to_numpy()
    tf = tf.flatten().to_numpy().astype(float)
    group_keys = np.stack([lengths, is_holdout, np.arange(len(lengths)) // SLICE_DOCS])
    doc_bounds = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1).any(axis=0))
    word_bounds = np.append(0, np.cumsum(lengths))[doc_bounds]
    word_idx = word_idx.astype(np.intp)
    for (doc_start, doc_end), (start, end) in zip(
        pairwise(doc_bounds.tolist()), pairwise(word_bounds.tolist())
    ):
        shape = doc_end - doc_start, -1
        yield slice(doc_start, doc_end), word_idx[start:end].reshape(shape), tf[
            start:end
        ].reshape(shape)


def _leave_one_out_evidence(
    smoothed_counts: np.ndarray,
    tf: np.ndarray,
    targets: np.ndarray,
    denominators: np.ndarray,
) -> np.ndarray:
    """Return tf-weighted leave-one-out log likelihoods, indexed by document, word and class."""
    loo_denominators = denominators - targets * tf.sum(axis=1, keepdims=True)
    loo_counts = np.subtract(
        smoothed_counts.swapaxes(1, 2), targets[:, :, None] * tf[:, None], order="C"
    )
    return (np.log(loo_counts / loo_denominators[:, :, None]) * tf[:, None]).swapaxes(
        1, 2
    )


def _compute_losses_and_errors(
    scores: np.ndarray, targets: np.ndarray, is_holdout: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the total training and holdout log losses, and the errors (zero for holdout rows)."""
    log_probs = scores - np.logaddexp.reduce(scores)
    losses = np.bincount(is_holdout, -(targets * log_probs).sum(axis=0), 2)
    return losses, (np.exp(log_probs) * targets.sum(axis=0) - targets) * ~is_holdout


def _to_class_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def _to_normalized_coo(
    batch: pa.RecordBatch, feature_space: FeatureSpace
) -> tuple[np.ndarray, ...]:
    """Convert the batch to a COO matrix ``(rows, columns, values)`` with L2-normalized rows."""
    active_features, idf = feature_space
    col_idx = pd.Index(active_features).get_indexer(
        batch["features"].flatten().to_numpy()
    )
    row_idx = batch["features"].value_parent_indices().to_numpy()[col_idx >= 0]
    col_idx = col_idx[col_idx >= 0]
    norms = np.sqrt(np.bincount(row_idx, idf[col_idx] ** 2, len(batch)))
    return row_idx, col_idx, idf[col_idx] / norms[row_idx]
