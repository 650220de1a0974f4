"""K-means centroids stored as a table that tasks aggregate, update and load without the driver.

Each row represents one ``cluster_no`` of one ``group_no``. It holds the sum of the cluster's
document vectors in sparse form: the nonzero indices (``cells``) within the group's features and
their ``values``. After an update, it also holds the new ``centroid`` and the total ``similarity``
of those documents to the previous one.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple, Tuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from topicsieve.operators.sparse import Batches, FeatureSpace, assign, cluster_sums

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTER_KEY = ["group_no", "cluster_no"]
_CLUSTER_SUMS_SCHEMA = "group_no BIGINT, cluster_no BIGINT, cells BINARY, values BINARY"

_Key = Tuple[pa.Scalar, ...]


class Centroids(NamedTuple):
    """The metadata and loaders that a task needs to use the centroids.

    Attributes:
        read_features: Loads each selected ``feature`` and its ``rarity``, whose log is its IDF weight.
        columns: Maps each group to its slice of the sorted array of all features.
        read: Loads the stored centroids. If None, documents keep their initial clusters.
    """

    n_clusters: int
    read_features: Callable[[], pa.Table]
    columns: dict[int, slice]
    read: Callable[[], pa.Table] | None = None


def assigned(batches: Batches, centroids: Centroids) -> Batches:
    """Assign each document the ``cluster_no`` of its most similar centroid."""
    return _assign_batches(batches, centroids, _load_feature_space(centroids))


def aggregate_clusters(docs: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign documents to clusters and sum the document vectors of each cluster."""

    def compute_partial_sums(batches: Batches) -> Batches:
        space = _load_feature_space(centroids)
        sums = cluster_sums(
            _assign_batches(batches, centroids, space), space, centroids.n_clusters
        )
        for cluster_no, row in enumerate(np.split(sums, centroids.n_clusters)):
            for group_no, columns in centroids.columns.items():
                yield _build_cluster_row(group_no, cluster_no, row[columns])

    def merge_partial_sums(
        key: _Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_no, cluster_no = (scalar.as_py() for scalar in key)
        columns = centroids.columns[group_no]
        cluster_sum = np.zeros(columns.stop - columns.start)
        for _, indices, values in _iter_cluster_sums(batches):
            cluster_sum[indices] += values
        yield _build_cluster_row(group_no, cluster_no, cluster_sum)

    return (
        docs.mapInArrow(compute_partial_sums, _CLUSTER_SUMS_SCHEMA)
        .groupBy(*CLUSTER_KEY)
        .applyInArrow(merge_partial_sums, _CLUSTER_SUMS_SCHEMA)
    )


def moved(sums: DataFrame, centroids: Centroids) -> DataFrame:
    """Recompute each group's centroids from the totals of their rows in ``sums``."""

    def update_group(
        key: _Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_no = key[0].as_py()
        old_centroids = _load_centroid_matrix(centroids)[:, centroids.columns[group_no]]
        totals = np.zeros(old_centroids.shape)
        for cluster_no, indices, values in _iter_cluster_sums(batches):
            totals[cluster_no, indices] += values
        for cluster_no, centroid in enumerate(_update_centroids(old_centroids, totals)):
            cluster_sum = totals[cluster_no]
            extra_fields = {
                "centroid": centroid.tobytes(),
                "similarity": old_centroids[cluster_no] @ cluster_sum,
            }
            yield _build_cluster_row(group_no, cluster_no, cluster_sum, **extra_fields)

    groups = sums.select(*CLUSTER_KEY, "cells", "values").groupBy("group_no")
    return groups.applyInArrow(
        update_group, f"{_CLUSTER_SUMS_SCHEMA}, centroid BINARY, similarity DOUBLE"
    )


def _assign_batches(
    batches: Batches, centroids: Centroids, space: FeatureSpace
) -> Batches:
    if centroids.read is None:
        return batches
    matrix = _load_centroid_matrix(centroids)
    return (assign(batch, space, matrix) for batch in batches)


def _load_feature_space(centroids: Centroids) -> FeatureSpace:
    features, inverse_doc_freq = (
        column.to_numpy() for column in centroids.read_features().columns
    )
    # Each stored file is already sorted, so a stable sort only has to merge the runs.
    order = np.argsort(features, kind="stable")
    return features[order], np.log(inverse_doc_freq[order])


def _build_cluster_row(
    group_no: int, cluster_no: int, cluster_sum: np.ndarray, **extra_fields
) -> pa.RecordBatch:
    indices = np.flatnonzero(cluster_sum).astype(np.int32)
    sparse_fields = {
        "cells": indices.tobytes(),
        "values": cluster_sum[indices].tobytes(),
    }
    row = {
        "group_no": group_no,
        "cluster_no": cluster_no,
        **sparse_fields,
        **extra_fields,
    }
    return pa.RecordBatch.from_pylist([row])


def _iter_cluster_sums(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for cluster_no, indices, values in zip(
            batch["cluster_no"], batch["cells"], batch["values"]
        ):
            indices = np.frombuffer(indices.as_buffer(), np.int32)
            yield cluster_no.as_py(), indices, np.frombuffer(values.as_buffer())


def _load_centroid_matrix(centroids: Centroids) -> np.ndarray:
    """Load the centroids into a matrix with one row per cluster and a column range per group."""
    n_features = max(columns.stop for columns in centroids.columns.values())
    matrix = np.zeros((centroids.n_clusters, n_features), np.float32)
    if centroids.read is not None:
        for group_no, cluster_no, centroid in zip(*centroids.read().columns):
            columns = centroids.columns[group_no.as_py()]
            matrix[cluster_no.as_py(), columns] = np.frombuffer(
                centroid.as_buffer(), np.float32
            )
    return matrix


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Normalize one group's cluster sums to unit vectors. Empty clusters keep their centroids.

    The group's mean direction is projected out first. Otherwise the largest cluster, which is the
    most similar to the group as a whole, would absorb nearly every document.
    """
    mean_direction = _l2_normalize(sums.sum(axis=0))
    updated = _l2_normalize(
        sums - mean_direction * (sums * mean_direction).sum(axis=-1, keepdims=True)
    )
    return np.where(updated.any(axis=-1, keepdims=True), updated, centroids).astype(
        np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-6)
