"""Unsupervised topic modeling for corpora without a topic column.

Each document is embedded as a short TF-IDF vector using signed feature hashing. Latent semantic
analysis finds the directions of highest variance, and spherical k-means clusters the documents in
that subspace. Both use all documents, and every step aggregates on the executors. The model is one
matrix plus one weight per hash bucket, about 1 MB regardless of corpus size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from topicsieve.llm.frames import (
    matrix_to_list_array,
    bounded_sample,
    flatten_list_array,
    map_text_chunks,
    store,
    iter_text_chunks,
    sanitize_text,
)
from topicsieve.llm.words import (
    Runs,
    Words,
    mark_run_starts,
    mix,
    sizes_to_run_ids,
    mask_to_offsets,
)
from topicsieve.operators.convergence import run_until_converged
from topicsieve.operators.sparse import sum_partition_vectors_in_blocks

TERM_BUCKETS = 2**18
DIMENSIONS = 1024
POWER_ITERATIONS = 30
KMEANS_RESTARTS = 10

# Coordinates are rounded to multiples of 1 / QUANTIZATION_SCALE before summing. This makes their
# sums and sums of products exact, and therefore order-independent, for up to 2**29 documents.
QUANTIZATION_SCALE = 2**12

# Partial sums are collected directly up to this many values in total; larger ones are reduced in
# Spark first.
MAX_COLLECTED_CELLS = 2**20


class TopicModel(NamedTuple):
    """Signed term weights, the mean document vector, and one ``directions`` column per topic."""

    weights: np.ndarray
    mean: np.ndarray
    directions: np.ndarray

    def assign(self, words: Runs) -> np.ndarray:
        """Return the topic index for each run of word hashes. Ties go to the lowest index."""
        similarity = (_embed_texts(words, self.weights) - self.mean) @ self.directions
        return similarity.round(9).argmax(axis=1)


def fit_topics(
    docs: DataFrame,
    n_topics: int = 8,
    sample_docs: int | None = None,
    seed: int = 0,
    max_iterations: int = 300,
) -> TopicModel:
    """Fit up to ``n_topics`` topics, largest first, on the documents (``doc_id``, ``text``).

    Uses the full text of every row regardless of partitioning, and collects only fixed-size
    aggregates to the driver. Null and empty texts contribute nothing, duplicate rows are counted
    each time, and other columns are ignored. Identical texts or empty input give a single topic.

    Args:
        sample_docs: For a quick preview, fit on a hash-based sample of at most this many rows.
    """
    if not 0 < n_topics <= DIMENSIONS:
        raise ValueError(f"n_topics must be from 1 to {DIMENSIONS}")

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERM_BUCKETS)
        for chunk in iter_text_chunks(batches):
            _, term, _ = _count_terms(Words.alphanumeric(chunk["text"]).hashes())
            counts += np.bincount(term, minlength=TERM_BUCKETS)
        return counts

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((DIMENSIONS + 1, DIMENSIONS + 1))
        for chunk in iter_text_chunks(batches):
            vectors = _embed_texts(Words.alphanumeric(chunk["text"]).hashes(), weights)
            augmented = np.column_stack([_quantize(vectors), vectors.any(axis=1)])
            sums += augmented.T @ augmented
        return sums.ravel()

    def project_chunk(chunk: pa.RecordBatch) -> dict:
        vectors = _quantize(
            _embed_texts(Words.alphanumeric(chunk["text"]).hashes(), weights)
        )
        is_nonzero = vectors.any(axis=1)
        points = _quantize(_l2_normalize((vectors[is_nonzero] - mean) @ axes))
        return {
            "key": chunk["key"].filter(is_nonzero),
            "point": matrix_to_list_array(points),
        }

    texts = docs.select(
        xxhash64("doc_id", "text").alias("key"), sanitize_text("text").alias("text")
    )
    if sample_docs is not None:
        texts = store(bounded_sample(texts, "key", sample_docs))
    # Each task emits a full-size vector of partial sums, so keep the partition count low.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    coalesced = texts.select("text").coalesce(2 * n_cores)
    doc_freqs = sum_partition_vectors_in_blocks(
        coalesced, count_doc_freqs, TERM_BUCKETS, shuffle=True
    )
    # Ignore terms that occur in only one document: they relate no documents and only add noise.
    idf = np.log((texts.count() + 1) / (doc_freqs + 1)) * (doc_freqs > 1)
    rng = np.random.default_rng(seed)
    weights = (idf * rng.choice([-1, 1], TERM_BUCKETS)).astype(np.float32)

    sums = sum_partition_vectors_in_blocks(
        coalesced, sum_moments, (DIMENSIONS + 1) ** 2, shuffle=True
    )
    sums = sums.reshape(DIMENSIONS + 1, -1)
    if not sums[-1, -1]:
        return TopicModel(weights, np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, 1)))
    mean = sums[-1, :-1] / sums[-1, -1]
    axes = _compute_principal_axes(
        sums[:-1, :-1] - np.outer(sums[-1, :-1], mean), n_topics, rng
    )
    points = store(
        map_text_chunks(texts, project_chunk, "key BIGINT, point ARRAY<DOUBLE>")
    ).coalesce(n_cores)
    centroids = _spherical_kmeans(
        points, _init_centroids(points, n_topics, rng), max_iterations
    )
    return TopicModel(weights, mean, axes @ centroids.T)


def _compute_principal_axes(
    scatter: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return orthonormal columns spanning the top ``k`` principal axes, using power iteration."""
    axes = rng.standard_normal((len(scatter), k))
    for _ in range(POWER_ITERATIONS):
        axes = np.linalg.qr(scatter @ axes)[0]
    return axes


def _init_centroids(
    points: DataFrame, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Choose up to ``k`` initial centroids per restart with k-means++, one per restart per pass.

    Each point draws an exponential waiting time whose rate is its distance to the nearest centroid
    so far. Taking the minimum samples a point with probability proportional to that distance.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            vectors = _l2_normalize(_to_point_matrix(batch))
            wait_times = np.full((KMEANS_RESTARTS, len(batch)), np.inf)
            for centroids, salt, trial_waits in zip(trial_centroids, salts, wait_times):
                similarity = (vectors @ centroids.T).max(axis=1, initial=-1)
                distances = ((vectors**2).sum(axis=1) - similarity).round(9)
                uniform_draws = ((mix(keys ^ salt) & 2**52 - 1) + 0.5) / 2**52
                np.divide(
                    -np.log(uniform_draws),
                    distances,
                    out=trial_waits,
                    where=distances > 0,
                )
            best = {
                "wait": wait_times.min(axis=1),
                "point": matrix_to_list_array(vectors[wait_times.argmin(axis=1)]),
            }
            yield pa.record_batch({"trial_no": np.arange(KMEANS_RESTARTS), **best})

    trial_centroids = [np.zeros((0, k))] * KMEANS_RESTARTS
    for _ in range(k):
        salts = rng.integers(2**63, size=KMEANS_RESTARTS)
        candidates = points.mapInArrow(
            sample_candidates, "trial_no BIGINT, wait DOUBLE, point ARRAY<DOUBLE>"
        )
        by_trial = candidates.where(col("wait") < np.inf).groupBy("trial_no")
        for trial_no, point in by_trial.agg(
            F.min(struct("wait", "point"))["point"]
        ).collect():
            trial_centroids[trial_no] = np.vstack([trial_centroids[trial_no], point])
    return trial_centroids


def _spherical_kmeans(
    points: DataFrame, initial_centroids: list[np.ndarray], max_iterations: int
) -> np.ndarray:
    """Run spherical k-means and return the best restart's centroids. Restarts share each pass."""
    trial_centroids = list(initial_centroids)
    objectives = np.zeros(len(initial_centroids))
    k = initial_centroids[0].shape[1]
    size = len(initial_centroids) * k * (k + 1)
    shuffle = points.rdd.getNumPartitions() * size > MAX_COLLECTED_CELLS

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((len(trial_centroids), k, k + 1))
        for vectors in map(_to_point_matrix, batches):
            augmented = np.column_stack([vectors, np.ones(len(vectors))])
            for centroids, total in zip(trial_centroids, sums):
                nearest = (vectors @ centroids.T).round(9).argmax(axis=1)
                total += (np.arange(k)[:, None] == nearest) @ augmented
        return sums.ravel()

    def update_centroids() -> float:
        prev_objectives = objectives.copy()
        totals = sum_partition_vectors_in_blocks(
            points.select("point"), sum_by_cluster, size, shuffle
        )
        for trial_no, total in enumerate(totals.reshape(-1, k, k + 1)):
            sizes = total[:, -1]
            sums = total[
                np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)], :-1
            ]
            trial_centroids[trial_no], objectives[trial_no] = (
                _l2_normalize(sums),
                np.linalg.norm(sums, axis=1).sum(),
            )
        return (objectives - prev_objectives).max() / max(objectives.max(), 1)

    run_until_converged("learning the topics", update_centroids, max_iterations)
    return trial_centroids[objectives.round(6).argmax()]


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_list_array(batch["point"]).reshape(len(batch), -1)


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _count_terms(words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and count of each distinct term in each text."""
    keys = np.sort(
        sizes_to_run_ids(words.sizes) * TERM_BUCKETS + (words.values & TERM_BUCKETS - 1)
    )
    bounds = mask_to_offsets(mark_run_starts(keys))
    return *np.divmod(keys[bounds[:-1]], TERM_BUCKETS), np.diff(bounds)


def _embed_texts(words: Runs, weights: np.ndarray) -> np.ndarray:
    text_idx, term, count = _count_terms(words)
    flat_idx = text_idx * DIMENSIONS + term % DIMENSIONS
    values = weights[term] * (1 + np.log(count))
    sums = np.bincount(flat_idx, values, len(words.sizes) * DIMENSIONS)
    return _l2_normalize(sums.reshape(-1, DIMENSIONS))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Near-zero rows become zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 1e-9, norms, np.inf)
