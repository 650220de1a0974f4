"""Quality scoring from document statistics, using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the regression is
linear and of fixed size. Each partition computes partial sums of the normal equations; only their
total and a calibration histogram are collected to the driver. All labelled rows are used.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from topicsieve.llm.frames import (
    matrix_to_list_array,
    flatten_list_array,
    map_text_chunks,
    store,
)
from topicsieve.llm.labels import normalize_binary_labels
from topicsieve.llm.words import Runs, Words, is_letter, to_utf8_bytes, in_ascii_range
from topicsieve.operators.sparse import sum_partition_vectors

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "other_sign_share",
    "distinct_word_share",
    "distinct_trigram_share",
)

CALIBRATION_BINS = 200


class FourierFeatures(NamedTuple):
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Transform each vector of statistics into a row of Fourier features."""
        centred = (
            flatten_list_array(statistics).reshape(-1, len(self.centre)) - self.centre
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )


class QualityModel(NamedTuple):
    """Ridge regression model with a monotonic calibration curve from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    ridge_scores: tuple[float, ...] = (0.0, 1.0)
    probabilities: tuple[float, ...] = (0.0, 1.0)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``statistics`` of its full ``text``.

    The result is materialized for reuse in training and scoring. Null texts are treated as empty.
    Returns one row per input row, including duplicates and rows with a null id, so empty input
    produces empty output. Other columns are ignored.
    """

    def featurize_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "statistics": matrix_to_list_array(_compute_statistics(chunk["text"])),
        }

    input_df = docs.select(col("doc_id").cast("bigint"), "text")
    return store(
        map_text_chunks(
            input_df, featurize_chunk, "doc_id BIGINT, statistics ARRAY<DOUBLE>"
        )
    )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the regression on 80% of the labelled documents and calibrate it on the remaining 20%.

    ``labels`` has ``doc_id`` and ``label`` columns, parsed by :func:`normalize_binary_labels`. Rows
    are split by a hash of their statistics, so duplicates land in the same split. If there is only
    one class, every score equals that class; if there are no labels, every score is 0.5.
    """
    labelled_df = store(
        statistics.select("doc_id", "statistics").join(
            normalize_binary_labels(labels), "doc_id"
        )
    )
    stat_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
    means, stddevs, mean_label = labelled_df.agg(
        array(*(coalesce(avg(stat_col), lit(0.0)) for stat_col in stat_cols)),
        array(*(greatest(stddev_pop(stat_col), lit(0.01)) for stat_col in stat_cols)),
        coalesce(avg("label"), lit(0.5)),
    ).first()
    bandwidths = np.array(stddevs) * np.sqrt(len(STATISTICS))
    feature_map = FourierFeatures.draw(np.array(means), bandwidths, n_features, seed)

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map.of(batch["statistics"])
            sums += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - mean_label]
            )
        return np.triu(sums).ravel()

    is_holdout = pmod(xxhash64("statistics"), lit(5)) == 0
    sums = sum_partition_vectors(
        labelled_df.where(~is_holdout),
        accumulate_normal_equations,
        n_features * (n_features + 1),
    )
    sums = sums.reshape(n_features, -1)
    gram = sums[:, :-1] + np.triu(sums[:, :-1], 1).T
    weights = np.linalg.solve(gram + l2_penalty * np.eye(n_features), sums[:, -1])
    return _calibrate(
        QualityModel(feature_map, weights, mean_label), labelled_df.where(is_holdout)
    )


def score_quality(model: QualityModel, statistics: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the uncalibrated ``ridge_score`` for each row.

    Identical texts get the same score, as do texts on the same flat segment of the calibration
    curve. Empty input produces empty output.
    """
    return _score_rows(model, statistics, "doc_id")


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted least-squares non-decreasing fit, using pool adjacent violators (PAVA)."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while blocks and blocks[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = blocks.pop()
            mean = (prev_mean * prev_weight + mean * weight) / (prev_weight + weight)
            weight, size = prev_weight + weight, prev_size + size
        blocks.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in blocks], [size for _, _, size in blocks])


def _calibrate(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    """Fit the calibration curve. If the holdout set lacks either class, scores are only clipped."""
    clipped_score = least(greatest("ridge_score", lit(-1.0)), lit(2.0))
    bins_df = (
        _score_rows(model, holdout_df, "label")
        .groupBy(floor(clipped_score * CALIBRATION_BINS))
        .agg(avg(clipped_score), avg("label"), count("*"))
    )
    _, mean_scores, positive_rates, counts = (
        np.array(sorted(bins_df.collect())).reshape(-1, 4).T
    )
    if not 0 < positive_rates @ counts < counts.sum():
        return model
    probabilities = isotonic_fit(positive_rates, counts)
    return model._replace(
        ridge_scores=tuple(mean_scores), probabilities=tuple(probabilities)
    )


def _score_rows(model: QualityModel, df: DataFrame, passthrough_col: str) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ridge_scores = (
                model.features.of(batch["statistics"]) @ model.weights
                + model.mean_label
            )
            # Round so that identical texts get the same score regardless of position in the batch.
            ridge_scores = ridge_scores.round(9)
            probabilities = np.interp(
                ridge_scores, model.ridge_scores, model.probabilities
            ).clip(0, 1)
            yield pa.record_batch(
                {
                    passthrough_col: batch[passthrough_col],
                    "score": probabilities,
                    "ridge_score": ridge_scores,
                }
            )

    input_df = df.select(col(passthrough_col).cast("bigint"), "statistics")
    return input_df.mapInArrow(
        score_batches, f"{passthrough_col} BIGINT, score DOUBLE, ridge_score DOUBLE"
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Character shares are fractions of word bytes."""
    words = Words.between_spaces(texts)
    lowercase_bytes = words.text.values
    word_hashes = words.hashes()
    trigrams = word_hashes.grams(3)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return Runs(mask, words.text.bounds).sums()

    def distinct_share(runs: Runs) -> np.ndarray:
        return runs.distinct().sizes / np.maximum(runs.sizes, 1)

    n_words = word_hashes.sizes
    n_bytes = Runs(words.ends - words.starts, word_hashes.bounds).sums()
    n_letters = count_per_text(is_letter(lowercase_bytes))
    n_digits = count_per_text(in_ascii_range(lowercase_bytes, "0", "9"))
    n_punctuation = count_per_text(
        (lowercase_bytes == ord(".")) | (lowercase_bytes == ord(","))
    )
    n_uppercase = count_per_text(in_ascii_range(to_utf8_bytes(texts).values, "A", "Z"))
    n_other = n_bytes - n_letters - n_digits - n_punctuation
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_bytes / np.maximum(n_words, 1)),
            np.log1p(n_words / (count_per_text(lowercase_bytes == ord("\n")) + 1)),
            *(
                n / np.maximum(n_bytes, 1)
                for n in (n_letters, n_uppercase, n_digits, n_punctuation, n_other)
            ),
            distinct_share(word_hashes),
            distinct_share(trigrams),
        ]
    )
