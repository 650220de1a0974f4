"""Tests for learning word weights from packed document batches, using synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.small_corpus import make_corpus_df
from topicsieve import NEWS_CLASSES, Tokenizer, train
from topicsieve.operators.sparse import word_weight_sums
from topicsieve.sources import folders

N_DOCS = 600


@pytest.fixture
def corpus(spark):
    rng = random.Random(0)
    doc_tokens = [
        [f"w{rng.randrange(30) + i % 2 * 3}" for _ in range(12)] for i in range(N_DOCS)
    ]
    return make_corpus_df(
        spark,
        [
            (" ".join(tokens), NEWS_CLASSES[i % 2])
            for i, tokens in enumerate(doc_tokens)
        ],
    )


def test_batched_gradients_and_losses_match_per_document_reference():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 15, 20)
    counts = rng.integers(5, 50, (20, 3))
    weights = rng.random((2, 15))
    priors = rng.random(3)
    class_totals = np.array([700.0, 800.0, 900.0])
    docs, expected = [], np.zeros((2, 17))
    for i, length in enumerate([1] * 20 + [4] * 600 + [7, 2, 7, 20]):
        words = rng.choice(20, length, replace=False)
        tf = rng.integers(1, 5, length)
        class_mask = rng.permutation([1, i % 2, 0])
        is_holdout = i % 50 < 10
        docs.append(
            {"words": words, "tf": tf, "members": class_mask, "is_held": is_holdout}
        )
        holdout_counts = np.outer(tf, class_mask) * is_holdout
        log_likelihoods = tf[:, None] * np.log(
            (counts[words] + 1 - holdout_counts)
            / (class_totals - holdout_counts.sum(axis=0))
        )
        for weight_vector, row in zip(weights, expected):
            exp_scores = np.exp(
                priors + weight_vector[features[words]] @ log_likelihoods
            )
            probs = exp_scores / exp_scores.sum()
            target = class_mask / class_mask.sum()
            row[15 + is_holdout] -= target @ np.log(probs)
            np.add.at(
                row,
                features[words],
                log_likelihoods @ (probs - target) * (not is_holdout),
            )
    batch = pa.RecordBatch.from_pylist(docs)
    for name, values in {"features": features, "counts": counts}.items():
        encoded = pa.DictionaryArray.from_arrays(batch["words"].values, values.tolist())
        batch = batch.append_column(
            name, pa.ListArray.from_arrays(batch["words"].offsets, encoded)
        )
    assert word_weight_sums(
        [batch], weights, range(15), priors, class_totals
    ) == pytest.approx(expected)
