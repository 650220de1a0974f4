"""Tests for the toxicity and quality classifiers on held-out synthetic documents."""

import math
import random

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from topicsieve.llm.frames import matrix_to_list_array
from topicsieve.llm.labels import normalize_binary_labels
from topicsieve.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    isotonic_fit,
    score_quality,
    train_quality_model,
)
from topicsieve.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    deduplicate_examples,
)
from topicsieve.sources.tables import create_local_dataframe

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["grobnik", "vuzzard", "plimcock"]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id BIGINT, label INT")


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(60 + seed % 200, seed)
    return " ".join(
        rng.choice(TOXIC_WORDS) if i % 50 == 25 else word
        for i, word in enumerate(tokens)
    )


def junk(seed: int) -> str:
    tokens = words(60 + seed % 200, seed)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 50)][
        seed % 3
    ]


def toxicity(docs, labels):
    return score_toxicity(train_toxicity_model(docs, labels), docs)


def quality(docs, labels):
    stats_df = compute_document_statistics(docs)
    return score_quality(train_quality_model(stats_df, labels), stats_df)


@pytest.mark.parametrize(("scores", "marked"), [(toxicity, insulting), (quality, junk)])
def test_scores_held_out_documents_and_edge_case_rows(spark, scores, marked):
    rows = [
        (i, marked(i) if i % 5 == 0 else generate_text(60 + i % 200, i))
        for i in range(900)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "\n".join(marked(3 * i) for i in range(1500))),
        (None, "x"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + edge_cases + rows[:1]),
        "label score statistics key least",
    )
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [
        (None, 1),
        (-1, None),
        (9999, 1),
        (0, 1),
    ]
    scored_df = scores(
        docs, add_conflicting_columns(make_labels_df(spark, labels), "text")
    )
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == 905 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert [i for i in range(600, 900) if rows_by_id[i].score >= 0.5] == list(
        range(600, 900, 5)
    )
    assert rows_by_id[-1].score == rows_by_id[-2].score
    assert scores is quality or rows_by_id[-3].score > 0.9 > 0.1 > rows_by_id[-1].score


@pytest.mark.parametrize("scores", [toxicity, quality])
def test_scores_are_constant_when_a_class_is_missing(spark, scores):
    docs = documents(spark, [(i, generate_text(30 + i, i)) for i in range(30)])
    assert {row.score for row in scores(docs, make_labels_df(spark, [])).collect()} == {
        0.5
    }
    positive_labels = make_labels_df(spark, [(i, 1) for i in range(30)])
    (score,) = {row.score for row in scores(docs, positive_labels).collect()}
    assert score > 0.7
    assert scores(documents(spark, []), positive_labels).count() == 0


def test_toxic_dictionary_flags_unseen_forms_of_a_stem(spark):
    rows = [(i, insulting(i) if i % 2 else generate_text(100, i)) for i in range(200)]
    labels = make_labels_df(spark, [(i, i % 2) for i in range(200)])
    model = train_toxicity_model(documents(spark, rows), labels, max_labelled=150)
    rows_by_id = collect_by_id(
        score_toxicity(model, documents(spark, [(1, "You GROBNIKS!"), (2, "You lot!")]))
    )
    assert (rows_by_id[1].n_flagged, rows_by_id[2].n_flagged) == (1, 0)


def test_toxic_passage_is_not_diluted_by_long_clean_text(spark):
    rows = [(i, insulting(i) if i % 2 else generate_text(100, i)) for i in range(200)]
    labels = make_labels_df(spark, [(i, i % 2) for i in range(200)])
    model = train_toxicity_model(documents(spark, rows), labels)
    passage = insulting(340)
    prefix = generate_text(10_000, 1)
    suffix = generate_text(10_000, 2)
    texts = [
        passage,
        f"{prefix} {passage} {suffix}",
        f"{prefix} {suffix} {passage}",
        f"{prefix} {suffix}",
    ]
    rows_by_id = collect_by_id(
        score_toxicity(model, documents(spark, enumerate(texts)))
    )
    assert min(rows_by_id[i].score for i in range(3)) > 0.8 > 0.1 > rows_by_id[3].score


def test_flags_every_word_in_large_toxic_vocabulary(spark):
    # Placeholder insults that produce more codes than the smallest dictionary can hold.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcfjkmpqvxz", k=9)) for _ in range(4000)]
    toxic_texts = [" ".join(insults[i % 20 :: 20]) for i in range(600)]
    rows = list(enumerate(toxic_texts + [generate_text(400, i) for i in range(600)]))
    # Shuffle the word order so that texts with the same words are not near duplicates.
    rows = [
        (i, " ".join(rng.sample(text.split(), text.count(" ") + 1))) for i, text in rows
    ]
    labels = make_labels_df(spark, [(i, int(i < 600)) for i, _ in rows])
    model = train_toxicity_model(documents(spark, rows), labels)
    texts = [
        f"{' '.join(map(str, range(i % 64)))} {word}" for i, word in enumerate(insults)
    ]
    scored_df = score_toxicity(
        model, documents(spark, [*enumerate(texts), (-1, generate_text(5000, 999))])
    )
    flagged = collect_by_id(scored_df.where("n_flagged > 0"))
    assert len(flagged) == len(insults) and -1 not in flagged


def test_toxicity_scores_are_computed_from_flagged_windows(spark):
    rows = [(i, insulting(i) if i % 2 else generate_text(100, i)) for i in range(200)]
    labels = make_labels_df(spark, [(i, i % 2) for i in range(200)])
    model = train_toxicity_model(documents(spark, rows), labels)._replace(min_saving=2)
    rng, texts, expected = random.Random(0), [], []
    for doc_id in range(60):
        tokens = [str(rng.randrange(10**7)) for _ in range(doc_id * 10)]
        tokens = [
            rng.choice(TOXIC_WORDS) if rng.random() < doc_id % 4 / 100 else word
            for word in tokens
        ]
        # Each word yields one term for each of its 4- and 6-byte stems, plus one for the full word.
        term_flags = [
            word in TOXIC_WORDS
            for word in tokens
            for length in (4, 6, 0)
            if len(word) >= length
        ]
        window_flags = [
            any(term_flags[start : start + 64])
            for start in range(0, len(term_flags), 64)
        ]
        max_flagged_in_span = max(
            sum(window_flags[start : start + 8])
            for start in range(len(window_flags) + 1)
        )
        evidence = math.sqrt(
            max(sum(window_flags) / (len(window_flags) + 1), max_flagged_in_span / 9)
        )
        score = 1 / (1 + math.exp(-model.slope * evidence - model.intercept))
        texts.append((doc_id, " ".join(tokens)))
        expected.append((doc_id, score, len(window_flags), sum(window_flags)))
    assert_rows(score_toxicity(model, documents(spark, texts)), expected)


def test_examples_sharing_only_a_line_are_not_deduplicated(spark):
    rows = [
        (0, f"{generate_text(60)}\n{generate_text(30, i)}") for i in range(1, 41)
    ] + [(0, None), (0, "")]
    rows += [(1, f"{generate_text(300)} {i // 2}") for i in range(20)]
    deduplicated_df = deduplicate_examples(
        create_local_dataframe(spark, rows, "label INT, text STRING")
    )
    assert_rows(deduplicated_df.groupBy("label").count(), [(0, 41), (1, 1)])


def test_quality_scores_match_kernel_ridge_with_isotonic_calibration(spark):
    rows = [(i, junk(i) if i % 4 else generate_text(40 + i, i)) for i in range(300)]
    stats_df = compute_document_statistics(documents(spark, rows))
    labels = np.array([(i % 4 == 0) != (i % 11 == 0) for i in range(300)], int)
    model = train_quality_model(
        stats_df, make_labels_df(spark, enumerate(labels.tolist()))
    )
    split_df = stats_df.selectExpr("*", "pmod(xxhash64(statistics), 5) = 0").orderBy(
        "doc_id"
    )
    _, points, is_calibration = map(np.array, zip(*split_df.collect()))
    _, frequencies, phases = model.features
    features = np.cos((points - points.mean(axis=0)) @ frequencies + phases)
    kernel = features @ features[~is_calibration].T / 128
    regularized_kernel = kernel[~is_calibration] + 0.1 * np.eye(kernel.shape[1])
    ridge_scores = (
        kernel
        @ np.linalg.solve(regularized_kernel, labels[~is_calibration] - labels.mean())
        + labels.mean()
    )
    bins = np.where(is_calibration, np.floor(200 * ridge_scores), np.nan)
    bin_ids = np.unique(bins[is_calibration])

    def positive_rate(low: float, high: float) -> float:
        return labels[(bins >= low) & (bins <= high)].mean()

    fitted_rates = [
        max(
            min(positive_rate(a, b) for b in bin_ids[bin_ids >= c])
            for a in bin_ids[bin_ids <= c]
        )
        for c in bin_ids
    ]
    scores = np.interp(
        ridge_scores,
        [ridge_scores[bins == bin_id].mean() for bin_id in bin_ids],
        fitted_rates,
    )
    assert_rows(
        score_quality(model, stats_df),
        zip(range(300), scores.tolist(), ridge_scores.tolist()),
    )


def test_label_normalization_deduplicates_and_drops_invalid_rows(spark):
    rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    assert_rows(normalize_binary_labels(make_labels_df(spark, rows)), [(1, 1), (2, 0)])


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=0).of(
        matrix_to_list_array(points)
    )
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_summed_normal_equations_are_independent_of_partitioning(spark):
    rows = [(i, junk(i) if i % 4 else generate_text(80, i)) for i in range(200)]
    stats_df = compute_document_statistics(documents(spark, rows))
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    single_partition_model, multi_partition_model = (
        train_quality_model(stats_df.repartition(n), labels) for n in (1, 7)
    )
    assert np.allclose(
        single_partition_model.weights, multi_partition_model.weights
    ) and np.all(np.diff(single_partition_model.probabilities) >= 0)


def test_isotonic_fit_matches_min_max_formula():
    values, weights = np.random.default_rng(0).random((2, 25))

    def weighted_mean(first: int, last: int) -> float:
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    assert np.allclose(isotonic_fit(values, weights), expected)
