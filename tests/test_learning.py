"""Test the iterative algorithms on small synthetic inputs with known solutions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.small_corpus import TRAIN_ROWS, make_corpus_df, make_docs_df
from topicsieve import NEWS_CLASSES, Tokenizer
from topicsieve.operators import clustering
from topicsieve.operators.calibration import fit_temperature
from topicsieve.operators.clustering import discover_subtopics
from topicsieve.operators.convergence import ConvergenceWarning, minimize
from topicsieve.operators.logistic import train_logistic
from topicsieve.operators.sparse import word_weight_sums
from topicsieve.operators.topics import compute_lineages
from topicsieve.sources.tables import create_local_dataframe


def test_recovers_known_subtopics(spark, small_model):
    rng = random.Random(0)
    texts = [
        " ".join(["vote"] * 3 + [f"{subtopic}{rng.randrange(12)}" for _ in range(8)])
        for subtopic in ("flood", "strike", "summit")
        for _ in range(80)
    ]
    subtopics = discover_subtopics(
        small_model, make_docs_df(spark, texts), n_words=3
    ).collect()
    stem_sets = [
        {word.rstrip("0123456789") for word in row.typical_words.split()}
        for row in subtopics
    ]
    assert all(len(stems) == 1 for stems in stem_sets)
    assert set().union(*stem_sets) == {"flood", "strike", "summit"}
    assert {row.prediction for row in subtopics} == {"GCAT"}


def test_subtopic_without_shared_words_is_still_returned(spark, small_model):
    subtopics_df = discover_subtopics(
        small_model, make_docs_df(spark, ["vote", "stocks rally"])
    )
    assert_rows(subtopics_df, [("GCAT", 1, 1, 1.0, 0, ""), ("MCAT", 1, 1, 1.0, 1, "")])


def test_groups_exceeding_broadcast_limit_are_clustered_in_batches(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_CENTROID_CELLS", 2 * 4 * 1000)
    rng = random.Random(0)
    rows = [
        (n, n % 3, [f"{n % 2}-{w}" for w in rng.sample(range(9), 5)])
        for n in range(300)
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id BIGINT, group_no INT, tokens ARRAY<STRING>"
    )
    assignments = clustering.cluster(
        docs_df, n_clusters=4, n_groups=3, n_features=1000
    ).collect()
    clusters = {(row.group_no, row.cluster_no, row.doc_id % 2) for row in assignments}
    assert len(assignments) == 300 and len(clusters) == len(
        {cluster[:2] for cluster in clusters}
    )


@pytest.mark.parametrize("fit", [train_logistic, clustering.cluster])
def test_fit_warns_when_max_iterations_is_reached(spark, fit):
    args = make_corpus_df(spark, TRAIN_ROWS), NEWS_CLASSES, Tokenizer()
    if fit is clustering.cluster:
        args = Tokenizer().tokenize(args[0]), 2
    with pytest.warns(ConvergenceWarning):
        fit(*args, max_iterations=1)


def test_minimize_converges_near_optimum():
    scales = np.geomspace(1, 100, 50)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        return 1 + scales @ (x - 3) ** 2, 2 * scales * (x - 3)

    for x0 in (np.zeros(50), 3 - 0.1 / scales**2):
        solution = minimize("a made-up fit", objective, x0, np.full(50, 1e4), 2.0, 200)
        assert objective(solution)[0] < 1.001


def test_held_out_document_is_scored_without_its_own_counts():
    document = {
        "features": [3, 8],
        "tf": [2, 1],
        "counts": [[5, 1], [1, 0]],
        "members": [1, 0],
    }
    batch = pa.RecordBatch.from_pylist(
        [document | {"is_held": held_out} for held_out in (False, True)]
    )
    weights = np.array([[0.5, 2.0], [0.5 + 1e-6, 2.0]])
    sizes = np.array([20.0, 10.0])
    sums, perturbed_sums = word_weight_sums(
        [batch], weights, np.array([3, 8]), np.zeros(2), sizes
    )
    odds = np.array([(6 / 20) * (2 / 20) ** 2, (4 / 17) * (1 / 17) ** 2]) / (
        2 / 10 * (1 / 10) ** 2
    )
    assert sums[2:] == pytest.approx(np.log1p(1 / odds))
    assert sums[0] == pytest.approx((perturbed_sums[2] - sums[2]) / 1e-6, rel=1e-4)


def test_logistic_regression_converges_to_empirical_label_frequencies(spark):
    rows = (
        [("left", "CCAT")] * 300
        + [("left", "CCAT,ECAT")] * 150
        + [("right", "ECAT")] * 400
    )
    model = train_logistic(make_corpus_df(spark, rows), NEWS_CLASSES, Tokenizer())
    left, right = sorted(
        model.predict(make_docs_df(spark, ["LEFT left", "right"])).collect()
    )
    assert left[1:] == ("CCAT", pytest.approx(0.75, abs=0.01))
    assert right[1:] == ("ECAT", pytest.approx(1, abs=0.01))


@pytest.mark.parametrize("gold, temperature", [("MCAT", 0.1), ("ECAT", 1000.0)])
def test_temperature_is_clamped_to_search_bounds(spark, small_model, gold, temperature):
    corpus_df = make_corpus_df(spark, [("stocks rally " * 5000, gold)])
    fitted = fit_temperature(small_model, corpus_df.drop("labels"), corpus_df).first()
    assert fitted.temperature == pytest.approx(temperature)
    assert 0 <= fitted.loss_after <= fitted.loss_before < 1e5


def test_lineages_handle_deep_chains_and_long_cycles(spark):
    chain = [(f"a{n}", f"a{n - 1}") for n in range(40)]
    cycle = [(f"b{n}", f"b{(n + 1) % 9}") for n in range(9)]
    lineages = compute_lineages(
        create_local_dataframe(spark, chain + cycle, "code STRING, parent_code STRING")
    )
    expected = [(f"a{n}", n + 1) for n in range(40)] + [(f"b{n}", 9) for n in range(9)]
    assert_rows(lineages.frame.selectExpr("code", "size(lineage)"), expected)
