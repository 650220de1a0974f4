"""Check error bounds of approximate and iterative jobs against brute-force results."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_rows, run_sql
from topicsieve import NEWS_CLASSES
from topicsieve.plans import classification_sql, shared_sql, story_feed_sql


class DatasetStats:
    """Exact reference statistics for a data directory, computed with SQL."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir

    def sql(self, *parts: str) -> pd.DataFrame:
        statement = shared_sql.statement(*parts) if len(parts) > 1 else parts[0]
        return run_sql(statement, self.data_dir).to_pandas()

    def scores(self, scores_cte: str) -> pd.DataFrame:
        scores_df = self.sql(scores_cte, "SELECT doc_id, label, log_score FROM scores")
        return scores_df.pivot(index="doc_id", columns="label", values="log_score")

    def log_priors(self) -> pd.Series:
        class_stats = self.sql(classification_sql.CLASS_STATISTICS)
        return class_stats.set_index("label").log_prior.sort_index()


@pytest.fixture
def data(data_dir) -> DatasetStats:
    return DatasetStats(data_dir)


@pytest.fixture
def found(result) -> pd.DataFrame:
    return result.to_pandas()


def parametrize_job(job_name: str):
    return pytest.mark.parametrize("job", [job_name])


def log_loss(scores: np.ndarray, target: np.ndarray) -> float:
    return float(
        (np.logaddexp.reduce(scores, axis=1) - (target * scores).sum(axis=1)).mean()
    )


@parametrize_job("approx_vocabulary_size")
def test_vocabulary_estimates(data, found):
    exact = data.sql(
        shared_sql.TRAIN_TOKENS,
        "docs AS (SELECT doc_id, coalesce(source, '') AS name FROM train_docs)",
        """SELECT if(name IS NULL, 'all', 'source') AS grouped_by, coalesce(name, '*') AS source,
            count(DISTINCT doc_id) AS n_docs, count(token) AS n_tokens, count(DISTINCT token) AS n
        FROM docs LEFT JOIN train_tokens USING (doc_id) GROUP BY ROLLUP (name)""",
    )
    merged = exact.merge(found, how="outer")
    assert len(merged) == len(exact)
    assert (
        (merged.vocabulary_estimate - merged.n).abs() <= np.ceil(0.03 * merged.n)
    ).all()


@parametrize_job("approx_frequent_words")
def test_frequent_words(data, found):
    merged = data.sql(classification_sql.TRAIN_MODEL).merge(found, how="left")
    frequency = merged.n / merged.class_tokens
    reported = merged.n_estimate.notna()
    assert reported.sum() == len(found)
    assert reported[frequency >= 0.002].all() and not reported[frequency < 0.001].any()
    assert ((merged.n_estimate - merged.n).abs() <= 0.001 * merged.class_tokens)[
        reported
    ].all()


@parametrize_job("approx_margin_quantiles")
def test_margin_quantiles(data, found):
    margins = data.sql(story_feed_sql.STORY_MARGINS)
    expected_keys = product(set(margins.prediction), (1, 5, 25, 50, 75, 95))
    assert sorted(zip(found.prediction, found.pct)) == sorted(expected_keys)
    for row in found.itertuples():
        class_margins = np.sort(margins.margin[margins.prediction == row.prediction])
        ranks = np.flatnonzero(np.abs(class_margins - row.margin) <= 1e-6) + 1
        assert row.n_stories == len(class_margins)
        assert (
            np.abs(ranks - len(class_margins) * row.pct / 100).min()
            <= len(class_margins) / 200 + 1
        )


@parametrize_job("fit_temperature")
def test_temperature_minimizes_log_loss(data, found):
    scores, (fitted,) = data.scores(shared_sql.TEST_SCORES), found.itertuples()
    gold = data.sql(
        "SELECT doc_id, coalesce(labels, '') line FROM test_labels"
    ).set_index("doc_id")
    lines = gold.line.reindex(scores.index, fill_value="")
    target = np.array(
        [[label in line.split(",") for label in scores] for line in lines], float
    )
    is_single_label = target.reshape(scores.shape).sum(axis=1) == 1
    assert fitted.n_docs == is_single_label.sum()
    if not is_single_label.any():
        assert fitted[2:] == (None, None, None)
        return

    def loss(temperature: float) -> float:
        return log_loss(
            scores.to_numpy()[is_single_label] / temperature, target[is_single_label]
        )

    candidates = [
        *np.geomspace(0.1, 1000, 500),
        *(fitted.temperature * np.array([0.9999, 1.0001])),
    ]
    assert fitted.loss_before == pytest.approx(loss(1))
    assert fitted.loss_after == pytest.approx(loss(fitted.temperature))
    assert loss(fitted.temperature) <= min(map(loss, candidates))
    assert len(scores.columns) > 1 or fitted.temperature == 1


@parametrize_job("estimate_class_shares")
def test_class_shares_match_reference_em(data, result):
    scores = data.scores(shared_sql.STORY_SCORES)
    if scores.empty:
        assert not result.rows
        return
    priors = data.log_priors()
    predicted = Counter(
        data.sql(shared_sql.STORY_SCORES, shared_sql.PREDICTIONS).prediction
    )
    shares = np.exp(priors.to_numpy())
    for _ in range(100):
        adjusted = (scores - priors).to_numpy() + np.log(shares)
        posteriors = np.exp(
            adjusted - np.logaddexp.reduce(adjusted, axis=1, keepdims=True)
        )
        shares, prev_shares = posteriors.mean(axis=0), shares
        if np.abs(shares - prev_shares).max() <= 1e-8:
            break
    assert_rows(
        result,
        [
            (c, np.exp(priors[c]), predicted[c] / len(scores), s)
            for c, s in zip(scores, shares)
        ],
    )


@parametrize_job("bootstrap_metric_intervals")
def test_bootstrap_intervals_match_document_resampling(data, found):
    graded = data.sql(shared_sql.TEST_SCORES, shared_sql.GRADED, "SELECT * FROM graded")
    found = found.set_index("metric")
    assert found.n_total.tolist() == [len(graded)] * 2
    if graded.empty:
        assert found[["observed", "low", "high"]].isna().all(axis=None)
        return
    y_pred = np.array(
        [[label == pred for label in NEWS_CLASSES] for pred in graded.prediction]
    )
    y_true = np.array(
        [[label in entries for label in NEWS_CLASSES] for entries in graded.entries]
    )

    def compute_metrics(indices: np.ndarray) -> tuple[float, float]:
        tp = (y_pred & y_true)[indices].sum(axis=0)
        f1_denominator = y_pred[indices].sum(axis=0) + y_true[indices].sum(axis=0)
        return tp.sum() / len(indices), (2 * tp / np.maximum(f1_denominator, 1)).mean()

    resamples = np.random.default_rng(1).integers(len(graded), size=(4000, len(graded)))
    p1, p5, p95, p99 = np.percentile(
        list(map(compute_metrics, resamples)), [1, 5, 95, 99], axis=0
    )
    found = found.loc[["accuracy", "macro_f1"]]
    assert found.observed.tolist() == pytest.approx(
        compute_metrics(np.arange(len(graded)))
    )
    assert found.low.between(p1, p5).all() and found.high.between(p95, p99).all()


@parametrize_job("cluster_documents")
def test_clusters_cover_all_documents_and_keep_duplicates_together(data, found):
    bags = data.sql(
        shared_sql.TRAIN_TOKENS,
        "SELECT doc_id, string_agg(token, ' ' ORDER BY token) bag FROM train_tokens GROUP BY ALL",
    )
    assert (
        sorted(found.doc_id) == sorted(bags.doc_id)
        and found.cluster_no.between(0, 15).all()
    )
    assert (found.merge(bags).groupby("bag").cluster_no.nunique() == 1).all()


@parametrize_job("cluster_documents")
@pytest.mark.parametrize("folder", ["news_dir"])
def test_cluster_purity_exceeds_majority_class_baseline(found):
    contingency = pd.crosstab(found.cluster_no, found.known_class, normalize="all")
    assert contingency.max(axis=1).sum() >= contingency.sum().max() + 0.3


@parametrize_job("discover_subtopics")
def test_subtopic_keywords_occur_in_multiple_documents_of_their_class(data, found):
    recurring = data.sql(
        shared_sql.STORY_SCORES,
        """SELECT prediction, token FROM predictions JOIN story_tokens USING (doc_id)
        GROUP BY ALL HAVING count(DISTINCT doc_id) > 1""",
    )
    keywords = {
        (t.prediction, w) for t in found.itertuples() for w in t.typical_words.split()
    }
    assert keywords <= set(zip(recurring.prediction, recurring.token))
    predicted = data.sql(
        shared_sql.STORY_SCORES, "SELECT prediction FROM predictions"
    ).prediction
    assert found.groupby("prediction").n_stories.sum().to_dict() == Counter(predicted)
    assert np.allclose(found.groupby("prediction").class_share.sum().astype(float), 1)
