"""Test that raking meets overlapping marginal targets and sampling follows the probabilities."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from topicsieve.llm import jobs, mixing
from topicsieve.llm.mixing import (
    OTHERS,
    compute_balanced_targets,
    mix,
    profile_documents,
    rake,
    compute_tempered_targets,
)
from topicsieve.llm.topics import TERM_BUCKETS, fit_topics
from topicsieve.llm.words import Words
from topicsieve.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, text STRING"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, OTHERS: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"arts": 0.5, "science": 0.5},
}


def make_profiles_df(spark, rows):
    schema = "doc_id BIGINT, source STRING, lang STRING, topic STRING, n_tokens BIGINT"
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "code", None], [70, 18, 6, 6])[0]
        lang = rng.choices(
            ["en", "de", "xx"], [8, 2, 1] if source == "web" else [5, 5, 1]
        )[0]
        topic = rng.choices(["arts", "science"], [3, 2] if lang == "en" else [2, 3])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 400)))
    return make_profiles_df(spark, rows)


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(corpus):
    mixed_pdf = mix(corpus, TARGETS, token_share=0.4).toPandas()
    mixed_pdf["source"] = mixed_pdf["source"].where(
        mixed_pdf["source"].isin(["web", "books"]), OTHERS
    )
    assert mixed_pdf["probability"].between(0, 1).all()
    assert not mixed_pdf["sampled"][mixed_pdf.lang == "xx"].any()
    token_budget = 0.4 * mixed_pdf["n_tokens"].sum()
    for weight_col, tolerance in (("probability", 1e-5), ("sampled", 0.015)):
        for dimension, target_shares in TARGETS.items():
            shares = (mixed_pdf["n_tokens"] * mixed_pdf[weight_col]).groupby(
                mixed_pdf[dimension]
            ).sum() / token_budget
            assert shares[list(target_shares)].to_dict() == pytest.approx(
                target_shares, abs=tolerance
            )


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def sample_ids(df, seed: int) -> set:
        return set(
            mix(df, TARGETS, 0.3, seed).where("sampled").select("doc_id").collect()
        )

    assert (
        sample_ids(corpus, 0)
        == sample_ids(corpus.repartition(5), 0)
        != sample_ids(corpus, 1)
    )


def test_scarce_value_reduces_sample_size_and_conflicts_are_logged(caplog):
    cells = pd.DataFrame({"a": ["x", "y"], "b": ["x", "y"]})
    token_counts = np.array([90.0, 10.0])
    target_weights = {"x": 1, "y": 1, "absent": 5}
    assert rake(cells, token_counts, {"a": target_weights}, 0.9) == pytest.approx(
        [1 / 9, 1]
    )
    assert not caplog.records
    probabilities = rake(
        cells, token_counts, {"a": target_weights, "b": {"x": 4, "y": 1}}, 0.1
    )
    assert "conflict" in caplog.text and np.all(
        (0 < probabilities) & (probabilities <= 1)
    )


def test_tempered_targets_flatten_distribution_and_cap_boost(spark):
    token_counts = {"big": 8100, "mid": 1600, "tiny": 1, OTHERS: 99, None: 200}
    docs_df = make_profiles_df(
        spark, [(1, source, "en", "arts", n) for source, n in token_counts.items()]
    )
    targets = compute_tempered_targets(docs_df, ["source"], exponent=0.5, max_boost=2)
    capped_shares = {"tiny": 0.0002, OTHERS: 0.0198, None: 0.04}
    expected = {"big": 0.94 * 90 / 130, "mid": 0.94 * 40 / 130, **capped_shares}
    assert dict(targets["source"].collect()) == pytest.approx(expected)
    shares_df = mix(docs_df, targets, 0.1).selectExpr(
        "source", "n_tokens * probability / 1000"
    )
    assert dict(shares_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("max_cells", [mixing.MAX_CELLS, 1])
@pytest.mark.parametrize(
    ("hot_tokens", "hot_share"),
    [(1000, 1000**0.7 / (1000**0.7 + 2000)), (18_000, 1 - 1.5 * 0.1)],
)
def test_downsamples_dominant_source_among_many_small_sources(
    spark, monkeypatch, max_cells, hot_tokens, hot_share
):
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    rows = [(i, f"site-{i}", "en", "arts", 1) for i in range(2000)]
    docs_df = make_profiles_df(spark, [*rows, (-1, "hot", "en", "arts", hot_tokens)])
    rows_by_id = collect_by_id(
        mix(docs_df, compute_tempered_targets(docs_df, ["source", "lang"]))
    )
    token_budget = (2000 + hot_tokens) / 2
    shares = [
        rows_by_id[i].n_tokens * rows_by_id[i].probability / token_budget
        for i in range(-1, 2000)
    ]
    assert shares == pytest.approx([hot_share] + [(1 - hot_share) / 2000] * 2000)


@pytest.mark.parametrize("max_cells", [mixing.MAX_CELLS, 1])
def test_logs_conflicting_targets_for_rare_values(
    spark, monkeypatch, caplog, max_cells
):
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    docs_df = make_profiles_df(
        spark, [(1, "web", "en", "arts", 10**9), (2, "rare", "xx", "arts", 10)]
    )
    rows_by_id = collect_by_id(
        mix(docs_df, {"source": {"web": 1e9, "rare": 5}, "lang": {"en": 1e9, "xx": 10}})
    )
    assert "conflict" in caplog.text and rows_by_id[1].probability == pytest.approx(0.5)


def test_distributed_raking_matches_in_memory_raking(corpus, monkeypatch):
    in_memory_pdf = mix(corpus, TARGETS, 0.4).orderBy("doc_id").toPandas()
    monkeypatch.setattr(mixing, "MAX_CELLS", 1)
    monkeypatch.delattr(mixing, "rake")
    distributed_pdf = mix(corpus, TARGETS, 0.4).orderBy("doc_id").toPandas()
    pd.testing.assert_frame_equal(distributed_pdf, in_memory_pdf, rtol=1e-9)


@pytest.mark.parametrize("max_cells", [mixing.MAX_CELLS, 1])
def test_mix_handles_edge_case_rows(spark, monkeypatch, max_cells):
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    rows = [(1, None, None, None, 5)] * 2 + [(None, "web", "en", "arts", 10)]
    rows += [(2, "web", "en", "arts", None), (3, "other", "en", "arts", -4)]
    docs_df = add_conflicting_columns(
        make_profiles_df(spark, rows), "probability sampled row cell chance"
    )
    mixed_df = mix(
        docs_df, compute_tempered_targets(docs_df, list(TARGETS)), token_share=1.0
    )
    assert mixed_df.columns == docs_df.columns
    expected = [
        (1, 1.0, True),
        (1, 1.0, True),
        (None, 1.0, True),
        (2, 0.0, False),
        (3, 0.0, False),
    ]
    assert_rows(mixed_df.select("doc_id", "probability", "sampled"), expected)
    empty_df = make_profiles_df(spark, [])
    assert mix(empty_df, compute_tempered_targets(empty_df, list(TARGETS))).count() == 0
    zero_target_df = mix(docs_df, {"source": {"web": 0}, "lang": {"en": 1}})
    assert_rows(
        zero_target_df.select("probability", "sampled"), [(0.0, False)] * len(rows)
    )
    with pytest.raises(ValueError):
        mix(docs_df, {})


def reference_ipf(rows: list, targets: dict, token_share: float) -> list[float]:
    """Return sampling probabilities from iterative proportional fitting on individual documents."""
    token_budget, factors = token_share * sum(row.n_tokens for row in rows), [
        token_share
    ] * len(rows)
    for _ in range(3000):
        max_error = 0.0
        for dimension, shares in targets.items():
            marginals = Counter()
            for row, factor in zip(rows, factors):
                marginals[row[dimension]] += row.n_tokens * min(factor, 1)
            scales = {
                value: token_budget * shares[value] / n
                for value, n in marginals.items()
            }
            factors = [
                factor * scales[row[dimension]] for row, factor in zip(rows, factors)
            ]
            max_error = max(max_error, *(abs(scale - 1) for scale in scales.values()))
        if max_error < 1e-7:
            break
    return [min(factor, 1.0) for factor in factors]


def test_recovers_synthetic_topics_and_rakes_to_nonuniform_targets(spark):
    rng, common_words = random.Random(0), words(3000)
    frequencies = [1 / rank for rank in range(1, 3001)]
    true_topics = rng.choices(range(4), [4, 3, 2, 1], k=1500)
    rows = []
    for doc_id, topic in enumerate(true_topics):
        topic_words = [f"theme{topic}word{rng.randrange(80)}" for _ in range(20)]
        text = " ".join(
            rng.choices(common_words, frequencies, k=rng.randint(40, 120)) + topic_words
        )
        source = rng.choices(["web", "books"], [1 + topic, 2])[0]
        rows.append((doc_id, source, rng.choice(["en", "en", "de"]), text))
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    targets = {
        "source": {"web": 0.6, "books": 0.4},
        "lang": {"en": 0.55, "de": 0.45},
        "topic": {
            f"topic-{i}": share for i, share in enumerate([0.15, 0.4, 0.25, 0.2])
        },
    }
    profiles_df = profile_documents(
        docs_df, fit_topics(docs_df, n_topics=4, sample_docs=600)
    )
    mixed_rows = sorted(mix(profiles_df, targets, 0.3).collect())
    assert (
        sum(
            row.topic == f"topic-{topic}" for row, topic in zip(mixed_rows, true_topics)
        )
        >= 0.99 * 1500
    )
    assert [row.probability for row in mixed_rows] == pytest.approx(
        reference_ipf(mixed_rows, targets, 0.3), 1e-5
    )


def test_job_meets_all_targets_when_topics_correlate_with_languages(
    spark, news_dir, caplog
):
    mixed_df = jobs.source_mix(spark, news_dir)
    targets = {
        dimension: dict(df.collect())
        for dimension, df in compute_balanced_targets(mixed_df).items()
    }
    rows = mixed_df.where("n_tokens > 0").collect()
    assert len(targets["topic"]) == 8 and "conflict" not in caplog.text
    assert [row.probability for row in rows] == pytest.approx(
        reference_ipf(rows, targets, 0.5), 1e-3
    )


def test_topic_model_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(i, generate_text(50, i, ["en", "de"][i % 2])) for i in range(200)]
    )
    model_a, model_b = (
        fit_topics(docs_df.repartition(n), 3, sample_docs=100) for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a, model_b))


def test_topic_model_uses_all_documents_regardless_of_partitioning(spark):
    # Each "pair" term occurs in two documents, so it gets zero weight if either is omitted.
    texts = [f"pair{i // 2} kind{i // 2 % 3}" for i in range(6000)]
    docs_df = documents(spark, enumerate(texts))
    model_a, model_b = (fit_topics(docs_df.repartition(n), 3) for n in (1, 5))
    term_buckets = Words.alphanumeric(pa.array(texts)).hashes().values % TERM_BUCKETS
    doc_freqs = np.bincount(term_buckets, minlength=TERM_BUCKETS)
    assert np.allclose(
        np.abs(model_a.weights), np.log(6001 / (doc_freqs + 1)) * (doc_freqs > 0)
    )
    assert all(map(np.array_equal, model_a, model_b))


def test_profile_documents_handles_edge_case_rows(spark):
    texts = [
        "Glaciers, rainfall and glaciers",
        "GLACIERS 2",
        None,
        "?",
        generate_text(200_000),
    ]
    rows = [(doc_id, None, "en", text) for doc_id, text in enumerate(texts)]
    docs_df = create_local_dataframe(
        spark, rows + [rows[1], (None, "a", None, "x")], DOCUMENTS_SCHEMA
    )
    profiles_df = profile_documents(
        add_conflicting_columns(docs_df, "topic n_tokens key")
    )
    rows_by_id = collect_by_id(profiles_df)
    assert [rows_by_id[doc_id].n_tokens for doc_id in (*range(5), None)] == [
        4,
        2,
        0,
        0,
        200_000,
        1,
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row.topic == "none"} == {
        2,
        3,
    }
    assert profiles_df.count() == 7 and profile_documents(docs_df.limit(0)).count() == 0
