"""Test text metrics against a Python reference, and thresholds across differing groups."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows
from tests.llm.texts import collect_by_id, generate_text, add_conflicting_columns, words
from topicsieve.llm import jobs
from topicsieve.llm.quality_rules import (
    compute_adaptive_thresholds,
    apply_quality_rules,
    compute_text_metrics,
)
from topicsieve.sources.tables import create_local_dataframe

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def corpus(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )


def reference_text_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    base_failed = len(tokens) < 50 or 100 * len(repeat_positions) > 50 * len(tokens)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é😀",
        "#|",
        "b\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(150)]
    half_repeated_texts = [
        " ".join(["x"] * n + list(map(str, range(60 - n)))) for n in (30, 31)
    ]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        generate_text(49),
        generate_text(50),
        *half_repeated_texts,
        generate_text(60_000) * 2,
    ]
    metrics_df = compute_text_metrics(
        corpus(spark, [(i, text, "en", "s") for i, text in enumerate(texts)])
    )
    expected = [(i, *reference_text_counts(text)) for i, text in enumerate(texts)]
    assert [row[-1] for row in expected[-5:-1]] == [True, False, False, True]
    assert_rows(metrics_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_applies_per_group_thresholds(spark, assert_native):
    def generate_hashtag_text(seed: int) -> str:
        return " ".join(
            f"#{word}" if i % 2 else word for i, word in enumerate(words(80, seed))
        )

    rows = [(i, generate_text(80, i), "en", "news") for i in range(700)]
    rows += [(i, generate_hashtag_text(i), "en", "social") for i in range(700, 820)]
    rows += [
        (-1, generate_hashtag_text(0), "en", "news"),
        (-2, generate_hashtag_text(0), "en", None),
        (-3, generate_hashtag_text(0), None, "x"),
    ]
    rows += [(-4, " ".join(word * 3 for word in words(80)), "en", "news")]
    result_df = apply_quality_rules(corpus(spark, rows))
    expected_failures = [
        (-1, "symbols"),
        (-2, "symbols"),
        (-3, "symbols"),
        (-4, "word_length"),
    ]
    assert_rows(
        result_df.where("NOT kept").select("doc_id", "failed_signals"),
        expected_failures,
    )
    assert_native(result_df)


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    lengths = np.random.default_rng(0).lognormal(1.5, 0.5, 5000)
    rows = [(str(i % 400), length) for i, length in enumerate(lengths)]
    constant_metrics = dict.fromkeys(
        ["n_words", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"], 1
    )
    metrics_df = create_local_dataframe(
        spark, rows, "source STRING, word_chars DOUBLE"
    ).withColumns(
        {
            name: lit(value)
            for name, value in (
                constant_metrics | {"lang": "en", "base_failed": False}
            ).items()
        }
    )
    thresholds_df = compute_adaptive_thresholds(
        metrics_df.repartition(7), fence=0.0, prior_docs=10**6
    )
    (quartiles,) = (
        thresholds_df.select("min_word_length", "max_word_length").distinct().collect()
    )
    assert quartiles == pytest.approx(np.quantile(lengths, [0.25, 0.75]), rel=0.01)


def test_thresholds_shift_from_language_prior_as_group_size_grows(spark):
    group_sizes = [1, 5, 10, 20, 40, 60, 80, 99, 100, 140, 3000]
    rows = [("rest", length) for length in np.linspace(4, 8, 50_000)]
    rows += [(str(n), length) for n in group_sizes for length in np.linspace(6, 10, n)]
    constant_metrics = dict.fromkeys(
        ["n_words", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"], 1
    )
    metrics_df = create_local_dataframe(
        spark, rows, "source STRING, word_chars DOUBLE"
    ).withColumns(
        {
            name: lit(value)
            for name, value in (
                constant_metrics | {"lang": "en", "base_failed": False}
            ).items()
        }
    )
    upper_bounds = dict(
        compute_adaptive_thresholds(metrics_df, fence=0.0)[
            "source", "max_word_length"
        ].collect()
    )
    assert (upper_bounds["1"], upper_bounds["3000"]) == pytest.approx((7, 9), rel=0.03)
    assert (
        0 <= min(deltas := np.diff([upper_bounds[str(n)] for n in group_sizes]))
        and max(deltas) < 0.6
    )


def test_job_matches_reference_iqr_filter(spark, news_dir):
    def compute_quantile(values: list[float], rank: float) -> float:
        value = sorted(values)[math.ceil(round(rank * len(values), 9)) - 1]
        return 1.01 ** math.ceil(round(math.log(max(value, 1e-6), 1.01), 9))

    def compute_prior_quantiles(values: list[float]) -> list[float]:
        return [compute_quantile(values, (i + 0.5) / 30) for i in range(30)]

    signals = {}
    for doc_id, text, lang, source, _ in jobs.read(
        spark, news_dir, "documents"
    ).collect():
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed = (
            reference_text_counts(text)
        )
        if not base_failed:
            n_lines = sum(1 for line in text.split("\n") if line.split())
            signals[doc_id, lang, source] = (
                word_chars / n_words,
                n_symbols / n_words,
                n_dup_lines / n_lines,
                n_repeat_words / n_words,
            )
    expected_ids = {doc_id for doc_id, _, _ in signals}
    for signal_index, min_iqr in enumerate([0.4, 0.03, 0.1, 0.1]):
        for group in {key[1:] for key in signals}:
            blended_values = []
            for depth in range(3):
                values_by_id = {
                    k[0]: v[signal_index]
                    for k, v in signals.items()
                    if k[1:][:depth] == group[:depth]
                }
                blended_values = [
                    *values_by_id.values(),
                    *(blended_values and compute_prior_quantiles(blended_values)),
                ]
            q1, q3 = compute_quantile(blended_values, 0.25) / 1.01, compute_quantile(
                blended_values, 0.75
            )
            margin = 3 * max(q3 - q1, min_iqr)
            lower_bound = 0 if signal_index else q1 - margin
            expected_ids -= {
                doc_id
                for doc_id, value in values_by_id.items()
                if not lower_bound <= value <= q3 + margin
            }
    assert len(expected_ids) < len(signals)
    assert (
        set(collect_by_id(jobs.quality_verdicts(spark, news_dir).where("kept")))
        == expected_ids
    )


def test_handles_edge_case_rows(spark):
    valid_text = generate_text(80)
    rows = [(1, None, None, None), (2, "", "en", "s"), (None, valid_text, None, None)]
    rows += [(3, valid_text, "en", "s")] * 2
    docs_df = add_conflicting_columns(
        corpus(spark, rows), "words lines kept n_words symbols"
    )
    # Even with fence=0, texts with identical signal values fall within the interquartile range.
    result_df = apply_quality_rules(docs_df, fence=0.0).select("doc_id", "kept")
    assert_rows(result_df, [(1, False), (2, False), (None, True), (3, True), (3, True)])
    assert not collect_by_id(apply_quality_rules(corpus(spark, rows[:2])))[1].kept
    assert apply_quality_rules(corpus(spark, [])).count() == 0
