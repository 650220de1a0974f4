"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from topicsieve.llm import frames, substring_dedup
from topicsieve.llm.substring_dedup import factorize, remove_repeated_passages
from topicsieve.llm.words import Runs, sizes_to_offsets, mix
from topicsieve.operators.lookup import BUDGET_SETTING

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
SEQUENCES = st.lists(st.integers(1, 3), min_size=3, max_size=40)


def brute_force_substring_dedup(rows: list[tuple], width: int = 20) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        spaced_tokens, removed = re.findall(r"(\S+)(\s*)", text or "", re.ASCII), set()
        tokens = [word for word, _ in spaced_tokens]
        for start in range(len(spaced_tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        retained = [
            "".join(token)
            for pos, token in enumerate(spaced_tokens)
            if pos not in removed
        ]
        deduped_text = re.match(r"\s*", text or "", re.ASCII)[0] + "".join(retained)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        results.append(
            (doc_id, deduped_text, len(spaced_tokens), len(removed), starts, ends)
        )
    return results


def make_hashed_runs(sequences) -> Runs:
    return Runs(
        mix(np.concatenate(sequences)), sizes_to_offsets(list(map(len, sequences)))
    )


def make_overlapping_texts(seed: int, vocab_size: int) -> list[tuple]:
    """Generate texts that mix random words with spans copied from each other."""
    rng = random.Random(seed)
    vocab = words(vocab_size, seed)
    texts = [[]]
    for _ in range(200):
        texts.append([])
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            texts[-1] += source[start : start + rng.randint(0, 90)]
            texts[-1] += rng.choices(vocab, k=rng.choice([0, 0, 1, 30]))
    joined = [
        "".join(rng.choice([" ", " ", "\n", " \t"]) + word for word in text)
        for text in texts
    ]
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), joined))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(SEQUENCES, st.none() | SEQUENCES), min_size=1, max_size=4))
def test_factors_cover_exactly_the_windows_found_in_reference(cases):
    texts, references = zip(*((text, reference or text) for text, reference in cases))
    is_self_reference = np.array([reference is None for _, reference in cases])
    factors = zip(
        *factorize(
            make_hashed_runs(texts), make_hashed_runs(references), is_self_reference, 3
        )
    )
    expected = {
        (i, start + offset)
        for i, (text, reference) in enumerate(zip(texts, references))
        for start in range(len(text) - 2)
        for ref_start in range(start if is_self_reference[i] else len(reference))
        for offset in range(3)
        if reference[ref_start : ref_start + 3] == text[start : start + 3]
    }
    assert {
        (i, pos) for i, start, end in factors for pos in range(start, end)
    } == expected


def test_finds_match_spanning_greedy_factor_boundary():
    text = [1, 2, 3, 4, 5, 6, 7]
    reference = [1, 2, 3, 4, 5, 9, 4, 5, 6]
    factors = factorize(
        make_hashed_runs([text]), make_hashed_runs([reference]), np.array([False]), 3
    )
    assert list(zip(*factors)) == [(0, 0, 5), (0, 3, 6)]


@pytest.mark.parametrize(
    ("width", "vocabulary", "block_windows", "budget"),
    [(20, 3000, 256, 10**8), (20, 3000, 7, 0), (6, 6, 16, 10**8), (1, 9000, 5, 10**8)],
)
def test_spans_are_exact_regardless_of_partitioning(
    spark, configure, monkeypatch, width, vocabulary, block_windows, budget
):
    configure(BUDGET_SETTING, budget)
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", block_windows)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(substring_dedup, "STEP_BYTES", 2000)
    monkeypatch.setitem(frames.STORING_SETTINGS, ARROW_BATCH_SIZE_KEY, "9")
    rows = make_overlapping_texts(block_windows, vocabulary)
    expected = brute_force_substring_dedup(rows, width)
    assert 0.1 < sum(row[3] for row in expected) / sum(row[2] for row in expected) < 0.9
    assert_rows(remove_repeated_passages(documents(spark, rows), width), expected)


def test_edge_case_rows(spark):
    one_window = generate_text(20, 1)
    long_text = generate_text(200_000)
    texts = [
        one_window,
        one_window,
        one_window.upper(),
        generate_text(19, 1),
        None,
        "",
        " \n",
        "é\xa0 " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (2**63 - 1, f"new {long_text[500:]} end"),
        (-(2**63), long_text),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, generate_text(20, 2))])
    result_df = remove_repeated_passages(
        add_conflicting_columns(docs_df, "n_words spans block_no first_word doc")
    )
    assert_rows(result_df, brute_force_substring_dedup(rows))
    assert [
        collect_by_id(result_df.drop("text"))[doc_id].n_removed
        for doc_id in (0, 1, 2, 7)
    ] == [0, 20, 0, 2999]


def test_duplicate_id_with_different_texts_yields_one_row(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, generate_text(30)), (1, generate_text(40))])
    )
    assert result_df.select("n_words", "n_removed").collect() in ([(30, 0)], [(40, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_windows(spark, rows):
    assert_rows(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_substring_dedup(rows),
    )


def test_passage_shared_by_all_documents_does_not_skew_references(
    spark, after_each_store
):
    stored_dfs = []
    after_each_store(lambda _, df: stored_dfs.append(df))
    rows = [(i, f"own{i} {generate_text(60)} own{i}") for i in range(3000)]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "n_removed"), [(i, 60 * (i > 0)) for i, _ in rows]
    )
    reference_counts = stored_dfs[0].groupBy("reference_id").count().toPandas()["count"]
    assert reference_counts.sum() < len(rows) and reference_counts.max() <= 2


def test_text_with_many_sources_is_not_reparsed_per_source(spark, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)
    original_factorize = substring_dedup.factorize

    def spy_factorize(texts, references, *args):
        n_parsed.add(len(texts.values) + len(references.values))
        return original_factorize(texts, references, *args)

    monkeypatch.setattr(substring_dedup, "factorize", spy_factorize)
    rng = random.Random(0)
    phrases = [generate_text(12, seed) for seed in range(25)]
    rows = [(i, " ".join(rng.choices(phrases, k=40))) for i in range(150)]
    assert_rows(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_substring_dedup(rows),
    )
    assert 0 < n_parsed.value < 3 * 150 * 40 * 12
