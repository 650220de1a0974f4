"""Tests for retrieval against exhaustive scoring and for detecting leaks in synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.texts import documents, generate_text, add_conflicting_columns, words
from topicsieve.llm import jobs, wand
from topicsieve.llm.decontamination import (
    to_completion_tasks,
    build_bm25_postings,
    find_leaks,
)
from topicsieve.llm.words import Runs, sizes_to_offsets
from topicsieve.sources.tables import create_local_dataframe

BENCHMARK_ITEMS = [
    (i, generate_text(n, 100 + i), generate_text(6, 200 + i))
    for i, n in enumerate([12, 40, 64, 300] * 5)
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_local_dataframe(
        spark, rows, "item_id BIGINT, question STRING, answer STRING"
    )


@pytest.mark.parametrize("table_bytes", [1, 7000, 2**23])
@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold, table_bytes):
    monkeypatch.setattr(wand, "TABLE_BYTES", table_bytes)
    monkeypatch.setattr(wand, "WALKS_PER_STEP", 500)
    monkeypatch.setattr(wand, "POSTINGS_PER_STEP", 3000)
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 81)
    impacts = rng.random((101, 80)) * (rng.random((101, 80)) < frequency)
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = rng.random((300, 90)) < np.append(frequency**0.5, [0.5] * 10)
    index = wand.BlockMaxIndex.of(
        *impacts.nonzero(), impacts[impacts.nonzero()], threshold
    )
    query_ids, term_ids = (np.tile(column, 2) for column in queries.nonzero())
    hits = sorted(zip(*index.search(query_ids, term_ids)))
    scores = queries[:, :80] @ impacts.T
    expected_pairs = list(zip(*np.nonzero(scores >= threshold - 1e-9)))
    assert hits and [hit[:2] for hit in hits] == expected_pairs
    assert np.allclose([hit[2] for hit in hits], [scores[hit[:2]] for hit in hits])


def test_queries_without_indexed_terms_return_no_hits_and_do_not_affect_others():
    index = wand.BlockMaxIndex.of(
        np.array([5, 5]), np.array([1, 2]), np.array([0.4, 0.6]), 0.5
    )
    empty = np.zeros(0, np.int64)
    assert not len(index.search(empty, empty)[0])
    assert not len(index.search(np.array([0, 3]), np.array([9, 9]))[0])
    hits = index.search(np.array([0, 2, 7, 8]), np.array([9, 1, 2, 9]))
    assert list(zip(*hits)) == [(7, 5, 0.6)]


def test_common_terms_have_no_leading_postings_and_most_ranges_are_pruned():
    rng = np.random.default_rng(0)
    entries = [np.unique(rng.zipf(1.15, 40)) for _ in range(5000)]
    entry_ids = np.repeat(range(5000), list(map(len, entries)))
    term_ids = np.concatenate(entries)
    _, term_indices, doc_freqs = np.unique(
        term_ids, return_inverse=True, return_counts=True
    )
    idf = np.log(5001 / doc_freqs)[term_indices]
    index = wand.BlockMaxIndex.of(
        entry_ids, term_ids, idf / np.bincount(entry_ids, idf)[entry_ids], 0.5
    )
    assert not index.leading.sizes[index.terms.get_indexer(range(1, 20))].any()
    queries = [
        np.union1d(entry_terms, rng.zipf(1.15, 90)) for entry_terms in entries[:100]
    ]
    query_terms = Runs(
        index.terms.get_indexer(np.concatenate(queries)),
        sizes_to_offsets([*map(len, queries)]),
    )
    candidate_ranges = index._open_ranges(query_terms.where(query_terms.values >= 0))
    assert 100 <= sum(len(query_ids) for query_ids, *_ in candidate_ranges) < 200


def reference_find_leaks(texts: dict[int, str], items: list[tuple]) -> list[tuple]:
    """Score every passage against every question. Assumes questions have at most 64 words."""

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def ngram_overlap(target: list[str], context: list[str]) -> float:
        n = min(len(target), 3)
        target_ngrams, context_ngrams = (
            {*zip(*(tokens[i:] for i in range(n)))} for tokens in (target, context)
        )
        return len(target_ngrams & context_ngrams) / len(target_ngrams)

    tokenized_items = {
        item_id: (tokenize(question), tokenize(answer))
        for item_id, question, answer in items
    }
    doc_freqs = Counter(
        word for question, _ in tokenized_items.values() for word in set(question)
    )
    avg_length = sum(len(question) for question, _ in tokenized_items.values()) / len(
        tokenized_items
    )
    weights = {}
    for item_id, (question, _) in tokenized_items.items():
        length_norm = 1.2 * (0.25 + 0.75 * len(question) / avg_length)
        weights[item_id] = {
            word: math.log((len(tokenized_items) + 1) / (doc_freqs[word] + 0.5))
            * tf
            / (tf + length_norm)
            for word, tf in Counter(question).items()
        }
    best_matches = {}
    for doc_id, tokens in zip(texts, map(tokenize, texts.values())):
        for start in range(0, max(len(tokens) - 64, 1), 64):
            passage = set(tokens[start : start + 128])
            for item_id, (question, answer) in tokenized_items.items():
                score = sum(
                    map(weights[item_id].get, weights[item_id].keys() & passage)
                )
                if (
                    bm25_share := round(score / sum(weights[item_id].values()), 6)
                ) >= 0.5:
                    margin = len(question) + len(answer) + 64
                    context = tokens[max(start - margin, 0) : start + 128 + margin]
                    metrics = (
                        ngram_overlap(question, context),
                        ngram_overlap(answer, context),
                        bm25_share,
                    )
                    best_matches[doc_id, item_id] = max(
                        metrics, best_matches.get((doc_id, item_id), metrics)
                    )
    return [
        (*pair, *metrics) for pair, metrics in best_matches.items() if metrics[0] >= 0.5
    ]


def test_benchmark_leaks_job_matches_exhaustive_scoring(spark, news_dir, texts):
    items = to_completion_tasks(jobs.read(spark, news_dir, "benchmark")).collect()
    columns = ["doc_id", "item_id", "question_overlap", "answer_overlap", "bm25_share"]
    assert_rows(
        jobs.benchmark_leaks(spark, news_dir).select(columns),
        reference_find_leaks(texts, items),
    )


def test_detects_short_questions_and_scripts_without_spaces(spark):
    # Synthetic benchmark items.
    items = [(1, "Which river runs through the town?", "The long one")]
    items += [
        (2, "世界上最高的山峰是哪一座？", "珠穆朗玛峰"),
        (3, "เมืองหลวงคือที่ไหน", None),
    ]
    rows = [
        (
            1,
            f"{generate_text(90)} Which river runs through the town? {generate_text(90, 1)}",
        )
    ]
    rows += [(2, "老师问我们世界上最高的山峰是哪一座，答案当然是珠穆朗玛峰了。")]
    rows += [
        (3, "ครูถามว่าเมืองหลวงคือที่ไหนครับ"),
        (4, "这一座山不是很高，上面的世界却是最美的。"),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    expected = [(1, 1, False, False), (2, 2, True, True), (3, 3, False, True)]
    assert_rows(
        leaks_df.select("doc_id", "item_id", "answer_leaked", "conclusive"), expected
    )


def test_impacts_are_normalized_bm25_weights(spark):
    rows = [(1, [7, 7, 8]), (2, [8])]
    hashed_df = create_local_dataframe(
        spark, rows, "item_key BIGINT, question ARRAY<BIGINT>"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_weight = math.log(2) * 2 / (2 + length_norm)
    common_weight = math.log(1.2) / (1 + length_norm)
    rare_impact = rare_weight / (rare_weight + common_weight)
    assert_rows(
        build_bm25_postings(hashed_df),
        [(1, 0, 7, rare_impact), (1, 0, 8, 1 - rare_impact), (2, 0, 8, 1.0)],
    )


@pytest.mark.parametrize("shard_words", [800, 10**6])
def test_detects_injected_items_at_any_offset(spark, shard_words):
    rows = [
        (
            i,
            " ".join(
                [
                    generate_text(i, 1000 + i),
                    *BENCHMARK_ITEMS[i % 20][1:],
                    generate_text(i % 7 * 20, 2000 + i),
                ]
            ),
        )
        for i in range(140)
    ]
    rows += [(i, generate_text(500, 3000 + i)) for i in range(140, 200)]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark), shard_words=shard_words
    )
    expected = [(i, i % 20, 1.0, 1.0, 1.0, True, True) for i in range(140)]
    assert_rows(leaks_df.drop("first_word"), expected)


def test_leaks_require_question_ngram_overlap_and_report_answer_separately(spark):
    _, question, answer = BENCHMARK_ITEMS[1]
    edited_words = [
        word if i % 10 else "changed" for i, word in enumerate(question.split())
    ]
    rows = [
        (1, f"{', '.join(edited_words).upper()}? {answer}"),
        (2, f"{question} {generate_text(600)} {answer}"),
        (3, " ".join(random.Random(0).sample(question.split(), 40))),
        (4, answer),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark))
    assert_rows(
        leaks_df.select("doc_id", "item_id", "answer_leaked"),
        [(1, 1, True), (2, 1, False)],
    )


def test_handles_edge_case_rows(spark):
    question = BENCHMARK_ITEMS[0][1]
    items = [(1, question, None)] * 2 + [
        (2, None, "a"),
        (3, "", ""),
        (None, "what is it", "Seven"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(200_000)} {question}"),
        (None, question),
    ]
    rows += [(4, "What is it? Seven.")] * 2 + [(5, "What is it? Nothing.")]
    docs = add_conflicting_columns(documents(spark, rows), "item_id item_key question")
    leaks_df = find_leaks(
        docs, add_conflicting_columns(benchmark(spark, items), "text doc_id"), 1.0, 1.0
    )
    expected = [
        (3, 1, True),
        (None, 1, True),
        (4, None, True),
        (4, None, True),
        (5, None, False),
    ]
    assert_rows(leaks_df.select("doc_id", "item_id", "conclusive"), expected)
    assert find_leaks(docs, benchmark(spark, [])).count() == 0
    assert find_leaks(documents(spark, []), benchmark(spark, items)).count() == 0


def test_completion_task_uses_last_fifth_as_answer(spark):
    tokens = words(10)
    rows = [(1, "\n".join(tokens)), (2, "a b"), (3, None)]
    items_df = create_local_dataframe(spark, rows, "item_id INT, text STRING")
    expected = [
        (1, " ".join(tokens[:8]), " ".join(tokens[8:])),
        (2, "a b", ""),
        (3, None, None),
    ]
    assert_rows(to_completion_tasks(items_df), expected)
