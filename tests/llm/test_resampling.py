"""Tests for importance resampling (against a pure-Python reference) and cutoff selection."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from tests.comparing import assert_rows
from tests.llm.texts import documents, generate_text, add_conflicting_columns
from topicsieve.llm import jobs, selection
from topicsieve.llm.resampling import resample
from topicsieve.llm.selection import select_kth_key
from topicsieve.sources.tables import create_local_dataframe


def reference_resample(
    rows: list[tuple], target: list, share_pct: int = 25, seed: int = 0
) -> list:
    def hash_features(text: str | None) -> list[int]:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        return [
            zlib.crc32(ngram) % 10_000
            for ngram in (*words, *map(b" ".join, pairwise(words)))
        ]

    def log_ratio(bucket: int) -> int:
        ratio = (
            (target_counts[bucket] + 1)
            * (source_total + 10_000)
            / ((source_counts[bucket] + 1) * (target_total + 10_000))
        )
        return math.floor(1000 * math.log(ratio))

    buckets_by_doc = {doc_id: hash_features(text) for doc_id, text in rows}
    source_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(bucket for text in target for bucket in hash_features(text))
    source_total = source_counts.total()
    target_total = target_counts.total()
    scored = []
    for doc_id, buckets in buckets_by_doc.items():
        weight = sum(map(log_ratio, buckets)) // max(len(buckets), 1)
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append((doc_id, len(buckets), weight, weight + gumbel_noise))
    ranked = sorted(
        (-score, doc_id) for doc_id, n, _, score in scored if n >= 2 * 20 - 1
    )
    sampled = ranked[: share_pct * len(ranked) // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(sampled, 1)}
    return [(*row, ranks.get(row[0])) for row in scored]


def make_keys_df(spark, rows):
    return create_local_dataframe(spark, rows, "major BIGINT, minor BIGINT")


def test_job_matches_reference(spark, news_dir, texts, losing_executors):
    target = [row.text for row in jobs.read(spark, news_dir, "benchmark").collect()]
    result_df = jobs.benchmark_like_sample(spark, news_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_rows(result_df, reference_resample(list(texts.items()), target, seed=7))


def test_sample_favours_target_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (i, generate_text(20, i % 2, "de" if i % 2 else "en"))
        for i in range(-1500, 1500)
    ]
    target = [generate_text(20, 1, "de")] * 2000
    expected = reference_resample(rows, target)
    sampled = [row for row in expected if row[-1]]
    assert all(row[0] % 2 for row in sampled) and len(
        {row[3] for row in sampled}
    ) < len(sampled)
    assert_rows(
        resample(documents(spark, rows), documents(spark, enumerate(target))), expected
    )


@pytest.mark.parametrize(
    ("share_pct", "target"), [(100, [None, "", generate_text(50)]), (50, []), (0, [])]
)
def test_edge_case_rows(spark, share_pct, target):
    texts = [
        None,
        "",
        "?!",
        "One",
        "É é_A-b\x7f9\xa0😀",
        generate_text(19),
        generate_text(20),
        generate_text(20),
    ]
    texts += [
        f"{'x' * 32} {'y' * 33} {'語' * 9000} z",
        generate_text(200_000),
        generate_text(40, 1, "fr"),
    ]
    rows = list(enumerate(texts))
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, rows[6], (None, "lost")]), "score rank major"
    )
    result_df = resample(
        docs_df,
        add_conflicting_columns(documents(spark, enumerate(target)), "weight"),
        share_pct,
    )
    assert_rows(result_df, reference_resample(rows, target, share_pct))


def test_empty_input(spark):
    assert resample(documents(spark, []), documents(spark, [(1, "a b")])).count() == 0


@pytest.mark.parametrize("place", [1, 700, 2002])
def test_selection_prunes_at_least_a_quarter_of_keys_per_pass(
    spark, configure, monkeypatch, place
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "90")
    monkeypatch.setattr(selection, "KEYS_PER_PART", 200)
    remaining_counts = []
    original_median = selection._weighted_median

    def spy_median(parts: list) -> tuple:
        remaining_counts.append(sum(row.n for row in parts))
        return original_median(parts)

    monkeypatch.setattr(selection, "_weighted_median", spy_median)
    rng = random.Random(0)
    rows = sorted((int(rng.paretovariate(1)), rng.randrange(900)) for _ in range(2000))
    rows += [(2**63 - 1, 2**63 - 1), (-(2**63), -(2**63))]
    assert select_kth_key(make_keys_df(spark, rows), place) == sorted(rows)[place - 1]
    assert all(after <= 0.75 * before for before, after in pairwise(remaining_counts))


def test_out_of_range_rank_raises(spark):
    with pytest.raises(ValueError):
        select_kth_key(make_keys_df(spark, [(1, 1)]), 2)
