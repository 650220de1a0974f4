"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import Result, assert_rows
from tests.llm.texts import documents, generate_text, add_conflicting_columns, words
from topicsieve.llm import deltas, frames, shingles
from topicsieve.llm.jaccard import drop_near_duplicates, jaccard_join
from topicsieve.llm.signatures import JaccardThreshold, choose_size_boundary
from topicsieve.operators.lookup import BUDGET_SETTING

# (size boundary, similarity threshold in percent, words per shingle, vocabulary size)
SETTINGS = [
    (0, 80, 5, 2000),
    (25, 80, 5, 3),
    (128, 80, 5, 50),
    (None, 60, 1, 40),
    (9, 70, 2, 8),
]


def brute_force_jaccard_join(
    rows: list[tuple], pct: int = 80, n: int = 5
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, 1))
            if tokens
        }
    neighbors = {
        a: [
            b
            for b, y in shingle_sets.items()
            if a != b and x and 100 * len(x & y) >= pct * len(x | y)
        ]
        for a, x in shingle_sets.items()
    }
    component_ids = {}
    for start in sorted(shingle_sets):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [
        (a, len(shingle_sets[a]), component_ids[a], len(neighbors[a]))
        for a in shingle_sets
    ]


def make_chained_near_duplicates(seed: int, vocab_size: int) -> list[tuple]:
    """Generate loose chains of near duplicates of varied lengths by editing earlier texts."""
    rng = random.Random(seed)
    vocab = words(vocab_size, seed)
    token_lists = [
        rng.choices(vocab, k=n) for n in (1, 3, 5, 8, 9, 12, 20, 30, 60, 110, 150, 400)
    ]
    for _ in range(350):
        tokens = list(rng.choice(token_lists))
        position = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
        tokens[position : position + rng.randint(0, 2)] = rng.choices(
            vocab, k=rng.randint(0, 2)
        )
        token_lists.append(tokens)
    return list(
        zip(
            rng.sample(range(-500, 10**6), len(token_lists)), map(" ".join, token_lists)
        )
    )


@pytest.fixture(scope="module")
def joined_in_small_pieces(spark) -> dict[tuple, Result]:
    """Run the join for each entry in ``SETTINGS`` concurrently, as one job leaves most cores idle."""

    def run_join(boundary: int | None, pct: int, n: int, vocab_size: int) -> Result:
        docs = documents(
            spark.newSession(), make_chained_near_duplicates(vocab_size, vocab_size)
        )
        return Result.of(jaccard_join(docs, pct, n, boundary=boundary))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(deltas, "TILE_SETS", 8)
        patch.setattr(deltas, "COLUMNS_PER_PRODUCT", 7)
        patch.setattr(deltas, "SHORT_LIST_PAIRS", 4)
        patch.setattr(frames, "CHUNK_BYTES", 20_000)
        patch.setattr(shingles, "MAX_HOT_SHINGLES", 2000)
        return dict(zip(SETTINGS, pool.map(run_join, *zip(*SETTINGS))))


@pytest.mark.parametrize(("boundary", "pct", "n", "vocabulary"), SETTINGS)
def test_links_and_components_match_brute_force_at_any_boundary(
    joined_in_small_pieces, boundary, pct, n, vocabulary
):
    actual = joined_in_small_pieces[boundary, pct, n, vocabulary]
    assert_rows(
        actual,
        brute_force_jaccard_join(
            make_chained_near_duplicates(vocabulary, vocabulary), pct, n
        ),
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark):
    rows = make_chained_near_duplicates(1, 300)
    result_df = jaccard_join(documents(spark, rows), count_links=False)
    assert_rows(result_df, [row[:3] for row in brute_force_jaccard_join(rows)])


def test_join_matches_brute_force_when_broadcast_is_disabled(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BUDGET_SETTING, "0")
    monkeypatch.setattr(deltas, "TILE_SETS", 8)
    rows = make_chained_near_duplicates(2, 300)
    assert_rows(jaccard_join(documents(spark, rows)), brute_force_jaccard_join(rows))


def test_handles_edge_case_rows(spark):
    long_doc_tokens = words(200_000)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A b\tc\nd e  f g h"),
        (3, "a b c d e f g"),
        (4, None),
        (5, " \n"),
        (6, "É x"),
        (7, "é x"),
        (8, "é X"),
        (8, "é X"),
        (None, "é x"),
        (2**63 - 1, " ".join(long_doc_tokens)),
        (-(2**63), " ".join(long_doc_tokens[1000:])),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "n_shingles component_id set_id text_key family"
    )
    result_df = jaccard_join(docs)
    assert_rows(
        result_df, brute_force_jaccard_join([row for row in rows if row[0] is not None])
    )
    # Sharing 4 of 5 shingles meets the 80% threshold exactly; 3 of 4 falls below it.
    assert_rows(
        result_df.where("doc_id BETWEEN 2 AND 4"),
        [(2, 4, 1, 1), (3, 3, 3, 0), (4, 0, 4, 0)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
    ]


def test_duplicate_id_keeps_the_text_used_for_comparison(spark):
    docs = documents(
        spark, [(i // 2, generate_text(20 + i % 2 * 10, i)) for i in range(24)]
    )
    shingle_counts = [
        (row.doc_id, len(row.text.split()) - 4)
        for row in drop_near_duplicates(docs).collect()
    ]
    assert len(shingle_counts) == 12
    assert_rows(
        shingles.build_shingle_sets(docs, 5, 80).documents.select(
            "doc_id", "n_shingles"
        ),
        shingle_counts,
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_large_clusters_and_shared_template_avoid_pair_explosion(spark, sizes):
    rows = [(i, generate_text(100)) for i in range(1000)]
    rows += [(i, f"{generate_text(100, 1)} visitor {i}") for i in range(1000, 2000)]
    rows += [
        (i, f"{generate_text(86, 2)} {i} {i} {i} {i} {generate_text(12, i)}")
        for i in range(2000, 3000)
    ]
    result_df = jaccard_join(documents(spark, rows)).drop("n_shingles")
    expected_clustered = [(i, i // 1000 * 1000, 999) for i in range(2000)]
    assert_rows(result_df, expected_clustered + [(i, i, 0) for i in range(2000, 3000)])
    assert max(sizes) < 10 * len(rows)


def test_prefix_fragment_of_large_cluster_does_not_cause_pair_explosion(spark, sizes):
    # The fragment's shingles are the rarest in the cluster, because the suffix is a common passage.
    fragment = generate_text(100)
    suffix = generate_text(28, 1)
    rows = [(i, f"{fragment} {suffix} visitor {i}") for i in range(1500)] + [
        (-1, fragment)
    ]
    rows += [
        (i, f"{generate_text(200, -i)} {fragment[-60:]} {suffix} visitor")
        for i in range(-9, -1)
    ]
    result_df = jaccard_join(documents(spark, rows)).drop("n_shingles")
    assert_rows(result_df, [(i, min(i, 0), 1499 * (i >= 0)) for i, _ in rows])
    assert max(sizes) < 10 * len(rows)


def make_variants_without_original(
    n: int, original: list[str], n_edits: int
) -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(n):
        tokens = list(original)
        for position in rng.sample(range(5, len(tokens) - 5), n_edits):
            tokens[position] = f"{tokens[-1]}{doc_id}"
        rows.append((doc_id, " ".join(tokens)))
    return rows


@pytest.fixture
def sizes(after_each_store, monkeypatch) -> list[int]:
    """Record the row counts of every materialized table and of both sides of each tiled join."""
    row_counts, original_tiled = [], deltas.tiled

    def counting_tiled(*args) -> tuple:
        join_sides = original_tiled(*args)
        row_counts.extend(side.count() for side in join_sides)
        return join_sides

    after_each_store(lambda _, table: row_counts.append(table.count()))
    monkeypatch.setattr(deltas, "tiled", counting_tiled)
    return row_counts


@pytest.mark.parametrize(("n_words", "n_edits"), [(60, 1), (130, 2)])
def test_cluster_without_central_member_uses_linear_space(
    spark, sizes, n_words, n_edits
):
    rows = make_variants_without_original(8000, words(n_words), n_edits)
    result_df = jaccard_join(documents(spark, rows), count_links=n_edits == 1)
    assert_rows(
        result_df.select("doc_id", "component_id"), [(doc_id, 0) for doc_id, _ in rows]
    )
    assert max(sizes) < 3 * len(rows)


def test_large_clusters_sharing_a_template_are_not_compared_pairwise(
    spark, sizes, monkeypatch
):
    monkeypatch.setattr(deltas, "TILE_SETS", 32)
    rows = [
        (id_offset + i, text)
        for id_offset in (0, 1000, 2000)
        for i, text in make_variants_without_original(
            500, words(425) + words(75, 1 + id_offset), 2
        )
    ]
    result_df = jaccard_join(documents(spark, rows), count_links=False)
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, doc_id - doc_id % 1000) for doc_id, _ in rows],
    )
    assert max(sizes) < 10 * len(rows)


def test_components_match_brute_force_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(deltas, "TILE_SETS", 16)
    rows = make_variants_without_original(300, words(120), 2)
    expected = brute_force_jaccard_join(rows)
    assert 20 < len({row[2] for row in expected}) < 280
    assert_rows(jaccard_join(documents(spark, rows)), expected)


def test_size_boundary_is_chosen_by_cost(spark):
    rng = random.Random(0)
    common_word_texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", 10)) for _ in range(300)
    ]
    rare_word_texts = [
        f"{generate_text(100, seed)} {suffix}" for seed in range(20) for suffix in "xy"
    ]
    cores = shingles.build_shingle_sets(
        documents(spark, enumerate(common_word_texts + rare_word_texts)), 1, 80
    ).cores
    assert choose_size_boundary(cores, JaccardThreshold(80)) == 10


@pytest.mark.parametrize("n_edits", [0, 1])
def test_large_duplicate_cluster_does_not_trigger_subset_enumeration(spark, n_edits):
    rows = make_variants_without_original(2000, words(120, 100), n_edits)
    rows += [(-i, f"{generate_text(100, i // 2)} {i}") for i in range(2, 42)]
    cores = shingles.build_shingle_sets(documents(spark, rows), 5, 80).cores
    assert choose_size_boundary(cores, JaccardThreshold(80)) == 0


def test_rejects_threshold_of_50_percent():
    with pytest.raises(ValueError):
        JaccardThreshold(50)
