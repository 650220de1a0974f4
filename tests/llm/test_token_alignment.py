"""Tests for token alignment against a byte-level reference that tokenizes whole texts."""

import hashlib
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.texts import documents, generate_text, add_conflicting_columns
from topicsieve.llm import jobs, token_alignment, vocabularies
from topicsieve.llm.token_alignment import (
    align_tokens,
    count_linked_pairs,
    describe_alignments,
    merge_token_offsets,
)
from topicsieve.llm.vocabularies import FOLDER_VARIABLE, VocabularyPair
from topicsieve.operators.lookup import BUDGET_SETTING

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　▁.,7é語😀ж",
    " ",
    " ",
    "the",
    "ing",
    "'s",
    "<s>",
]


@pytest.fixture(scope="module")
def pair() -> VocabularyPair:
    return VocabularyPair(*jobs.VOCABULARY_FILES)


@cache
def libraries() -> tuple:
    a_file, b_file = (
        str(Path(os.environ[FOLDER_VARIABLE], name)) for name in jobs.VOCABULARY_FILES
    )
    a_tokenizer = tokenizers.Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(model_file=b_file)


def reference_tokenize(text: str | None) -> tuple[list, list]:
    """Return each token's id and byte length. Vocabulary A uses one character per byte."""
    if not text:
        return [], []
    a_tokenizer, b_tokenizer = libraries()
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.encode(text, out_type=str)
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_tokens = zip(encoded.ids, map(len, encoded.tokens))
    return list(a_tokens), list(zip(b_tokenizer.encode(text), map(len, piece_bytes)))


def reference_align_tokens(text: str | None) -> tuple[list, list, list, list]:
    """Return the token ids, the position pairs that share a byte and their connected components."""
    a, b = reference_tokenize(text)
    pos_by_byte = (
        [pos for pos, (_, n) in enumerate(tokens) for _ in range(n)]
        for tokens in (a, b)
    )
    links, groups = sorted(set(zip(*pos_by_byte))), []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = a[i][0], b[j][0]
    return [token for token, _ in a], [token for token, _ in b], links, groups


def reference_describe_alignments(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    aligned = [reference_align_tokens(text) for _, text in rows]
    pairs = [[(a[i], b[j]) for i, j in links] for a, b, links, _ in aligned]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    summaries = []
    for (doc_id, _), (a, b, links, groups), doc_pairs in zip(rows, aligned, pairs):
        serialized = ";".join(
            "|".join(",".join(map(str, side.values())) for side in group)
            for group in groups
        )
        sums = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs), sum(
            map(counts.get, doc_pairs)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        summaries.append(
            (doc_id, len(a), len(b), len(groups), len(links), *sums, digest)
        )
    return summaries, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_piecewise_encoding_matches_whole_text_encoding(pair, texts):
    for side, (ids, n_bytes) in enumerate(pair.encode(pa.array(texts))):
        expected = [reference_tokenize(text)[side] for text in texts]
        assert ids.sizes.tolist() == list(map(len, expected))
        assert list(zip(ids.values, n_bytes)) == sum(expected, [])


def test_full_cache_is_cleared_without_changing_tokens(monkeypatch, pair):
    monkeypatch.setattr(vocabularies, "REMEMBERED_PIECES", 50)
    for text in (generate_text(200, seed) for seed in (1, 2, 1)):
        (ids, _), _ = pair.encode(pa.array([text]))
        assert ids.values.tolist() == reference_align_tokens(text)[0]
        assert len(pair._memory.is_exact) <= 200


@pytest.mark.parametrize("lane_tokens", [1, 2, 100])
def test_merge_is_independent_of_lane_size(monkeypatch, lane_tokens):
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", lane_tokens)
    merged = merge_token_offsets(
        *map(np.array, ([1, 2, 6, 7, 9], [3, 4, 6, 9], [0, 3, 3, 5]))
    )
    expected = [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (2, 1, 0),
        (2, 2, 1),
        (3, 3, 0),
        (4, 3, 1),
    ]
    assert list(zip(*merged)) == expected


def test_links_are_token_pairs_with_overlapping_bytes(spark, pair):
    rows = list(
        enumerate(
            ["Tokenizers disagree: 12345 naïve 語😀", generate_text(2000, lang="fr")]
        )
    )
    for row in align_tokens(documents(spark, rows), pair).collect():
        a_ids, b_ids, links, groups = reference_align_tokens(rows[row.doc_id][1])
        assert (row.a_ids, row.b_ids, list(zip(row.link_a, row.link_b))) == (
            a_ids,
            b_ids,
            links,
        )
        boundaries = [
            link for link, is_boundary in zip(links, row.is_cut) if is_boundary
        ]
        assert boundaries == [tuple(map(max, group)) for group in groups]


def test_job_matches_reference(spark, news_dir, texts, losing_executors):
    assert_rows(
        jobs.token_alignments(spark, news_dir),
        reference_describe_alignments(list(texts.items()))[0],
    )


@pytest.mark.parametrize("budget", ["0", "10000000"])
def test_edge_case_rows(spark, configure, pair, budget):
    configure(BUDGET_SETTING, budget)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "<|endoftext|> <s> <0x41>",
        "x" * 30_000 + "<|endoftext|>",
    ]
    texts += [" " * 5000 + "end\n\n", generate_text(100_000)]
    rows = [*enumerate(texts), (None, "twice 語"), (20, "twice 語"), (20, "twice 語")]
    aligned_df = align_tokens(
        add_conflicting_columns(documents(spark, rows), "a_ids pair row_no n_a"), pair
    )
    expected_summaries, expected_counts = reference_describe_alignments(rows)
    assert [row[1:] for row in expected_summaries[:4]].count(
        (0, 0, 0, 0, 0, 0, "")
    ) == 3
    assert_rows(describe_alignments(aligned_df), expected_summaries)
    assert_rows(count_linked_pairs(aligned_df), expected_counts)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens(spark, pair, rows):
    result_df = describe_alignments(align_tokens(documents(spark, rows), pair))
    assert_rows(result_df, reference_describe_alignments(rows)[0])
