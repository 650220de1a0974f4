"""Tests for tokenization, using synthetic edge-case strings."""

import sys
from collections import Counter
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.small_corpus import make_docs_df, make_tokenizer
from topicsieve import Tokenizer
from topicsieve.operators import tokenizer as tokenizer_module

NUMBERS = [
    "42",
    "-3.5",
    "+1",
    "3.",
    ".5",
    "1e5",
    "1E-3",
    "NaN",
    "-nan",
    "inf",
    "-Infinity",
    "١٢",
]
NON_NUMBERS = [
    "1,000",
    "5%",
    "$5",
    "1e",
    ".",
    "-",
    "1.2.3",
    "1d",
    "3f",
    "0x1p3",
    "1_000",
    "info",
]
TEXT_FRAGMENTS = [
    *"aZßİΣé19٣.e+-'&\\\x00😀",
    " ",
    " ",
    "\n",
    " ",
    "\u200b",
    "inf",
    "nan",
    "the",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.none()


def collect_tokens(spark, texts, tokenizer=Tokenizer()) -> list[list]:
    return [
        row.tokens
        for row in sorted(tokenizer.tokenize(make_docs_df(spark, texts)).collect())
    ]


def reference_tokenize(text: str | None, stop_words: set[str]) -> list[str]:
    def is_number(token: str) -> bool:
        with suppress(ValueError):
            return float(token) is not None
        return False

    return [
        token
        for token in (text or "").lower().split()
        if not (token in stop_words or is_number(token))
    ]


def test_drops_numbers_and_keeps_non_numeric_tokens(spark):
    assert collect_tokens(spark, [" ".join(NUMBERS), " ".join(NON_NUMBERS)]) == [
        [],
        NON_NUMBERS,
    ]


def test_splits_on_unicode_whitespace_only(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode // 16) if not 0xD800 <= code < 0xE000
    ]
    text = "x" + "x".join(characters) + "x"
    (tokens,) = collect_tokens(spark, [text])
    assert list(map(len, tokens)) == list(map(len, text.lower().split()))


def test_blank_and_null_texts_have_no_tokens(spark):
    assert collect_tokens(spark, [None, "", " \t\r\n"]) == [[], [], []]


def test_stop_words_match_whole_tokens_case_insensitively_without_trimming(spark):
    stop_words = ["THE", "&amp;", "bond ", "o'clock", "a\\n", "${env:HOME}", None]
    tokenizer = make_tokenizer(spark, stop_words)
    text = "The at&amp;t &amp; bond the. O'clock a\\n ${env:HOME}"
    assert collect_tokens(spark, [text], tokenizer) == [["at&amp;t", "bond", "the."]]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=60, max_size=60))
def test_all_output_formats_match_python_reference(spark, texts):
    tokenizer = make_tokenizer(spark, ["The"])
    docs_df = make_docs_df(spark, texts)
    expected = [reference_tokenize(text, {"the"}) for text in texts]
    expected_rows = [
        (doc_id, token) for doc_id, tokens in enumerate(expected) for token in tokens
    ]
    assert collect_tokens(spark, texts, tokenizer) == expected
    assert_rows(tokenizer.occurrences(docs_df), expected_rows)
    assert_rows(
        tokenizer.bags(docs_df),
        [(*row, tf) for row, tf in Counter(expected_rows).items()],
    )


@pytest.mark.parametrize("words", [["a", "b", "c", "A"], ["a", "b", "x" * 300]])
def test_uses_join_when_stop_list_exceeds_inline_limits(spark, monkeypatch, words):
    monkeypatch.setattr(tokenizer_module, "MAX_INLINE_STOP_WORDS", 3)
    tokenizer = make_tokenizer(spark, words)
    assert tokenizer.stop_list.table is not None
    assert collect_tokens(spark, ["z a y B z 1", "a", None], tokenizer) == [
        ["z", "y", "z"],
        [],
        [],
    ]
    assert tokenizer.agrees_with(make_tokenizer(spark, words[::-1]))
    assert not tokenizer.agrees_with(make_tokenizer(spark, words[:2]))


def test_builds_bigrams_after_filtering(spark):
    tokens = collect_tokens(
        spark, ["x the 3 y x", "x", ""], make_tokenizer(spark, word_pairs=True)
    )
    assert tokens == [["x", "y", "x", "x y", "y x"], ["x"], []]


def test_hash_bucket_depends_only_on_token(spark):
    first, second = collect_tokens(spark, ["one two", "TWO"], Tokenizer(buckets=1000))
    assert first[1:] == second and all(0 <= bucket < 1000 for bucket in first)


def test_does_not_truncate_long_texts_or_words(spark):
    long_word = "9" * 200_000 + "x"
    text = " ".join(f"w{i % 150_000}" for i in range(300_000)) + " " + long_word
    term_counts_df = Tokenizer().bags(make_docs_df(spark, [text]))
    totals_df = term_counts_df.selectExpr("count(*)", "sum(tf)", "min(token)")
    assert_rows(totals_df, [(150_001, 300_001, long_word)])
