"""Tests for the vectorized tokenizer against a regex-based reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from topicsieve.llm.words import Runs, Words

TEXTS = st.lists(st.text("aAbé \t\n\x00\xa0", max_size=40), min_size=1, max_size=6)


def runs_to_lists(runs: Runs) -> list[list]:
    return [
        runs.values[start:end].tolist()
        for start, end in zip(runs.bounds, runs.bounds[1:])
    ]


def assert_one_to_one(hashed: list[list], unhashed: list[list]) -> None:
    assert list(map(len, hashed)) == list(map(len, unhashed))
    pairs = set(zip(sum(hashed, []), sum(unhashed, [])))
    assert (
        len(pairs)
        == len({hash_code for hash_code, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    ngrams = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words]
        for words in tokenized
    ]
    hashed = (
        Words.between_spaces(pa.array(["skipped", *texts]).slice(1)).hashes().grams(n)
    )
    assert_one_to_one(runs_to_lists(hashed), ngrams)
    assert runs_to_lists(hashed.distinct()) == [
        sorted(set(hashes)) for hashes in runs_to_lists(hashed)
    ]


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    hashed = Words.alphanumeric(
        pa.array(["“Été”—ÉTÉ,\xa0x2。«été»", "", "..."])
    ).hashes()
    assert_one_to_one(runs_to_lists(hashed), [["été", "été", "x2", "été"], [], []])


def test_long_words_are_hashed_without_truncation():
    long_words = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "abcdefgh12345678",
        "12345678abcdefgh",
    ]
    assert len(set(Words.between_spaces(pa.array(long_words)).hashes().values)) == 4


def test_scripts_without_spaces_are_tokenized_per_character():
    hashed = Words.alphanumeric(pa.array(["ab山の山，𠀀x2？", "한국어 😀"])).hashes()
    assert_one_to_one(
        runs_to_lists(hashed), [["ab", "山", "の", "山", "𠀀", "x2"], ["한국어", "😀"]]
    )
