"""Test language identification, where each signal determines the result if the others are weak."""

import math
import pickle
import random
import re
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.texts import (
    SYLLABLES,
    collect_by_id,
    generate_text,
    add_conflicting_columns,
)
from topicsieve.llm import trigrams
from topicsieve.llm.language_id import identify_languages
from topicsieve.llm.trigrams import train_language_model
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.sources.tables import create_local_dataframe

# A word that is equally frequent in every synthetic language.
NEUTRAL_WORD = "kiwi"
EXAMPLES = [
    (lang, f"{generate_text(200, n, lang)} {NEUTRAL_WORD}")
    for lang in SYLLABLES
    for n in range(40)
]


def examples(spark, rows):
    return create_local_dataframe(spark, rows, "lang STRING, text STRING")


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, declared STRING, host STRING"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        examples(spark, EXAMPLES + [(None, "x"), ("EN-gb", None)])
    )


def test_combines_text_host_and_markup_signals(spark, model):
    hosts = {"en": "a.one.example", "de": "a.two.example", "fr": "a.three.example"}
    unambiguous = [(lang, seed) for lang in SYLLABLES for seed in range(100, 140)]
    rows = [
        (i, generate_text(30, seed, lang), lang, hosts[lang])
        for i, (lang, seed) in enumerate(unambiguous)
    ]
    cases = {
        "host": (NEUTRAL_WORD, None, hosts["de"], "de"),
        "domain": (NEUTRAL_WORD, None, "new.three.example", "fr"),
        "suffix": (NEUTRAL_WORD, None, "example.at", "de"),
        "markup": (NEUTRAL_WORD, "fr-CA", None, "fr"),
        "text": (generate_text(60, 7, "en"), "de", hosts["de"], "en"),
        "unknown script": ("совсем другой язык " * 20, "en", hosts["en"], "und"),
    }
    rows += [(-1 - i, *case[:3]) for i, case in enumerate(cases.values())]
    predictions = collect_by_id(identify_languages(model, make_pages_df(spark, rows)))
    assert [(predictions[i].language, predictions[i].accepted) for i in range(120)] == [
        (lang, True) for lang, _ in unambiguous
    ]
    assert {name: predictions[-1 - i].language for i, name in enumerate(cases)} == {
        name: case[3] for name, case in cases.items()
    }
    assert (
        predictions[-1].confidence > predictions[-2].confidence
        and not predictions[-6].accepted
    )


def reference_identify_languages(rows: list[tuple]) -> list[tuple]:
    """Apply Bayes' rule over all languages for each page. Hosts must look like ``a.name.suffix``."""

    def hash_trigrams(text: str) -> list[int]:
        padded_words = [
            b"\0" + word.encode() + b"\0" for word in re.findall(r"\w+", text)
        ]
        byte_trigrams = [
            word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
        ]
        return [
            int.from_bytes(trigram, "big") * 0x9E3779B1 % 2**32 >> 17
            for trigram in byte_trigrams
        ]

    def get_group_keys(declared: str | None, host: str) -> list[tuple]:
        labels = host.split(".")
        return [
            (),
            tuple(labels[2:]),
            tuple(labels[1:]),
            tuple(labels),
            ("declared", declared),
        ]

    def apply_hint(prior: np.ndarray, lang: str | None, weight: float) -> np.ndarray:
        return (
            (1 - weight) * prior + weight * (np.array(languages) == lang)
            if lang
            else prior
        )

    languages = ["und", "de", "en", "fr"]
    counts = defaultdict(Counter)
    votes = {}
    group_votes = Counter()
    for lang, text in EXAMPLES:
        counts[lang].update(hash_trigrams(text))
    totals = {lang: counts[lang].total() + 0.05 * 2**15 for lang in languages}
    for doc_id, text, declared, host in rows:
        buckets = hash_trigrams(text)
        log_probs = [
            sum(math.log((counts[code][b] + 0.05) / totals[code]) for b in buckets)
            for code in languages
        ]
        odds = np.exp((np.array(log_probs) - max(log_probs)) / math.sqrt(len(buckets)))
        votes[doc_id] = odds / odds.sum()
        for key in get_group_keys(declared, host):
            group_votes[key] = group_votes[key] + votes[doc_id]
    results = []
    for doc_id, _, declared, host in rows:
        corpus_votes, *site_votes, declared_votes = (
            group_votes[key] - votes[doc_id] for key in get_group_keys(declared, host)
        )
        corpus_prior = (corpus_votes + 5 / 4) / (corpus_votes.sum() + 5)
        prior = apply_hint(corpus_prior, {"at": "de", "jp": "und"}.get(host[-2:]), 0.7)
        for level_votes in site_votes:
            prior = (level_votes + 5 * prior) / (level_votes.sum() + 5)
        declared_prior = apply_hint(
            corpus_prior, {"xx": "und"}.get(declared, declared), 0.9
        )
        declared_prior = (
            (declared_votes + 5 * declared_prior) / (declared_votes.sum() + 5)
            if declared
            else declared_prior
        )
        odds = votes[doc_id] * prior * declared_prior / corpus_prior
        results.append(
            (doc_id, languages[odds.argmax()], float(odds.max() / odds.sum()))
        )
    return results


def test_sparse_posteriors_match_dense_reference(spark, model):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        text = f"{NEUTRAL_WORD} {generate_text(rng.choice([0, 0, 1, 2, 30]), doc_id, rng.choice([*SYLLABLES]))}"
        host = ".".join(map(rng.choice, ["abc", "defgh", ["at", "jp", "example"]]))
        rows.append((doc_id, text, rng.choice([None, "xx", *SYLLABLES]), host))
    result_df = identify_languages(model, make_pages_df(spark, rows))
    assert_rows(
        result_df.select("doc_id", "language", "confidence"),
        reference_identify_languages(rows),
    )


def test_page_is_excluded_from_its_own_prior(spark, model):
    def get_confidence(host: str | None) -> float:
        return identify_languages(
            model, make_pages_df(spark, [(1, NEUTRAL_WORD, None, host)])
        ).first()[2]

    assert (
        get_confidence("alone.example") == pytest.approx(get_confidence(None))
        and get_confidence(None) < 0.6
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None, "en", "h"), (2, "", None, None), (3, "12 #!", "", "")]
    rows += [(4, generate_text(20), "zz", "h")] * 2 + [
        (None, generate_text(200_000, 1, "de"), None, None)
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, rows), "vote prior corpus language scores"
    )
    result_df = identify_languages(model, pages_df)
    assert result_df.count() == 6
    assert {
        doc_id: (row.language, row.accepted)
        for doc_id, row in collect_by_id(result_df).items()
    } == {
        **dict.fromkeys((1, 2, 3), ("und", False)),
        4: ("en", True),
        None: ("de", True),
    }
    assert identify_languages(model, make_pages_df(spark, [])).count() == 0
    empty_model = train_language_model(examples(spark, []))
    assert not identify_languages(empty_model, pages_df).where("accepted").count()


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_model = train_language_model(
        examples(spark, [("bb", generate_text(500)), ("aa", generate_text(500))])
    )
    row = identify_languages(
        tied_model, make_pages_df(spark, [(1, generate_text(20), None, None)])
    ).first()
    assert (row.language, row.confidence, row.accepted) == ("aa", 0.5, False)


def test_identifies_thousands_of_languages_within_shard_size_budget(
    spark, configure, monkeypatch
):
    configure(BUDGET_SETTING, 500_000)
    shard_sizes = []
    original_load = trigrams._load_shard
    monkeypatch.setattr(
        trigrams,
        "_load_shard",
        lambda rows: shard_sizes.append(len(pickle.dumps(shard := original_load(rows))))
        or shard,
    )
    # Synthetic language codes, each with one unique random word.
    codes = list(map("".join, product(ascii_lowercase, repeat=3)))[:5000]
    texts = [
        f"{''.join(random.Random(code).choices(ascii_lowercase, k=20))} "
        for code in codes
    ]
    rows = [(code, text * 50) for code, text in zip(codes, texts)]
    model = train_language_model(examples(spark, rows + rows[:200]))
    pages_df = make_pages_df(
        spark, [(i, texts[i] * 5, code, None) for i, code in enumerate(codes)]
    )
    predictions = collect_by_id(identify_languages(model, pages_df))
    assert [
        row.language for _, row in sorted(predictions.items()) if row.accepted
    ] == codes
    assert (
        len(shard_sizes) > 1
        and max(shard_sizes) <= 500_000
        and sum(shard_sizes) < 200 * len(codes)
    )
