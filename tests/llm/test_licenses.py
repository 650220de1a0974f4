"""Test license detection: spans, names, edited texts and agreement with brute-force alignment."""

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.texts import documents, generate_text, add_conflicting_columns, words
from topicsieve.llm import jobs
from topicsieve.llm.license_texts import (
    GNU_HEADER,
    MIT_TEXT,
    STANDARD_TEMPLATES,
    Template,
)
from topicsieve.llm.licenses import (
    Pattern,
    align_template,
    build_fingerprint_index,
    scan_licenses,
)
from topicsieve.llm.words import Runs


def split(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


TEMPLATE_WORDS = {template: split(template.wording) for template in STANDARD_TEMPLATES}


def reference_align(template: Template, text: list[str]) -> tuple[int, int]:
    """Return the score and matched word count of the best alignment with license names intact."""
    template_words = split(template.wording)
    required = set()
    no_gap_before = set()
    for name in map(split, template.names):
        start = next(
            i
            for i in range(len(template_words))
            if template_words[i : i + len(name)] == name
        )
        required.update(range(start, start + len(name)))
        no_gap_before.update(range(start + 1, start + len(name)))
    chains = {}
    for i, template_word in enumerate(template_words):
        extended_chains = {}
        for j in (j for j, word in enumerate(text) if word == template_word):
            candidates = [(0, 0)] * (i <= min(required, default=i)) + [
                (score - (j - last_pos + 4) * (last_pos < j - 1), n_matched)
                for last_pos, (score, n_matched) in chains.items()
                if last_pos == j - 1 or (last_pos < j and i not in no_gap_before)
            ]
            if candidates:
                extended_chains[j] = max(candidates)[0] + 8, max(candidates)[1] + 1
        chains = {} if i in required else chains
        chains |= {
            j: max(chain, chains.get(j, chain)) for j, chain in extended_chains.items()
        }
    return max([(0, 0), *chains.values()])


def best_license(text: str) -> tuple[str, int] | None:
    tokens, candidates = split(text), []
    vocabulary = set(tokens)
    for i, (template, template_words) in enumerate(TEMPLATE_WORDS.items()):
        n_words = len(template_words)
        if sum(word in vocabulary for word in template_words) >= 0.8 * n_words:
            score, n_matched = reference_align(template, tokens)
            candidates += [
                (score, n_matched - n_words, i, template.license_id, n_matched)
            ] * (n_matched >= 0.8 * n_words)
    return max(candidates)[-2:] if candidates else None


@pytest.mark.parametrize("names", [(), ("a b c", "d d")])
def test_wide_band_alignment_matches_full_alignment_score(names):
    rng = random.Random(0)
    template = Template("made-up", "text", "b a a b c c a d b d d a c", names)
    texts = [rng.choices("abcd", k=40) for _ in range(40)]
    word_hashes = [
        Pattern.of(Template("made-up", "text", " ".join(text))).words for text in texts
    ]
    text_indices, shifts = np.divmod(np.arange(40 * 60), 60)
    runs = Runs(np.concatenate(word_hashes), np.arange(41) * 40)
    scores, _, starts, _ = align_template(
        Pattern.of(template), runs, text_indices, 40 * text_indices + shifts - 15, 1
    ).T
    best_scores = [scores[starts // 40 == i].max(initial=0) for i in range(40)]
    assert any(best_scores) and best_scores == [
        reference_align(template, text)[0] for text in texts
    ]


def test_winnowing_selects_fingerprint_in_every_template_window():
    patterns = list(map(Pattern.of, STANDARD_TEMPLATES))
    for template_index, positions in build_fingerprint_index(patterns).groupby(
        "template_no"
    )["place"]:
        n_bigrams = len(patterns[template_index].words) - 1
        assert (
            np.diff([-1, *positions, n_bigrams]).max() <= 3
            and len(positions) < n_bigrams
        )


def test_edited_template_matches_agree_with_full_alignment(spark):
    rng, texts = random.Random(0), []
    for template in STANDARD_TEMPLATES * 2 + STANDARD_TEMPLATES[:10] * 8:
        tokens = split(template.wording)
        for _ in range(rng.randint(1, 1 + len(tokens) // 6)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 2)] = words(
                rng.choice([0, 0, 1, 1, 2, 6, 30]), pos
            )
        texts.append(f"{generate_text(20)} {' '.join(tokens)} {generate_text(20, 1)}")
    expected = {
        (doc_id, *best) for doc_id, best in enumerate(map(best_license, texts)) if best
    }
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    actual = set(
        map(tuple, matches_df.select("doc_id", "license_id", "n_matched").collect())
    )
    assert len(expected) > 100 and len(actual & expected) >= 0.97 * len(expected)
    assert {doc_id for doc_id, *_ in actual} <= {doc_id for doc_id, *_ in expected}


def test_job_matches_per_line_reference_alignment(spark, news_dir, texts):
    lines = [
        (doc_id, line) for doc_id, text in texts.items() for line in text.split("\n")
    ]
    expected = [
        (doc_id, *best) for doc_id, line in lines if (best := best_license(line))
    ]
    matches_df = jobs.license_matches(spark, news_dir)
    assert_rows(matches_df.select("doc_id", "license_id", "n_matched"), expected)


def test_detects_every_template_with_correct_span(spark):
    prefix = "Été 😀 " + generate_text(30) + "\n"
    wordings = [template.wording.strip(" \n./") for template in STANDARD_TEMPLATES]
    rows = [
        (i, f"{prefix}{wording.upper()}. {generate_text(9)}")
        for i, wording in enumerate(wordings)
    ]
    actual = sorted(scan_licenses(documents(spark, rows)).drop("n_matched").collect())
    assert actual == [
        (
            i,
            template.license_id,
            template.kind,
            1.0,
            len(prefix),
            len(prefix) + len(wordings[i]),
            1.0,
        )
        for i, template in enumerate(STANDARD_TEMPLATES)
    ]


def test_detects_edited_text_but_not_fragment_or_unknown_license(spark):
    edited_text = MIT_TEXT.replace("free of charge, ", "").replace(
        "THE AUTHORS", "SOME OTHER FIRM"
    )
    rows = [
        (1, edited_text),
        (2, MIT_TEXT[:500]),
        (3, "Released under the Example License"),
    ]
    (match,) = scan_licenses(documents(spark, rows)).collect()
    assert (match.doc_id, match.license_id) == (1, "MIT") and 0.95 < match.coverage < 1


def test_tolerates_missing_word_in_short_notice_and_insertion_in_long_text(spark):
    rows = [(0, "Licensed under Apache License, Version 2.0")]
    rows += [
        (n, MIT_TEXT.replace("The above", f"{generate_text(n)} The above"))
        for n in (70, 400)
    ]
    n_words = len(split(MIT_TEXT))
    expected = [(0, "Apache-2.0", 7 / 8, 1.0)]
    expected += [(n, "MIT", 1.0, n_words / (n_words + n)) for n in (70, 400)]
    matches_df = scan_licenses(documents(spark, rows))
    assert_rows(
        matches_df.select("doc_id", "license_id", "coverage", "span_share"), expected
    )


def test_license_name_and_version_must_match_exactly(spark):
    cases = {
        GNU_HEADER.format("GNU Affero General Public License", "version 3"): "AGPL-3.0",
        GNU_HEADER.format(
            "GNU Lesser General Public License", "version 2.1"
        ): "LGPL-2.1",
        GNU_HEADER.format("GNU Library General Public License", "version 2"): None,
        GNU_HEADER.format("GNU General Public License", "version 1"): None,
        "Licensed under CC BY-SA 3.0": None,
        "Licensed under the Apache License, Version 1.1": None,
    }
    matches_df = scan_licenses(documents(spark, enumerate(cases)), min_coverage=0.5)
    expected = [
        (doc_id, license_id)
        for doc_id, license_id in enumerate(cases.values())
        if license_id
    ]
    assert_rows(matches_df.select("doc_id", "license_id"), expected)


@pytest.mark.parametrize("parts", [("Free",), ("Free for all", ("for none",))])
def test_rejects_unmatchable_template(parts):
    with pytest.raises(ValueError, match="made-up"):
        Pattern.of(Template("made-up", "notice", *parts))


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved. "
    rows = [
        (1, None),
        (2, ""),
        (3, notice * 3),
        (4, f"{generate_text(200_000)} {notice}"),
        (None, notice),
    ]
    rows += [(5, notice), (5, notice), (6, "all rights"), (7, "reserved")]
    docs_df = add_conflicting_columns(
        documents(spark, rows).coalesce(1), "license_id coverage"
    )
    assert sorted(row.doc_id or 0 for row in scan_licenses(docs_df).collect()) == [
        0,
        3,
        3,
        3,
        4,
        5,
        5,
    ]
    duplicate_templates = [
        Template(license_id, "notice", notice) for license_id in ("first", "second")
    ]
    assert {
        row.license_id for row in scan_licenses(docs_df, duplicate_templates).collect()
    } == {"second"}
    assert (
        scan_licenses(docs_df, []).count()
        == scan_licenses(documents(spark, [])).count()
        == 0
    )
