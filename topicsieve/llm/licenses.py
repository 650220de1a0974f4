"""License detection: fingerprints find candidate regions, and sequence alignment scores them.

Templates are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index, which is
broadcast. Every word bigram of every text is looked up in the index. Hits that imply nearly the
same template start offset (diagonal) form a *candidate region*. A banded alignment then runs over
all of a template's regions at once, so it can cross from one band to the next at a long insertion.

The same rule applies to templates of any length: enough of the words must match, and the phrases
that name the license must match contiguously. The corpus is scanned once, with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicsieve.llm.frames import map_text_chunks
from topicsieve.llm.license_texts import STANDARD_TEMPLATES, Template
from topicsieve.llm.words import Runs, Words, mark_run_starts, concat_ranges

NGRAM_SIZE = 2
WINNOW_WINDOW = 3
MAX_TEMPLATE_WORDS = 2**20

# A region needs this fraction of a template's fingerprints, on diagonals at most this far apart.
MIN_FINGERPRINT_SHARE = 0.05
MAX_DIAGONAL_DRIFT = 4

# Affine gap scoring: an insertion in the text costs the gap open penalty plus 1 per word.
# Skipping template words has no penalty, because coverage already accounts for them.
MATCH_SCORE = 8
GAP_OPEN_PENALTY = 5

_NO_ALIGNMENT_SCORE = -(2**60)
_TEXT_OFFSET_STRIDE = 2**40


class Pattern(NamedTuple):
    """A template's word hashes, with masks for the words of its license names.

    ``is_required`` marks every word of a name. ``is_glued`` marks those after the first, which must
    directly follow the previous word.
    """

    words: np.ndarray
    is_required: np.ndarray
    is_glued: np.ndarray

    @classmethod
    def of(cls, template: Template) -> "Pattern":
        """Compile a template. Raises ValueError if it has under two words or is missing a name."""
        hashes = Words.alphanumeric(
            pa.array([template.wording, *template.names])
        ).hashes()
        words, *names = np.split(hashes.values, hashes.bounds[1:-1])
        if len(words) < NGRAM_SIZE:
            raise ValueError(
                f"a template of {template.license_id} has under {NGRAM_SIZE} words"
            )
        pattern = cls(words, *np.zeros((2, len(words)), bool))
        for name in names:
            positions = np.flatnonzero(
                (sliding_window_view(words, len(name)) == name).all(axis=1)
            )
            if not len(positions):
                raise ValueError(
                    f"a template of {template.license_id} lacks one of its names"
                )
            pattern.is_required[positions[0] : positions[0] + len(name)] = True
            pattern.is_glued[positions[0] + 1 : positions[0] + len(name)] = True
        return pattern


class Match(NamedTuple):
    """A template alignment, with its span as chunk word indices. Better matches sort higher."""

    score: int
    less_missing: int
    template_no: int
    n_matched: int
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per template match in the documents (``doc_id``, ``text``).

    A match requires at least ``min_coverage`` of the template's words, in order, and each of its
    ``names`` with no inserted words. Elsewhere an insertion may be up to about eight times as long
    as the matched text that it splits off. Case, punctuation and line breaks are ignored. Among
    overlapping matches the highest score is kept, with ties going to the more complete match and
    then to the later template. Texts are not truncated. Null or empty texts and empty input produce
    no rows. Duplicate rows and null ids get no special handling. Other columns are ignored.

    Returns:
        ``doc_id``, ``license_id``, the template's ``kind``, the matched word count (``n_matched``),
        the matched fraction of the template (``coverage``), the span ``text[span_start:span_end]``
        in code points, and the matched fraction of the span's words (``span_share``).
    """
    patterns = list(map(Pattern.of, templates))
    template_lengths = np.array([len(pattern.words) for pattern in patterns], np.int64)
    if template_lengths.sum() > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    index = build_fingerprint_index(patterns)
    license_ids = [template.license_id for template in templates]
    kinds = [template.kind for template in templates]

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words.alphanumeric(chunk["text"])
        matches = _remove_overlapping_matches(
            _find_matches(words.hashes(), patterns, index, min_coverage)
        )
        match_arrays = Match(
            *np.array(matches, np.int64).reshape(-1, len(Match._fields)).T
        )
        text_idx = (
            np.searchsorted(words.bounds, match_arrays.first_word, side="right") - 1
        )
        return {
            "doc_id": chunk["doc_id"].take(text_idx),
            "license_id": [
                license_ids[template_idx] for template_idx in match_arrays.template_no
            ],
            "kind": [kinds[template_idx] for template_idx in match_arrays.template_no],
            "n_matched": match_arrays.n_matched,
            "coverage": match_arrays.n_matched
            / template_lengths[match_arrays.template_no],
            "span_start": _to_code_point_offsets(
                words.text, text_idx, words.starts[match_arrays.first_word]
            ),
            "span_end": _to_code_point_offsets(
                words.text, text_idx, words.ends[match_arrays.last_word]
            ),
            "span_share": match_arrays.n_matched
            / (match_arrays.last_word - match_arrays.first_word + 1),
        }

    schema = (
        "doc_id BIGINT, license_id STRING, kind STRING, n_matched BIGINT, coverage DOUBLE, "
        "span_start BIGINT, span_end BIGINT, span_share DOUBLE"
    )
    return map_text_chunks(
        docs.select(col("doc_id").cast("bigint"), "text"), scan_chunk, schema
    )


def build_fingerprint_index(patterns: Sequence[Pattern]) -> pd.DataFrame:
    """Index the minimum ``fingerprint`` of each bigram window, with ``template_no`` and ``place``.

    Any four consecutive words shared by a text and a template contain a fingerprint. Bigrams inside
    a license name rank lowest, so every name of two or more words contains one too.
    """
    rows = []
    for template_idx, (words, _, continues_name) in enumerate(patterns):
        ngrams = Runs(words, np.array([0, len(words)])).grams(NGRAM_SIZE).values
        ranks = np.lexsort((ngrams, ~continues_name[1:])).argsort()
        min_offsets = sliding_window_view(ranks, min(WINNOW_WINDOW, len(ranks))).argmin(
            axis=1
        )
        rows += [
            (ngrams[pos], template_idx, pos)
            for pos in np.unique(min_offsets + np.arange(len(min_offsets)))
        ]
    return pd.DataFrame(
        rows, columns=["fingerprint", "template_no", "place"], dtype=np.int64
    )


def align_template(
    pattern: Pattern,
    texts: Runs,
    text_idx: np.ndarray,
    diagonals: np.ndarray,
    min_matched: int,
) -> np.ndarray:
    """Run a banded alignment of one template. The diagonals must be sorted by text, then offset.

    Diagonal ``d`` pairs template word ``i`` with chunk word ``d + i``. Its dynamic programming cell
    stores the best alignment whose last matched text word is at that position.

    Returns:
        One row (score, matched word count, first word, last word) per first word, for the best
        alignment that contains all names and at least ``min_matched`` words.
    """
    diagonal_keys = text_idx * _TEXT_OFFSET_STRIDE + diagonals
    cell_idx = np.arange(len(diagonals))
    text_start = texts.bounds[text_idx]
    text_end = texts.bounds[text_idx + 1]
    has_next = np.diff(diagonal_keys, append=diagonal_keys[-1]) == 1
    n_required_before = np.cumsum(pattern.is_required) - pattern.is_required
    n_required_after = pattern.is_required.sum() - np.cumsum(pattern.is_required)
    cells = np.full((3, len(cell_idx)), _NO_ALIGNMENT_SCORE)
    alignments = []
    for template_pos, (word, is_required, continues_name) in enumerate(zip(*pattern)):
        text_pos = diagonals + template_pos
        hits = cell_idx[
            (texts.values.take(text_pos, mode="clip") == word)
            & (text_pos >= text_start)
            & (text_pos < text_end)
        ]
        best = cells[:, hits]
        if not continues_name:
            offset_scores = cells[0] + diagonal_keys
            new_max_idx = cell_idx * (
                offset_scores == np.maximum.accumulate(offset_scores)
            )
            gap_origins = np.maximum.accumulate(new_max_idx)[hits]
            gapped = cells[:, gap_origins]
            gapped[0] -= (
                GAP_OPEN_PENALTY + diagonal_keys[hits] - diagonal_keys[gap_origins]
            )
            best = np.where(gapped[0] > best[0], gapped, best)
        if not n_required_before[template_pos]:
            best = np.where(best[0] > 0, best, np.outer([0, 0, 1], text_pos[hits]))
        best += [[MATCH_SCORE], [1], [0]]
        cells = np.where(
            has_next & ~is_required, np.roll(cells, -1, axis=1), _NO_ALIGNMENT_SCORE
        )
        cells[:, hits] = np.where(best[0] >= cells[0, hits], best, cells[:, hits])
        if not n_required_after[template_pos]:
            alignments.append(
                np.vstack([best, text_pos[hits]])[
                    :, (best[0] > 0) & (best[1] >= min_matched)
                ]
            )
    alignments = np.hstack(alignments)
    alignments = alignments[
        :, np.lexsort((alignments[3], -alignments[0], alignments[2]))
    ]
    return alignments[:, mark_run_starts(alignments[2])].T


def _find_matches(
    texts: Runs, patterns: Sequence[Pattern], index: pd.DataFrame, min_coverage: float
) -> Iterator[Match]:
    for template_idx, regions in _find_candidate_regions(texts, index).groupby(
        "template_no"
    ):
        n_words = len(patterns[template_idx].words)
        min_matched = math.ceil(round(min_coverage * n_words, 9))
        band_radius = n_words - min(min_matched, n_words) + MAX_DIAGONAL_DRIFT
        text_idx, low, high = regions[["text_no", "low", "high"]].to_numpy().T
        band_starts = (
            text_idx * _TEXT_OFFSET_STRIDE
            + _TEXT_OFFSET_STRIDE // 2
            + low
            - band_radius
        )
        diagonal_keys = np.unique(
            concat_ranges(band_starts, high - low + 2 * band_radius + 1)
        )
        text_idx = diagonal_keys // _TEXT_OFFSET_STRIDE
        diagonals = diagonal_keys % _TEXT_OFFSET_STRIDE - _TEXT_OFFSET_STRIDE // 2
        for score, n_matched, *span in align_template(
            patterns[template_idx], texts, text_idx, diagonals, min_matched
        ):
            yield Match(score, n_matched - n_words, template_idx, n_matched, *span)


def _find_candidate_regions(texts: Runs, index: pd.DataFrame) -> pd.DataFrame:
    """Return each region's ``template_no``, ``text_no`` and diagonal range (``low``, ``high``)."""
    ngrams = texts.grams(NGRAM_SIZE)
    hit_idx = np.flatnonzero(pd.Series(ngrams.values).isin(index["fingerprint"]))
    text_idx = np.searchsorted(ngrams.bounds, hit_idx, side="right") - 1
    word_idx = hit_idx - ngrams.bounds[text_idx] + texts.bounds[text_idx]
    hits = pd.DataFrame(
        {"fingerprint": ngrams.values[hit_idx], "text_no": text_idx, "word": word_idx}
    )
    hits = hits.merge(index, on="fingerprint")
    hits["diagonal"] = hits["word"] - hits["place"]
    hits = hits.sort_values(["template_no", "text_no", "diagonal"])
    hits["piece"] = (hits["diagonal"].diff() > MAX_DIAGONAL_DRIFT).cumsum()
    regions = hits.groupby(["template_no", "text_no", "piece"], as_index=False).agg(
        low=("diagonal", "min"), high=("diagonal", "max"), n_found=("place", "nunique")
    )
    n_fingerprints = np.bincount(index["template_no"])[regions["template_no"]]
    return regions[regions["n_found"] >= MIN_FINGERPRINT_SHARE * n_fingerprints]


def _remove_overlapping_matches(matches: Iterator[Match]) -> list[Match]:
    selected, covered_words = [], set()
    for match in sorted(matches, reverse=True):
        span = range(match.first_word, match.last_word + 1)
        if covered_words.isdisjoint(span):
            covered_words.update(span)
            selected.append(match)
    return selected


def _to_code_point_offsets(
    text: Runs, text_idx: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert UTF-8 byte offsets in the chunk to code point offsets within each text."""
    continuation_offsets = np.flatnonzero(text.values >> 6 == 2)
    text_start = text.bounds[text_idx]
    return (
        byte_offsets
        - text_start
        - (
            np.searchsorted(continuation_offsets, byte_offsets)
            - np.searchsorted(continuation_offsets, text_start)
        )
    )
