"""A sparse Naive Bayes model over letter trigrams, for any number of languages.

Each language stores only its observed trigrams, so a spurious tag on a few documents costs a few
kilobytes. The model is kept as a DataFrame and broadcast in shards that fit the broadcast budget.
Unlikely languages are pruned from each text's candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    log,
    log1p,
    struct,
)

from topicsieve.llm.frames import (
    to_list_array,
    list_array_to_runs,
    flatten_list_array,
    map_text_chunks,
    store,
)
from topicsieve.llm.pages import extract_primary_language
from topicsieve.llm.words import Runs, is_letter, sizes_to_run_ids, to_utf8_bytes
from topicsieve.operators.lookup import get_broadcast_budget
from topicsieve.operators.ranking import with_running_totals
from topicsieve.sources.tables import create_local_dataframe

UNDETERMINED = "und"
TRIGRAM_BITS = 15
SMOOTHING = 0.05

# Prune languages scoring more than this far below a text's best one (odds of 500 million to one).
MAX_DEFICIT = 20.0

# Size of one entry (trigram id and gain), and the resulting maximum size of a language's entries.
ENTRY_BYTES = 6
MAX_LANGUAGE_BYTES = ENTRY_BYTES << TRIGRAM_BITS

# Block sizes for the dense matrix products used in scoring.
TEXTS_PER_PRODUCT = 64
LANGUAGES_PER_PRODUCT = 64

_CANDIDATES = "ARRAY<STRUCT<language: STRING, text_score: DOUBLE, vote: DOUBLE>>"


class LanguageModel(NamedTuple):
    """A materialized model. Always includes ``und``, which has a uniform trigram distribution.

    Attributes:
        table: One row per ``language``, with the log likelihood of an ``unseen`` trigram, the
            observed ``trigrams`` and their ``gains`` over that baseline, and the broadcast size
            ``n_bytes``.
    """

    table: DataFrame
    n_languages: int
    n_bytes: int


class _ModelShard(NamedTuple):
    languages: pa.Array
    unseen: np.ndarray
    trigrams: Runs
    gains: np.ndarray

    def scores(self, texts: Runs) -> np.ndarray:
        """Score each text's trigrams, returning one row per text and one column per language.

        Gains are stored in single precision, so their sums are exact and order-independent.
        """
        is_used = np.bincount(texts.values, minlength=1 << TRIGRAM_BITS) > 0
        col_idx = np.cumsum(is_used) * is_used
        n_cols = is_used.sum() + 1
        flat_idx = sizes_to_run_ids(texts.sizes) * n_cols + col_idx[texts.values]
        counts = np.bincount(flat_idx, minlength=len(texts.sizes) * n_cols).astype(
            float
        )
        log_likelihoods = np.outer(texts.sizes, self.unseen)
        for start in range(0, len(self.unseen), LANGUAGES_PER_PRODUCT):
            bounds = self.trigrams.bounds[start : start + LANGUAGES_PER_PRODUCT + 1]
            block = slice(bounds[0], bounds[-1])
            gains = np.zeros((len(bounds) - 1, n_cols))
            gains[
                sizes_to_run_ids(np.diff(bounds)), col_idx[self.trigrams.values[block]]
            ] = self.gains[block]
            log_likelihoods[:, start : start + len(gains)] += (
                counts.reshape(-1, n_cols) @ gains.T
            )
        # Trigrams overlap and words repeat, so evidence grows only with the square root of length.
        return log_likelihoods / np.sqrt(texts.sizes)[:, None]


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train in one pass by counting ``text`` trigrams for every ``lang`` value, however rare.

    Texts are never truncated and duplicate rows are counted each time. Rows without a language or
    without letters contribute nothing, and other columns are ignored. With no examples, the model
    contains only ``und``.
    """

    def count_trigrams(chunk: pa.RecordBatch) -> dict:
        trigrams = _hash_trigrams(chunk["text"])
        tags = chunk["language"].dictionary_encode()
        language_ids = np.repeat(
            tags.indices.to_numpy().astype(np.uint32), trigrams.sizes
        )
        keys, counts = np.unique(
            language_ids << TRIGRAM_BITS | trigrams.values, return_counts=True
        )
        language_idx, trigram = np.divmod(keys, 1 << TRIGRAM_BITS)
        return {
            "language": tags.dictionary.take(language_idx),
            "trigram": trigram,
            "n": counts,
        }

    tagged = examples.select(extract_primary_language("lang").alias("language"), "text")
    tagged = tagged.where(col("language") != UNDETERMINED)
    trained = (
        map_text_chunks(
            tagged, count_trigrams, "language STRING, trigram SMALLINT, n BIGINT"
        )
        .groupBy("language", "trigram")
        .agg(F.sum("n").alias("n"))
        .withColumn("gain", log1p(col("n") / SMOOTHING).cast("float"))
        .groupBy("language")
        .agg(
            F.sum("n").alias("n"),
            collect_list(struct("trigram", "gain")).alias("entries"),
        )
        .select(
            "language",
            (-log(col("n") / SMOOTHING + 2**TRIGRAM_BITS)).alias("unseen"),
            col("entries.trigram").alias("trigrams"),
            col("entries.gain").alias("gains"),
        )
    )
    uniform = [(UNDETERMINED, -math.log(2**TRIGRAM_BITS))]
    uniform = create_local_dataframe(
        examples.sparkSession, uniform, "language STRING, unseen DOUBLE"
    )
    n_bytes = expr(f"20L + octet_length(language) + {ENTRY_BYTES} * size(trigrams)")
    table = trained.union(uniform.select("*", array(), array()))
    table = store(table.withColumn("n_bytes", n_bytes))
    return LanguageModel(table, *table.agg(count("*"), F.sum("n_bytes")).first())


def with_language_candidates(model: LanguageModel, pages: DataFrame) -> DataFrame:
    """Replace ``text`` with ``candidates``, the languages that remain after pruning.

    Each candidate has a ``language``, a ``text_score`` and a ``vote`` (its normalized likelihood).
    A text without letters has no candidates. A model that exceeds the broadcast budget requires one
    pass per shard.
    """
    pages = pages.withColumn("candidates", array().cast(_CANDIDATES))
    *leading_shards, last_shard = _iter_model_shards(model)
    for shard_df in leading_shards:
        pages = store(_score_with_shard(pages, _load_shard(shard_df), pages.columns))
    return _score_with_shard(pages, _load_shard(last_shard), pages.drop("text").columns)


def _iter_model_shards(model: LanguageModel) -> Iterator[DataFrame]:
    """Yield shards within the broadcast budget or ``2 * MAX_LANGUAGE_BYTES``, if that is larger."""
    budget = max(get_broadcast_budget(model.table.sparkSession), 2 * MAX_LANGUAGE_BYTES)
    if model.n_bytes <= budget:
        yield model.table
        return
    capacity = budget - MAX_LANGUAGE_BYTES
    model_df = model.table.withColumn("model", lit(0))
    model_df = store(
        with_running_totals(model_df, "model", col("language"), ["n_bytes"])
    )
    for shard_idx in range(-(-model.n_bytes // capacity)):
        yield model_df.where(f"(running_n_bytes - 1) DIV {capacity} = {shard_idx}")


def _load_shard(rows: DataFrame) -> _ModelShard:
    table = rows.toArrow()
    columns = (
        table["unseen"].to_numpy(),
        list_array_to_runs(table["trigrams"]),
        flatten_list_array(table["gains"]),
    )
    return _ModelShard(table["language"].combine_chunks(), *columns)


def _score_with_shard(
    pages: DataFrame, shard: _ModelShard, output_cols: list[str]
) -> DataFrame:
    """Score one shard's languages, merge them into ``candidates`` and return ``output_cols``."""
    shard_bc = pages.sparkSession.sparkContext.broadcast(shard)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        trigrams = _hash_trigrams(chunk["text"])
        prev_candidates = chunk["candidates"]
        language, text_score, _ = prev_candidates.flatten().flatten()
        parts = [
            (
                pc.list_parent_indices(prev_candidates).to_numpy(),
                language,
                text_score.to_numpy(),
            )
        ]
        nonempty_rows = np.flatnonzero(trigrams.sizes)
        for start in range(0, len(nonempty_rows), TEXTS_PER_PRODUCT):
            block_rows = nonempty_rows[start : start + TEXTS_PER_PRODUCT]
            scores = shard_bc.value.scores(trigrams.take(block_rows))
            row_idx, language_idx = np.nonzero(
                scores >= scores.max(1, initial=-np.inf)[:, None] - MAX_DEFICIT
            )
            parts.append(
                (
                    block_rows[row_idx],
                    shard_bc.value.languages.take(language_idx),
                    scores[row_idx, language_idx],
                )
            )
        rows, languages, scores = zip(*parts)
        merged = (
            np.concatenate(rows),
            pa.concat_arrays(languages),
            np.concatenate(scores),
        )
        return {name: chunk[name] for name in output_cols} | {
            "candidates": _select_candidates(*merged, len(chunk))
        }

    return map_text_chunks(
        pages, score_chunk, pages.select(*output_cols).schema.simpleString()
    )


def _select_candidates(
    row_idx: np.ndarray, language: pa.Array, score: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Keep languages within ``MAX_DEFICIT`` of each row's best score, with softmax votes."""
    best_scores = np.full(n_rows, -np.inf)
    np.maximum.at(best_scores, row_idx, score)
    order = np.argsort(row_idx, kind="stable")
    order = order[(score >= best_scores[row_idx] - MAX_DEFICIT)[order]]
    row_idx, odds = row_idx[order], np.exp(score - best_scores[row_idx])[order]
    fields = (
        language.take(order),
        score[order],
        odds / np.bincount(row_idx, odds)[row_idx],
    )
    entries = pa.StructArray.from_arrays(fields, ["language", "text_score", "vote"])
    return to_list_array(entries, np.searchsorted(row_idx, np.arange(n_rows + 1)))


def _hash_trigrams(texts: pa.Array) -> Runs:
    """Return the hash bucket of the byte trigram centered on each letter byte."""
    text_bytes = to_utf8_bytes(pc.utf8_lower(texts))
    letter_mask = is_letter(text_bytes.values)
    padded = np.pad(text_bytes.values * letter_mask, 1).astype(np.uint32)
    codes = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = codes * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS
    return Runs(buckets.astype(np.uint16), text_bytes.bounds).where(letter_mask)
