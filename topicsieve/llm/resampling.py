"""Importance resampling of documents toward a target corpus (based on Xie et al., 2023).

Unigrams and bigrams are hashed into buckets, and each bucket gets the log ratio of its frequency
in the target to its frequency in the corpus. A document's weight is the mean log ratio of its
features, looked up in a small array. Adding Gumbel noise and taking the top-k scores samples
without replacement in proportion to the exponentiated weights. Values are fixed-point integers
(thousandths), so the sample is reproducible on any cluster. The texts are scanned twice and never
shuffled.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
)

from topicsieve.llm.frames import (
    STORING_SETTINGS,
    map_text_chunks,
    deduplicate_by_id,
    store,
    iter_text_chunks,
    sanitize_text,
)
from topicsieve.llm.selection import select_kth_key, precedes_key
from topicsieve.llm.words import Runs, Words, to_utf8_bytes, in_ascii_range
from topicsieve.operators.ranking import with_running_totals
from topicsieve.operators.sparse import sum_partition_vectors
from topicsieve.session import using_settings

FIXED_POINT_SCALE = 1000
MAX_BUCKETS = 2**22

# Words up to this length use the vectorized CRC, one byte per step; longer words fall back to zlib.
MAX_VECTORIZED_CRC_BYTES = 32

_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_pct: int = 25,
    min_words: int = 20,
    n_buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample documents (``doc_id``, ``text``) weighted by similarity to the ``text`` of ``target``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts
    are never truncated. A null or empty text has no features and a weight of 0. Score ties go to
    the smaller id. Rows of ``docs`` with a null id are dropped, and duplicate ids keep the text
    with the smallest hash. Every row of ``target`` is used, and an empty target is treated as a
    uniform distribution over buckets. Other columns are ignored, and empty input returns no rows.

    Args:
        share_pct: Percentage of the documents with at least ``min_words`` words to sample. The
            sample size is rounded down.

    Returns:
        One row per document with ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.
        The rank is 1-based within the sample, and null for documents that were not selected.
    """
    if not 0 <= share_pct <= 100 or not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"share_pct must be from 0 to 100, and n_buckets from 1 to {MAX_BUCKETS}"
        )
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    log_ratios = compute_log_ratios(
        count_features(texts, n_buckets), count_features(target, n_buckets)
    )
    scored = _compute_importance_weights(texts, log_ratios).withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    scored = store(scored.withColumn("major", -col("score"))).withColumn(
        "minor", col("doc_id")
    )

    is_eligible = col("n_words") >= min_words
    is_selected = lit(False)
    keys = scored.where(is_eligible).select("major", "minor")
    if n_selected := share_pct * keys.count() // 100:
        is_selected = is_eligible & precedes_key(select_kth_key(keys, n_selected))
    columns = ["doc_id", "n_features", "weight", "score"]
    unselected = scored.where(~is_selected).select(*columns, lit(None).cast("bigint"))
    return (
        _rank_selected(scored.where(is_selected))
        .select(*columns, "rank")
        .union(unselected)
    )


def count_features(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_buckets)
        for chunk in iter_text_chunks(batches):
            for features in _hash_features(chunk["text"], n_buckets):
                counts += np.bincount(features.values, minlength=n_buckets)
        return counts

    with using_settings(docs.sparkSession, STORING_SETTINGS):
        return sum_partition_vectors(
            docs.select(sanitize_text("text").alias("text")), count_partition, n_buckets
        )


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-corpus log ratio, in integer thousandths."""
    corpus, target = corpus + 1, target + 1
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def _compute_importance_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def compute_weights(chunk: pa.RecordBatch) -> dict:
        unigrams, bigrams = features = _hash_features(chunk["text"], len(log_ratios))
        log_ratio_sums = sum(
            Runs(log_ratios[buckets], bounds).sums() for buckets, bounds in features
        )
        n_features = unigrams.sizes + bigrams.sizes
        return {
            "doc_id": chunk["doc_id"],
            "n_words": unigrams.sizes,
            "n_features": n_features,
            "weight": log_ratio_sums // np.maximum(n_features, 1),
        }

    schema = "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT"
    return map_text_chunks(texts, compute_weights, schema)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _rank_selected(selected: DataFrame) -> DataFrame:
    """Assign a global rank to the selected rows, using a range-partitioned sort on their keys."""
    with_unit_counts = selected.withColumns({"draw": lit("all"), "n": lit(1)})
    ranked = with_running_totals(
        with_unit_counts, "draw", struct("major", "minor"), ["n"]
    )
    return ranked.withColumnRenamed("running_n", "rank")


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[Runs, Runs]:
    """Return the hash buckets of each text's unigrams and bigrams."""
    text = to_utf8_bytes(pc.ascii_lower(texts))
    data = text.values
    words = Words.marked(
        text,
        in_ascii_range(data, "a", "z")
        | in_ascii_range(data, "0", "9")
        | (data >= 0x80),
    )
    unigrams = _crc32(words, np.zeros(len(words.starts), np.uint32))
    # Seed each bigram's CRC with the CRC of its first word followed by a space.
    bigrams = _crc32(words, ~_update_crc(~np.roll(unigrams, 1), ord(" ")))
    bounds = words.bounds
    has_previous = np.ones(len(unigrams) + 1, bool)
    has_previous[bounds] = False
    return Runs(unigrams % n_buckets, bounds), Runs(bigrams % n_buckets, bounds).where(
        has_previous[:-1]
    )


def _crc32(words: Words, initial_crcs: np.ndarray) -> np.ndarray:
    """Compute ``zlib.crc32`` of every word, starting from its entry in ``initial_crcs``."""
    data = words.text.values
    lengths = words.ends - words.starts
    n_steps = np.where(lengths <= MAX_VECTORIZED_CRC_BYTES, lengths, 0).astype(np.uint8)
    order = np.argsort(n_steps, kind="stable")
    registers = ~initial_crcs[order]
    starts = words.starts[order]
    for step, n_done in enumerate(np.cumsum(np.bincount(n_steps))[:-1]):
        registers[n_done:] = _update_crc(
            registers[n_done:], data[step:].take(starts[n_done:])
        )
    checksums = np.empty_like(registers)
    checksums[order] = ~registers
    for i in np.flatnonzero(n_steps == 0):
        checksums[i] = zlib.crc32(
            data[words.starts[i] : words.ends[i]], initial_crcs[i]
        )
    return checksums


def _update_crc(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)
