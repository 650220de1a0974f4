"""Toxicity scoring by compression distance, using two Zstandard dictionaries.

One dictionary is trained on toxic documents and one on non-toxic documents. Each window of a text
is compressed with both, and is flagged if the toxic dictionary saves at least a calibrated number
of extra bytes. The fraction of flagged windows, in the whole text or in its densest passage, is
then mapped to a calibrated probability.

Toxic documents consist mostly of ordinary words, so dictionaries trained on raw text differ far
more by chance than by toxicity. Two steps remove that noise. First, text is encoded as eight-byte
hashes of its *terms* (words and their stems), so that only whole terms match. Second, each
dictionary is trained only on the discriminative terms of its documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

from topicsieve.llm.dictionaries import train_dictionary
from topicsieve.llm.frames import (
    to_list_array,
    matrix_to_list_array,
    bounded_sample,
    flatten_list_array,
    prepare_join_side,
    map_text_chunks,
    store,
)
from topicsieve.llm.labels import normalize_binary_labels
from topicsieve.llm.words import (
    Runs,
    Words,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)

STEM_BYTES = (4, 6)
WINDOW_TERMS = 64
MIN_DICTIONARY_BYTES = 2**16
SEGMENT_BYTES = 32
COMPRESSION_LEVEL = 3

# Jaccard threshold for near-duplicates, whose shared words would otherwise look typical of a class.
NEAR_DUPLICATE_SIMILARITY = 0.5

# Number of consecutive windows in a passage (about 200 words).
PASSAGE_WINDOWS = 8

# Candidate thresholds for calibration, in bytes saved per window.
SAVING_THRESHOLDS = np.arange(1, 17)

# A discriminative term is at least this many times as frequent in its class as in the other, with
# a G statistic that is exceeded by chance about once in 100,000 terms.
MIN_RATE_RATIO = 10.0
MIN_G_STATISTIC = 20.0

# Zero padding at both ends of each window. Zstandard stores barely compressible input raw, which
# would hide a small saving, and it does not search for matches in the last bytes.
_PADDING_TERMS = 8


class CompressionDictionaries(NamedTuple):
    """The trained Zstandard dictionaries for non-toxic and toxic text."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> Runs:
        """Return the extra bytes saved by the toxic dictionary for each window of each text."""
        terms = _encode_terms(Words.alphanumeric(texts))
        bounds = sizes_to_offsets(-(-terms.sizes // WINDOW_TERMS))
        codes = np.zeros(bounds[-1] * WINDOW_TERMS, np.int64)
        codes[concat_ranges(bounds[:-1] * WINDOW_TERMS, terms.sizes)] = terms.values
        windows = np.pad(
            codes.reshape(-1, WINDOW_TERMS), ((0, 0), (_PADDING_TERMS,) * 2)
        )
        ordinary_sizes, toxic_sizes = (
            _compressed_lengths(windows, dictionary) for dictionary in self
        )
        return Runs(ordinary_sizes - toxic_sizes, bounds)


class ToxicityModel(NamedTuple):
    """The dictionaries, the threshold for flagging a window, and the Platt scaling parameters."""

    dictionaries: CompressionDictionaries
    min_saving: int
    slope: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents (``doc_id``, ``text``), sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``, parsed by :func:`normalize_binary_labels`.
    Near-duplicates count once. Thresholds are calibrated on a held-out third of the documents,
    using dictionaries trained on the rest; the final dictionaries use all of them. Unless both
    classes have examples, every text gets the same score.
    """
    sampled_labels = prepare_join_side(
        bounded_sample(normalize_binary_labels(labels), "doc_id", max_labelled)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", "text")
    )
    examples = store(deduplicate_examples(sample))
    is_holdout = pmod("key", lit(3)) == 0
    calibration_dictionaries = _train_dictionaries(examples.where(~is_holdout))

    def compute_evidence(chunk: pa.RecordBatch) -> dict:
        savings = calibration_dictionaries.savings(chunk["text"])
        evidence = [_evidence(savings, threshold) for threshold in SAVING_THRESHOLDS]
        return {
            "label": chunk["label"],
            "evidence": matrix_to_list_array(np.column_stack(evidence)),
        }

    holdout = examples.where(is_holdout).select("label", "text")
    evidence_table = map_text_chunks(
        holdout, compute_evidence, "label INT, evidence ARRAY<DOUBLE>"
    ).toArrow()
    evidence = flatten_list_array(evidence_table["evidence"]).reshape(
        -1, len(SAVING_THRESHOLDS)
    )
    fits = [
        _fit_platt_scaling(column, evidence_table["label"].to_numpy())
        for column in evidence.T
    ]
    best_idx = int(np.argmin([round(loss, 6) for loss, _, _ in fits]))
    return ToxicityModel(
        _train_dictionaries(examples),
        int(SAVING_THRESHOLDS[best_idx]),
        *fits[best_idx][1:],
    )


def score_toxicity(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """Score ``text`` and return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``n_flagged``.

    Produces one row per input row, including duplicates and null ids; empty input gives empty
    output. Texts are never truncated. A null or empty text has no windows and scores the same as
    any unflagged text. A toxic passage is not diluted by the length of the surrounding text.
    Identical texts get identical scores, and other columns are ignored.
    """

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        savings = model.dictionaries.savings(chunk["text"])
        evidence = _evidence(savings, model.min_saving)
        return {
            "doc_id": chunk["doc_id"],
            "score": _sigmoid(model.slope * evidence + model.intercept),
            "n_windows": savings.sizes,
            "n_flagged": _count_flagged_windows(savings, model.min_saving),
        }

    schema = "doc_id BIGINT, score DOUBLE, n_windows BIGINT, n_flagged BIGINT"
    return map_text_chunks(
        docs.select(col("doc_id").cast("bigint"), "text"), score_chunk, schema
    )


def _encode_terms(words: Words) -> Runs:
    """Hash each word and its prefix stems, skipping stem lengths that exceed the word."""
    word_hashes = words.hashes()
    lengths = words.ends - words.starts
    prefixes = [
        words._replace(ends=np.minimum(words.ends, words.starts + n))
        for n in STEM_BYTES
    ]
    codes = np.column_stack(
        [*(~stems.hashes().values for stems in prefixes), word_hashes.values]
    )
    is_valid = lengths[:, None] >= [*STEM_BYTES, 0]
    return Runs(codes.ravel(), word_hashes.bounds * codes.shape[1]).where(
        is_valid.ravel()
    )


def deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop exact duplicates and most near-duplicates per label, and add the text hash as ``key``.

    Near-duplicates usually share a MinHash (their smallest shingle hash). Each text is compared
    with the lexicographically first text in its MinHash group and dropped only if they are
    similar. Group sizes are bounded by the sample size.
    """

    def hash_shingles(texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = Words.alphanumeric(texts).hashes().grams(5).distinct()
        return np.split(shingle_sets.values, shingle_sets.bounds[1:-1])

    def compute_minhash(chunk: pa.RecordBatch) -> dict:
        minhashes = np.array(
            [shingles[:1].sum() for shingles in hash_shingles(chunk["text"])]
        )
        return {"label": chunk["label"], "least": minhashes, "text": chunk["text"]}

    def drop_near_duplicates(chunk: pa.RecordBatch) -> dict:
        keep_mask = np.array(chunk["first"].is_null())
        candidates = chunk.filter(~keep_mask)
        pairs = (
            zip(hash_shingles(candidates["text"]), hash_shingles(candidates["first"]))
            if len(candidates)
            else []
        )
        for row, (shingles, reference) in zip(np.flatnonzero(~keep_mask), pairs):
            n_shared = len(np.intersect1d(shingles, reference, assume_unique=True))
            keep_mask[row] = n_shared < NEAR_DUPLICATE_SIMILARITY * (
                len(shingles) + len(reference) - n_shared
            )
        return {name: chunk[name].filter(keep_mask) for name in ("label", "text")}

    minhashed = map_text_chunks(
        sample, compute_minhash, "label INT, least BIGINT, text STRING"
    )
    first_text = expr(
        "nullif(first(text) OVER (PARTITION BY label, least ORDER BY text), text)"
    )
    grouped = (
        minhashed.repartition("label", "least")
        .distinct()
        .withColumn("first", first_text)
    )
    deduplicated = map_text_chunks(
        grouped, drop_near_duplicates, "label INT, text STRING"
    )
    return deduplicated.withColumn("key", xxhash64("text"))


def _train_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    dictionaries = []
    for label, vocabulary in enumerate(
        _select_discriminative_terms(_encode_examples(examples))
    ):
        encoded = _encode_examples(examples.where(col("label") == label), vocabulary)
        term_arrays = encoded.toArrow().sort_by("key")["terms"].to_numpy()
        samples = [terms.tobytes() for terms in term_arrays if len(terms)]
        n_bytes = max(MIN_DICTIONARY_BYTES, 2 * vocabulary.nbytes)
        trained = train_dictionary(samples, n_bytes, SEGMENT_BYTES) or b""
        dictionaries.append(
            trained + _find_missing_terms(vocabulary, trained).tobytes()
        )
    return CompressionDictionaries(*dictionaries)


def _encode_examples(
    examples: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Replace each text with its distinct ``terms``, restricted to ``vocabulary`` if given."""

    def extract_terms(chunk: pa.RecordBatch) -> dict:
        terms = _encode_terms(Words.alphanumeric(chunk["text"])).distinct()
        if vocabulary is not None:
            terms = terms.where(
                np.asarray(pc.is_in(terms.values, pa.array(vocabulary)))
            )
        return {
            "label": chunk["label"],
            "key": chunk["key"],
            "terms": to_list_array(*terms),
        }

    return map_text_chunks(
        examples, extract_terms, "label INT, key BIGINT, terms ARRAY<BIGINT>"
    )


def _find_missing_terms(terms: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Return the terms absent from a dictionary. Training selects segments and can miss some."""
    sliding_codes = np.ndarray(
        max(len(dictionary) - 7, 0), np.int64, dictionary, strides=(1,)
    )
    return np.setdiff1d(terms, sliding_codes)


def _select_discriminative_terms(encoded: DataFrame) -> list[np.ndarray]:
    """Return all discriminative terms of the non-toxic class and of the toxic class.

    The shorter list is padded with its class's next highest-ranked terms, where available.
    """
    doc_freqs = store(
        encoded.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum(1 - col("label")).alias("ordinary"), F.sum("label").alias("toxic"))
    )
    totals = doc_freqs.agg(
        *(F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    ).first()
    if not all(totals):
        return [np.zeros(0, np.int64)] * 2

    def g_component(name: str) -> Column:
        expected = expr("ordinary + toxic") * (totals[name] / sum(totals))
        return coalesce(2 * col(name) * log(col(name) / expected), lit(0.0))

    def find_candidates(target: str, other: str) -> DataFrame:
        is_overrepresented = (
            col(target) / totals[target] >= MIN_RATE_RATIO * col(other) / totals[other]
        )
        return doc_freqs.where(is_overrepresented).select(
            "term", (g_component(target) + g_component(other)).alias("g")
        )

    candidates_by_class = find_candidates("ordinary", "toxic"), find_candidates(
        "toxic", "ordinary"
    )
    n_terms = max(
        df.where(col("g") >= MIN_G_STATISTIC).count() for df in candidates_by_class
    )
    ranked = (
        df.orderBy(desc("g"), "term").limit(n_terms) for df in candidates_by_class
    )
    return [df.toArrow()["term"].to_numpy() for df in ranked]


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Return the compressed size of each window in bytes.

    The dictionary is loaded as raw content because its entropy tables would bias every size. The
    search tables scale with the dictionary and keep several positions per hash. The compression
    level's default tables keep only one, and so lose terms to collisions.
    """
    size_log = max(len(dictionary), 2**10).bit_length()
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=4,
        min_match=6,
        window_log=size_log,
        chain_log=size_log,
        hash_log=size_log + 1,
    )
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _count_flagged_windows(savings: Runs, min_saving: int) -> np.ndarray:
    return Runs(savings.values >= min_saving, savings.bounds).sums()


def _max_flags_per_passage(savings: Runs, min_saving: int) -> np.ndarray:
    """Return the maximum number of flagged windows in any passage of each text."""
    prefix_sums = sizes_to_offsets(savings.values >= min_saving)
    text_idx = sizes_to_run_ids(savings.sizes)
    ends = np.minimum(
        np.arange(len(text_idx)) + PASSAGE_WINDOWS, savings.bounds[text_idx + 1]
    )
    max_flags = np.zeros(len(savings.sizes), np.int64)
    np.maximum.at(max_flags, text_idx, prefix_sums[ends] - prefix_sums[:-1])
    return max_flags


def _evidence(savings: Runs, min_saving: int) -> np.ndarray:
    """Return the square root of each text's flag rate, or of its densest passage's if higher.

    The square root gives the first few flags the most weight.
    """
    overall_rate = _count_flagged_windows(savings, min_saving) / (savings.sizes + 1)
    peak_rate = _max_flags_per_passage(savings, min_saving) / (PASSAGE_WINDOWS + 1)
    return np.sqrt(np.maximum(overall_rate, peak_rate))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling and return (loss, slope, intercept). Smoothing keeps the slope finite."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features, weights = np.column_stack([evidence, np.ones(len(labels))]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0, features @ coefs) - targets * (features @ coefs))
        )

    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if log_loss(new_weights) > log_loss(weights) - 1e-9:
            return log_loss(weights), float(weights[0]), float(weights[1])
        weights = new_weights
