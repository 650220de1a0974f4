"""Build the distinct shingle sets of a corpus and prune each to its shared shingles.

A shingle that occurs in only one set cannot contribute to an intersection, so only the number of
such shingles is needed. The remaining shingles are the set's *core*. Computing the cores shuffles
every shingle of every distinct set once, as a 64-bit hash packed into arrays; all later steps
process only the cores.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    min_by,
    struct,
    xxhash64,
)

from topicsieve.llm.frames import (
    to_list_array,
    flatten_list_array,
    prepare_join_side,
    map_text_chunks,
    pack_by_bucket,
    store,
)
from topicsieve.llm.words import Runs, Words, mark_run_starts, mix, mask_to_offsets
from topicsieve.operators.lookup import lookup, estimate_size

SHINGLES_PER_BUCKET = 2**21
MAX_HOT_SHINGLES = 2**21

_PRIME = 2**31 - 1
_CENSUS_COLUMNS = (
    "doc_id",
    "text_key",
    "n_shingles",
    "digest_a",
    "digest_b",
    "shingle",
    "n_sets",
)
_POSTINGS = "bucket INT, set_id ARRAY<BIGINT>, shingle ARRAY<BIGINT>"


@dataclass(frozen=True, eq=False)
class ShingleSets:
    """The deduplicated shingle sets of a corpus, each identified by its smallest ``doc_id``.

    Attributes:
        documents: ``doc_id``, ``n_shingles``, ``set_id`` and that set's ``n_docs``. Empty sets
            are not deduplicated.
        cores: ``set_id``, ``n_shingles``, ``n_docs`` and the ``core``, sorted rarest shingle first.
    """

    documents: DataFrame
    cores: DataFrame


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared_pct: int
) -> ShingleSets:
    """Build the shingle sets of ``docs``, keeping cores that cover at least ``min_shared_pct`` of their set."""
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_key"), "text"
    )
    chunk_stats = store(_compute_chunk_stats(texts, shingle_words))
    digest_cols = ["n_shingles", "digest_a", "digest_b"]
    row_digests = chunk_stats.select(
        inline(arrays_zip("doc_id", "text_key", *digest_cols))
    )
    documents = (
        row_digests.groupBy("doc_id")
        .agg(F.min(struct("text_key", *digest_cols)).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    sets = store(
        documents.where("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(
            F.min("doc_id").alias("set_id"),
            min_by("text_key", "doc_id").alias("set_text_key"),
            count("*").alias("n_docs"),
        )
    )
    join_keys = ["doc_id", "text_key"]
    canonical_keys = sets.select("set_id", "set_text_key").toDF(*join_keys)
    redundant_keys = (
        row_digests.select(*join_keys)
        .distinct()
        .join(canonical_keys, join_keys, "left_anti")
    )
    canonical_texts = texts.join(
        prepare_join_side(redundant_keys), join_keys, "left_anti"
    )

    n_shingles = row_digests.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_shingles // (n_partitions * SHINGLES_PER_BUCKET) + 1)
    hot = _find_hot_shingles(chunk_stats, n_shingles)
    shared_postings = _build_shared_postings(
        canonical_texts, shingle_words, hot, n_buckets, n_partitions
    )
    duplicate_sets = estimate_size(sets.where("n_docs > 1").drop("set_text_key"))
    doc_sets = lookup(
        documents.drop("text_key"), duplicate_sets, digest_cols
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(set_id, doc_id) AS set_id",
        "coalesce(n_docs, 1) n_docs",
    )
    return ShingleSets(
        doc_sets, store(_build_cores(shared_postings, sets, n_buckets, min_shared_pct))
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Runs:
    return Words.between_spaces(texts).hashes().grams(shingle_words).distinct()


def _compute_chunk_stats(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row of arrays per chunk: set sizes, set digests and repeated shingle counts."""

    def summarize_chunk(chunk: pa.RecordBatch) -> dict:
        sets = _hash_shingles(chunk["text"], shingle_words)
        shingles, n_sets = np.unique(sets.values, return_counts=True)
        columns = {
            "doc_id": chunk["doc_id"],
            "text_key": chunk["text_key"],
            "n_shingles": sets.sizes,
            "digest_a": sets.sums(),
            "digest_b": Runs(mix(sets.values), sets.bounds).sums(),
            "shingle": shingles[n_sets > 1],
            "n_sets": n_sets[n_sets > 1],
        }
        return {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }

    return map_text_chunks(
        texts,
        summarize_chunk,
        ", ".join(f"{name} ARRAY<BIGINT>" for name in _CENSUS_COLUMNS),
    )


def _find_hot_shingles(chunk_stats: DataFrame, n_shingles: int) -> pd.Series:
    """Return the counts of shingles frequent enough to skew a bucket.

    Each accounts for at least ``1 / MAX_HOT_SHINGLES`` of all occurrences, so the result has at
    most ``MAX_HOT_SHINGLES`` entries.
    """
    hot = (
        chunk_stats.select(inline(arrays_zip("shingle", "n_sets")))
        .groupBy("shingle")
        .agg(F.sum("n_sets").alias("n_sets"))
        .where(col("n_sets") >= n_shingles / MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(hot["n_sets"].to_numpy(), hot["shingle"].to_numpy())


def _build_shared_postings(
    texts: DataFrame,
    shingle_words: int,
    hot: pd.Series,
    n_buckets: int,
    n_partitions: int,
) -> DataFrame:
    """Return the postings of shingles that occur in multiple sets, bucketed by ``set_id``.

    Postings are first bucketed by shingle for counting. Hot shingles already have a known count,
    so they are salted across all buckets to avoid skew.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot)

    def emit_postings(chunk: pa.RecordBatch) -> dict:
        set_ids, first_rows = np.unique(chunk["doc_id"].to_numpy(), return_index=True)
        sets = _hash_shingles(chunk["text"].take(first_rows), shingle_words)
        set_id = np.repeat(set_ids, sets.sizes)
        shingle = sets.values
        salt = np.where(hot_broadcast.value.index.get_indexer(shingle) >= 0, set_id, 0)
        return pack_by_bucket(
            _hash_bucket(shingle ^ salt, n_buckets), set_id=set_id, shingle=shingle
        )

    def count_shared_shingles(bucket: pa.Table) -> pa.Table:
        set_id = flatten_list_array(bucket["set_id"])
        shingle = flatten_list_array(bucket["shingle"])
        codes, unique_shingles = pd.factorize(shingle)
        counts = np.bincount(codes)
        hot_idx = hot_broadcast.value.index.get_indexer(unique_shingles)
        counts[hot_idx >= 0] = hot_broadcast.value.to_numpy()[hot_idx[hot_idx >= 0]]
        shared_idx = np.flatnonzero(counts[codes] > 1)
        columns = {
            "set_id": set_id[shared_idx],
            "shingle": shingle[shared_idx],
            "n_sets": counts[codes[shared_idx]],
        }
        return pa.table(
            pack_by_bucket(_hash_bucket(set_id[shared_idx], n_buckets), **columns)
        )

    postings = map_text_chunks(texts.select("doc_id", "text"), emit_postings, _POSTINGS)
    buckets = postings.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        count_shared_shingles, f"{_POSTINGS}, n_sets ARRAY<BIGINT>"
    )


def _build_cores(
    shared_postings: DataFrame, sets: DataFrame, n_buckets: int, min_shared_pct: int
) -> DataFrame:
    def build_bucket_cores(postings: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        set_idx = pd.Index(bucket_sets["set_id"].to_numpy()).get_indexer(
            flatten_list_array(postings["set_id"])
        )
        min_shared_scaled = min_shared_pct * bucket_sets["n_shingles"].to_numpy()
        keep = (
            100 * np.bincount(set_idx, minlength=len(bucket_sets)) >= min_shared_scaled
        )[set_idx]
        shingle = flatten_list_array(postings["shingle"])[keep]
        n_sets = flatten_list_array(postings["n_sets"])[keep]
        set_idx = set_idx[keep]
        order = np.lexsort((shingle, n_sets, set_idx))
        # Deduplicate postings: a row duplicated across chunks emits its shingles more than once.
        order = order[mark_run_starts(set_idx[order]) | mark_run_starts(shingle[order])]
        bounds = mask_to_offsets(mark_run_starts(set_idx[order]))
        return (
            bucket_sets.take(set_idx[order[bounds[:-1]]])
            .drop_columns("bucket")
            .append_column("core", to_list_array(shingle[order], bounds))
        )

    bucket = _hash_bucket(col("set_id"), n_buckets).cast("int").alias("bucket")
    bucketed_sets = sets.select(bucket, "set_id", "n_shingles", "n_docs")
    schema = "set_id BIGINT, n_shingles BIGINT, n_docs BIGINT, core ARRAY<BIGINT>"
    buckets = shared_postings.groupBy("bucket").cogroup(bucketed_sets.groupBy("bucket"))
    return buckets.applyInArrow(build_bucket_cores, schema)


def _hash_bucket(keys: np.ndarray | Column, n_buckets: int) -> np.ndarray | Column:
    """Hash keys to buckets without overflow. NumPy and Spark agree, including on negative keys."""
    return (keys % _PRIME + _PRIME) * 742_938_285 % _PRIME % n_buckets
