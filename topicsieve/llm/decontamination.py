"""Detect benchmark contamination in training text with BM25 retrieval and n-gram verification.

Spark builds a BM25 index of the benchmark questions. Every passage of every document is run as a
query against it, retrieving all questions that score above the threshold rather than the top k.
Retrieval ignores word order, so each hit is then verified by the word-trigram overlap of the
question and the answer with the text around the passage. The corpus is never shuffled.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    pmod,
    regexp_extract_all,
    size,
    struct,
    to_json,
    xxhash64,
)

from topicsieve.llm.frames import (
    to_list_array,
    list_array_to_runs,
    prepare_join_side,
    map_text_chunks,
    store,
    sanitize_text,
)
from topicsieve.llm.wand import BlockMaxIndex
from topicsieve.llm.words import (
    Runs,
    Words,
    mark_run_starts,
    sizes_to_run_ids,
    concat_ranges,
    mask_to_offsets,
)
from topicsieve.sources.tables import create_local_dataframe

# Standard BM25 parameters: term-frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Questions are indexed in parts of at most this many words. Passages are twice as long and overlap
# by half, so a copied part is always fully contained in some passage.
QUESTION_PART_WORDS = 64

NGRAM_SIZE = 3
NGRAMS_PER_BATCH = 2**19

# A match with fewer shared trigrams could be a common phrase, unless it covers the whole item.
MIN_SHARED_NGRAMS = 6

# Maximum distance, in words, between the question and the start or end of the answer.
ANSWER_WINDOW_WORDS = 64

_LEAKS_SCHEMA = (
    "doc_id BIGINT, item_key BIGINT, bm25_share DOUBLE, question_overlap DOUBLE, "
    "answer_overlap DOUBLE, conclusive BOOLEAN, first_word BIGINT"
)


class _Wordings(NamedTuple):
    """Distinct trigrams of each question or answer. Texts under three words form a single n-gram."""

    n_words: np.ndarray
    widths: np.ndarray
    grams: Runs

    @classmethod
    def of(cls, words: Runs) -> "_Wordings":
        widths = words.sizes.clip(1, NGRAM_SIZE)
        groups = [np.flatnonzero(widths == width) for width in range(1, NGRAM_SIZE + 1)]
        ngrams = (
            words.take(group).grams(width).distinct()
            for width, group in enumerate(groups, 1)
        )
        order = np.argsort(np.concatenate(groups))
        return cls(words.sizes, widths, reduce(Runs.followed_by, ngrams).take(order))

    def n_shared(
        self,
        item_idx: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Count the n-grams of each ``item_idx[i]`` that occur in ``words[starts[i]:ends[i]]``."""
        counts = np.zeros(len(item_idx), np.int64)
        n_words = len(words)
        for width in np.unique(self.widths[item_idx]):
            hits = np.flatnonzero(self.widths[item_idx] == width)
            vocab = pd.Index(self.grams.take(np.unique(item_idx[hits])).values).unique()
            codes = vocab.get_indexer(
                Runs(words, np.array([0, n_words])).grams(width).values
            )
            positions = np.flatnonzero(codes >= 0)
            occurrences = np.append(
                np.sort(codes[positions] * n_words + positions), len(vocab) * n_words
            )
            batch_offsets = mask_to_offsets(
                mark_run_starts(
                    np.cumsum(self.n_words[item_idx[hits]]) // NGRAMS_PER_BATCH
                )
            )
            for batch in np.split(hits, batch_offsets[1:-1]):
                ngrams = self.grams.take(item_idx[batch])
                hit_idx = np.repeat(batch, ngrams.sizes)
                base = vocab.get_indexer(ngrams.values) * n_words
                first_pos = (
                    occurrences[np.searchsorted(occurrences, base + starts[hit_idx])]
                    - base
                )
                counts[batch] = Runs(
                    first_pos + width <= ends[hit_idx], ngrams.bounds
                ).sums()
        return counts


class _IndexShard(NamedTuple):
    """A shard of benchmark items, with a BM25 index of question parts and a part-to-item mapping."""

    index: BlockMaxIndex
    item_of: np.ndarray
    keys: np.ndarray
    questions: _Wordings
    answers: _Wordings


def to_completion_tasks(items: DataFrame) -> DataFrame:
    """Convert items (``item_id``, ``text``) to completion tasks, with the last fifth as the answer."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    n_question_words = size(words) - floor(size(words) / 5).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(words, 1, n_question_words), " ").alias("question"),
        array_join(F.slice(words, n_question_words + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_bm25_share: float = 0.5,
    min_overlap: float = 0.5,
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Return a row per document (``doc_id``, ``text``) and test item whose question it contains.

    Case and punctuation are ignored, and scripts without spaces are compared by character.
    Questions have no minimum length, and texts are never truncated. Null and empty texts or
    questions match nothing, and an empty table on either side gives no rows. Thresholds are
    inclusive. Items are deduplicated. Duplicate documents and null IDs are reported like any
    others, and extra columns are ignored.

    Args:
        items: ``item_id``, ``question`` and a nullable ``answer``.
        min_bm25_share: Minimum score to retrieve a question, as a fraction of its self-match score.
        min_overlap: Minimum fraction of matching trigrams to flag a question or answer as leaked.
        shard_words: Approximate maximum number of item words to broadcast at once. A larger
            benchmark is searched shard by shard, with the same statistics and the same results.

    Returns:
        ``doc_id``, ``item_id`` and, for the best passage (the first, on a tie), ``bm25_share``,
        ``question_overlap``, ``answer_overlap`` (0 without an answer), ``answer_leaked``, the
        offset of the passage's ``first_word``, and whether the match is ``conclusive``: it covers
        at least six trigrams or the whole item, which rules out common phrases.
    """
    if min_bm25_share <= 0:
        raise ValueError("min_bm25_share must be positive")
    items = items.select("item_id", "question", "answer").distinct()
    items = items.withColumn("item_key", xxhash64(to_json(struct(*items.columns))))
    hashed_items = store(_hash_items(items).where(size("question") > 0))
    n_words = hashed_items.agg(F.sum(size("question") + size("answer"))).first()[0] or 0
    n_shards = -(-n_words // shard_words)
    postings = store(build_bm25_postings(hashed_items))

    leak_dfs = [create_local_dataframe(docs.sparkSession, [], _LEAKS_SCHEMA)]
    for shard_id in range(n_shards):
        in_shard = pmod("item_key", lit(n_shards)) == shard_id
        if shard := _load_shard(
            hashed_items.where(in_shard), postings.where(in_shard), min_bm25_share
        ):
            leak_dfs.append(_search_shard(docs, shard, min_overlap))
    item_id_lookup = prepare_join_side(items.select("item_key", "item_id"))
    return (
        reduce(DataFrame.union, leak_dfs)
        .join(item_id_lookup, "item_key")
        .select(
            "doc_id",
            "item_id",
            "bm25_share",
            "question_overlap",
            "answer_overlap",
            (col("answer_overlap") >= min_overlap).alias("answer_leaked"),
            "first_word",
            "conclusive",
        )
    )


def build_bm25_postings(hashed_items: DataFrame) -> DataFrame:
    """Build postings (``item_key``, ``part_no``, ``term``, ``impact``); impacts sum to 1 per part."""
    n_parts = f"int(ceil(size(question) / {QUESTION_PART_WORDS}))"
    part_offsets = f"transform(sequence(0L, {n_parts}), no -> int(no * size(question) DIV {n_parts}))"
    parts = hashed_items.selectExpr(
        "item_key", "question", f"{part_offsets} AS cuts"
    ).selectExpr(
        "item_key",
        "posexplode(transform(slice(cuts, 2, size(cuts)), "
        "(cut, no) -> slice(question, cuts[no] + 1, cut - cuts[no]))) AS (part_no, words)",
    )
    n_entries, mean_length = parts.agg(count("*"), avg(size("words"))).first()
    term_freqs = store(
        parts.selectExpr(
            "item_key", "part_no", "size(words) AS length", "explode(words) AS term"
        )
        .groupBy("item_key", "part_no", "length", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freq = count("*")
    idf = log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    length_norm = K1 * (1 - B + B * col("length") / (mean_length or 1.0))
    weight = col("idf") * col("tf") * (K1 + 1) / (col("tf") + length_norm)
    impact = weight / F.sum(weight).over(Window.partitionBy("item_key", "part_no"))
    term_stats = term_freqs.join(store(term_freqs.groupBy("term").agg(idf)), "term")
    return term_stats.select("item_key", "part_no", "term", impact.alias("impact"))


def _hash_items(items: DataFrame) -> DataFrame:
    def hash_words(chunk: pa.RecordBatch) -> dict:
        question, answer = (
            Words.alphanumeric(chunk[name]).hashes() for name in ("text", "answer")
        )
        hash_columns = {
            "question": to_list_array(*question),
            "answer": to_list_array(*answer),
        }
        return {"item_key": chunk["item_key"], **hash_columns}

    texts = items.select(
        "item_key",
        col("question").alias("text"),
        sanitize_text("answer").alias("answer"),
    )
    schema = "item_key BIGINT, question ARRAY<BIGINT>, answer ARRAY<BIGINT>"
    return map_text_chunks(texts, hash_words, schema)


def _load_shard(
    hashed_items: DataFrame, postings: DataFrame, min_share: float
) -> _IndexShard | None:
    """Collect a shard to the driver and build its index. Return None if it has no items."""
    postings_pdf = postings.toArrow().to_pandas()
    items = hashed_items.toArrow().sort_by("item_key")
    if postings_pdf.empty:
        return None
    entries = postings_pdf.groupby(["item_key", "part_no"])
    keys = items["item_key"].to_numpy()
    index = BlockMaxIndex.of(
        entries.ngroup().to_numpy(),
        postings_pdf["term"].to_numpy(),
        postings_pdf["impact"].to_numpy(),
        min_share,
    )
    ngram_sets = (
        _Wordings.of(list_array_to_runs(items[name])) for name in ("question", "answer")
    )
    return _IndexShard(
        index, np.searchsorted(keys, entries["item_key"].first()), keys, *ngram_sets
    )


def _search_shard(docs: DataFrame, shard: _IndexShard, min_overlap: float) -> DataFrame:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return store(
        map_text_chunks(
            texts,
            lambda chunk: _find_chunk_leaks(chunk, broadcast_shard.value, min_overlap),
            _LEAKS_SCHEMA,
        )
    )


def _find_chunk_leaks(
    chunk: pa.RecordBatch, shard: _IndexShard, min_overlap: float
) -> dict:
    """Query each passage, verify the hits, and keep the best match per document and item."""
    index, entry_to_item, keys, questions, answers = shard
    words = Words.alphanumeric(chunk["text"]).hashes()
    passage_to_doc, starts, lengths = _split_into_passages(words)
    passage_idx, entry_idx, scores = index.search(
        sizes_to_run_ids(lengths), words.values[concat_ranges(starts, lengths)]
    )
    doc_idx = passage_to_doc[passage_idx]
    hit_starts = starts[passage_idx]
    item_idx = entry_to_item[entry_idx]

    margin = (
        questions.n_words[item_idx] + answers.n_words[item_idx] + ANSWER_WINDOW_WORDS
    )
    window_starts = np.maximum(hit_starts - margin, words.bounds[doc_idx])
    window_ends = np.minimum(
        hit_starts + 2 * QUESTION_PART_WORDS + margin, words.bounds[doc_idx + 1]
    )
    question_matches, answer_matches = (
        ngrams.n_shared(item_idx, words.values, window_starts, window_ends)
        for ngrams in (questions, answers)
    )
    n_question_ngrams = questions.grams.sizes[item_idx]
    n_answer_ngrams = answers.grams.sizes[item_idx]
    columns = {
        "text": doc_idx,
        "item_key": keys[item_idx],
        "question_overlap": question_matches / n_question_ngrams,
        "answer_overlap": answer_matches / np.maximum(n_answer_ngrams, 1),
        "bm25_share": scores.round(6),
        "first_word": hit_starts - words.bounds[doc_idx],
        "conclusive": question_matches + answer_matches
        >= np.minimum(n_question_ngrams + n_answer_ngrams, MIN_SHARED_NGRAMS),
    }
    sort_columns = ["question_overlap", "answer_overlap", "bm25_share", "first_word"]
    best_matches = (
        pd.DataFrame(columns)[question_matches >= min_overlap * n_question_ngrams]
        .sort_values(sort_columns, ascending=[False, False, False, True])
        .drop_duplicates(["text", "item_key"])
    )
    return {
        "doc_id": chunk["doc_id"].take(best_matches["text"].to_numpy()),
        **best_matches,
    }


def _split_into_passages(words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of overlapping passages over all words."""
    n_passages = np.maximum((words.sizes - 1) // QUESTION_PART_WORDS, 1)
    doc_idx = sizes_to_run_ids(n_passages)
    starts = words.bounds[doc_idx] + QUESTION_PART_WORDS * concat_ranges(0, n_passages)
    return (
        doc_idx,
        starts,
        np.minimum(words.bounds[doc_idx + 1] - starts, 2 * QUESTION_PART_WORDS),
    )
