"""Token alignment between two vocabularies, for cross-tokenizer model distillation.

Both tokenizations cover the same bytes, so alignment is a two-pointer merge of sorted token end
offsets. The merge is vectorized across a batch: one state array holds every document's two
pointers, each step emits one link per document and advances the side that ends first, and finished
documents are dropped from the state. No text is shuffled.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from topicsieve.llm.frames import (
    to_list_array,
    list_array_to_runs,
    map_text_chunks,
    store,
)
from topicsieve.llm.vocabularies import VocabularyPair
from topicsieve.llm.words import (
    Runs,
    sizes_to_offsets,
    mark_run_starts,
    sizes_to_run_ids,
    concat_ranges,
    mask_to_offsets,
)
from topicsieve.operators.lookup import lookup, estimate_size

# Longer documents are split across several lanes of the state array to avoid stragglers.
LANE_TOKENS = 512

# Bits per token id when a pair of ids is packed into one integer.
ID_BITS = 20

_ALIGNMENTS = (
    "doc_id BIGINT, a_ids ARRAY<INT>, b_ids ARRAY<INT>, "
    "link_a ARRAY<INT>, link_b ARRAY<INT>, is_cut ARRAY<BOOLEAN>"
)
_SUMMARIES = (
    "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, "
    "groups_sha256 STRING, pair ARRAY<BIGINT>, n_linked ARRAY<INT>"
)


def align_tokens(docs: DataFrame, vocabularies: VocabularyPair) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) with both vocabularies and link overlapping tokens.

    Produces one row per input row, including duplicates and null ids; empty input gives empty
    output. Texts are never truncated. A null or empty text, or one that either vocabulary cannot
    encode, yields empty arrays. When two tokens end at the same byte, both pointers advance. Other
    columns are ignored.

    Returns:
        ``doc_id``, ``a_ids`` and ``b_ids``, plus three arrays with one element per link, in text
        order: the token positions ``link_a`` and ``link_b``, and ``is_cut``, which is true when
        both tokens end at the same byte and therefore close a group.
    """
    vocabularies_bc = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align_chunk(chunk: pa.RecordBatch) -> dict:
        (a, a_bytes), (b, b_bytes) = vocabularies_bc.value.encode(chunk["text"])
        link_a, link_b, is_cut = merge_token_offsets(
            np.cumsum(a_bytes), np.cumsum(b_bytes), a.bounds
        )
        bounds = np.searchsorted(link_a, a.bounds)
        columns = {"doc_id": chunk["doc_id"], "is_cut": to_list_array(is_cut, bounds)}
        for side, ids, links in (("a", a, link_a), ("b", b, link_b)):
            positions = links - np.repeat(
                ids.bounds[:-1].astype(np.int32), np.diff(bounds)
            )
            columns |= {
                f"{side}_ids": to_list_array(*ids),
                f"link_{side}": to_list_array(positions, bounds),
            }
        return columns

    return map_text_chunks(
        docs.select(col("doc_id").cast("bigint"), "text"), align_chunk, _ALIGNMENTS
    )


def merge_token_offsets(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A token index, B token index and cut flag of each link in a batch, in text order.

    End offsets are in bytes, relative to the whole batch. ``a_bounds`` holds the document
    boundaries as A token indices.
    """
    n_lanes = -(-np.diff(a_bounds) // LANE_TOKENS)
    a_starts = np.repeat(a_bounds[:-1], n_lanes) + LANE_TOKENS * concat_ranges(
        0, n_lanes
    )
    b_starts = np.searchsorted(b_ends, np.append(0, a_ends)[a_starts], side="right")
    a_stops = np.append(a_starts, len(a_ends))[1:]
    state = np.stack([np.arange(len(a_starts)), a_starts, b_starts, a_stops])
    steps = []
    n_links = np.zeros(len(a_starts), np.int64)
    while state.size:
        lane, a, b, stop = state
        end_diff = a_ends[a] - b_ends[b]
        steps.append((lane, a.astype(np.int32), b.astype(np.int32), end_diff == 0))
        a += end_diff <= 0
        b += end_diff >= 0
        if (finished := a == stop).any():
            n_links[lane[finished]] = len(steps)
            state = state.compress(~finished, axis=1)

    bounds = sizes_to_offsets(n_links)
    columns = tuple(np.empty(bounds[-1], dtype) for dtype in (np.int32, np.int32, bool))
    for step_idx, (lane, *emitted) in enumerate(steps):
        positions = bounds[lane] + step_idx
        for column, values in zip(columns, emitted):
            column[positions] = values
    return columns


def count_linked_pairs(alignments: DataFrame) -> DataFrame:
    """Build the vocabulary mapping table from the output of :func:`align_tokens`.

    Returns:
        ``a_id``, ``b_id``, ``n_docs`` (the number of rows in which the pair is linked) and
        ``is_best`` (whether that is the highest count for the ``a_id``, including ties).
    """
    pair_counts = _count_pairs(alignments.mapInArrow(_summarize_alignments, _SUMMARIES))
    return pair_counts.selectExpr(
        "a_id", f"pair % {2**ID_BITS} AS b_id", "n_docs", "is_best"
    )


def describe_alignments(alignments: DataFrame) -> DataFrame:
    """Compute per-row :func:`align_tokens` metrics against the global :func:`count_linked_pairs`.

    Returns:
        ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are their A
        token's best match), ``count_sum`` (pair counts summed over all links) and ``groups_sha256``
        (the digest of the groups' ids serialized as ``a1,a2|b1;a3|b2,b3``). Rows without tokens
        have zero counts and an empty digest.
    """
    summaries = alignments.mapInArrow(_summarize_alignments, _SUMMARIES)
    summaries = store(summaries.withColumn("row_no", monotonically_increasing_id()))
    pair_counts = estimate_size(store(_count_pairs(summaries).drop("a_id")))
    pairs = summaries.select(
        "row_no", "n_linked", posexplode("pair").alias("place", "pair")
    )
    row_totals = (
        lookup(
            pairs.selectExpr("row_no", "pair", "n_linked[place] AS n"),
            pair_counts,
            ["pair"],
        )
        .groupBy("row_no")
        .agg(
            expr("sum(if(is_best, n, 0)) AS n_best"),
            expr("sum(n * n_docs) AS count_sum"),
        )
    )
    return (
        summaries.join(row_totals, "row_no", "left")
        .fillna(0, ["n_best", "count_sum"])
        .select(
            *"doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
        )
    )


def _count_pairs(summaries: DataFrame) -> DataFrame:
    """Count documents per token pair and flag the most frequent pairs of each A token.

    An A token has at most one row per B token, so window partitions are bounded.
    """
    return (
        summaries.select(explode("pair").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("n_docs"))
        .withColumn("a_id", shiftright("pair", ID_BITS))
        .withColumn("is_best", expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)"))
    )


def _summarize_alignments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each alignment's sizes, digest, and distinct id pairs with their link counts."""
    for batch in batches:
        a, b, link_a, link_b, is_cut = (
            list_array_to_runs(batch[name])
            for name in ("a_ids", "b_ids", "link_a", "link_b", "is_cut")
        )
        row_idx = sizes_to_run_ids(is_cut.sizes)
        a_idx = a.bounds[row_idx] + link_a.values
        b_idx = b.bounds[row_idx] + link_b.values
        keys = np.sort(
            (row_idx << ID_BITS | a.values[a_idx]) << ID_BITS | b.values[b_idx]
        )
        key_offsets = mask_to_offsets(mark_run_starts(keys))
        keys = keys[key_offsets[:-1]]
        bounds = np.searchsorted(keys, np.arange(len(batch) + 1) << 2 * ID_BITS)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": a.sizes,
                "n_b": b.sizes,
                "n_groups": is_cut.sums(),
                "n_links": is_cut.sizes,
                "groups_sha256": _compute_digests(
                    a, b, a_idx[is_cut.values] + 1, b_idx[is_cut.values] + 1
                ),
                "pair": to_list_array(keys & (1 << 2 * ID_BITS) - 1, bounds),
                "n_linked": to_list_array(
                    np.diff(key_offsets).astype(np.int32), bounds
                ),
            }
        )


def _compute_digests(
    a: Runs, b: Runs, a_cuts: np.ndarray, b_cuts: np.ndarray
) -> pa.Array:
    """Serialize and hash each document's groups. The cuts are exclusive group end indices."""
    sizes = np.diff(np.column_stack([a_cuts, b_cuts]), axis=0, prepend=0).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_cuts)), sizes)
    ids = np.empty(len(is_b), np.int32)
    separators = np.full(len(is_b), ord(","), np.uint8)
    ids[~is_b], ids[is_b] = a.values, b.values
    separators[np.cumsum(sizes) - 1] = np.tile(list(b"|;"), len(a_cuts))
    # Format each id with a trailing space, then overwrite the space with its separator.
    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", " "
    ).take(ids)
    offsets = np.frombuffer(id_strings.buffers()[1], np.int32, len(ids) + 1)
    text = np.frombuffer(id_strings.buffers()[2], np.uint8, offsets[-1]).copy()
    text[offsets[1:] - 1] = separators
    bounds = offsets[a.bounds + b.bounds].tolist()
    digests = [
        hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(digests, pa.string())
