"""Substring deduplication using relative Lempel-Ziv parsing.

Documents are split into *blocks*, and every block can be a reference for the text that follows it.
Parsing all pairs of blocks would be quadratic and would rarely find a match, so this takes two
stages:

1. An index of all word windows gives, for each block, a minimal set of *candidate spans*
   (``stretches``) that cover its previously seen text, each with a reference block. No other
   reference could extend that coverage.
2. Candidate spans are shuffled to their references. Each reference is indexed once, and its
   candidates are greedily factorized against it (Kuruppu, Puglisi and Zobel, 2010). Factors at
   least one window long are the duplicate spans.

Each word of a block is in at most two candidate spans, so the work is linear in the corpus size
even when every sentence of a block comes from a different source.

Each occurrence of a window links only to the previous one, first within a chunk and then across
chunks. Even a passage repeated in a third of the corpus therefore causes neither a hot key nor a
quadratic number of pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    octet_length,
    struct,
)

from topicsieve.llm.frames import (
    to_list_array,
    list_array_to_runs,
    flatten_list_array,
    prepare_join_side,
    map_text_chunks,
    deduplicate_by_id,
    pack_by_bucket,
    store,
)
from topicsieve.llm.words import (
    Runs,
    Words,
    sizes_to_offsets,
    mark_run_starts,
    mix,
    sizes_to_run_ids,
    concat_ranges,
)

# Number of windows that start in each block. Blocks overlap so every window fits entirely in one.
# A window's offset within its block must fit in one byte.
BLOCK_WINDOWS = 256

TEXT_BYTES_PER_BUCKET = 2**23
STEP_BYTES = 2**25

_BLOCK = ["doc_id", "block_no"]
_REFERENCE = ["reference_id", "reference_no"]
_PLACE = [*_BLOCK, "offset"]
_STRETCH = [*_PLACE, "n_windows", *_REFERENCE]
_STRETCHES = (
    "doc_id BIGINT, block_no INT, offset TINYINT, n_windows SMALLINT, "
    "reference_id BIGINT, reference_no INT"
)
_PACKED = "bucket INT, doc_id ARRAY<BIGINT>, block_no ARRAY<INT>, offset ARRAY<TINYINT>"
_PACKED_STRETCHES = f"{_PACKED}, n_windows ARRAY<SMALLINT>, reference_id ARRAY<BIGINT>, reference_no ARRAY<INT>"
_POSTINGS = f"{_PACKED}, window ARRAY<BIGINT>, stretches ARRAY<STRUCT<{_STRETCHES}>>"


class _Blocks(NamedTuple):
    """The blocks in a chunk of texts. Word indices are relative to the start of the chunk."""

    text_no: np.ndarray
    block_no: np.ndarray
    first_word: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray, window_size: int) -> "_Blocks":
        n_windows = np.maximum(np.diff(bounds) - window_size + 1, 0)
        n_blocks = -(-n_windows // BLOCK_WINDOWS)
        text_no = sizes_to_run_ids(n_blocks)
        block_no = concat_ranges(0, n_blocks)
        block_offsets = block_no * BLOCK_WINDOWS
        sizes = np.minimum(n_windows[text_no] - block_offsets, BLOCK_WINDOWS)
        return cls(
            text_no, block_no.astype(np.int32), bounds[text_no] + block_offsets, sizes
        )


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove previously seen passages from each document (``doc_id``, ``text``).

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier in
    the input, either in a document with a smaller id or earlier in the same document. Among
    identical texts, the one with the smallest id is therefore kept. Words are split on ASCII
    whitespace and compared by 64-bit hash, without normalization. Texts are never truncated, and a
    null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the text
    with the smallest hash. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the removed spans as
        word indices in ``span_starts`` (inclusive) and ``span_ends`` (exclusive). Whitespace that
        follows a removed word is also removed; all other whitespace is preserved.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    factors = _find_long_factors(
        texts, store(_find_reference_spans(texts, min_words)), min_words
    )
    spans = (
        factors.groupBy("doc_id")
        .agg(collect_set(struct("first_word", "end_word")).alias("spans"))
        .select("doc_id", "spans.first_word", "spans.end_word")
    )
    schema = (
        "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
        "span_starts ARRAY<BIGINT>, span_ends ARRAY<BIGINT>"
    )
    return map_text_chunks(
        texts.join(prepare_join_side(spans), "doc_id", "left"), _remove_spans, schema
    )


def factorize(
    texts: Runs,
    references: Runs,
    is_own: np.ndarray,
    min_words: int,
    against: np.ndarray | None = None,
    skipped: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse each text against its reference and return each long factor's text index, start and end.

    A factor starts at a window found in the reference's index and extends while the words match.
    A greedy factor can end inside a match from elsewhere in the reference, so the windows that
    cross its end are checked and parsing resumes at the last indexed one. Words not covered by any
    indexed window are literals. Parsing is vectorized across all texts.

    Args:
        texts: Word hashes. Every text and every reference must have at least ``min_words`` words.
        is_own: Mask of texts that are part of their own reference, and so may only match an earlier
            position.
        against: Index of each text's reference. Defaults to the text's own index.
        skipped: Word offset of each text within its reference, for texts marked in ``is_own``.
    """
    ref_indices = np.arange(len(references.sizes))
    against = ref_indices if against is None else against
    text_idx, positions, hashes = _hash_windows(texts, min_words, against)
    _, ref_positions, ref_hashes = _hash_windows(references, min_words, ref_indices)
    ref_starts = references.bounds[against]
    ref_ends = references.bounds[against + 1]
    is_first = ~pd.Index(ref_hashes).duplicated()
    match_idx = pd.Index(ref_hashes[is_first]).get_indexer(hashes)
    match_positions = ref_positions[is_first][match_idx]
    is_earlier = (
        match_positions - ref_starts[text_idx]
        < positions - (texts.bounds[:-1] - skipped)[text_idx]
    )
    is_valid = (match_idx >= 0) & (is_earlier | ~is_own[text_idx])
    text_idx = text_idx[is_valid]
    positions = positions[is_valid]
    match_positions = match_positions[is_valid]

    factors = [np.zeros((3, 0), np.int64)]
    seeds = np.flatnonzero(mark_run_starts(text_idx))
    while len(seeds):
        active_texts = text_idx[seeds]
        start = positions[seeds]
        match_start = match_positions[seeds]
        lengths = np.minimum(
            texts.bounds[active_texts + 1] - start, ref_ends[active_texts] - match_start
        )
        seed_idx = sizes_to_run_ids(lengths)
        offsets = concat_ranges(0, lengths)
        is_mismatch = (
            texts.values[start[seed_idx] + offsets]
            != references.values[match_start[seed_idx] + offsets]
        )
        np.minimum.at(lengths, seed_idx[is_mismatch], offsets[is_mismatch])
        first_word = start - texts.bounds[active_texts]
        factors.append(
            np.stack([active_texts, first_word, first_word + lengths])[
                :, lengths >= min_words
            ]
        )

        last_window = np.searchsorted(positions, start + lengths, side="right") - 1
        crosses_end = (last_window > seeds) & (
            positions[last_window] + min_words > start + lengths
        )
        next_seeds = last_window + ~crosses_end
        seeds = next_seeds[np.append(text_idx, -1)[next_seeds] == active_texts]
    return tuple(np.concatenate(factors, axis=1))


def _hash_windows(
    words: Runs, window_size: int, against: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each window's run index, start position, and hash of its words and reference index."""
    grams = words.grams(window_size)
    run_ids = sizes_to_run_ids(grams.sizes)
    return (
        run_ids,
        concat_ranges(words.bounds[:-1], grams.sizes),
        grams.values ^ mix(against)[run_ids],
    )


def _find_reference_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Find each block's candidate spans and their references. A block can reference itself."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, n_bytes // (16 * TEXT_BYTES_PER_BUCKET))
    n_buckets = n_partitions * (n_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET) + 1)

    def emit_postings(chunk: pa.RecordBatch) -> dict:
        words = Words.verbatim(chunk["text"]).hashes()
        blocks = _Blocks.of(words.bounds, window_size)
        postings = {
            "doc_id": np.repeat(
                chunk["doc_id"].to_numpy()[blocks.text_no], blocks.n_windows
            ),
            "block_no": np.repeat(blocks.block_no, blocks.n_windows),
            "offset": concat_ranges(0, blocks.n_windows).astype(np.int8),
            "window": words.take(np.flatnonzero(words.sizes >= window_size))
            .grams(window_size)
            .values,
        }
        earliest, duplicates = _chain_postings(pd.DataFrame(postings, copy=False))
        rows = _pack_by_key(earliest, earliest["window"], n_buckets)
        # Shuffle the spans found within this chunk with its postings, spread evenly over the rows.
        candidates = pa.RecordBatch.from_pandas(
            _merge_adjacent_spans(duplicates), preserve_index=False
        )
        bounds = np.linspace(0, len(candidates), len(rows["bucket"]) + 1).astype(
            np.int64
        )
        return {
            **rows,
            "stretches": to_list_array(candidates.to_struct_array(), bounds),
        }

    def chain_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = None
        for chunk in _iter_bucket_chunks(batches):
            earliest, duplicates = _chain_postings(
                pd.concat([earliest, _unpack_columns(chunk, [*_PLACE, "window"])])
            )
            duplicates = pd.concat(
                [duplicates, pa.table(pc.list_flatten(chunk["stretches"])).to_pandas()]
            )
            block_key = duplicates["block_no"] + mix(duplicates["doc_id"].to_numpy())
            yield pa.record_batch(_pack_by_key(duplicates, block_key, n_buckets))

    def select_covering_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = None
        for chunk in _iter_bucket_chunks(batches):
            candidates = _merge_adjacent_spans(
                pd.concat([candidates, _unpack_columns(chunk, _STRETCH)])
            )
        yield pa.RecordBatch.from_pandas(
            _minimal_span_cover(candidates, window_size), preserve_index=False
        )

    # The windows of a duplicated block are matched in separate buckets, so the matches are also
    # shuffled as packed arrays and become individual rows only after being merged into spans.
    rows = map_text_chunks(texts, emit_postings, _POSTINGS)
    for stage, schema in (
        (chain_bucket, _PACKED_STRETCHES),
        (select_covering_spans, _STRETCHES),
    ):
        rows = rows.repartitionById(n_partitions, "bucket").groupBy("bucket")
        rows = rows.applyInArrow(stage, schema)
    return rows


def _pack_by_key(rows: pd.DataFrame, key: pd.Series, n_buckets: int) -> dict:
    columns = {name: values.to_numpy() for name, values in rows.items()}
    return pack_by_bucket(mix(key.to_numpy()) % n_buckets, **columns)


def _unpack_columns(rows: pa.Table, names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: flatten_list_array(rows[name]) for name in names})


def _iter_bucket_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a bucket in bounded-size chunks, so a task retains only its distinct entries."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= STEP_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _global_positions(rows: pd.DataFrame) -> np.ndarray:
    """Return each row's first window position, in corpus order and consecutive within a text."""
    doc_no, _ = pd.factorize(rows["doc_id"].to_numpy(), sort=True)
    offset = rows["offset"].to_numpy().view(np.uint8)
    return (doc_no << 32) + rows["block_no"].to_numpy() * BLOCK_WINDOWS + offset


def _chain_postings(postings: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return each window's earliest posting, and later ones as spans referencing their predecessor."""
    codes, _ = pd.factorize(postings["window"].to_numpy())
    shared_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    shared_idx = shared_idx[
        np.argsort(_global_positions(postings.take(shared_idx)), kind="stable")
    ]
    sorted_codes, rank = np.divmod(
        np.sort((codes[shared_idx] << 32) + np.arange(len(shared_idx))), 2**32
    )
    duplicate_idx = np.flatnonzero(~mark_run_starts(sorted_codes))
    previous_idx = np.full(len(postings), -1)
    previous_idx[shared_idx[rank[duplicate_idx]]] = shared_idx[rank[duplicate_idx - 1]]
    predecessors = postings.take(previous_idx[previous_idx >= 0])
    duplicates = postings.loc[previous_idx >= 0, _PLACE].assign(
        n_windows=np.ones(len(predecessors), np.int16),
        reference_id=predecessors["doc_id"].to_numpy(),
        reference_no=predecessors["block_no"].to_numpy(),
    )
    return postings[previous_idx < 0], duplicates


def _merge_adjacent_spans(stretches: pd.DataFrame) -> pd.DataFrame:
    """Sort spans by position and merge adjacent ones with the same block and reference."""
    positions = _global_positions(stretches)
    order = np.argsort(positions)
    stretches = stretches.take(order)
    n_windows = stretches["n_windows"].to_numpy()
    is_first = mark_run_starts(positions[order] - sizes_to_offsets(n_windows)[:-1])
    for name in _BLOCK + _REFERENCE:
        is_first |= mark_run_starts(stretches[name].to_numpy())
    n_windows = np.add.reduceat(n_windows, np.flatnonzero(is_first), dtype=np.int16)
    return stretches[is_first].assign(n_windows=n_windows)


def _minimal_span_cover(stretches: pd.DataFrame, window_size: int) -> pd.DataFrame:
    """Select the fewest spans that cover the same words of each block.

    Expects the output of :func:`_merge_adjacent_spans`.
    """
    starts = _global_positions(stretches)
    ends = starts + stretches["n_windows"].to_numpy() + window_size - 1
    next_span = np.maximum(
        np.searchsorted(starts, ends, "right") - 1, np.arange(len(starts)) + 1
    )
    is_first_in_block = mark_run_starts(
        starts - stretches["offset"].to_numpy().view(np.uint8)
    )
    is_selected = np.append(is_first_in_block, True)
    frontier = np.flatnonzero(is_first_in_block)
    while len(frontier):
        frontier = next_span[frontier][~is_selected[next_span[frontier]]]
        is_selected[frontier] = True
    return stretches[is_selected[:-1]]


def _find_long_factors(
    texts: DataFrame, stretches: DataFrame, window_size: int
) -> DataFrame:
    """Return ``doc_id``, ``first_word`` and ``end_word`` for each candidate span's long factors."""

    def split_into_blocks(chunk: pa.RecordBatch) -> dict:
        words = Words.verbatim(chunk["text"])
        blocks = _Blocks.of(words.bounds, window_size)
        normalized, word_starts = _normalize_spacing(words)
        starts = word_starts[blocks.first_word]
        ends = word_starts[blocks.first_word + blocks.n_windows + window_size - 1] - 1
        return {
            "doc_id": chunk["doc_id"].take(blocks.text_no),
            "block_no": blocks.block_no,
            "text": [
                normalized[start:end].tobytes() for start, end in zip(starts, ends)
            ],
        }

    def factorize_chunk(chunk: pa.RecordBatch) -> dict:
        candidates = pa.RecordBatch.from_struct_array(chunk["stretches"].flatten())
        ref_indices = sizes_to_run_ids(chunk["stretches"].value_lengths().to_numpy())
        word_hashes = (
            Words.verbatim(batch["text"]).hashes() for batch in (candidates, chunk)
        )
        offsets = candidates["skipped"].to_numpy()
        row, start, end = factorize(
            *word_hashes,
            np.asarray(candidates["is_own"]),
            window_size,
            ref_indices,
            offsets,
        )
        doc_offsets = (
            candidates["block_no"].to_numpy() * np.int64(BLOCK_WINDOWS) + offsets
        )[row]
        spans = {"first_word": doc_offsets + start, "end_word": doc_offsets + end}
        return {"doc_id": candidates["doc_id"].take(row), **spans}

    matched_ids = (
        stretches.select("doc_id").union(stretches.select("reference_id")).distinct()
    )
    matched_texts = texts.join(prepare_join_side(matched_ids), "doc_id", "left_semi")
    blocks = store(
        map_text_chunks(
            matched_texts, split_into_blocks, "doc_id BIGINT, block_no INT, text STRING"
        )
    )
    candidate_struct = struct(
        *_BLOCK,
        "skipped",
        expr("doc_id = reference_id AND block_no = reference_no").alias("is_own"),
        expr("substring_index(up_to_end, ' ', -n_words)").alias("text"),
    )
    candidates_by_reference = (
        stretches.join(blocks.hint("merge"), _BLOCK)
        .selectExpr(
            "*",
            "pmod(offset, 256) AS skipped",
            f"n_windows + {window_size - 1} AS n_words",
        )
        .selectExpr("*", "substring_index(text, ' ', skipped + n_words) AS up_to_end")
        .select(*_REFERENCE, candidate_struct.alias("stretch"))
        .repartition(*_REFERENCE)
        .groupBy(*_REFERENCE)
        .agg(collect_list("stretch").alias("stretches"))
        .join(blocks.toDF(*_REFERENCE, "text").hint("merge"), _REFERENCE)
    )
    return map_text_chunks(
        candidates_by_reference,
        factorize_chunk,
        "doc_id BIGINT, first_word INT, end_word INT",
    )


def _normalize_spacing(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as bytes with a single space after each, and their offsets in that buffer."""
    keep_mask = _coverage_mask(words.starts, words.ends, len(words.text.values))
    normalized = np.where(keep_mask, words.text.values, np.uint8(ord(" ")))
    keep_mask[words.ends] = True
    return normalized[keep_mask], sizes_to_offsets(words.ends - words.starts + 1)


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = Words.verbatim(chunk["text"])
    bounds = words.bounds
    starts = list_array_to_runs(chunk["first_word"])
    ends = flatten_list_array(chunk["end_word"])
    # Pad each text with one extra position so spans from adjacent texts do not merge.
    padded_bounds = bounds + np.arange(len(bounds))
    text_offsets = padded_bounds[sizes_to_run_ids(starts.sizes)]
    is_removed = _coverage_mask(
        text_offsets + starts.values, text_offsets + ends, padded_bounds[-1]
    )
    edges = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
    span_bounds = np.searchsorted(edges[0], padded_bounds)
    text_no = sizes_to_run_ids(np.diff(span_bounds))
    span_starts, span_ends = edges - padded_bounds[text_no]

    text_ends = words.text.bounds[1:] - 1
    first_byte, end_byte = np.append(words.starts, text_ends[-1])[edges - text_no]
    end_byte = np.minimum(end_byte, text_ends[text_no])
    keep_mask = ~_coverage_mask(first_byte, end_byte, len(words.text.values))
    keep_mask[text_ends] = False
    remaining_text = words.text.where(keep_mask)
    buffers = map(
        pa.py_buffer, (remaining_text.bounds.astype(np.int32), remaining_text.values)
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": pa.StringArray.from_buffers(len(chunk), *buffers),
        "n_words": np.diff(bounds),
        "n_removed": Runs(span_ends - span_starts, span_bounds).sums(),
        "span_starts": to_list_array(span_starts, span_bounds),
        "span_ends": to_list_array(span_ends, span_bounds),
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by a span. No span may cover the last one."""
    depth = np.zeros(size, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth, out=depth) > 0
