"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorized across queries.

Blocks are aligned to the same entry ranges in every posting list (Dimopoulos, Nepomnyachiy and
Suel, 2013). With a fixed threshold, the traversal of each (query, range) pair is independent of all
others, so one NumPy operation can advance thousands of traversals by one pivot.

Most ranges are pruned by prefix filtering. An entry's most frequent terms cannot reach the
threshold on their own, so only its remaining *leading* postings generate candidates. A query scans
just the few leading postings of its terms, and a range is evaluated only if their score plus an
upper bound on the rest reaches the threshold. The long posting lists of frequent terms are only
probed within those ranges. The results are identical to exhaustive scoring.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from topicsieve.llm.words import (
    Runs,
    sizes_to_offsets,
    mark_run_starts,
    sizes_to_run_ids,
    concat_ranges,
    mask_to_offsets,
)

# Each block stores its entries as a one-byte bitmask.
BLOCK_ENTRIES = 8

POSTINGS_PER_STEP = 2**17
WALKS_PER_STEP = 2**12

# Approximate memory budget for the dense tables that avoid hashing: each query in a batch has one
# score accumulator per entry and one flag per term. Only cells touched by a batch are reset.
TABLE_BYTES = 2**23

# Maximum fraction of the threshold that an entry's non-leading terms may contribute. Higher values
# mean fewer postings to scan but more ranges to evaluate.
TRAILING_SHARE = 0.6

# Tolerance for floating-point rounding error when comparing scores.
ROUNDING = 1e-9

_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    > 0
)
_N_BITS = _BITS.sum(axis=1)
_LOWEST_BIT = _BITS.argmax(axis=1)


class BlockMaxIndex(NamedTuple):
    """An inverted index with posting blocks that store their maximum impact, grouped by range.

    Attributes:
        entries: The entry id at each position. Entries are sorted by their rarest term, so those
            retrieved together tend to share a range.
        block_terms: For each range, the term of each of its blocks.
        leading: For each term, the positions of its leading postings.
        lacking: For each position, the minimum score its leading postings must contribute for a
            hit, assuming that all its other postings match.
    """

    threshold: float
    terms: pd.Index
    entries: np.ndarray
    impacts: np.ndarray
    block_terms: Runs
    block_starts: np.ndarray
    block_bits: np.ndarray
    block_max: np.ndarray
    leading: Runs
    leading_impacts: np.ndarray
    lacking: np.ndarray

    @classmethod
    def of(
        cls, entry: np.ndarray, term: np.ndarray, impact: np.ndarray, threshold: float
    ) -> "BlockMaxIndex":
        """Build the index. Requires at least one posting and a positive threshold."""
        terms = pd.Series(term).value_counts().index
        term_id = terms.get_indexer(term)
        entries = (
            pd.Series(term_id).groupby(entry).max().sort_values(kind="stable").index
        )
        pos = entries.get_indexer(entry)
        order = np.lexsort((pos, term_id, pos // BLOCK_ENTRIES))
        pos = pos[order]
        term_id = term_id[order].astype(np.int32)
        impact = impact[order]
        range_id = pos // BLOCK_ENTRIES
        starts = np.flatnonzero(mark_run_starts(range_id) | mark_run_starts(term_id))
        is_leading = (
            pd.Series(impact).groupby(pos).cumsum().to_numpy()
            > TRAILING_SHARE * threshold
        )
        by_term = np.flatnonzero(is_leading)[
            np.argsort(term_id[is_leading], kind="stable")
        ]
        n_leading = np.bincount(term_id[is_leading], minlength=len(terms))
        return cls(
            threshold - ROUNDING,
            terms,
            entries.to_numpy(),
            impact,
            block_terms=Runs(
                term_id[starts], sizes_to_offsets(np.bincount(range_id[starts]))
            ),
            block_starts=starts,
            block_bits=_pack_bitmasks(pos, starts),
            block_max=np.maximum.reduceat(impact, starts),
            leading=Runs(pos[by_term], sizes_to_offsets(n_leading)),
            leading_impacts=impact[by_term],
            lacking=threshold - ROUNDING - np.bincount(pos, impact * ~is_leading),
        )

    def search(self, query: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query, entry and score arrays for all matches that reach the threshold.

        The inputs are parallel arrays of query ids and their terms. A term counts once per query.
        """
        term_id = self.terms.get_indexer(term)
        pairs = np.sort((query << 32 | term_id)[term_id >= 0])
        pairs = pairs[mark_run_starts(pairs)]
        query_terms = Runs(
            pairs & 0xFFFFFFFF, sizes_to_offsets(np.bincount(pairs >> 32))
        )
        results = [(pairs[:0], pairs[:0], np.zeros(0))]
        row_offsets = (
            np.arange(len(query_terms.sizes)) % self._queries_per_step * len(self.terms)
        )
        flag_idx = np.repeat(row_offsets, query_terms.sizes) + query_terms.values
        is_query_term = np.zeros(self._queries_per_step * len(self.terms), bool)
        n_blocks = self.block_terms.sizes
        for query, range_id, masks in self._open_ranges(query_terms):
            sizes = n_blocks[range_id]
            block = concat_ranges(self.block_terms.bounds[range_id], sizes)
            probes = (
                np.repeat(row_offsets[query], sizes) + self.block_terms.values[block]
            )
            batch_idx = flag_idx[
                query_terms.bounds[query[0]] : query_terms.bounds[query[-1] + 1]
            ]
            is_query_term[batch_idx] = True
            matched = np.flatnonzero(is_query_term[probes])
            is_query_term[batch_idx] = False
            for hit, slot, score in self._walk(
                sizes_to_run_ids(sizes)[matched], block[matched], masks
            ):
                results.append(
                    (query[hit], range_id[hit] * BLOCK_ENTRIES + slot, score)
                )
        query, pos, score = map(np.concatenate, zip(*results))
        return query, self.entries[pos], score

    @property
    def _n_places(self) -> int:
        return (len(self.block_terms.bounds) - 1) * BLOCK_ENTRIES

    @property
    def _queries_per_step(self) -> int:
        return max(
            TABLE_BYTES // (self._n_places * self.impacts.itemsize + len(self.terms)), 1
        )

    def _open_ranges(self, query_terms: Runs) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query ids, range ids and bitmasks of the candidate entries."""
        n_postings = Runs(
            self.leading.sizes[query_terms.values], query_terms.bounds
        ).sums()
        is_batch_start = mark_run_starts(np.cumsum(n_postings) // POSTINGS_PER_STEP)
        is_batch_start[:: self._queries_per_step] = True
        batch_offsets = mask_to_offsets(is_batch_start)
        width = self._n_places
        partial_scores = np.zeros(self._queries_per_step * width)
        offsets = self.leading.bounds[query_terms.values]
        sizes = self.leading.sizes[query_terms.values]
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
            batch = slice(query_terms.bounds[start], query_terms.bounds[end])
            posting = concat_ranges(offsets[batch], sizes[batch])
            pos = self.leading.values[posting]
            touched = (
                np.repeat(np.arange(end - start) * width, n_postings[start:end]) + pos
            )
            np.add.at(partial_scores, touched, self.leading_impacts[posting])
            candidates = np.sort(touched[partial_scores[touched] >= self.lacking[pos]])
            partial_scores[touched] = 0
            candidates = candidates[mark_run_starts(candidates)] + start * width
            for chunk_start in range(0, len(candidates), WALKS_PER_STEP):
                chunk = candidates[chunk_start : chunk_start + WALKS_PER_STEP]
                starts = np.flatnonzero(mark_run_starts(chunk // BLOCK_ENTRIES))
                query, pos = np.divmod(chunk[starts], width)
                yield query, pos // BLOCK_ENTRIES, _pack_bitmasks(chunk, starts)

    def _walk(
        self, pair_id: np.ndarray, block: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple]:
        """Run WAND on each candidate (query, range) pair, using block maxima as upper bounds.

        Each block has a cursor: a bitmask of its candidate entries that are still to be visited.
        """
        cursor = self.block_bits[block] & masks[pair_id]
        shape = (len(masks), BLOCK_ENTRIES)
        while len(active := np.flatnonzero(cursor)):
            pair_id = pair_id[active]
            block = block[active]
            cursor = cursor[active]
            cells = pair_id * BLOCK_ENTRIES + _LOWEST_BIT[cursor]
            upper_bounds = np.bincount(
                cells, self.block_max[block], np.prod(shape)
            ).reshape(shape)

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            pivots = (upper_bounds.cumsum(axis=1) < self.threshold).sum(axis=1)
            bit = 1 << pivots[pair_id]
            at_pivot = np.flatnonzero(cursor & bit)
            posting = (
                self.block_starts[block[at_pivot]]
                + _N_BITS[self.block_bits[block[at_pivot]] & bit[at_pivot] - 1]
            )
            scores = np.bincount(pair_id[at_pivot], self.impacts[posting], len(masks))
            hits = np.flatnonzero(scores >= self.threshold)
            yield hits, pivots[hits], scores[hits]
            cursor = cursor & -2 * bit


def _pack_bitmasks(positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Pack each run of positions within a single range into a one-byte bitmask."""
    return np.bitwise_or.reduceat(1 << positions % BLOCK_ENTRIES, starts).astype(
        np.uint8
    )
