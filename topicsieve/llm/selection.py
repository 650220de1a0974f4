"""Distributed selection of the k-th key without a global sort (based on Saukas and Song, 1998).

Each chunk of a partition reports the median of its remaining keys. The pivot is the median of those
medians, weighted by their key counts. At least a quarter of the remaining keys lie on either side
of it, so every pass discards at least a quarter, and usually half. No shuffle is needed.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

KEYS_PER_PART = 2**21

Key = tuple[int, int]


def select_kth_key(keys: DataFrame, place: int) -> Key:
    """Return the key at the 1-based rank ``place`` in ascending order.

    ``keys`` must have two non-null integer columns, ``major`` and ``minor``, and should be cheap to
    rescan. Each pass computes the counts and medians on both sides of the pivot, so an iteration
    needs only one scan.
    """
    pivot = None
    while True:
        stats = keys.mapInArrow(
            _make_medians_task(pivot), "side INT, major BIGINT, minor BIGINT, n BIGINT"
        )
        stats = sorted(stats.collect())
        below, equal, above = (
            [row for row in stats if row.side == side] for side in (-1, 0, 1)
        )
        n_below, n_at_or_below = (
            sum(row.n for row in rows) for rows in (below, below + equal)
        )
        if not 0 < place <= sum(row.n for row in stats):
            raise ValueError("the table has no key at that place")
        if n_below < place <= n_at_or_below:
            return pivot
        if place <= n_below:
            keys = keys.where(precedes_key(pivot, inclusive=False))
            pivot = _weighted_median(below)
        else:
            keys = keys if pivot is None else keys.where(~precedes_key(pivot))
            place = place - n_at_or_below
            pivot = _weighted_median(above)


def precedes_key(key: Key, inclusive: bool = True) -> Column:
    """Build a pushdown-friendly predicate for (``major``, ``minor``) sorting before ``key``."""
    major, minor = col("major"), col("minor")
    tiebreak = minor <= key[1] if inclusive else minor < key[1]
    return (major < key[0]) | ((major == key[0]) & tiebreak)


def _weighted_median(parts: list) -> Key:
    half = sum(row.n for row in parts) / 2
    cumulative_counts = accumulate(row.n for row in parts)
    return next(
        (row.major, row.minor) for row, n in zip(parts, cumulative_counts) if n >= half
    )


def _make_medians_task(pivot: Key | None):
    """Build a ``mapInArrow`` function that emits each chunk's median and count per pivot ``side``.

    Without a pivot, all keys are reported as above it.
    """

    def compute_medians(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        major = table["major"].to_numpy()
        minor = table["minor"].to_numpy()
        order = np.lexsort((minor, major))
        split_points = [0, 0]
        if pivot is not None:
            n_less = np.sum(major < pivot[0])
            tied_minor = minor[major == pivot[0]]
            split_points = [
                n_less + np.sum(tied_minor < pivot[1]),
                n_less + np.sum(tied_minor <= pivot[1]),
            ]
        bounds = np.array([0, *split_points, len(order)])
        sides = np.flatnonzero(np.diff(bounds))
        median_idx = order[(bounds[sides] + bounds[sides + 1]) // 2]
        columns = (
            (sides - 1).astype(np.int32),
            major[median_idx],
            minor[median_idx],
            np.diff(bounds)[sides],
        )
        return pa.record_batch(list(columns), names=["side", "major", "minor", "n"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, n_keys = [], 0
        for batch in batches:
            buffered.append(batch)
            n_keys += len(batch)
            if n_keys >= KEYS_PER_PART:
                yield compute_medians(buffered)
                buffered, n_keys = [], 0
        if n_keys:
            yield compute_medians(buffered)

    return process_partition
