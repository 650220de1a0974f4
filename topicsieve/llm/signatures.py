"""Size-aware signatures for the set similarity join (based on Deng, Tao and Li, 2018).

With shingles sorted rarest first, two similar sets have their first common shingle within a short
prefix of each, and their second within a prefix one element longer. Sets are split by size:

- *Light* sets, up to a size boundary, enumerate the two-shingle subsets of the longer prefix.
  Small sets have few subsets, and a subset is selective even when its shingles are common.
- *Heavy* sets have too many subsets, so they scan the inverted list of each prefix shingle.
  Those lists also include the light sets that are large enough to match a heavy set.

Both kinds of join key are called *signatures*. The boundary affects only the cost of the join, not
the pairs it finds.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    xxhash64,
)

# Above this size, a set has several times more subsets than shingles.
MAX_BOUNDARY = 128


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an integer percentage to keep arithmetic exact.

    Sets of sizes ``a`` and ``b`` that differ in ``d`` shingles meet the threshold if and only if
    ``(100 - pct) * (a + b) >= (100 + pct) * d``.
    """

    pct: int

    def __post_init__(self) -> None:
        if not 50 < self.pct <= 100:
            raise ValueError("the similarity must be above 50 and at most 100 percent")

    @property
    def cost_of_difference(self) -> int:
        """The slack consumed by each differing shingle."""
        return 100 + self.pct

    def slack(self, size: Column, n_differing: Column) -> Column:
        """Return one set's slack in the threshold inequality; a pair's sum must be non-negative."""
        return (100 - self.pct) * size - self.cost_of_difference * n_differing

    def prefix_length(self) -> Column:
        """Return the length of the core prefix that must share a shingle with any matching set."""
        return expr(f"int(size(core) - ({self.pct} * n_shingles + 99) DIV 100 + 1)")


def n_unshared() -> Column:
    """Return the number of a set's shingles that are not in its core."""
    return col("n_shingles") - F.size("core")


def choose_size_boundary(cores: DataFrame, threshold: JaccardThreshold) -> int:
    """Choose the boundary that minimizes subsets enumerated plus inverted list entries scanned.

    A list's scan cost is the number of distinct next shingles among its sets, since subsets can
    only distinguish sets that differ there. Duplicates share the next shingle and are scanned as
    one group, so no number of them justifies enumerating their subsets and those of all smaller
    sets.
    """
    prefix_length = threshold.prefix_length()
    adjacent_pairs = arrays_zip(
        F.slice("core", 1, prefix_length), F.slice("core", 2, prefix_length)
    )
    entries = cores.where(col("n_shingles") <= MAX_BOUNDARY).select(
        "n_shingles",
        ((prefix_length + 1) / 2).alias("n_subsets"),
        inline(adjacent_pairs).alias("list", "next"),
    )
    by_size = (
        entries.groupBy("list", "n_shingles")
        .agg(count("*").alias("n_sets"), F.sum("n_subsets").alias("n_subsets"))
        .join(
            entries.groupBy("list").agg(count_distinct("next").alias("n_scanned")),
            "list",
        )
        .groupBy("n_shingles")
    )
    savings_if_light = np.zeros(MAX_BOUNDARY + 1)
    for size, savings in by_size.agg(
        expr("sum(n_sets * n_scanned - n_subsets)")
    ).collect():
        savings_if_light[size] = savings
    return int(np.argmax(np.cumsum(savings_if_light)))


def generate_signatures(
    cores: DataFrame, id_col: str, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Generate the inverted index entries for each set, identified by ``id_col``.

    Returns:
        ``id_col``, ``n_shingles``, ``signature``, ``scans`` (whether the set probes the signature's
        list or is only indexed in it) and ``n_skipped`` (the number of rarer shingles the other set
        must lack if this is the pair's first common signature).
    """
    size = col("n_shingles")
    prefix_length = threshold.prefix_length()
    base_cols = [id_col, "n_shingles", n_unshared().alias("n_unshared")]
    single_signatures = (
        cores.where(100 * size >= threshold.pct * (boundary + 1))
        .select(
            *base_cols,
            posexplode(F.slice("core", 1, prefix_length)).alias("place", "signature"),
        )
        .withColumn("scans", size > boundary)
    )
    subset_signatures = (
        cores.where(size <= boundary)
        .select(
            *base_cols,
            "core",
            posexplode(F.slice("core", 2, prefix_length)).alias("place", "second"),
        )
        .withColumn("first", explode(F.slice("core", 1, col("place") + 1)))
        .withColumns({"signature": xxhash64("first", "second"), "scans": lit(True)})
    )
    return single_signatures.union(
        subset_signatures.select(*single_signatures.columns)
    ).selectExpr(
        id_col, "n_shingles", "signature", "scans", "n_unshared + place AS n_skipped"
    )
