"""Skew-resistant joins against a lookup table of known size.

Word frequencies are highly skewed, and vocabulary size is unbounded. A table within the broadcast
budget is broadcast in full. A larger one uses a shuffle join, with skewed keys salted and their
table rows replicated. If the table has key frequencies, its hot keys are broadcast and bypass the
shuffle. All broadcast hints in the library are in this module.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType

from topicsieve.functions.vectors import total
from topicsieve.sources.folders import materialize, materialize_as_table

BUDGET_SETTING = "spark.topicsieve.broadcastBytes"
DEFAULT_BUDGET_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 32
KEY_RANGES = 32

# The fraction of rows sampled to detect skewed keys, and a skewed key's minimum count in it.
KEY_SAMPLE = 0.02
MIN_SAMPLED = 8

# Salt buckets are sized so that at least this many fit in an average partition.
PIECES_PER_PARTITION = 4


@dataclass(frozen=True, eq=False)
class SizedFrame:
    """A DataFrame with a measured upper bound on its size in memory.

    If key frequencies are known, ``with_heat`` holds the same rows with the frequency in a ``heat``
    column.
    """

    frame: DataFrame
    n_bytes: int
    with_heat: DataFrame | None = field(default=None, kw_only=True)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole table is within the broadcast budget."""
        return self.n_bytes <= get_broadcast_budget(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits the broadcast budget."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BUDGET_SETTING, str(DEFAULT_BUDGET_BYTES)))


def estimate_size(df: DataFrame) -> SizedFrame:
    """Sum the estimated row sizes of ``df``, which should be cheap to read again."""
    return SizedFrame(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize ``df`` and measure it with :func:`estimate_size`."""
    return estimate_size(materialize(df))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of ``df`` in a hash table."""
    column_sizes = [
        _value_size_expr(column.name, column.dataType) for column in df.schema
    ]
    return expr(total([ROW_OVERHEAD_BYTES, *column_sizes]))


def estimate_vector_bytes(width: int) -> int:
    """Estimate the size in bytes of a numeric array with ``width`` elements."""
    return 24 + 8 * width


def lookup(df: DataFrame, table: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``table``, evaluating ``df`` only once.

    If ``table`` exceeds the broadcast budget, ``df`` is materialized first so that skew detection
    does not repeat an expensive step such as tokenization.
    """
    keys = list(keys)
    if table.fits_broadcast:
        return df.join(broadcast(table.frame), keys, "left")
    df = materialize_as_table(df).withColumn("row_index", col("_metadata.row_index"))
    if table.with_heat is None:
        return salted_join(df, table.frame, keys, "row_index").drop("row_index")
    hot_rows = select_hot_rows(table)
    cold_joined = salted_join(
        df.join(hot_rows, keys, "left_anti"), table.frame, keys, "row_index"
    )
    return (
        df.join(hot_rows, keys)
        .drop("is_hot")
        .unionByName(cold_joined)
        .drop("row_index")
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join ``df``, which must be cheap to read again, to a table of any size.

    Rows with a skewed key are salted by the hash of the ``salt_by`` column, and the matching table
    rows are replicated once per salt. Skew is measured on ``df``, so null keys and keys missing
    from the table are salted too. The skew estimate affects only partitioning, never the result.
    """
    n_salts = _salts_per_key(df, keys)
    salted = df.withColumn("join_salt", pmod(xxhash64(salt_by), n_salts))
    replicated = table.withColumn("join_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "join_salt"], "left").drop("join_salt")


def filter_by_keys(
    df: DataFrame, key_table: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``key_table``, using a left semi join.

    If ``key_table`` fits the broadcast budget, ``df`` is not shuffled. Otherwise it is, so
    deduplicate or aggregate repeated keys first.
    """
    keys_df = key_table.frame.select(*keys)
    return df.join(
        broadcast(keys_df) if key_table.fits_broadcast else keys_df,
        list(keys),
        "left_semi",
    )


def select_hot_rows(table: SizedFrame) -> DataFrame:
    """Return the hottest rows that fit the budget, flagged ``is_hot`` and hinted for broadcast."""
    frequency_bucket = floor(4 * log1p("heat"))
    bucket_sizes = (
        table.with_heat.groupBy(frequency_bucket)
        .agg(F.sum(estimate_row_bytes(table.frame)))
        .collect()
    )
    bucket_sizes.sort(reverse=True)
    budget = get_broadcast_budget(table.frame.sparkSession)
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in bucket_sizes)
    hot_buckets = [
        bucket
        for (bucket, _), n_bytes in zip(bucket_sizes, cumulative_bytes)
        if n_bytes <= budget
    ]
    hot_rows = table.with_heat.where(frequency_bucket.isin(hot_buckets))
    return broadcast(hot_rows.select(*table.frame.columns, lit(True).alias("is_hot")))


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover the integer ``key`` values in ``keys_df``.

    ``keys_df`` must be cheap to read. Unlike a join, range predicates are pushed down to the scan,
    which skips the row groups outside them.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    range_id = expr(f"{key} DIV {(max_key - min_key) // KEY_RANGES + 1}")
    ranges = sorted(keys_df.groupBy(range_id).agg(F.min(key), F.max(key)).collect())
    return expr(
        " OR ".join(
            f"{key} >= {first} AND {key} <= {last}" for _, first, last in ranges
        )
    )


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts per key. The target bucket count bounds how many are salted."""
    key_casts = ", ".join(
        f"TRY_CAST({key} AS {dtype})" for key, dtype in df.select(*keys).dtypes
    )
    key_hash = f"xxhash64({key_casts})"
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = PIECES_PER_PARTITION * n_partitions
    sample = df.sample(KEY_SAMPLE, seed=0).selectExpr(f"{key_hash} AS key_hash")
    counts = sample.rollup("key_hash").count().where(col("count") >= MIN_SAMPLED)
    top_key_counts = dict(counts.orderBy(desc("count")).take(n_buckets + 1))
    n_sampled = top_key_counts.pop(None, 0)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, n in top_key_counts.items():
        if n_full_buckets := n * n_buckets // n_sampled:
            hashes_by_salt_count[2 ** n_full_buckets.bit_length()].append(
                f"{hash_value}L"
            )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1L END" if cases else "1L")


def _value_size_expr(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"{estimate_vector_bytes(0)} + 8L * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        element_size = _value_size_expr("element", kind.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (n, element) -> n + {element_size}), 0)"
    return "8"
