"""Ranking and running totals for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from topicsieve.sources.folders import materialize

TOP_K_SLICES = 1024


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    id_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Each group is salted with the hash of ``id_col`` and ranked in two stages, so the task that
    computes a group's final ranking reads only the top ``k`` rows of each salt bucket.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("place", rank).where(col("place") <= k)

    salted_df = df.withColumn("slice", pmod(xxhash64(id_col), lit(TOP_K_SLICES)))
    return take_top_k(
        take_top_k(salted_df, *group_cols, "slice").drop("slice", "place"), *group_cols
    )


def with_running_totals(
    df: DataFrame, group_col: str, order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_NAME`` (including the current row) and ``total_NAME`` for each value column.

    ``order_by`` must be unique within a group. Rows are range-partitioned and summed within each
    partition, so only the subtotals are shuffled to compute each partition's starting offset. The
    partitions are materialized because their sampled boundaries could change on re-evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            group_col,
            "range_no",
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in value_cols
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(cumulative_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, [group_col, "range_no"])
        .withColumns(running_totals)
        .drop("range_no")
    )


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    Uses an aggregate instead of a window, so skewed keys are reduced before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    max_row = F.max(struct(*order_cols, *other_cols)).alias("greatest")
    return df.groupBy(*key_cols).agg(max_row).select(*key_cols, "greatest.*")
