"""Helpers for materializing, joining, sampling and partitioning intermediate DataFrames."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.llm.words import (
    Runs,
    sizes_to_offsets,
    mark_run_starts,
    mask_to_offsets,
)
from topicsieve.operators.lookup import estimate_size
from topicsieve.session import using_settings
from topicsieve.sources.folders import (
    materialize_as_table,
    scratch_path,
    short_lived_data,
    write_table,
)

CHUNK_BYTES = 2 * 2**20

STORING_SETTINGS = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each batch has several off-heap copies during transfer to Python, so keep batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{CHUNK_BYTES}b",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

TEXT_SCAN_SETTINGS = {
    # Vectored reads keep spawning threads that copy whole column chunks through native buffers.
    "parquet.hadoop.vectored.io.enabled": "false",
    # The default of 4096 rows suits short values; with documents, a batch takes many megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def tune_text_scans(spark: SparkSession) -> None:
    """Reduce executor memory use when scanning long texts, without overriding user settings.

    The settings persist for the session because returned DataFrames are evaluated lazily.
    """
    for name, value in TEXT_SCAN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def materialize_result(
    spark: SparkSession, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared storage and delete its intermediate tables.

    While it runs, scans of long texts are tuned to use less executor memory, unless the user has
    set those options. The session's settings are restored afterwards.
    """
    scan_defaults = {
        key: value
        for key, value in TEXT_SCAN_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with using_settings(spark, STORING_SETTINGS | scan_defaults), short_lived_data(
        spark
    ):
        return write_table(build(), scratch_path(spark, name))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back.

    Materialize an aggregate before joining it back to skewed rows: adaptive query execution splits
    a skewed partition only if both sides of the join come directly from a shuffle.
    """
    with using_settings(df.sparkSession, STORING_SETTINGS):
        return materialize_as_table(df)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join with :func:`store`, and broadcast it if it is small.

    Above the broadcast threshold, Spark uses a shuffle join and splits skewed partitions.
    """
    return estimate_size(store(df)).hinted


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lowest ``text`` hash. Drop null IDs.

    Only rows with duplicate IDs are shuffled, after map-side partial aggregation.
    """
    docs = docs.where("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = prepare_join_side(duplicate_ids)
    keyed_docs = docs.select("doc_id", struct("*").alias("doc"))
    sort_key = struct(xxhash64("doc.text"), xxhash64(col("doc").cast("string")))
    deduplicated = (
        keyed_docs.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(min_by("doc", sort_key))
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select(inline(array("doc")))
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, independently of partitioning."""
    candidates = df.where(uniform(key) * df.count() < 1.1 * max_rows)
    return candidates.orderBy(uniform(key)).limit(max_rows)


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about two megabytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // CHUNK_BYTES
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def map_text_chunks(
    df: DataFrame, step: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``step`` to chunks of whole texts. It must return the columns of ``schema`` by name.

    Spark broadcasts the closure of ``step``, so the caller must bound its size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.RecordBatch.from_pydict(step(chunk), arrow_schema)

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        process_batches, schema
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_array(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def list_array_to_runs(list_array: pa.Array | pa.ChunkedArray) -> Runs:
    """Convert an Arrow list array to ``Runs``, treating null rows as empty."""
    return Runs(
        flatten_list_array(list_array),
        sizes_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy()),
    )


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> dict:
    """Group column values into arrays, one row per ``bucket``, to reduce shuffle overhead."""
    downcast_bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(downcast_bucket, kind="stable")
    offsets = mask_to_offsets(mark_run_starts(downcast_bucket[order]))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **list_columns}


def tiled(
    left: DataFrame, right: DataFrame, key: str, name: str, load: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``tile_row`` and ``tile_column`` so each left-right pair per key is in exactly one tile.

    Regardless of key skew, the total ``load`` on each side of a tile is about 1. Rows are
    hash-partitioned by the ``name`` column. Both DataFrames must be cheap to recompute.
    """
    zero = lit(0.0)
    loads = left.select(key, load.alias("left"), zero.alias("right")).union(
        right.select(key, zero, load)
    )
    grid = store(
        loads.groupBy(key)
        .agg(ceil(F.sum("left")).alias("n_row"), ceil(F.sum("right")).alias("n_column"))
        .where("n_row > 0 AND n_column > 0")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.join(grid, key).select(
            *df.columns,
            pmod(xxhash64(name), f"n_{hash_axis}").alias(f"tile_{hash_axis}"),
            explode(sequence(lit(0), col(f"n_{replicate_axis}") - 1)).alias(
                f"tile_{replicate_axis}"
            ),
        )

    return assign_tiles(left, "row", "column"), assign_tiles(right, "column", "row")
