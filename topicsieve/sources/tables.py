"""Standard input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicsieve.sources.folders import size_in_bytes

# Use TIMESTAMP_NTZ so that dates and hours never depend on the session time zone.
SCHEMAS = {
    "train_docs": "doc_id BIGINT, source STRING, text STRING",
    "train_labels": "doc_id BIGINT, labels STRING",
    "test_docs": "doc_id BIGINT, source STRING, text STRING",
    "test_labels": "doc_id BIGINT, labels STRING",
    "stop_words": "word STRING",
    "topic_codes": "code STRING, parent_code STRING, title STRING",
    "word_weights": "word STRING, label STRING, weight DOUBLE",
    "label_fixes": "fix_id BIGINT, doc_id BIGINT, fixed_at TIMESTAMP_NTZ, labels STRING",
    "story_feed": (
        "story_id BIGINT, source STRING, published_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, text STRING"
    ),
    "label_feed": (
        "entry_id BIGINT, story_id BIGINT, labelled_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, labels STRING"
    ),
    "submitted_labels": "line_id BIGINT, label STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
}

REPARTITION_THRESHOLD_BYTES_PER_CORE = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of a standard table in bytes."""
    return size_in_bytes(spark, f"{data_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition a small corpus across all cores; return a large one unchanged.

    Tokenizing is far more expensive than reading, and a small input has too few splits or row
    groups to parallelize that work.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if n_bytes >= n_cores * REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return docs
    return docs.repartition(n_cores, "doc_id")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
