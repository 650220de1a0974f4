"""Read and write headerless text files with one record per line, keyed by line number."""

import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicsieve.operators.lookup import ROW_OVERHEAD_BYTES, SizedFrame, lookup
from topicsieve.sources.folders import runs_on_one_machine
from topicsieve.sources.tables import create_local_dataframe, repartition_if_small

LINES_PER_BLOCK = 2**16
SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``text`` from a comma-separated list of files, directories or globs.

    Lines end at LF, CRLF or CR. They are numbered consecutively from 0 across the files in path
    order, including blank lines. A byte order mark at the start of a file is stripped.
    """
    return _read_numbered_lines(spark, path)[0]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per line as ``doc_id`` (the line number) and ``text``."""
    lines_df, n_bytes = _read_numbered_lines(spark, path)
    return repartition_if_small(lines_df.toDF("doc_id", "text"), n_bytes)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read one document's labels per line as ``doc_id`` (the line number) and ``labels``."""
    return read_lines(spark, path).toDF("doc_id", "labels")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read one stop word per line into a ``word`` column."""
    return spark.read.text(_split_paths(path)).toDF("word")


def read_corpus(spark: SparkSession, docs_path: str, labels_path: str) -> DataFrame:
    """Join documents to labels by line number, dropping unmatched lines from either input."""
    return read_documents(spark, docs_path).join(
        read_labels(spark, labels_path), "doc_id"
    )


def write_lines(rows: DataFrame, position: str, text: str, path: str) -> None:
    """Write ``text`` to a new directory, sorted by ``position`` across part files in name order."""
    # Readers strip a leading U+FEFF as a byte order mark (BOM), so add a real BOM to preserve it.
    needs_bom = (monotonically_increasing_id() % 2**33 == 0) & col(text).startswith(
        "\ufeff"
    )
    output_line = concat(when(needs_bom, "\ufeff").otherwise(""), text)
    rows.orderBy(position).select(output_line).write.text(path)


def write_one_file(rows: DataFrame, position: str, text: str, path: str) -> None:
    """Write short ``text`` values to a single part file in a new directory, sorted by ``position``.

    Only one task can write the file, so lines are first sorted and concatenated into blocks in
    parallel, and that task just copies the blocks. Prefer :func:`write_lines` for billions of lines.
    """
    sorted_lines = sort_array(collect_list(struct(position, text)))[text]
    blocks_df = rows.groupBy(
        expr(f"{position} DIV {LINES_PER_BLOCK}").alias("block_no")
    ).agg(array_join(sorted_lines, "\n").alias("block"))
    blocks_df.repartition(1).sortWithinPartitions("block_no").select(
        "block"
    ).write.text(path)


def _split_paths(paths: str) -> list[str]:
    """Split and deduplicate comma-separated paths, preserving commas inside glob braces."""
    return list(dict.fromkeys(re.findall(r"(?:\{[^}]*\}|[^,])+", paths)))


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Number lines without shuffling or copying them, and return them with the input size in bytes.

    A first pass counts the lines in each file split. This collects one row per split, no more than
    Spark already keeps to plan the scan. Row IDs are consecutive within a split, so a line's number
    is the total line count of earlier splits plus its offset from the split's first row.
    """
    _pin_split_count(spark)
    split_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    ]
    lines_df = spark.read.text(_split_paths(path), recursiveFileLookup=True).select(
        "value",
        *split_cols,
        xxhash64(*split_cols).alias("split_id"),
        monotonically_increasing_id().alias("row_id"),
    )
    split_stats = (
        lines_df.groupBy(
            "split_id", "file_path", "file_block_start", "file_block_length"
        )
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_lines"))
        .collect()
    )
    split_stats.sort(key=lambda row: (unquote(row.file_path), row.file_block_start))
    split_offsets = accumulate((row.n_lines for row in split_stats), initial=0)
    offsets_df = create_local_dataframe(
        spark,
        [
            (row.split_id, row.first_row_id, row.n_lines, offset)
            for row, offset in zip(split_stats, split_offsets)
        ],
        "split_id BIGINT, first_row_id BIGINT, n_lines BIGINT, lines_before BIGINT",
    )
    row_offset = col("row_id") - col("first_row_id")
    line_no = when(
        (row_offset >= 0) & (row_offset < col("n_lines")),
        col("lines_before") + row_offset,
    )
    split_mismatch_error = raise_error(
        f"{path} was split differently between counting and reading its lines"
    )
    joined_df = lookup(
        lines_df,
        SizedFrame(offsets_df, len(split_stats) * (32 + ROW_OVERHEAD_BYTES)),
        ["split_id"],
    )
    return (
        joined_df.select(
            line_no.otherwise(split_mismatch_error).alias("line_no"),
            col("value").alias("text"),
        ),
        sum(row.file_block_length for row in split_stats),
    )


def _pin_split_count(spark: SparkSession) -> None:
    """Keep file splits identical in both passes, even if executors are added or removed.

    By default, Spark sizes splits by the number of cores available at the time.
    """
    if (
        not runs_on_one_machine(spark)
        and spark.conf.get(SPLIT_COUNT_SETTING, None) is None
    ):
        spark.conf.set(SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
