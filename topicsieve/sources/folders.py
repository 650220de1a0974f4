"""Hadoop file system utilities and helpers for checkpointing intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for megabyte-sized rows. By default, 100 rows are buffered before any size check.
LARGE_ROWS = {
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, located under ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not runs_on_one_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="topicsieve-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _temp_paths.get([]).append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialize_as_table(frame: DataFrame, **options: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet. Intended for the state of long-running loops.

    A checkpoint inherits the size estimate of its plan, and joins multiply those estimates across
    iterations until query planning stalls. Reading from Parquet resets the estimate to the actual
    size.
    """
    path = scratch_path(frame.sparkSession, "state")
    materialized_df = write_table(frame, path, **options)
    _temp_paths.get([]).append(path)
    return materialized_df


@contextmanager
def short_lived_data(spark: SparkSession) -> Iterator[None]:
    """Delete data written by :func:`materialize` or :func:`materialize_as_table` in this context.

    Cleanup runs on exit and keeps streaming queries and long loops from filling the checkpoint
    directory. Results needed afterwards must be committed to a store or written with
    :func:`write_table`.
    """
    created_paths: list[str] = []
    reset_token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(reset_token)
        for path in created_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def rolling_tables(
    spark: SparkSession, keep: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of :func:`materialize_as_table` that retains only the latest ``keep`` tables.

    Intended for loops. The remaining tables are deleted on exit.
    """
    table_paths: list[str] = []

    def evict_oldest(max_tables: int) -> None:
        while len(table_paths) > max_tables:
            fs, hadoop_path = _get_filesystem_and_path(spark, table_paths.pop(0))
            fs.delete(hadoop_path, True)

    def write_and_rotate(frame: DataFrame, **options: str) -> DataFrame:
        table_paths.append(scratch_path(spark, "state"))
        materialized_df = write_table(frame, table_paths[-1], **options)
        evict_oldest(keep)
        return materialized_df

    try:
        yield write_and_rotate
    finally:
        evict_oldest(0)


def task_reader(table: DataFrame, columns: list[str]) -> Callable[[], pa.Table]:
    """Return a function that tasks can call to load ``columns`` of a bounded-size Parquet table.

    Tasks read the files directly from shared storage. If Arrow cannot open that file system, the
    rows are instead collected to the driver and serialized with the closure.
    """
    uris = [uri.replace("s3a://", "s3://", 1) for uri in table.inputFiles()]

    def read_parquet_file(uri: str, column_names: list[str]) -> pa.Table:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:
            return ParquetFile(file).read(column_names, use_threads=False)

    try:
        read_parquet_file(uris[0], [])
    except (pa.ArrowException, OSError):
        arrow_table = table.select(*columns).toArrow()
        return lambda: arrow_table
    return lambda: pa.concat_tables(read_parquet_file(uri, columns) for uri in uris)


@contextmanager
def cached_by_document(docs: DataFrame) -> Iterator[DataFrame]:
    """Cache documents, partitioned and sorted by ``doc_id``, for reuse across iterations.

    Unlike a checkpoint, a cache preserves its partitioning, so scoring the documents and joining
    the scores back needs no shuffle. It also keeps its lineage, so Spark can recompute partitions
    after executor loss. Results needed after the context exits must be materialized inside it.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        docs.repartition(n_partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def write_table(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``frame`` as Parquet to a path that must not exist, and return the written table."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, so jobs fail fast before computing output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    require_path_absent(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
