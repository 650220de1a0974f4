"""Utilities for running streaming jobs on file sources.

These jobs keep their state in their output tables instead of using a watermark: duplicate stories
and label corrections can arrive arbitrarily late, so state can never be evicted. Each micro-batch
updates all of a job's tables in one atomic commit and skips records that were already processed.
Replaying a batch after a restart is therefore idempotent, and every story is counted exactly once.

Tables that grow with the feed are partitioned by date, and a batch reads only the partitions it
affects.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.lookup import materialize_with_size
from topicsieve.sources.folders import short_lived_data
from topicsieve.sources.store import Store, Table
from topicsieve.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files, with a limit on the files read per micro-batch."""

    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a stream, using the schema of the standard table ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )


def start(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query, or resume it from the checkpoint in the store's directory.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available files and terminates. Temporary data is cleaned up after each batch.
    """

    def run_batch(batch: DataFrame, _: int) -> None:
        with short_lived_data(store.spark):
            process_batch(batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(**trigger)
        .start()
    )


def build_date_filter(df: DataFrame, date_col: str, margin_days: int = 0) -> Column:
    """Build a predicate matching dates within ``margin_days`` of any ``date_col`` value in ``df``."""
    dates = [date for (date,) in df.select(date_col).distinct().collect()]
    offsets = [timedelta(offset) for offset in range(-margin_days, margin_days + 1)]
    expanded_dates = sorted({date + offset for date in dates for offset in offsets})
    literals = ", ".join(f"DATE '{date}'" for date in expanded_dates) or "NULL"
    return expr(f"{date_col} IN ({literals})")


def deduplicate_stories(
    batch: DataFrame, store: Store, *state_tables: Table
) -> DataFrame:
    """Return the batch's distinct stories not already in ``state_tables``, keyed by ``doc_id``.

    Duplicates share the same ``received_on`` date, so only the batch's date partitions are read.
    """
    batch = batch.withColumn("received_on", to_date("received_at"))
    story_ids = materialize_with_size(
        batch.select("story_id", "received_on").distinct()
    )
    date_filter = build_date_filter(story_ids.frame, "received_on")
    new_stories = batch.dropDuplicates(["story_id"])
    for table in state_tables:
        new_stories = new_stories.join(
            store.read(table, story_ids, date_filter), "story_id", "left_anti"
        )
    return new_stories.withColumnRenamed("story_id", "doc_id")


def merge_running_aggregates(
    store: Store, table: Table, df: DataFrame, **agg_overrides: Column
) -> DataFrame:
    """Merge ``df`` with a table's running aggregates and return updated rows for the affected keys.

    Non-key columns are summed unless ``agg_overrides`` specifies a different aggregate.
    """
    metric_cols = [name for name in table.columns if name not in table.key]
    aggregates = [
        agg_overrides.get(name, F.sum(name)).alias(name) for name in metric_cols
    ]
    batch_aggregates = materialize_with_size(df.groupBy(*table.key).agg(*aggregates))
    date_filter = (
        build_date_filter(batch_aggregates.frame, table.day) if table.day else None
    )
    combined = store.read(table, batch_aggregates, date_filter).unionByName(
        batch_aggregates.frame
    )
    return combined.groupBy(*table.key).agg(*aggregates)
