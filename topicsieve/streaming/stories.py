"""Streaming jobs that apply a fixed model to incoming stories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.lookup import filter_by_keys, materialize_with_size
from topicsieve.operators.model import Model
from topicsieve.operators.scoring import predict_batch
from topicsieve.sources.folders import materialize
from topicsieve.sources.store import Store, Table
from topicsieve.streaming.runner import (
    Inbox,
    merge_running_aggregates,
    deduplicate_stories,
    start,
)

_STORY_TABLE_OPTIONS = {"key": ("story_id",), "append_only": True, "day": "received_on"}
PREDICTIONS = Table(
    "predictions",
    "story_id BIGINT, source STRING, prediction STRING, log_score DOUBLE, received_on DATE",
    **_STORY_TABLE_OPTIONS,
)
SKIPPED = Table(
    "skipped",
    "story_id BIGINT, source STRING, received_on DATE",
    **_STORY_TABLE_OPTIONS,
)
COUNTED_STORIES = Table(
    "counted_stories", "story_id BIGINT, received_on DATE", **_STORY_TABLE_OPTIONS
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "story_date DATE, story_hour INT, prediction STRING, n_stories BIGINT, n_tokens BIGINT",
    key=("story_date", "story_hour", "prediction"),
    day="story_date",
)
WORD_STATS_SCHEMA = (
    "token STRING, n_stories BIGINT, occurrences BIGINT, first_on DATE, last_on DATE"
)
UNKNOWN_WORDS = Table("unknown_words", WORD_STATS_SCHEMA, key=("token",))
WATCH_LIST = Table("watch_list", WORD_STATS_SCHEMA, key=("token",))


def classify_stories(
    spark: SparkSession,
    model: Model,
    inbox: Inbox,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each story once to :data:`PREDICTIONS`, or to :data:`SKIPPED` if it has no tokens."""
    store = Store(spark, output)

    def process_batch(batch: DataFrame) -> None:
        new_stories = deduplicate_stories(batch, store, PREDICTIONS, SKIPPED)
        predictions = predict_batch(
            model, new_stories.select("doc_id", "source", "received_on", "text")
        )
        predictions = predictions.withColumnRenamed("doc_id", "story_id")
        has_tokens = col("n_tokens") > 0
        store.commit(
            {
                PREDICTIONS: predictions.where(has_tokens),
                SKIPPED: predictions.where(~has_tokens),
            }
        )

    return start(inbox.stream(spark, "story_feed"), store, process_batch, every)


def count_classes_by_hour(
    spark: SparkSession,
    model: Model,
    inbox: Inbox,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`HOURLY_COUNTS` by predicted class, bucketing even late data by event time."""
    store = Store(spark, output)
    event_time = coalesce("published_at", "received_at")
    time_cols = [
        to_date(event_time).alias("story_date"),
        hour(event_time).alias("story_hour"),
    ]

    def process_batch(batch: DataFrame) -> None:
        new_stories = deduplicate_stories(batch, store, COUNTED_STORIES)
        predictions = predict_batch(
            model, new_stories.select("doc_id", "received_on", *time_cols, "text")
        )
        increments = predictions.where(col("n_tokens") > 0).withColumn(
            "n_stories", lit(1)
        )
        store.commit(
            {
                COUNTED_STORIES: predictions.selectExpr(
                    "doc_id AS story_id", "received_on"
                ),
                HOURLY_COUNTS: merge_running_aggregates(
                    store, HOURLY_COUNTS, increments
                ),
            }
        )

    return start(inbox.stream(spark, "story_feed"), store, process_batch, every)


def watch_new_words(
    spark: SparkSession,
    model: Model,
    inbox: Inbox,
    output: str,
    min_stories: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Track out-of-vocabulary words seen in at least ``min_stories`` stories in :data:`WATCH_LIST`.

    :data:`UNKNOWN_WORDS` also stores the rarer words, which may reach the threshold in a later batch.
    """
    store = Store(spark, output)
    date_aggregates = {"first_on": F.min("first_on"), "last_on": F.max("last_on")}

    def process_batch(batch: DataFrame) -> None:
        new_stories = deduplicate_stories(batch, store, COUNTED_STORIES)
        new_stories = materialize(new_stories.select("doc_id", "received_on", "text"))
        word_stats = materialize_with_size(
            model.tokenizer.bags(new_stories)
            .groupBy("token")
            .agg(
                count("*").alias("n_stories"),
                F.sum("tf").alias("occurrences"),
                F.min("received_on").alias("first_on"),
                F.max("received_on").alias("last_on"),
            )
        )
        known_words = filter_by_keys(model.tally.words, word_stats, ["token"])
        unknown_words = word_stats.frame.join(known_words, "token", "left_anti")
        updated_stats = materialize(
            merge_running_aggregates(
                store, UNKNOWN_WORDS, unknown_words, **date_aggregates
            )
        )
        store.commit(
            {
                COUNTED_STORIES: new_stories.selectExpr(
                    "doc_id AS story_id", "received_on"
                ),
                UNKNOWN_WORDS: updated_stats,
                WATCH_LIST: updated_stats.where(col("n_stories") >= min_stories),
            }
        )

    return start(inbox.stream(spark, "story_feed"), store, process_batch, every)
