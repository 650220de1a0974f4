"""Streaming jobs that consume editors' label entries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.labels import NEWS_CLASSES, gold_entries
from topicsieve.operators.grading import with_accuracy
from topicsieve.operators.lookup import lookup, materialize_with_size, estimate_size
from topicsieve.operators.model import Model
from topicsieve.operators.revisions import apply_revisions, revisions_from_entries
from topicsieve.operators.scoring import predict_batch
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.folders import materialize
from topicsieve.sources.models import open_or_create
from topicsieve.sources.store import Store, Table
from topicsieve.streaming.runner import (
    Inbox,
    merge_running_aggregates,
    build_date_filter,
    start,
)

EVALUATED_STORIES = Table(
    "stories",
    "story_id BIGINT, arrived_at TIMESTAMP_NTZ, prediction STRING, "
    "entry STRUCT<labelled_at: TIMESTAMP_NTZ, entry_id: BIGINT, labels: STRING>, received_on DATE",
    key=("story_id",),
    day="received_on",
)
PENDING_LABEL_ENTRIES = Table(
    "early_entries",
    "story_id BIGINT, received_at TIMESTAMP_NTZ, "
    "labelled_at TIMESTAMP_NTZ, entry_id BIGINT, labels STRING, received_on DATE",
    key=("story_id", "entry_id"),
    day="received_on",
)
DAILY_ACCURACY_COUNTS = Table(
    "daily_grades",
    "received_on DATE, n_predicted BIGINT, n_correct BIGINT, n_total BIGINT",
    key=("received_on",),
)


def train_continuously(
    stories: DataFrame,
    inbox: Inbox,
    model_path: str,
    classes: Sequence[str] = NEWS_CLASSES,
    tokenizer: Tokenizer = Tokenizer(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the model at ``model_path`` to match a full retrain on current labels.

    The model starts empty unless one is already saved there. Each batch that changes a label
    commits a new version, which ``load_model`` can read while the stream is running.

    Args:
        stories: The stored ``story_id`` and ``text`` of all stories; duplicates count once. Keep
            the table roughly sorted by ID so that a batch scans only the ID ranges it labels.
    """
    spark = stories.sparkSession
    store = open_or_create(spark, model_path, classes, tokenizer)
    docs = stories.selectExpr("story_id AS doc_id", "text")

    def process_batch(batch: DataFrame) -> None:
        apply_revisions(store, docs, revisions_from_entries(batch), tokenizer)

    return start(inbox.stream(spark, "label_feed"), store, process_batch, every)


def monitor_accuracy(
    spark: SparkSession,
    model: Model,
    story_inbox: Inbox,
    label_inbox: Inbox,
    output: str,
    max_hours_apart: int = 72,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate predictions against editors' labels and maintain :data:`DAILY_ACCURACY_COUNTS`.

    A label entry matches its story if they were received at most ``max_hours_apart`` hours apart,
    and the latest matching entry is the ground truth. They may arrive in either order: an entry is
    buffered until its story arrives, and a newer entry retracts the story's previous evaluation.
    """
    store = Store(spark, output)
    events = story_inbox.stream(spark, "story_feed").unionByName(
        label_inbox.stream(spark, "label_feed"), allowMissingColumns=True
    )
    return start(
        events,
        store,
        lambda batch: _evaluate_batch(model, batch, store, max_hours_apart),
        every,
    )


def daily_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """Return the counts stored so far by :func:`monitor_accuracy`, with each day's accuracy."""
    return with_accuracy(Store(spark, output).read(DAILY_ACCURACY_COUNTS))


def _evaluate_batch(
    model: Model, batch: DataFrame, store: Store, max_hours_apart: int
) -> None:
    """Classify new stories, join them with label entries and commit the updated accuracy counts.

    Stories and entries more than ``max_hours_apart`` hours apart cannot match, so only the date
    partitions near the batch's dates are read.
    """
    is_story = isnull("entry_id")
    batch = batch.selectExpr("*", "date(received_at) received_on")
    story_ids = materialize_with_size(
        batch.select("story_id", "received_on").distinct()
    )
    date_filter = build_date_filter(
        story_ids.frame, "received_on", math.ceil(max_hours_apart / 24)
    )
    existing_stories = materialize(
        store.read(EVALUATED_STORIES, story_ids, date_filter)
    )
    new_stories = (
        batch.where(is_story)
        .dropDuplicates(["story_id"])
        .join(existing_stories, "story_id", "left_anti")
    )
    docs = new_stories.selectExpr(
        "story_id AS doc_id", "received_at AS arrived_at", "text"
    )
    predictions = predict_batch(model, docs).selectExpr(
        "doc_id AS story_id",
        "arrived_at",
        "date(arrived_at) AS received_on",
        "if(n_tokens > 0, prediction, NULL) AS prediction",
        "true AS has_changed",
    )
    stories = existing_stories.unionByName(predictions, allowMissingColumns=True)

    new_entries = batch.where(~is_story).select(
        *PENDING_LABEL_ENTRIES.columns, lit(False).alias("waited")
    )
    pending_entries = store.read(
        PENDING_LABEL_ENTRIES, story_ids, date_filter
    ).withColumn("waited", lit(True))
    arrival_times = estimate_size(stories.select("story_id", "arrived_at"))
    entries = lookup(
        new_entries.distinct().unionByName(pending_entries), arrival_times, ["story_id"]
    )
    # Buffer new entries that have no story yet, and delete pending entries whose story has arrived.
    pending_changes = entries.withColumn("deleted", isnotnull("arrived_at")).where(
        "deleted = waited"
    )
    in_window = expr(
        f"abs(received_at - arrived_at) <= INTERVAL {max_hours_apart:d} HOURS"
    )
    latest_entry = F.max(struct("labelled_at", "entry_id", "labels")).alias("newest")
    updated_stories = materialize(
        stories.join(
            entries.where(in_window).groupBy("story_id").agg(latest_entry),
            "story_id",
            "left",
        )
        .withColumn(
            "has_changed", expr("has_changed OR NOT entry <=> greatest(entry, newest)")
        )
        .withColumn("entry", greatest("entry", "newest"))
        .drop("newest")
    )
    deltas = _accuracy_count_deltas(updated_stories, sign=1).unionByName(
        _accuracy_count_deltas(existing_stories, sign=-1)
    )
    store.commit(
        {
            EVALUATED_STORIES: updated_stories.where("has_changed"),
            PENDING_LABEL_ENTRIES: pending_changes,
            DAILY_ACCURACY_COUNTS: merge_running_aggregates(
                store, DAILY_ACCURACY_COUNTS, deltas
            ),
        }
    )


def _accuracy_count_deltas(stories: DataFrame, sign: int) -> DataFrame:
    """Return each classified story's delta to the daily counts; ``sign=-1`` retracts it."""
    is_correct = array_contains(gold_entries("entry.labels"), col("prediction"))
    return stories.where(isnotnull("prediction")).select(
        to_date("arrived_at").alias("received_on"),
        lit(sign).alias("n_predicted"),
        (is_correct.cast("int") * sign).alias("n_correct"),
        (isnotnull("entry.labels").cast("int") * sign).alias("n_total"),
    )
