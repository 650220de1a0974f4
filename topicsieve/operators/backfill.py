"""Backfill predictions for historical stories into a table partitioned by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, to_date

from topicsieve.operators.model import Model
from topicsieve.operators.scoring import predict
from topicsieve.sources.folders import materialize
from topicsieve.sources.store import Store, Table

DAILY_PREDICTIONS = Table(
    "predictions",
    "story_id BIGINT, prediction STRING, log_score DOUBLE, received_on DATE",
    key=("story_id",),
    append_only=True,
    day="received_on",
    whole_days=True,
)
DAILY_SKIPPED = Table(
    "skipped",
    "story_id BIGINT, received_on DATE",
    key=("story_id",),
    append_only=True,
    day="received_on",
    whole_days=True,
)


def backfill(
    model: Model,
    story_feed: DataFrame,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    redo: bool = False,
    days_per_commit: int = 31,
    max_days: int | None = None,
) -> list[date]:
    """Classify the stories received from ``first_day`` to ``last_day`` and store them by date.

    A date is complete once its commit is published. Later calls skip completed dates, so an
    interrupted run can be resumed by calling again. With ``redo``, dates in the range are
    reprocessed and their partitions overwritten, even if they no longer have any stories; other
    dates are unaffected. ``max_days`` limits the number of dates processed per call, oldest first.

    Returns:
        The dates written by this call.
    """
    store = Store(story_feed.sparkSession, output)
    stored_days = map(date.fromisoformat, store.properties.get("days", {}))
    completed_days = {day for day in stored_days if first_day <= day <= last_day}
    source_days = set(
        list_archive_days(_filter_by_received_date(story_feed, first_day, last_day))
    )
    days = sorted(
        source_days | completed_days if redo else source_days - completed_days
    )[:max_days]
    for start in range(0, len(days), days_per_commit):
        _write_daily_partitions(
            model, story_feed, store, days[start : start + days_per_commit]
        )
    return days


def list_archive_days(story_feed: DataFrame) -> list[date]:
    """Return the distinct dates on which stories were received, in ascending order."""
    days = story_feed.select(to_date("received_at")).distinct()
    return sorted(day for (day,) in days.collect())


def read_daily_table(spark: SparkSession, output: str, table: Table) -> DataFrame:
    """Read one of the two daily tables, using the latest committed version of each date."""
    return Store(spark, output).read(table)


def daily_summary(
    spark: SparkSession, output: str, classes: tuple[str, ...]
) -> DataFrame:
    """Count, per date, the stories predicted as each class and those skipped for lack of tokens."""
    stories = read_daily_table(spark, output, DAILY_PREDICTIONS).unionByName(
        read_daily_table(spark, output, DAILY_SKIPPED), allowMissingColumns=True
    )
    prediction = col("prediction")
    return stories.groupBy("received_on").agg(
        *[
            count_if(prediction == label).alias(f"n_{label.lower()}")
            for label in classes
        ],
        count_if(prediction.isNull()).alias("n_skipped"),
    )


def _write_daily_partitions(
    model: Model, story_feed: DataFrame, store: Store, days: list[date]
) -> None:
    stories = (
        _filter_by_received_date(story_feed, days[0], days[-1])
        .selectExpr("story_id AS doc_id", "to_date(received_at) AS received_on", "text")
        .where(col("received_on").isin(days))
        .dropDuplicates(["doc_id"])
    )
    results = materialize(predict(model, stories, keep_empty=True))
    results = results.withColumnRenamed("doc_id", "story_id")
    version_by_day = {day.isoformat(): store.version + 1 for day in days}
    store.commit(
        {
            DAILY_PREDICTIONS: results.where(col("n_tokens") > 0),
            DAILY_SKIPPED: results.where(col("n_tokens") == 0),
        },
        days=store.properties.get("days", {}) | version_by_day,
    )


def _filter_by_received_date(
    story_feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter directly on the timestamp column so predicate pushdown can skip row groups."""
    filtered = story_feed.where(f"received_at >= TIMESTAMP_NTZ '{first_day}'")
    if last_day == date.max:
        return filtered
    return filtered.where(
        f"received_at < TIMESTAMP_NTZ '{last_day + timedelta(days=1)}'"
    )
