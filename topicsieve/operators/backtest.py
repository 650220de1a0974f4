"""Backtest nightly retraining for all days at once.

A label entry affects the model from the day after both the entry and its story have arrived. Each
day's model is the cumulative sum of these deltas, which avoids retraining in a loop over days.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    date_add,
    element_at,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    sign,
    struct,
    to_date,
    when,
    zeroifnull,
)

from topicsieve.functions.labels import (
    class_count_increments,
    count_class_mentions,
    net_class_count_increments,
    class_index,
)
from topicsieve.functions.vectors import (
    array_elements,
    sum_elementwise,
    total,
    to_array_column,
)
from topicsieve.operators.families import ModelFamily, class_total_aggregates
from topicsieve.operators.grading import accuracy_aggregates, with_accuracy
from topicsieve.operators.lookup import estimate_size
from topicsieve.operators.model import normalize_classes, select_training_documents
from topicsieve.operators.tokenizer import Tokenizer, occurrences
from topicsieve.sources.folders import materialize
from topicsieve.sources.tables import create_local_dataframe


def daily_retrain_backtest(
    corpus: DataFrame,
    stories: DataFrame,
    label_feed: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
) -> DataFrame:
    """Return the accuracy on each day's stories of a model trained on data received before that day.

    Args:
        corpus: The labelled base corpus included in every day's model.
        stories: Deduplicated stories with ``doc_id``, ``received_at`` and ``text``.
        label_feed: Label entries from editors. Stories are evaluated against their final labels.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    dated_stories = stories.select(
        "doc_id", to_date("received_at").alias("day"), "text"
    )
    labelled_stories = materialize(
        tokenizer.tokenize(
            dated_stories.join(_build_label_history(label_feed, classes), "doc_id")
        )
    )
    eval_docs = labelled_stories.select(
        "doc_id", "day", "tokens", element_at("history", -1)["given"].alias("mentions")
    ).where(array_max("mentions") > 0)

    base_counts = tokenizer.occurrences(
        select_training_documents(corpus, classes), document_row=True
    ).select(
        "token", to_array_column(class_count_increments(n_classes)).alias("counts")
    )
    eval_tokens = occurrences(eval_docs.select("day", "tokens")).withColumn(
        "needed", lit(True)
    )
    events = _compute_label_deltas(labelled_stories, n_classes)
    for extra_events in (base_counts, eval_tokens):
        events = events.unionByName(extra_events, allowMissingColumns=True)
    cumulative_counts = materialize(_compute_cumulative_counts(events, n_classes))

    totals = _compute_daily_totals(cumulative_counts, dated_stories, n_classes)
    counts = estimate_size(
        cumulative_counts.where("needed").selectExpr("day", "token", "so_far AS counts")
    )
    daily_metrics = (
        ModelFamily(classes, tokenizer, "day", counts, estimate_size(totals))
        .predict(eval_docs)
        .withColumn("correct", get("mentions", class_index("prediction", classes)) > 0)
        .groupBy("day")
        .agg(*accuracy_aggregates())
    )
    report = (
        totals.select("day", "n_added", "vocabulary")
        .join(daily_metrics, "day", "left")
        .fillna(0)
    )
    return with_accuracy(report.withColumnRenamed("day", "received_on"))


def _build_label_history(label_feed: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return each story's classes before and after every day on which it received a label entry.

    Entries are first deduplicated by story and day, so the history stays short even for hot keys.
    """
    mentions = count_class_mentions("labels", classes).alias("mentions")
    story_window = Window.partitionBy("doc_id").orderBy("entered_on")
    return (
        label_feed.groupBy(
            col("story_id").alias("doc_id"), to_date("received_at").alias("entered_on")
        )
        .agg(F.max(struct("labelled_at", "entry_id", mentions)).alias("entry"))
        .withColumn("given", F.max("entry").over(story_window)["mentions"])
        .withColumn(
            "taken", coalesce(lag("given").over(story_window), lit([0] * len(classes)))
        )
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(entered_on, given, taken))) AS history"
            )
        )
    )


def _compute_label_deltas(labelled_stories: DataFrame, n_classes: int) -> DataFrame:
    """Return the token and story count deltas of each label change, with their effective date."""
    label_changes = (
        labelled_stories.select("day", "tokens", inline("history"))
        .where(col("given") != col("taken"))
        .withColumn("day", date_add(greatest("day", "entered_on"), 1))
        .withColumn("added", sign(array_max("given")) - sign(array_max("taken")))
    )
    return occurrences(label_changes, document_row=True).select(
        "day",
        "token",
        to_array_column(net_class_count_increments(n_classes)).alias("counts"),
        when(isnull("token"), col("added").cast("long")).alias("added"),
    )


def _compute_cumulative_counts(events: DataFrame, n_classes: int) -> DataFrame:
    """Return count deltas, cumulative counts (``so_far``) and vocabulary deltas by token and day.

    The base corpus has a null day, which sorts first. Each window partition has one row per day.
    """
    deltas = array_elements("counts", n_classes)
    running_window = (
        Window.partitionBy("token")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = total(array_elements("so_far", n_classes))
    vocabulary_delta = f"if(token IS NULL, 0, int({running_total} > 0) - int({running_total} - {total(deltas)} > 0))"
    return (
        events.groupBy("token", "day")
        .agg(
            sum_elementwise(deltas).alias("counts"),
            F.sum("added").alias("added"),
            bool_or("needed").alias("needed"),
        )
        .withColumn(
            "so_far",
            array(*[F.sum(expr(delta)).over(running_window) for delta in deltas]),
        )
        .withColumn("gained", expr(vocabulary_delta))
    )


def _compute_daily_totals(
    cumulative_counts: DataFrame, stories: DataFrame, n_classes: int
) -> DataFrame:
    """Return model totals for each day with a story, accumulated on the driver from daily rows."""
    story_days = stories.select("day", lit(True).alias("has_story"))
    daily_deltas = (
        cumulative_counts.unionByName(story_days, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *class_total_aggregates(n_classes),
            zeroifnull(F.sum("gained")).alias("gained"),
            zeroifnull(F.sum("added")).alias("added"),
            bool_or("has_story").alias("has_story"),
        )
        .collect()
    )
    class_docs = [0] * n_classes
    class_tokens = [0] * n_classes
    vocabulary_size = 0
    n_added = 0
    rows = []
    for delta in sorted(daily_deltas, key=lambda row: (row.day is not None, row.day)):
        class_docs = list(map(add, class_docs, delta.class_docs))
        class_tokens = list(map(add, class_tokens, delta.class_tokens))
        vocabulary_size = vocabulary_size + delta.gained
        n_added = n_added + delta.added
        if delta.has_story:
            rows.append((delta.day, class_docs, class_tokens, vocabulary_size, n_added))
    return create_local_dataframe(
        cumulative_counts.sparkSession,
        rows,
        "day DATE, class_docs ARRAY<BIGINT>, class_tokens ARRAY<BIGINT>, "
        "vocabulary BIGINT, n_added BIGINT",
    )
