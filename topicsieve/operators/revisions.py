"""Incrementally update a saved model and its predictions as labels are added, changed or removed.

A revision replaces a document's entire label string. The latest revision wins, ordered by
timestamp and then id. The model directory stores each document's latest revision, so duplicate and
stale revisions are no-ops: batches can be replayed and can arrive in any order. Training documents
and stories have separate id spaces, so the key is ``doc_id`` together with ``corpus``.
"""

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from topicsieve.functions.labels import count_class_mentions, net_class_count_increments
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    to_array_column,
)
from topicsieve.operators.lookup import (
    SizedFrame,
    filter_by_keys,
    build_key_range_filter,
    lookup,
    materialize_with_size,
)
from topicsieve.operators.model import Model
from topicsieve.operators.ranking import max_row_per_key
from topicsieve.operators.scoring import predict
from topicsieve.operators.tally import Tally
from topicsieve.operators.tokenizer import Tokenizer, occurrences
from topicsieve.sources import models
from topicsieve.sources.folders import materialize
from topicsieve.sources.store import Store, Table

REVISION_SCHEMA = "revision_id BIGINT, doc_id BIGINT, revised_at TIMESTAMP_NTZ, labels STRING, corpus STRING"
LABELS = Table("labels", REVISION_SCHEMA, ("doc_id", "corpus"))
QUARANTINE = Table("quarantine", REVISION_SCHEMA, ("doc_id", "corpus", "revision_id"))
PREDICTIONS = Table(
    "predictions",
    "doc_id BIGINT, prediction STRING, previous_prediction STRING, model_version INT",
    ("doc_id",),
)


def revisions_from_fixes(fixes: DataFrame) -> DataFrame:
    """Convert ``label_fixes`` rows to the revision schema."""
    return _to_revisions(
        fixes.select("fix_id", "doc_id", "fixed_at", "labels"), "training"
    )


def revisions_from_entries(entries: DataFrame) -> DataFrame:
    """Convert ``label_feed`` rows to the revision schema."""
    return _to_revisions(
        entries.select("entry_id", "story_id", "labelled_at", "labels"), "stories"
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each document."""
    return max_row_per_key(revisions, LABELS.key, ["revised_at", "revision_id"])


def split_into_batches(revisions: DataFrame, n_batches: int) -> list[DataFrame]:
    """Hash revisions into evenly sized batches, so a failure loses at most one batch of work."""
    batch_id = pmod(xxhash64("revision_id"), lit(n_batches))
    return [revisions.where(batch_id == i) for i in range(n_batches)]


def save_with_labels(model: Model, labels: DataFrame, path: str) -> None:
    """Save a model with its training labels, so later revisions can subtract their counts."""
    initial_labels_df = _to_revisions(
        labels.selectExpr("NULL", "doc_id", "NULL", "labels"), "training"
    )
    models.save_model(model, path, also={LABELS: initial_labels_df}, resume=True)


def apply_revisions(
    store: Store,
    docs: DataFrame,
    revisions: DataFrame,
    tokenizer: Tokenizer | None = None,
) -> None:
    """Apply one batch of revisions to a saved model in a single commit.

    Only the revised documents are tokenized, and only the rows for their words are written.
    Revisions of documents missing from ``docs`` go to the quarantine table.

    Args:
        store: The store for the model directory.
        docs: ``doc_id`` and ``text`` of all documents in the revised corpus; duplicates count once.
            If they are stored roughly in id order, only the affected id ranges are read.
        revisions: Output of :func:`revisions_from_fixes` or :func:`revisions_from_entries`.
        tokenizer: The model's tokenizer. Loaded from ``store`` if omitted.

    Raises:
        ModelFolderError: If a count would become negative because a document's text differs from
            the text the model was trained on. Nothing is committed in that case.
    """
    tokenizer = tokenizer or models.stored_tokenizer(store)
    latest_revisions = materialize_with_size(get_latest_revisions(revisions))
    key_range_filter = build_key_range_filter(latest_revisions.frame, "doc_id")
    current_labels_df = store.read(LABELS, latest_revisions, key_range_filter).select(
        "doc_id", struct("revised_at", "revision_id", "labels").alias("old")
    )
    texts_df = docs.select("doc_id", "text").where(key_range_filter)
    if not latest_revisions.fits_broadcast:
        # The join below will shuffle, so deduplicate first to avoid skew from repeated documents.
        texts_df = texts_df.dropDuplicates(["doc_id"])
    texts_df = filter_by_keys(texts_df, latest_revisions, ["doc_id"])
    is_newer = isnull("old.revision_id") | (
        struct("revised_at", "revision_id")
        > struct("old.revised_at", "old.revision_id")
    )
    newer_df = materialize(
        latest_revisions.frame.join(current_labels_df, "doc_id", "left")
        .where(is_newer)
        .join(tokenizer.tokenize(texts_df.dropDuplicates(["doc_id"])), "doc_id", "left")
    )
    updates_df = newer_df.where(isnotnull("tokens"))
    missing_ids_df = newer_df.where(isnull("tokens")).selectExpr(
        "doc_id", "true AS is_missing"
    )
    quarantine_df = (
        lookup(
            revisions, SizedFrame(missing_ids_df, latest_revisions.n_bytes), ["doc_id"]
        )
        .where("is_missing")
        .dropDuplicates(["revision_id"])
        .join(
            store.read(QUARANTINE, within=key_range_filter), "revision_id", "left_anti"
        )
    )
    if not updates_df.isEmpty():
        counts_df, statistics = _compute_revised_counts(store, updates_df)
        changes = {
            LABELS: updates_df,
            QUARANTINE: quarantine_df,
            models.word_counts_table(store): counts_df,
        }
        store.commit(changes, **statistics)
    elif not quarantine_df.isEmpty():
        store.commit({QUARANTINE: quarantine_df})


def refresh_predictions(
    spark: SparkSession, model_path: str, docs: DataFrame, output_path: str
) -> None:
    """Update the stored predictions for ``docs`` using the saved model's latest version."""
    version = models.open_model(spark, model_path).version
    upsert_predictions(
        models.load_model(spark, model_path, version), version, docs, output_path
    )


def upsert_predictions(
    model: Model, version: int, docs: DataFrame, output_path: str
) -> None:
    """Score ``docs`` with ``model`` and upsert the predictions in a single commit.

    Only new and changed predictions are written, along with the previous prediction and the model
    version that produced the change.
    """
    store = Store(docs.sparkSession, output_path)
    previous_df = store.read(PREDICTIONS).selectExpr(
        "doc_id", "prediction AS previous_prediction"
    )
    changed_df = materialize(
        predict(model, docs.select("doc_id", "text"))
        .join(previous_df, "doc_id", "left")
        .where(~col("prediction").eqNullSafe(col("previous_prediction")))
        .withColumn("model_version", lit(version))
    )
    if not changed_df.isEmpty():
        store.commit({PREDICTIONS: changed_df})


def _to_revisions(df: DataFrame, corpus_name: str) -> DataFrame:
    return df.select("*", lit(corpus_name)).toDF(*LABELS.columns)


def _compute_revised_counts(
    store: Store, updates_df: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the updated count rows for the affected words and the updated class statistics."""
    properties = store.properties
    classes = properties["classes"]
    n_classes = len(properties["classes"])
    relabelled_df = updates_df.select(
        "tokens",
        count_class_mentions("labels", classes).alias("given"),
        count_class_mentions("old.labels", classes).alias("taken"),
    ).where(col("given") != col("taken"))
    delta = Tally.of(
        occurrences(relabelled_df, document_row=True),
        net_class_count_increments(n_classes),
    )

    previous_df = models.stored_counts(store, delta.sized()).withColumnRenamed(
        "counts", "before"
    )
    new_counts = map_elementwise(
        "coalesce({old}, 0) + {step}",
        old=array_elements("before", n_classes),
        step=delta.counts,
    )
    revised_df = materialize(
        delta.words.join(previous_df, "token", "left")
        .select(
            "token",
            isnull("before").alias("is_new"),
            to_array_column(new_counts).alias("counts"),
        )
        .withColumn("deleted", array_max("counts") == 0)
    )
    vocab_delta, min_count = revised_df.agg(
        count_if("is_new") - count_if("deleted"), zeroifnull(F.min(array_min("counts")))
    ).first()
    class_docs = list(map(add, properties["class_docs"], delta.documents))
    if min(min_count, *class_docs) < 0:
        raise models.ModelFolderError(
            f"the revisions take back counts that {store.root} lacks"
        )
    statistics = models.class_statistics(
        class_docs,
        list(map(add, properties["class_tokens"], delta.occurrences)),
        properties["vocabulary"] + vocab_delta,
    )
    return revised_df.withColumn("counts", models.counts_by_class(classes)), statistics
