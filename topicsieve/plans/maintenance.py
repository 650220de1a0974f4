"""Jobs that save, merge and update models, and keep stored predictions in sync with them.

Each job writes to ``output``, which defaults to a new path in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators import releases, revisions
from topicsieve.operators.backfill import backfill, daily_summary
from topicsieve.operators.model import merge, train
from topicsieve.operators.scoring import predict
from topicsieve.plans.inputs import InputTables
from topicsieve.sources.folders import require_path_absent, scratch_path
from topicsieve.sources.models import is_saved, load_model, open_model, save_model
from topicsieve.sources.store import Store


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model, then reload it and classify the stories in the feed."""
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "model")
    save_model(inputs.model, output)
    predictions = predict(load_model(spark, output), inputs.stories())
    return predictions.selectExpr("doc_id AS story_id", "prediction", "log_score")


def merge_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save one model each on the training and test corpora, then merge the two."""
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "models")
    corpora = {
        f"{output}/first": inputs.corpus(),
        f"{output}/second": inputs.test_docs.join(inputs.gold_labels, "doc_id"),
    }
    for path, corpus in corpora.items():
        save_model(
            train(corpus, NEWS_CLASSES, inputs.tokenizer, allow_empty=True), path
        )
    merge_saved_models(spark, list(corpora), f"{output}/merged")
    return load_model(spark, f"{output}/merged").word_counts()


def compare_model_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the words per class whose log-likelihood ratio changes most with the story labels."""
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "model")
    if not is_saved(spark, output):
        save_model(inputs.model, output, resume=True)
    _add_labelled_stories(inputs, output)
    return releases.compare_models(
        load_model(spark, output, version=1), load_model(spark, output)
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on all corrected and new labels, and promote the model only if accuracy improves.

    Idempotent: rerunning with the same ``output`` resumes an interrupted run or is a no-op.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "releases")
    return _ensure_both_releases(
        inputs, output, inputs.test_docs, inputs.gold_labels
    ).report()


def roll_back_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote the retrained model, then roll back to version 1 and update the stored predictions.

    Idempotent: rerunning with the same ``output`` resumes an interrupted run or is a no-op.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "rollback")
    registry_path = f"{output}/releases"
    predictions_path = f"{output}/predictions"
    registry = _ensure_both_releases(inputs, registry_path)
    if registry.in_service == 2:
        revisions.upsert_predictions(
            registry.load(), 2, inputs.test_docs, predictions_path
        )
    registry.roll_back(1, inputs.test_docs, predictions_path)
    active_version = lit(releases.Releases(spark, registry_path).in_service).alias(
        "version_in_service"
    )
    return (
        Store(spark, predictions_path)
        .read(revisions.PREDICTIONS)
        .select("*", active_version)
    )


def merge_saved_models(
    spark: SparkSession, model_paths: list[str], output: str
) -> None:
    """Merge saved models into a new saved model without rereading their training documents."""
    require_path_absent(spark, output)
    save_model(merge(*[load_model(spark, path) for path in model_paths]), output)


def apply_label_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Apply the editors' corrections to the stored labels and model, one commit per batch.

    Rerunning with the same ``output`` resumes the job; fixes already applied have no effect.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "corrected-model")
    if not is_saved(spark, output):
        revisions.save_with_labels(inputs.model, inputs.table("train_labels"), output)
    store = open_model(spark, output)
    fixes = revisions.revisions_from_fixes(inputs.table("label_fixes"))
    for batch in revisions.split_into_batches(fixes, n_batches):
        revisions.apply_revisions(store, inputs.table("train_docs"), batch)
    return load_model(spark, output).word_counts()


def rescore_after_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the labelled stories to the stored model and update the predictions that change.

    Incremental: rerunning with the same ``output`` applies only labels added since the last run.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "rescoring")
    model_path = f"{output}/model"
    predictions_path = f"{output}/predictions"
    if not is_saved(spark, model_path):
        save_model(inputs.model, model_path, resume=True)
    if Store(spark, predictions_path).version == 0:
        revisions.refresh_predictions(
            spark, model_path, inputs.test_docs, predictions_path
        )
    _add_labelled_stories(inputs, model_path)
    revisions.refresh_predictions(spark, model_path, inputs.test_docs, predictions_path)
    return Store(spark, predictions_path).read(revisions.PREDICTIONS)


def backfill_story_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_run: int = 21,
) -> DataFrame:
    """Classify the story archive into a date-partitioned table and return a daily summary.

    Each run processes up to ``days_per_run`` dates. It resumes from the stored output and rereads
    the archive, exactly as a restart after an interruption would.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "backfill")
    n_written = days_per_run
    while n_written == days_per_run:
        feed = inputs.table("story_feed")
        n_written = len(backfill(inputs.model, feed, output, max_days=days_per_run))
    return daily_summary(spark, output, NEWS_CLASSES)


def _ensure_both_releases(
    inputs: InputTables, output: str, *test_data: DataFrame
) -> releases.Releases:
    """Release version 1 (original labels) and version 2 (corrected and new labels) if missing."""
    fixes = revisions.get_latest_revisions(
        revisions.revisions_from_fixes(inputs.table("label_fixes"))
    )
    story_revisions = revisions.revisions_from_entries(inputs.table("label_feed"))
    corrected_labels = inputs.table("train_labels").join(fixes, "doc_id", "left_anti")
    corrected_labels = corrected_labels.unionByName(fixes.select("doc_id", "labels"))
    story_labels = revisions.get_latest_revisions(story_revisions).select(
        "doc_id", "labels"
    )
    docs = inputs.docs("train_docs")
    corpora = {
        1: inputs.corpus(),
        2: docs.join(corrected_labels, "doc_id").union(
            inputs.stories().join(story_labels, "doc_id")
        ),
    }
    registry = releases.Releases(inputs.spark, output)
    for version, corpus in corpora.items():
        if version > registry.latest_version:
            registry.release(corpus, NEWS_CLASSES, inputs.tokenizer, *test_data)
    return registry


def _add_labelled_stories(inputs: InputTables, model_path: str) -> None:
    stories = inputs.table("story_feed").withColumnRenamed("story_id", "doc_id")
    story_revisions = revisions.revisions_from_entries(inputs.table("label_feed"))
    revisions.apply_revisions(
        open_model(inputs.spark, model_path), stories, story_revisions
    )
