"""Check that jobs that modify stored results are resumable and idempotent."""

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.made_up import START, write_tables
from tests.small_corpus import make_corpus_df, make_docs_df, train_small_model
from topicsieve import ModelFolderError, load_model, save_model
from topicsieve.operators import revisions
from topicsieve.operators.backfill import (
    DAILY_PREDICTIONS,
    list_archive_days,
    backfill,
    daily_summary,
    read_daily_table,
)
from topicsieve.operators.releases import Releases, load_serving_model
from topicsieve.plans import maintenance, maintenance_sql, preparation
from topicsieve.plans.classification_sql import TRAIN_MODEL
from topicsieve.plans.inputs import InputTables
from topicsieve.sources.lines import read_stop_words
from topicsieve.sources.models import word_counts_table
from topicsieve.sources.store import Store
from topicsieve.sources.tables import SCHEMAS, create_local_dataframe


@pytest.fixture(scope="module")
def inputs(spark, odd_dir) -> InputTables:
    return InputTables(spark, odd_dir)


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_label_fixes_are_order_independent_and_idempotent(
    spark, inputs, odd_dir, tmp_path
):
    path = str(tmp_path / "model")
    docs_df = inputs.table("train_docs")
    revisions.save_with_labels(inputs.model, inputs.table("train_labels"), path)
    fixes_df = revisions.revisions_from_fixes(inputs.table("label_fixes"))
    store = Store(spark, path)
    is_recent = "revised_at >= '2024-03-13'"
    for batch_df in (
        fixes_df.where(is_recent),
        fixes_df.where(f"NOT {is_recent}"),
        fixes_df,
    ):
        revisions.apply_revisions(store, docs_df, batch_df)

    assert store.version == 3
    corrected_df = load_model(spark, path).word_counts()
    assert_matches_sql(corrected_df, maintenance_sql.APPLY_LABEL_FIXES, odd_dir)
    unmatched_sql = (
        "SELECT DISTINCT * FROM label_fixes ANTI JOIN train_docs USING (doc_id)"
    )
    assert_rows(
        store.read(revisions.QUARANTINE).drop("corpus"),
        run_sql(unmatched_sql, odd_dir).rows,
    )
    latest_fixes_sql = """SELECT * FROM label_fixes SEMI JOIN train_docs USING (doc_id)
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fixed_at DESC, fix_id DESC) = 1"""
    revised_df = (
        store.read(revisions.LABELS).where("revision_id IS NOT NULL").drop("corpus")
    )
    assert_rows(revised_df, run_sql(latest_fixes_sql, odd_dir).rows)


@pytest.mark.parametrize("nth_commit", [1, 3])
def test_apply_label_fixes_resumes_after_failure(
    spark, odd_dir, tmp_path, fail_once, nth_commit
):
    path = str(tmp_path / "model")
    fail_once(nth_commit)
    with pytest.raises(OSError, match="made-up"):
        maintenance.apply_label_fixes(spark, odd_dir, path)
    resumed_df = maintenance.apply_label_fixes(spark, odd_dir, path)
    assert_matches_sql(resumed_df, maintenance_sql.APPLY_LABEL_FIXES, odd_dir)
    assert Store(spark, path).version == 3


def test_story_and_training_document_with_same_id_do_not_collide(spark, tmp_path):
    path = str(tmp_path / "model")
    train_row = ("profit firm", "CCAT")
    story_row = ("stocks rally", "MCAT")
    revisions.save_with_labels(
        train_small_model(spark, [train_row]), make_corpus_df(spark, [train_row]), path
    )
    entries_df = create_local_dataframe(
        spark, [(1, 0, START, START, "MCAT")], SCHEMAS["label_feed"]
    )
    store = Store(spark, path)
    stories_df = make_docs_df(spark, story_row[:1])
    revisions.apply_revisions(
        store, stories_df, revisions.revisions_from_entries(entries_df)
    )
    expected = train_small_model(spark, [train_row, story_row]).word_counts().collect()
    assert_rows(load_model(spark, path).word_counts(), expected)

    fixes_df = create_local_dataframe(
        spark, [(1, 0, START, None)], SCHEMAS["label_fixes"]
    )
    with pytest.raises(ModelFolderError, match="take back"):
        revisions.apply_revisions(
            store, stories_df, revisions.revisions_from_fixes(fixes_df)
        )
    assert Store(spark, path).version == 2


def test_load_rejects_negative_counts(spark, tmp_path):
    path = str(tmp_path / "model")
    save_model(train_small_model(spark, [("profit firm", "CCAT")]), path)
    # These counts are deliberately corrupted but still sum to the correct total.
    corrupt_df = spark.sql(
        "VALUES ('profit', map('CCAT', 3L)), ('firm', map('CCAT', -1L))"
    )
    store = Store(spark, path)
    store.commit({word_counts_table(store): corrupt_df.toDF("token", "counts")})
    with pytest.raises(ModelFolderError):
        load_model(spark, path)


@pytest.mark.parametrize("nth_commit", [3, 4], ids=["retraining", "promotion"])
def test_failed_release_keeps_serving_previous_model(
    spark, odd_dir, tmp_path, fail_once, nth_commit
):
    fail_once(nth_commit)
    with pytest.raises(OSError, match="made-up"):
        maintenance.retrain_and_promote(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        load_serving_model(spark, str(tmp_path)).word_counts(), TRAIN_MODEL, odd_dir
    )
    maintenance.retrain_and_promote(spark, odd_dir, str(tmp_path))
    files_before = list_files(tmp_path)
    report_df = maintenance.retrain_and_promote(spark, odd_dir, str(tmp_path))
    assert list_files(tmp_path) == files_before
    assert_matches_sql(report_df, maintenance_sql.RETRAIN_AND_PROMOTE, odd_dir)
    registry = Releases(spark, str(tmp_path))
    for row in report_df.collect():
        version = None if row.in_service else row.model_version
        assert registry.load(version).tally.vocabulary == row.vocabulary


def test_rollback_resumes_after_failure_and_rejects_invalid_versions(
    spark, inputs, odd_dir, tmp_path, fail_once
):
    # Commit order: two per release, then predictions, the serving version switch and corrections.
    fail_once(7)
    with pytest.raises(OSError, match="made-up"):
        maintenance.roll_back_release(spark, odd_dir, str(tmp_path))
    registry = Releases(spark, f"{tmp_path}/releases")
    predictions_path = f"{tmp_path}/predictions"
    assert (registry.in_service, Store(spark, predictions_path).version) == (1, 1)
    resumed_df = maintenance.roll_back_release(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, maintenance_sql.ROLL_BACK_RELEASE, odd_dir)
    assert registry.load(2).tally.vocabulary

    for manifest in tmp_path.glob("releases/model-2-*/_versions/*.json"):
        manifest.unlink()
    files_before = list_files(tmp_path)
    registry.roll_back(1, inputs.test_docs, predictions_path)
    for version in (2, 3):
        with pytest.raises(ModelFolderError):
            registry.roll_back(version, inputs.test_docs, predictions_path)
    assert list_files(tmp_path) == files_before


def test_repaired_labels_are_valid_inputs_and_unknown_codes_are_quarantined(
    spark, tmp_path
):
    raw_labels = [" c11\xa0;Zz,zz,", "ccat", "CCAT,C1", None, "LOOP"]
    codes = [
        ("C11", "C1", None),
        ("C1", "CCAT", None),
        ("CCAT", None, None),
        ("LOOP", "LOOP", ""),
    ]
    tables = dict.fromkeys(["train_labels", "test_labels"], list(enumerate(raw_labels)))
    data_dir = write_tables(tmp_path, tables | {"topic_codes": codes})
    output_dir = f"{tmp_path}/mended"
    repaired_labels = ["C1,C11,CCAT", "CCAT", "C1,CCAT", "", "LOOP"]
    expected = [
        (
            corpus,
            doc_id,
            line,
            2 * (doc_id == 0),
            int(doc_id == 0),
            doc_id in ids_gaining_class,
        )
        for corpus, ids_gaining_class in (("train", [0]), ("test", [0, 1]))
        for doc_id, line in enumerate(repaired_labels)
    ]
    assert_rows(preparation.mend_label_lines(spark, data_dir, output_dir), expected)
    assert_rows(InputTables(spark, output_dir).gold_labels, enumerate(repaired_labels))
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine.parquet")
    assert_rows(quarantine_df, [("train", 0, "ZZ"), ("test", 0, "ZZ")])
    with pytest.raises(FileExistsError):
        preparation.mend_label_lines(spark, data_dir, data_dir)


def test_model_update_is_idempotent_and_retains_first_version(
    spark, odd_dir, tmp_path, fail_once
):
    fail_once(1)
    with pytest.raises(OSError, match="made-up"):
        maintenance.rescore_after_model_update(spark, odd_dir, str(tmp_path))
    maintenance.rescore_after_model_update(spark, odd_dir, str(tmp_path))
    files_before = list_files(tmp_path)
    rerun_df = maintenance.rescore_after_model_update(spark, odd_dir, str(tmp_path))
    assert list_files(tmp_path) == files_before
    assert_matches_sql(rerun_df, maintenance_sql.RESCORE_AFTER_MODEL_UPDATE, odd_dir)
    original_model = load_model(spark, str(tmp_path / "model"), version=1)
    assert_matches_sql(original_model.word_counts(), TRAIN_MODEL, odd_dir)


def test_backfill_reprocesses_only_uncommitted_days(
    spark, inputs, odd_dir, tmp_path, fail_once
):
    feed_df = inputs.table("story_feed")
    output_dir = str(tmp_path)
    fail_once(2)
    with pytest.raises(OSError, match="made-up"):
        backfill(inputs.model, feed_df, output_dir, days_per_commit=2)
    assert backfill(inputs.model, feed_df, output_dir) == list_archive_days(feed_df)[2:]
    assert backfill(inputs.model, feed_df, output_dir) == []
    summary_df = daily_summary(spark, output_dir, inputs.model.classes)
    assert_matches_sql(summary_df, maintenance_sql.BACKFILL_STORY_PREDICTIONS, odd_dir)
    stored_df = read_daily_table(spark, output_dir, DAILY_PREDICTIONS).drop(
        "received_on"
    )
    assert_matches_sql(stored_df, maintenance_sql.SCORE_WITH_SAVED_MODEL, odd_dir)


def test_rerunning_a_day_overwrites_only_its_partition(
    spark, inputs, small_model, tmp_path
):
    feed_df = inputs.table("story_feed")
    output_dir = str(tmp_path / "a")
    reference_dir = str(tmp_path / "b")
    day = backfill(inputs.model, feed_df, output_dir)[1]
    original_rows = read_daily_table(spark, output_dir, DAILY_PREDICTIONS).collect()
    assert backfill(small_model, feed_df, output_dir, day, day, redo=True) == [day]
    backfill(small_model, feed_df, reference_dir, day, day)
    new_rows = read_daily_table(spark, reference_dir, DAILY_PREDICTIONS).collect()
    unchanged_rows = [row for row in original_rows if row.received_on != day]
    assert_rows(
        read_daily_table(spark, output_dir, DAILY_PREDICTIONS),
        unchanged_rows + new_rows,
    )
    assert_rows(
        Store(spark, output_dir).read(DAILY_PREDICTIONS), unchanged_rows + new_rows
    )
    assert list(Path(output_dir).glob(f"predictions/*/received_on={day}"))

    other_days_df = feed_df.where(f"date(received_at) <> '{day}'")
    assert backfill(small_model, other_days_df, output_dir, day, day, redo=True) == [
        day
    ]
    assert_rows(read_daily_table(spark, output_dir, DAILY_PREDICTIONS), unchanged_rows)


def test_audit_writes_one_row_per_finding(spark, odd_dir, tmp_path):
    counts_df = preparation.audit_inputs(spark, odd_dir, str(tmp_path / "report"))
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert report_df.columns == ["corpus", "doc_id", "finding"]
    assert report_df.distinct().count() == sum(
        row.n_rows for row in counts_df.collect()
    )
    assert ("train", 998, "no_document") in report_df.collect()


def test_stop_word_candidates_are_written_as_a_stop_list(spark, odd_dir, tmp_path):
    candidates_df = preparation.stop_word_candidates(
        spark, odd_dir, str(tmp_path / "words")
    )
    assert not candidates_df.isEmpty()
    assert_rows(
        read_stop_words(spark, str(tmp_path / "words")),
        candidates_df[["token"]].collect(),
    )
