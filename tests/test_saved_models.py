"""Test saving, loading and merging models, including deliberately corrupted model directories."""

import shutil
from pathlib import Path

import pytest

from tests.comparing import assert_rows
from tests.small_corpus import (
    TEST_ROWS,
    TRAIN_ROWS,
    make_corpus_df,
    train_small_model,
    make_tokenizer,
)
from topicsieve import (
    ModelFolderError,
    Tokenizer,
    load_model,
    merge,
    predict,
    save_model,
    train,
)


@pytest.fixture
def saved(small_model, tmp_path) -> Path:
    save_model(small_model, str(tmp_path / "model"))
    return tmp_path / "model"


def rewrite_saved_table(spark, model_dir: Path, table_name: str, transform) -> None:
    (segment,) = (model_dir / table_name).iterdir()
    df = transform(spark.read.parquet(str(segment))).checkpoint()
    df.write.mode("overwrite").parquet(str(segment))


@pytest.mark.parametrize(
    "options", [{}, {"word_pairs": True}, {"buckets": 64, "drop_numbers": False}]
)
def test_save_load_round_trip_preserves_counts_and_predictions(
    spark, tmp_path, options
):
    model = train_small_model(spark, **options)
    docs_df = make_corpus_df(spark, TEST_ROWS).drop("labels")
    save_model(model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert_rows(loaded.word_counts(), model.word_counts().collect())
    assert_rows(predict(loaded, docs_df), predict(model, docs_df).collect())


def test_save_does_not_overwrite_existing_model(small_model, saved):
    with pytest.raises(FileExistsError):
        save_model(small_model, str(saved))


def test_load_rejects_partially_written_model(spark, small_model, tmp_path, fail_once):
    fail_once(1)
    with pytest.raises(OSError, match="made-up"):
        save_model(small_model, str(tmp_path / "model"))
    with pytest.raises(ModelFolderError, match="no finished model"):
        load_model(spark, str(tmp_path / "model"))


@pytest.mark.parametrize("table", ["word_counts", "stop_words"])
def test_load_rejects_missing_table(spark, saved, table):
    shutil.rmtree(saved / table)
    with pytest.raises(ModelFolderError, match="cannot be read"):
        load_model(spark, str(saved))


@pytest.mark.parametrize("table", ["word_counts", "stop_words"])
def test_load_rejects_missing_rows(spark, saved, table):
    rewrite_saved_table(spark, saved, table, lambda df: df.limit(2))
    with pytest.raises(ModelFolderError, match="do not add up|incomplete"):
        load_model(spark, str(saved))


@pytest.mark.parametrize("files", ["_versions/*.json", "word_counts/*/*.parquet"])
def test_load_rejects_truncated_file(spark, saved, files):
    for path in saved.glob(files):
        path.write_bytes(path.read_bytes()[:20])
    with pytest.raises(ModelFolderError, match="cannot be read"):
        load_model(spark, str(saved))


def test_load_rejects_schema_mismatch(spark, saved):
    rewrite_saved_table(
        spark, saved, "word_counts", lambda df: df.withColumnRenamed("token", "term")
    )
    with pytest.raises(ModelFolderError, match="instead of"):
        load_model(spark, str(saved))


def test_load_rejects_unknown_version(spark, saved):
    with pytest.raises(ModelFolderError, match="versions 1 to 1"):
        load_model(spark, str(saved), version=2)


def test_merge_in_any_order_matches_training_on_full_corpus(spark, small_model):
    models = [
        train_small_model(spark, rows)
        for rows in (TRAIN_ROWS[:2], TRAIN_ROWS[2:5], TRAIN_ROWS[5:])
    ]
    for ordered_models in (models, models[::-1]):
        assert_rows(
            merge(*ordered_models).word_counts(), small_model.word_counts().collect()
        )


def test_merge_rejects_mismatched_classes_or_tokenizers(spark, small_model):
    corpus_df = make_corpus_df(spark, TRAIN_ROWS)
    with pytest.raises(ValueError, match="class sets differ"):
        merge(small_model, train(corpus_df, ["CCAT"], small_model.tokenizer))
    for tokenizer in (
        Tokenizer(),
        make_tokenizer(spark, ["the"]),
        make_tokenizer(spark, word_pairs=True),
    ):
        with pytest.raises(ValueError, match="stop lists or token options differ"):
            merge(small_model, train(corpus_df, tokenizer=tokenizer))
