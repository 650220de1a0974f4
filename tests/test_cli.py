"""Tests for the command-line interface."""

import shutil

import pytest

from tests.comparing import assert_matches_sql
from tests.small_corpus import EXPECTED_PREDICTIONS, TEST_ROWS, parts
from topicsieve import load_model, save_model
from topicsieve.cli import main
from topicsieve.plans.catalog import JOBS
from topicsieve.plans.preparation_sql import AUDIT_INPUTS
from topicsieve.sources.store import Store
from topicsieve.streaming.stories import PREDICTIONS, SKIPPED


def run(command: str, **options) -> int:
    return main(
        [command, *[f"--{name.replace('_', '-')}={options[name]}" for name in options]]
    )


@pytest.fixture
def model(small_model, tmp_path) -> str:
    save_model(small_model, str(tmp_path / "saved"))
    return str(tmp_path / "saved")


@pytest.fixture
def feeds(odd_dir, tmp_path) -> dict:
    for option, table in (("stories", "story_feed"), ("entries", "label_feed")):
        (tmp_path / option).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / option)
    return {"stories": tmp_path / "stories", "entries": tmp_path / "entries"}


def test_classify_prints_accuracy_percentage(spark, files, gold_file, capsys):
    assert run("classify", **files, gold_labels=gold_file) == 0
    assert capsys.readouterr().out == "50.0\n"


def test_usage_error_is_reported_in_one_line(spark, files, capsys):
    assert run("classify", **files) == 1
    assert capsys.readouterr().err.startswith("topicsieve: nothing to do")


def test_train_and_score_run_as_separate_commands(spark, tmp_path, files):
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "out"
    test_docs = files.pop("test_docs")
    assert run("train", **files, output=model_dir) == 0
    assert run("score", model=model_dir, test_docs=test_docs, output=output_dir) == 0
    predictions_df = spark.read.parquet(str(output_dir)).orderBy("doc_id")
    assert [row.prediction for row in predictions_df.collect()] == EXPECTED_PREDICTIONS


def test_merge(spark, tmp_path, model):
    assert main(["merge", "--models", model, model, "-o", str(tmp_path / "both")]) == 0
    assert load_model(spark, str(tmp_path / "both")).tally.documents == [6, 4, 4, 4]


def test_backfill_accepts_date_range(tmp_path, model, feeds, capsys):
    options = {
        "first_day": "2024-03-11",
        "last_day": "2024-03-12",
        "output": tmp_path / "out",
    }
    assert run("backfill-days", model=model, stories=feeds["stories"], **options) == 0
    assert capsys.readouterr().out == "wrote 2 days\n"


def test_stream_commands_process_available_input(spark, tmp_path, model, feeds, capsys):
    output_dir = str(tmp_path / "out")
    input_dir = feeds["stories"]
    assert (
        run(
            "stream-stories",
            model=model,
            stories=input_dir,
            keep="predictions",
            output=output_dir,
        )
        == 0
    )
    assert (
        sum(
            Store(spark, output_dir).read(table).count()
            for table in (PREDICTIONS, SKIPPED)
        )
        == 60
    )

    assert run("stream-training", model=tmp_path / "live", **feeds) == 0
    assert (
        run(
            "stream-accuracy",
            model=tmp_path / "live",
            **feeds,
            output=tmp_path / "daily",
        )
        == 0
    )
    assert "2024-03-10" in capsys.readouterr().out


def test_english_stop_list_contains_words_and_html_entities(spark, tmp_path):
    assert run("english-stop-list", output=tmp_path / "stop") == 0
    assert {"the", "&amp;", "&euro;"} <= set(sum(parts(tmp_path / "stop"), []))


def test_jobs_command_lists_all_jobs(capsys):
    assert run("jobs") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_writes_result_and_report(spark, odd_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    report_dir = tmp_path / "report"
    assert (
        run(
            "run", job="audit_inputs", data=odd_dir, output=result_dir, store=report_dir
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(result_dir), AUDIT_INPUTS, odd_dir)
    assert report_dir.exists()
    assert run("run", job="train_model", data=odd_dir, store=report_dir) == 1


def test_grade_label_misalignment_and_compare_commands(
    spark, files, gold_file, model, tmp_path, capsys
):
    assert run("grade", labels=files["train_labels"], gold_labels=gold_file) == 0
    assert "accuracy_pct" in capsys.readouterr().out
    misalignments_dir = str(tmp_path / "slips")
    diff_dir = str(tmp_path / "moves")
    run(
        "find-slips",
        model=model,
        test_docs=files["test_docs"],
        labels=gold_file,
        output=misalignments_dir,
    )
    assert spark.read.parquet(misalignments_dir).collect() == [(0, 6, 4, 0, 4)]
    repaired_dir = tmp_path / "repaired"
    run(
        "repair-slips",
        model=model,
        test_docs=files["test_docs"],
        labels=gold_file,
        output=repaired_dir,
    )
    assert sum(parts(repaired_dir), []) == [line for _, line in TEST_ROWS]
    assert (
        run(
            "roll-back",
            model=model,
            version=1,
            predictions=diff_dir,
            documents=misalignments_dir,
        )
        == 1
    )
    main(["compare", "--model", model, "--versions", "1", "1", "--output", diff_dir])
    assert spark.read.parquet(diff_dir).isEmpty()
