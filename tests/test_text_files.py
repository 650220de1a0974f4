"""Tests for line-aligned text file I/O and end-to-end classification of text files."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows
from tests.small_corpus import EXPECTED_PREDICTIONS, parts, write
from topicsieve import EmptyModelError, classify_files
from topicsieve.plans.text_files import (
    align_files,
    find_slips,
    grade_file,
    repair_slips,
)
from topicsieve.sources import lines


def test_only_lf_crlf_and_cr_are_line_terminators(spark, tmp_path):
    (tmp_path / "a").write_bytes("a\r\n\nb\r c\x0c\x85 ".encode())
    assert_rows(
        lines.read_lines(spark, str(tmp_path)), enumerate(["a", "", "b", " c\x0c\x85 "])
    )


def test_numbers_lines_in_path_order_regardless_of_input_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 16384)
    configure("spark.sql.files.openCostInBytes", 0)
    write(tmp_path / "a z.txt", range(10))
    write(tmp_path / "a!.txt", range(10, 500))
    write(tmp_path / "b" / "empty.txt", [])
    write(tmp_path / "b" / "large.txt", range(500, 20_000))
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"20000\n20001"))
    assert_rows(
        lines.read_lines(spark, str(tmp_path)), [(n, str(n)) for n in range(20_002)]
    )


def test_changed_input_splits_raise_instead_of_misnumbering(spark, configure, tmp_path):
    lines_df = lines.read_lines(spark, write(tmp_path / "a.txt", range(5000)))
    configure("spark.sql.files.maxPartitionBytes", 4096)
    with pytest.raises(PySparkException, match="split differently"):
        lines_df.collect()


def test_pins_split_count_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "runs_on_one_machine", lambda _: False)
    session = spark.newSession()
    lines.read_lines(session, write(tmp_path / "a.txt", "ab"))
    assert session.conf.get(lines.SPLIT_COUNT_SETTING) == str(
        spark.sparkContext.defaultParallelism
    )


def test_empty_input_has_no_lines(spark, tmp_path):
    assert lines.read_lines(spark, write(tmp_path / "a.txt", [])).isEmpty()


def test_align_files_drops_unmatched_lines(spark, tmp_path):
    docs_path = write(tmp_path / "docs", ["x", "", "z"])
    labels_path = write(tmp_path / "labels", ["", "B"])
    align_files(spark, docs_path, labels_path, str(tmp_path / "out"))
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(0, "x", ""), (1, "", "B")])


@pytest.mark.parametrize(
    "writer, n_files", [(lines.write_one_file, 1), (lines.write_lines, 3)]
)
def test_output_is_sorted(spark, configure, tmp_path, writer, n_files):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    positions = range(0, 5 * lines.LINES_PER_BLOCK, 37)
    df = spark.range(0, positions.stop, positions.step).selectExpr(
        "id", "string(id) AS text"
    )
    writer(df.repartition(4), "id", "text", str(tmp_path / "out"))
    part_files = parts(tmp_path / "out")
    assert len(part_files) == n_files and sum(part_files, []) == list(
        map(str, positions)
    )


def test_writes_and_evaluates_predictions_by_test_line(
    spark, tmp_path, files, gold_file
):
    result = classify_files(
        spark, **files, gold_labels=gold_file, output=str(tmp_path / "out")
    )
    assert parts(tmp_path / "out") == [EXPECTED_PREDICTIONS]
    assert_rows(result.accuracy, [(3, 6, 0.5, 50.0)])


def test_line_aligned_output_has_prediction_for_every_line(spark, tmp_path, files):
    result = classify_files(
        spark, **files, output=str(tmp_path / "out"), line_aligned=True
    )
    assert sum(parts(tmp_path / "out"), []) == [
        *EXPECTED_PREDICTIONS[:3],
        "CCAT",
        *EXPECTED_PREDICTIONS[3:],
    ]
    assert result.accuracy is None


def test_writes_one_empty_file_when_no_predictions(spark, tmp_path, files):
    write(Path(files["test_docs"]), ["", "12"])
    classify_files(spark, **files, output=str(tmp_path / "out"))
    assert parts(tmp_path / "out") == [[]]


def test_requires_output_or_gold_labels(spark, files):
    with pytest.raises(ValueError, match="nothing to do"):
        classify_files(spark, **files)


def test_does_not_overwrite_existing_output(spark, tmp_path, files):
    write(tmp_path / "out" / "part-0", ["kept"])
    with pytest.raises(FileExistsError):
        classify_files(spark, **files, output=str(tmp_path / "out"))
    assert parts(tmp_path / "out") == [["kept"]]


def test_writes_nothing_when_all_training_tokens_are_filtered(spark, tmp_path, files):
    write(Path(files["train_docs"]), ["the 12"])
    with pytest.raises(EmptyModelError):
        classify_files(spark, **files, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_numbers_lines_from_files_folders_and_globs_in_path_order(spark, tmp_path):
    for name in ("a", "b/inner", "c1", "c2", "c3"):
        write(tmp_path / name, [name])
    input_paths = f"{tmp_path}/c{{1,3}},{tmp_path}/a,{tmp_path}/b,{tmp_path}/a"
    assert_rows(
        lines.read_lines(spark, input_paths), enumerate(["a", "b/inner", "c1", "c3"])
    )


def test_evaluates_label_file_without_normalization(spark, tmp_path):
    predictions_path = write(
        tmp_path / "given", ["CCAT", "ccat", "", "CCAT,GCAT", "GCAT", "MCAT"]
    )
    gold_path = write(
        tmp_path / "gold", ["C1,CCAT", "CCAT", "", "CCAT,GCAT", "CCAT, GCAT"]
    )
    assert_rows(grade_file(spark, predictions_path, gold_path), [(6, 5, 1, 5, 20.0)])
    assert_rows(
        grade_file(spark, write(tmp_path / "none", []), gold_path), [(0, 5, 0, 0, None)]
    )


def test_detects_label_misalignment_across_blocks(small_model, tmp_path):
    texts = [
        "profit",
        "vote",
        "stocks rally",
        "vote",
        "profit",
        "42",
        "vote",
        "42",
        "42",
        "42",
    ]
    docs_path = write(tmp_path / "docs", texts)
    label_lines = ["CCAT", "gcat,C1", "", "MCAT", "GCAT", "CCAT", "", "", "GCAT"]
    labels_path = write(tmp_path / "labels", label_lines)
    expected = [(0, 3, 2, 0, 2), (3, 2, 0, 1, 2), (6, 1, 0, -2, 1), (9, 0, 0, 0, 0)]
    assert_rows(
        find_slips(small_model, docs_path, labels_path, block_lines=3, max_shift=2),
        expected,
    )


def test_realigns_labels_from_first_misaligned_line(spark, small_model, tmp_path):
    text_by_label = {"CCAT": "profit", "gcat, C1": "vote", "MCAT": "stocks rally"}
    true_labels = ["\ufeffmarked", *list(text_by_label) * 6][:18]
    docs_path = write(
        tmp_path / "docs", [text_by_label.get(line, "42") for line in true_labels]
    )
    # An extra line shifts the labels down by one from the ninth onward; the last label is missing.
    labels_path = write(
        tmp_path / "labels",
        ["\ufeff" + true_labels[0], *true_labels[1:8], "stray", *true_labels[8:-1]],
    )
    output = str(tmp_path / "repaired")
    expected = [*true_labels[:-1], ""]
    repaired_df = repair_slips(
        small_model, docs_path, labels_path, output, block_lines=6, max_shift=1
    )
    assert_rows(
        repaired_df,
        [(line_no, int(line_no >= 8), line) for line_no, line in enumerate(expected)],
    )
    assert_rows(lines.read_lines(spark, output), enumerate(expected))
    with pytest.raises(FileExistsError):
        repair_slips(small_model, docs_path, labels_path, output)
