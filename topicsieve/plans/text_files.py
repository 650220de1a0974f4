"""End-to-end classification jobs on line-aligned text files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    least,
    sequence,
    sort_array,
    struct,
)

from topicsieve.functions.labels import NEWS_CLASSES, extract_classes
from topicsieve.operators.grading import accuracy, grade, in_gold
from topicsieve.operators.model import Model, train
from topicsieve.operators.scoring import predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources import lines
from topicsieve.sources.folders import materialize, require_path_absent, write_table


@dataclass(frozen=True)
class FileClassificationResult:
    """The result of :func:`classify_files`.

    Attributes:
        predictions: ``doc_id`` (the test line number), ``prediction`` and ``log_score``.
        accuracy: One row with ``n_correct``, ``n_total``, ``accuracy`` and ``accuracy_pct``, if
            gold labels were given.
    """

    predictions: DataFrame
    accuracy: DataFrame | None


def train_from_files(
    spark: SparkSession,
    train_docs: str,
    train_labels: str,
    stop_words: str | None = None,
    classes: Sequence[str] = NEWS_CLASSES,
) -> Model:
    """Train a model on a document file and a label file, joined by line number."""
    stop_words_df = (
        None if stop_words is None else lines.read_stop_words(spark, stop_words)
    )
    corpus_df = lines.read_corpus(spark, train_docs, train_labels)
    return train(corpus_df, classes, Tokenizer.ignoring(stop_words_df))


def classify_files(
    spark: SparkSession,
    train_docs: str,
    train_labels: str,
    test_docs: str,
    gold_labels: str | None = None,
    output: str | None = None,
    stop_words: str | None = None,
    classes: Sequence[str] = NEWS_CLASSES,
    line_aligned: bool = False,
) -> FileClassificationResult:
    """Train a model, classify the test lines, and write and/or evaluate the predictions.

    Every input is a comma-separated list of files, directories or globs with one record per line.

    Args:
        gold_labels: Ground-truth labels for the test documents, used to compute accuracy.
        output: A new directory for the predicted classes, one per line in test line order.
        stop_words: Words to ignore in both training and prediction.
        line_aligned: By default the output is a single part file, and test lines without tokens
            are omitted. If true, those lines get the majority class, so that output line k
            corresponds to test line k, and the files are written in parallel.

    Raises:
        ValueError: If neither ``gold_labels`` nor ``output`` is given.
        EmptyModelError: If no training tokens remain after filtering.
        FileExistsError: If ``output`` exists.
    """
    if gold_labels is None and output is None:
        raise ValueError("nothing to do: give gold labels, an output path, or both")
    if output is not None:
        require_path_absent(spark, output)
    model = train_from_files(spark, train_docs, train_labels, stop_words, classes)
    predictions_df = predict(
        model, lines.read_documents(spark, test_docs), keep_empty=line_aligned
    )
    predictions_df = predictions_df.select("doc_id", "prediction", "log_score")
    if output is not None:
        predictions_df = materialize(predictions_df)
        write_fn = lines.write_lines if line_aligned else lines.write_one_file
        write_fn(predictions_df, "doc_id", "prediction", output)
    if gold_labels is None:
        return FileClassificationResult(predictions_df, None)
    return FileClassificationResult(
        predictions_df,
        accuracy(grade(predictions_df, lines.read_labels(spark, gold_labels))),
    )


def align_files(
    spark: SparkSession, docs_path: str, labels_path: str, output: str
) -> DataFrame:
    """Join documents to their labels and write a table of ``line_no``, ``text`` and ``labels``."""
    corpus_df = lines.read_corpus(spark, docs_path, labels_path)
    return write_table(corpus_df.withColumnRenamed("doc_id", "line_no"), output)


def grade_file(
    spark: SparkSession, predictions_path: str, gold_labels: str
) -> DataFrame:
    """Evaluate a file of predicted classes against a file of gold labels, line by line.

    A prediction is correct if it is non-empty and exactly matches an entry of its gold line.
    Unmatched lines in either input are counted, but not evaluated.

    Returns:
        One row: ``n_predictions``, ``n_gold``, ``n_correct``, ``n_total`` and ``accuracy_pct``.
    """
    predictions_df = lines.read_lines(spark, predictions_path).toDF(
        "line_no", "prediction"
    )
    gold_df = lines.read_lines(spark, gold_labels).toDF("line_no", "gold")
    return (
        predictions_df.join(gold_df, "line_no", "full")
        .agg(
            count("prediction").alias("n_predictions"),
            count("gold").alias("n_gold"),
            count_if((col("prediction") != "") & in_gold("prediction")).alias(
                "n_correct"
            ),
        )
        .withColumn("n_total", least("n_predictions", "n_gold"))
        .withColumn("accuracy_pct", expr("try_divide(100 * n_correct, n_total)"))
    )


def find_slips(
    model: Model,
    docs_path: str,
    labels_path: str,
    block_lines: int = 50,
    max_shift: int = 20,
) -> DataFrame:
    """Detect where, and by how many lines, a label file is misaligned with its document file.

    For each block of document lines, the model's predictions are compared with the labels at every
    shift up to ``max_shift`` in either direction. Each block is joined to its candidate labels in
    a single row, so evaluating the shifts needs no extra shuffle. Ties are broken by the smallest
    absolute shift, then in favor of the negative one.

    Returns:
        One row per block: ``first_line``, the number of lines with tokens (``n_predicted``), the
        match count without a shift (``n_agree``), ``best_shift`` and its match count (``n_best``).
    """
    return _evaluate_shifts(
        model, docs_path, labels_path, block_lines, max_shift
    ).selectExpr(
        f"block_no * {block_lines} AS first_line",
        "bigint(size(array_compact(lines.prediction))) AS n_predicted",
        f"trials[{max_shift}].n AS n_agree",
        "best_shift",
        "array_max(trials).n AS n_best",
    )


def repair_slips(
    model: Model,
    docs_path: str,
    labels_path: str,
    output: str,
    block_lines: int = 50,
    max_shift: int = 20,
) -> DataFrame:
    """Write a copy of a label file that corrects the misalignments found by :func:`find_slips`.

    Each line uses its block's best shift. Where adjacent blocks have different shifts, the boundary
    moves by up to half a block to maximize matches; ties go to the position nearest the original
    boundary, then to the earlier one. The copy has one line per document line, left empty where the
    shifted position is outside the label file.

    Returns:
        Each document's ``line_no``, its ``shift``, and the ``label`` line that was written for it.

    Raises:
        FileExistsError: If ``output`` exists.
    """
    require_path_absent(model.tally.words.sparkSession, output)
    blocks_df = _evaluate_shifts(model, docs_path, labels_path, block_lines, max_shift)
    blocks_df = materialize(
        blocks_df.select("block_no", struct("lines", "near", "best_shift"))
    )
    prev_blocks_df = blocks_df.toDF("block_no", "earlier").withColumn(
        "block_no", col("block_no") + 1
    )
    # Each row spans one block boundary: the second half of a block and the first half of the next.
    block_pairs_df = prev_blocks_df.join(
        blocks_df.toDF("block_no", "later"), "block_no", "full"
    )
    half_block = block_lines // 2
    block_start_expr = f"block_no * {block_lines}"

    def build_shift_comparison_expr(block_col: str, condition: str) -> str:
        old_label_expr, new_label_expr = (
            _shifted_label_expr(f"{block_col}.near", shift_col)
            for shift_col in ("old_shift", "new_shift")
        )
        return (
            f"transform(filter(coalesce({block_col}.lines, array()), own -> own.doc_id {condition}), "
            f"own -> named_struct('line_no', own.doc_id, 'old_label', {old_label_expr}.labels, "
            f"'new_label', {new_label_expr}.labels, 'gain', int({_label_match_expr(old_label_expr)}) - int({_label_match_expr(new_label_expr)})))"
        )

    block_filters = (
        "earlier",
        f">= {block_start_expr} + {half_block - block_lines}",
    ), ("later", f"< {block_start_expr} + {half_block}")
    cumulative_gain_expr = (
        "aggregate(stretch, 0, (n, line) -> n + if(line.line_no < place, line.gain, 0))"
    )
    negated_boundary_expr = (
        f"array_max(transform(sequence({block_start_expr} - {half_block}, {block_start_expr} + {half_block}), place -> "
        f"named_struct('n', {cumulative_gain_expr}, 'nearness', -abs(place - {block_start_expr}), 'back', -place))).back"
    )
    realigned_df = materialize(
        block_pairs_df.withColumn(
            "old_shift", coalesce("earlier.best_shift", "later.best_shift")
        )
        .withColumn("new_shift", coalesce("later.best_shift", "earlier.best_shift"))
        .withColumn(
            "stretch",
            concat(
                *(
                    expr(build_shift_comparison_expr(*block_filter))
                    for block_filter in block_filters
                )
            ),
        )
        .withColumn(
            "border", expr(f"if(old_shift = new_shift, 0, -{negated_boundary_expr})")
        )
        .select("old_shift", "new_shift", "border", inline_outer("stretch"))
        .where("line_no IS NOT NULL")
        .selectExpr(
            "line_no",
            "if(line_no < border, old_shift, new_shift) AS shift",
            "coalesce(if(line_no < border, old_label, new_label), '') AS label",
        )
    )
    lines.write_lines(realigned_df, "line_no", "label", output)
    return realigned_df


def _evaluate_shifts(
    model: Model, docs_path: str, labels_path: str, block_lines: int, max_shift: int
) -> DataFrame:
    """Count the matches between predictions and labels for every block and candidate shift.

    Returns:
        One row per block: its ``lines``, the candidate labels (``near``), the match count for each
        shift (``trials``) and ``best_shift``.
    """
    if block_lines < 1 or max_shift < 0:
        raise ValueError(
            "a block needs a line, and the greatest shift cannot be negative"
        )
    spark = model.tally.words.sparkSession
    prediction_struct = struct(
        "doc_id", expr("if(n_tokens > 0, prediction, NULL) AS prediction")
    )
    blocks_df = (
        predict(model, lines.read_documents(spark, docs_path), keep_empty=True)
        .groupBy(expr(f"doc_id DIV {block_lines} AS block_no"))
        .agg(collect_list(prediction_struct).alias("lines"))
    )
    candidate_block_nos = sequence(
        expr(f"greatest(doc_id - {max_shift}, 0) DIV {block_lines}"),
        expr(f"(doc_id + {max_shift}) DIV {block_lines}"),
    )
    label_struct = struct(
        "doc_id", "labels", extract_classes("labels", model.classes).alias("classes")
    )
    candidate_labels_df = (
        lines.read_labels(spark, labels_path)
        .withColumn("block_no", explode(candidate_block_nos))
        .groupBy("block_no")
        .agg(sort_array(collect_list(label_struct)).alias("near"))
    )
    match_count_expr = f"size(filter(lines, own -> {_label_match_expr(_shifted_label_expr('near', 'shift'))}))"
    shift_scores = expr(
        f"transform(sequence({-max_shift}, {max_shift}), shift -> "
        f"named_struct('n', bigint({match_count_expr}), 'nearness', -abs(shift), 'back', -shift))"
    )
    return (
        blocks_df.join(candidate_labels_df, "block_no", "left")
        .withColumn("trials", shift_scores)
        .withColumn("best_shift", expr("-array_max(trials).back"))
    )


def _shifted_label_expr(candidates_col: str, shift_col: str) -> str:
    """Build SQL for the label at the given shift from document line ``own`` (null if absent)."""
    return f"get({candidates_col}, int(own.doc_id + {shift_col} - {candidates_col}[0].doc_id))"


def _label_match_expr(label_expr: str) -> str:
    return f"array_contains({label_expr}.classes, own.prediction) IS TRUE"
