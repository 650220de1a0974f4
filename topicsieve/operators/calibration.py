"""Ranking metrics, threshold selection and probability calibration for model scores."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    sequence,
    try_divide,
)

from topicsieve.functions.scores import (
    best_class,
    probabilities,
    rank_classes,
    round_score,
)
from topicsieve.functions.vectors import (
    array_sql,
    dot,
    map_elementwise,
    array_elements,
    total,
    to_array_column,
)
from topicsieve.operators.grading import (
    gold_flags,
    accuracy_aggregates,
    in_gold,
    with_gold_labels,
)
from topicsieve.operators.line_search import LogLossLine
from topicsieve.operators.lookup import lookup, materialize_with_size
from topicsieve.operators.model import Model
from topicsieve.operators.ranking import max_row_per_key, with_running_totals
from topicsieve.operators.scoring import score
from topicsieve.sources.folders import materialize
from topicsieve.sources.tables import create_local_dataframe

CONFIDENCE_BIN_STARTS = (0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99, 0.999)


def ranking_quality(model: Model, docs: DataFrame, gold_labels: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each trained class.

    Documents are ranked by margin: the class's score minus the highest score of the other classes.
    """
    scores = array_elements("scores", len(model.classes))
    trained_indices = model.trained_slots
    label_rows = [
        (model.classes[i],) for i in trained_indices if len(trained_indices) > 1
    ]
    other_scores = [
        array_sql([None, *scores[:i], *scores[i + 1 :]]) for i in range(len(scores))
    ]
    margins = map_elementwise(
        "{own} - array_max({rivals})", own=scores, rivals=other_scores
    )
    class_margins = with_gold_labels(score(model, docs), gold_labels).select(
        model.per_trained_class(lead=margins, positive=gold_flags(model.classes))
    )
    positives = col("hits").cast("double")
    negatives = col("misses")
    true_positives = col("running_hits")
    false_positives = col("running_misses")
    concordant_pairs = positives * (
        col("total_misses") - false_positives + negatives / 2
    )
    precision = true_positives / (true_positives + false_positives)
    metrics = (
        _cumulative_counts_by_level(class_margins, round_score("lead"))
        .groupBy("label")
        .agg(
            F.sum("hits").alias("n_positive"),
            F.sum("misses").alias("n_negative"),
            try_divide(
                F.sum(concordant_pairs), F.sum(positives) * F.sum(negatives)
            ).alias("roc_auc"),
            try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )
    labels = create_local_dataframe(docs.sparkSession, label_rows, "label STRING")
    return labels.join(metrics, "label", "left").fillna(0, ["n_positive", "n_negative"])


def find_best_thresholds(log_odds: DataFrame, gold_labels: DataFrame) -> DataFrame:
    """Return the highest ``log_odds`` threshold that maximizes F1 for each ``label``.

    A document is assigned the class at or above the threshold. Every distinct value is a candidate.
    ``f1`` is measured on the labels used to select the threshold, so it is optimistic.
    ``held_out_f1`` uses two-fold cross-validation, with folds split by even and odd document ids.
    """
    examples = with_gold_labels(log_odds, gold_labels).withColumn(
        "positive", in_gold("label")
    )
    examples = materialize(
        examples.selectExpr("label", "log_odds", "positive", "pmod(doc_id, 2) AS half")
    )
    fold_thresholds = _select_best_thresholds(
        examples.withColumn("label", expr("concat(1 - half, label)"))
    )
    threshold_lookup = materialize_with_size(
        fold_thresholds.selectExpr("label AS part", "threshold")
    )
    held_out_metrics = (
        lookup(
            examples.withColumn("part", expr("concat(half, label)")),
            threshold_lookup,
            ["part"],
        )
        .withColumn("given", expr("log_odds >= threshold"))
        .groupBy("label")
        .agg(
            expr(
                "2 * count_if(given AND positive) "
                "/ greatest(count_if(given) + count_if(positive), 1) AS held_out_f1"
            )
        )
    )
    return _select_best_thresholds(examples).join(held_out_metrics, "label")


def shortlist_classes(
    model: Model,
    calibration_docs: DataFrame,
    gold_labels: DataFrame,
    docs: DataFrame,
    coverage_pct: int = 98,
) -> DataFrame:
    """Return the smallest set of top ``classes`` meeting the target coverage for each of ``docs``.

    Uses split conformal prediction. The nonconformity score is the gap between the top class and
    the best gold class. Every class within the ``coverage_pct`` percentile of that gap on the
    held-out ``calibration_docs`` is included. If there are too few calibration documents, all
    trained classes are included.
    """
    scores = array_elements("scores", len(model.classes))
    gold_scores = map_elementwise(
        "if({due}, {score}, NULL)", due=gold_flags(model.classes), score=scores
    )
    gap = round_score(
        array_max("scores") - array_max(to_array_column(gold_scores))
    ).alias("gap")
    calibration_scores = with_gold_labels(score(model, calibration_docs), gold_labels)
    gap_counts = calibration_scores.groupBy(lit(0).alias("pool"), gap).count()
    (max_gap,) = (
        with_running_totals(
            materialize(gap_counts).where("gap IS NOT NULL"),
            "pool",
            asc("gap"),
            ["count"],
        )
        .where(col("running_count") * 100 >= (col("total_count") + 1) * coverage_pct)
        .agg(coalesce(F.min("gap"), lit(math.inf)))
        .first()
    )

    def is_within_max_gap(entry: Column) -> Column:
        return round_score(array_max("scores") - entry["log_score"]) <= max_gap

    prediction_set = F.filter(rank_classes(model.classes), is_within_max_gap)[
        "label"
    ].alias("listed")
    return (
        score(model, docs)
        .select("doc_id", prediction_set)
        .selectExpr(
            "doc_id", "array_join(listed, ',') AS classes", "size(listed) AS n_classes"
        )
    )


def calibration_table(
    model: Model,
    docs: DataFrame,
    gold_labels: DataFrame,
    bin_starts: Sequence[float] = CONFIDENCE_BIN_STARTS,
) -> DataFrame:
    """Return mean confidence and accuracy per bin, and the coverage of a threshold at its start."""
    confidence = round_score(get(probabilities(), "best.slot")).alias("confidence")
    bin_expr = total(map_elementwise("int(confidence >= {start})", start=bin_starts))
    bins = (
        with_gold_labels(score(model, docs), gold_labels)
        .withColumn("best", best_class(model.classes))
        .select(confidence, in_gold("best.label").alias("correct"))
        .groupBy(expr(bin_expr).alias("own_bin"))
        .agg(*accuracy_aggregates(), F.sum("confidence").alias("confidence"))
    )

    def sum_where(column: str, condition: str = "true") -> Column:
        return expr(f"sum({column}) FILTER (WHERE {condition})")

    in_bin = "own_bin = bin_no"
    is_covered = "own_bin >= bin_no"
    n_docs = sum_where("n_total", in_bin)
    n_covered = sum_where("n_total", is_covered)
    return (
        bins.withColumn("bin_no", explode(sequence(lit(1), lit(len(bin_starts)))))
        .groupBy("bin_no")
        .agg(
            n_docs.alias("n_docs"),
            (sum_where("confidence", in_bin) / n_docs).alias("mean_confidence"),
            (sum_where("n_correct", in_bin) / n_docs).alias("accuracy"),
            (n_covered / sum_where("n_total")).alias("coverage"),
            (sum_where("n_correct", is_covered) / n_covered).alias("covered_accuracy"),
        )
        .where(isnotnull("n_docs"))
    )


def fit_temperature(
    model: Model,
    docs: DataFrame,
    gold_labels: DataFrame,
    low: float = 0.1,
    high: float = 1000.0,
) -> DataFrame:
    """Find the temperature (score divisor) between ``low`` and ``high`` that minimizes log loss.

    Only documents with exactly one trained class among their gold labels are used. The search runs
    over the inverse temperature, in which the loss is convex.
    """
    trained_indices = model.trained_slots
    scores = [f"scores[{i}]" for i in trained_indices]
    target = map_elementwise(
        "double({flag})", flag=gold_flags([model.classes[i] for i in trained_indices])
    )
    relative_scores = map_elementwise(
        "{own} - {gold}", own=scores, gold=dot(scores, target)
    )
    examples = (
        with_gold_labels(score(model, docs), gold_labels)
        .where(f"{total(target)} = 1")
        .select(
            to_array_column([0.0] * len(trained_indices)).alias("start"),
            to_array_column(relative_scores).alias("direction"),
            to_array_column(target).alias("target"),
        )
    )
    line_search = LogLossLine(materialize(examples), len(trained_indices))
    row = (0, None, None, None)
    if line_search.n_docs:
        (baseline,) = line_search.probe([1.0])
        optimum = (
            baseline if line_search.is_flat else line_search.minimize(1 / high, 1 / low)
        )
        row = (line_search.n_docs, 1 / optimum.step, baseline.loss, optimum.loss)
    schema = "n_docs BIGINT, temperature DOUBLE, loss_before DOUBLE, loss_after DOUBLE"
    return create_local_dataframe(docs.sparkSession, [row], schema)


def _select_best_thresholds(examples: DataFrame) -> DataFrame:
    candidates = _cumulative_counts_by_level(examples, col("log_odds")).selectExpr(
        "label",
        "level AS threshold",
        "running_hits + running_misses AS n_assigned",
        "running_hits / n_assigned AS precision_rate",
        "running_hits / greatest(total_hits, 1) AS recall_rate",
        "2 * running_hits / (n_assigned + total_hits) AS f1",
    )
    return max_row_per_key(candidates, ["label"], ["f1", "threshold"]).select(
        candidates.columns
    )


def _cumulative_counts_by_level(examples: DataFrame, score_col: Column) -> DataFrame:
    """Accumulate positives (``hits``) and negatives (``misses``) per ``label`` by descending score.

    Tied scores are aggregated first, so any number of duplicate documents becomes a single row.
    """
    counts_by_score = examples.groupBy("label", score_col.alias("level")).agg(
        expr("count_if(positive) AS hits"), expr("count_if(NOT positive) AS misses")
    )
    return with_running_totals(
        materialize(counts_by_score), "label", desc("level"), ["hits", "misses"]
    )
