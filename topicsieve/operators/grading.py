"""Evaluate predictions against gold label lines and build evaluation reports.

A prediction is correct if it exactly matches any entry of the gold label line. Documents without
a prediction or without a gold row are not graded.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    nullif,
    try_divide,
    when,
)

from topicsieve.functions.labels import class_array, gold_entries
from topicsieve.functions.text import string_sql
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    total,
    to_array_column,
)
from topicsieve.operators.model import explode_per_class
from topicsieve.sources.tables import create_local_dataframe

# The lower bound, in tokens, and the name of each document length bucket.
LENGTH_BUCKETS = ((1, "1-9"), (10, "10-49"), (50, "50-199"), (200, "200+"))

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 3.841459

METRIC_FORMULAS = {
    "precision_rate": "{tp} / greatest({tp} + {fp}, 1)",
    "recall_rate": "{tp} / greatest({tp} + {fn}, 1)",
    "f1": "2 * {tp} / greatest(2 * {tp} + {fp} + {fn}, 1)",
}


def with_gold_labels(
    df: DataFrame, gold_labels: DataFrame, keep_ungraded: bool = False
) -> DataFrame:
    """Add each document's gold label line as ``gold``, treating a null line as empty.

    Documents without a gold row are dropped, or get a null ``gold`` if ``keep_ungraded`` is set.
    """
    gold = gold_labels.select("doc_id", coalesce("labels", lit("")).alias("gold"))
    return df.join(gold, "doc_id", "left" if keep_ungraded else "inner")


def in_gold(label_column: str) -> Column:
    """Return whether the label in ``label_column`` is an entry of ``gold``."""
    return array_contains(gold_entries("gold"), col(label_column))


def gold_flags(classes: Sequence[str]) -> list[str]:
    """Return one SQL predicate per class that tests whether it is an entry of ``gold``."""
    return map_elementwise(
        "array_contains(split(gold, ','), {label})",
        label=list(map(string_sql, classes)),
    )


def grade(
    predictions: DataFrame, gold_labels: DataFrame, keep_ungraded: bool = False
) -> DataFrame:
    """Join predictions to their gold labels, adding ``gold`` and the boolean ``correct``."""
    joined = with_gold_labels(predictions, gold_labels, keep_ungraded)
    return joined.withColumn("correct", when(isnotnull("gold"), in_gold("prediction")))


def accuracy_aggregates() -> list[Column]:
    """Return the ``n_correct`` and ``n_total`` aggregates over graded rows."""
    return [count_if("correct").alias("n_correct"), count("*").alias("n_total")]


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, which is null where nothing was graded."""
    return counts.withColumn("accuracy", try_divide("n_correct", "n_total"))


def accuracy(graded: DataFrame) -> DataFrame:
    """Return one row with ``n_correct``, ``n_total``, ``accuracy`` and ``accuracy_pct``."""
    overall = with_accuracy(graded.agg(*accuracy_aggregates()))
    return overall.withColumn("accuracy_pct", col("accuracy") * 100)


def accuracy_by_source_and_length(graded: DataFrame) -> DataFrame:
    """Compute accuracy by ``source``, length bucket, both and overall; ``*`` means all values."""
    bucket_cases = [
        when(col("n_tokens") >= start, name) for start, name in reversed(LENGTH_BUCKETS)
    ]
    grouping_level = get(
        lit(["both", "source", "length", "all"]), grouping_id().cast("int")
    )
    return with_accuracy(
        graded.fillna({"source": ""})
        .withColumn("length_band", coalesce(*bucket_cases))
        .cube("source", "length_band")
        .agg(grouping_level.alias("grouped_by"), *accuracy_aggregates())
        .fillna("*", ["source", "length_band"])
        .select("grouped_by", "source", "length_band", "n_correct", "n_total")
    )


def confusion_matrix(graded: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count documents by gold class set and prediction, counting each document once."""
    matched_classes = array_join(
        array_intersect(class_array(sorted(classes)), gold_entries("gold")), ","
    )
    gold_classes = coalesce(nullif(matched_classes, lit("")), lit("NONE")).alias(
        "gold_classes"
    )
    cells = graded.groupBy(gold_classes, "prediction").agg(count("*").alias("n_docs"))
    row_total = F.sum("n_docs").over(Window.partitionBy("gold_classes"))
    return cells.withColumn("row_share", col("n_docs") / row_total)


def precision_recall(
    df: DataFrame, classes: Sequence[str], chosen: Sequence[str] | None = None
) -> DataFrame:
    """Compute precision, recall and F1 per class, plus their ``MICRO`` and ``MACRO`` averages.

    ``chosen`` holds one SQL predicate per class that tests whether the class was predicted for a
    row. By default, the ``prediction`` column is used. A ratio with a zero denominator is 0.
    """
    outcomes = _build_outcome_exprs(classes, chosen)
    aggregated = df.agg(
        *[
            to_array_column(
                map_elementwise("count_if({case})", case=outcomes[name])
            ).alias(name)
            for name in outcomes
        ]
    )
    counts = {name: array_elements(name, len(classes)) for name in outcomes}
    micro_counts = {name: [total(terms)] for name, terms in counts.items()}
    report = {name: counts[name] + 2 * micro_counts[name] for name in outcomes}
    for name, formula in METRIC_FORMULAS.items():
        per_class = map_elementwise(formula, **counts)
        report[name] = [
            *per_class,
            *map_elementwise(formula, **micro_counts),
            f"{total(per_class)} / {len(classes)}",
        ]
    labels = [*classes, "MICRO", "MACRO"]
    return aggregated.select(explode_per_class(labels, range(len(labels)), **report))


def multi_label_precision_recall(
    decisions: DataFrame, gold_labels: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute :func:`precision_recall` for rows of ``doc_id``, ``label`` and ``assigned``."""
    assigned_flags = map_elementwise(
        "bool_or(assigned AND label = {label})", label=list(map(string_sql, classes))
    )
    per_document = decisions.groupBy("doc_id").agg(
        to_array_column(assigned_flags).alias("given")
    )
    graded = with_gold_labels(per_document, gold_labels)
    return precision_recall(
        graded, classes, chosen=array_elements("given", len(classes))
    )


def compare_with_baseline(
    baseline: DataFrame, candidates: Mapping[str, DataFrame], gold_labels: DataFrame
) -> DataFrame:
    """Report each candidate's accuracy and whether it differs significantly from the baseline's.

    McNemar's test uses only the documents that exactly one of the two classifiers gets right, so
    it detects differences that two separate confidence intervals would hide.
    """
    candidate_predictions = (
        predictions.select(lit(name).alias("classifier"), "doc_id", "prediction")
        for name, predictions in candidates.items()
    )
    graded_baseline = grade(baseline, gold_labels).selectExpr(
        "doc_id", "gold", "correct AS was_correct"
    )
    counts = (
        reduce(DataFrame.unionByName, candidate_predictions)
        .join(graded_baseline, "doc_id")
        .withColumn("correct", in_gold("prediction"))
        .groupBy("classifier")
        .agg(
            *accuracy_aggregates(),
            expr("avg(int(correct)) AS accuracy"),
            expr("count_if(correct AND NOT was_correct) AS n_gained"),
            expr("count_if(was_correct AND NOT correct) AS n_lost"),
        )
    )
    chi_square = expr("pow(n_gained - n_lost, 2) / greatest(n_gained + n_lost, 1)")
    return counts.withColumns(
        {
            "chi_square": chi_square,
            "is_significant": chi_square > CHI_SQUARE_CRITICAL_VALUE,
        }
    )


def bootstrap_intervals(
    graded: DataFrame, classes: Sequence[str], resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for accuracy and macro F1.

    Both metrics depend only on the cell counts of the confusion matrix, which are multinomial when
    documents are sampled with replacement. The documents are therefore read once, and resamples
    are drawn over the cells. With K classes there are at most K * 2**K cells.
    """
    outcomes = [
        to_array_column(exprs).alias(name)
        for name, exprs in _build_outcome_exprs(classes).items()
    ]
    cells = sorted(graded.groupBy(*outcomes).count().collect())
    cell_counts = np.array([cell["count"] for cell in cells], dtype=np.int64)
    n_total = int(cell_counts.sum())
    rows = [(metric, 0, None, None, None) for metric in ("accuracy", "macro_f1")]
    if n_total:
        draws = np.random.default_rng(seed).multinomial(
            n_total, cell_counts / n_total, resamples
        )
        samples = np.vstack([cell_counts, draws])
        tp, fp, fn = (
            samples @ np.array([cell[outcome_index] for cell in cells])
            for outcome_index in range(3)
        )
        metrics = {
            "accuracy": tp.sum(axis=1) / n_total,
            "macro_f1": (2 * tp / np.maximum(2 * tp + fp + fn, 1)).mean(axis=1),
        }
        rows = [
            (
                metric,
                n_total,
                float(values[0]),
                *np.percentile(values[1:], [2.5, 97.5]).tolist(),
            )
            for metric, values in metrics.items()
        ]
    schema = "metric STRING, n_total BIGINT, observed DOUBLE, low DOUBLE, high DOUBLE"
    return create_local_dataframe(graded.sparkSession, rows, schema)


def _build_outcome_exprs(
    classes: Sequence[str], chosen: Sequence[str] | None = None
) -> dict[str, list[str]]:
    """Build per-class SQL predicates for true positives, false positives and false negatives."""
    chosen = chosen or map_elementwise(
        "prediction = {label}", label=list(map(string_sql, classes))
    )
    flags = {"given": chosen, "due": gold_flags(classes)}
    return {
        "tp": map_elementwise("{given} AND {due}", **flags),
        "fp": map_elementwise("{given} AND NOT {due}", **flags),
        "fn": map_elementwise("NOT {given} AND {due}", **flags),
    }
