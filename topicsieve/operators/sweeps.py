"""Hyperparameter sweeps that compare classifier settings by holdout accuracy.

All settings of a sweep are packed into one wide vector, with one block of class slots per setting.
The training and test data are therefore scanned once, regardless of the number of settings.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    expr,
    inline,
    lit,
    pmod,
    transform,
    when,
)

from topicsieve.functions.labels import class_count_increments, gold_entries
from topicsieve.functions.scores import best_class, linear_scores
from topicsieve.functions.text import is_number_sql
from topicsieve.functions.vectors import (
    split_into_blocks,
    map_elementwise,
    array_elements,
    sum_elementwise,
    to_array_column,
)
from topicsieve.operators.grading import with_accuracy, with_gold_labels
from topicsieve.operators.lookup import lookup
from topicsieve.operators.model import (
    Model,
    normalize_classes,
    count_words,
    log_priors,
    require_vocabulary,
    select_training_documents,
)
from topicsieve.operators.scoring import log_counts, sum_weights
from topicsieve.operators.tally import Tally
from topicsieve.operators.tokenizer import StopList, Tokenizer
from topicsieve.operators.word_usage import WordUsage


class _ModelTotals(NamedTuple):
    """Aggregate counts of the model trained with one setting."""

    class_docs: Sequence[int]
    class_tokens: Sequence[int]
    n_docs: int
    n_counts: int
    vocabulary: int

    @property
    def token_costs(self) -> list[float]:
        return [
            math.log(max(n_tokens + self.vocabulary, 1))
            for n_tokens in self.class_tokens
        ]


def smoothing_sweep(
    model: Model,
    docs: DataFrame,
    gold_labels: DataFrame,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0),
) -> DataFrame:
    """Compute accuracy per smoothing constant. Ties for ``is_best`` go to the smallest alpha."""
    alphas, tally = sorted(set(map(float, alphas))), model.tally
    weight_exprs = [
        term
        for a in alphas
        for term in map_elementwise("ln({n} + {alpha})", n=tally.counts, alpha=a)
    ]
    weight_sums_df = sum_weights(
        docs, model.tokenizer.occurrences, tally.weights(weight_exprs)
    )
    score_cols = [
        linear_scores(model.log_priors, model.log_denominators(alpha), block=block)
        for block, alpha in enumerate(alphas)
    ]
    best_index_expr = "array_position(n_correct, array_max(n_correct)) - 1"
    report_df = _explode_settings(
        _evaluate_settings(weight_sums_df, gold_labels, model.classes, score_cols),
        alpha=to_array_column(alphas),
        is_best=to_array_column(
            f"{best_index_expr} = {block}" for block in range(len(alphas))
        ),
    )
    return with_accuracy(report_df).select(
        "alpha", "n_correct", "n_total", "accuracy", "is_best"
    )


def learning_curve(
    corpus: DataFrame,
    docs: DataFrame,
    gold_labels: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    percentages: Sequence[int] = (5, 10, 25, 50, 100),
) -> DataFrame:
    """Compute accuracy and vocabulary size for models trained on nested samples of the corpus.

    A document is in a sample if its ``doc_id`` modulo 100 is less than the percentage.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    train_df = select_training_documents(corpus, classes).withColumn(
        "lot", pmod("doc_id", lit(100))
    )
    increments = _build_filtered_count_exprs(
        class_count_increments(n_classes),
        map_elementwise("lot < {pct}", pct=percentages),
    )
    tally = Tally.of(tokenizer.occurrences(train_df, document_row=True), increments)
    model_totals = _read_totals_per_setting(tally, n_classes)

    count_exprs = [
        n
        for block in split_into_blocks(tally.counts, n_classes + 1)
        for n in block[:n_classes]
    ]
    weight_sums_df = sum_weights(
        docs, tokenizer.occurrences, tally.weights(log_counts(count_exprs))
    )
    score_cols = [
        _score_setting(totals, block, "n_tokens")
        for block, totals in enumerate(model_totals)
    ]
    report_df = _explode_settings(
        _evaluate_settings(weight_sums_df, gold_labels, classes, score_cols),
        pct=lit(list(percentages)),
        n_train=to_array_column(totals.n_docs for totals in model_totals),
        vocabulary=to_array_column(totals.vocabulary for totals in model_totals),
    )
    return with_accuracy(report_df)


def vocabulary_pruning_sweep(
    usage: WordUsage,
    docs: DataFrame,
    gold_labels: DataFrame,
    thresholds: Sequence[int] = (1, 2, 5, 20),
) -> DataFrame:
    """Compute model size and accuracy for each minimum document frequency (``min_docs``)."""
    tally = require_vocabulary(usage.tally)
    predicates = map_elementwise(
        "{holding} >= {min_docs}", holding=usage.docs_holding, min_docs=thresholds
    )
    model_totals = _compute_filtered_totals(tally.words, usage.counts, predicates)

    template = "if({keep}, ln({n} + 1) - {cost}, 0)"
    weight_exprs = []
    for predicate, totals in zip(predicates, model_totals):
        weight_exprs += map_elementwise(
            template, keep=predicate, n=usage.counts, cost=totals.token_costs
        )
    weight_sums_df = sum_weights(
        docs, usage.tokenizer.occurrences, tally.weights(weight_exprs)
    )
    score_cols = [
        linear_scores(usage.log_priors, block=block) for block in range(len(predicates))
    ]
    report_df = _explode_settings(
        _evaluate_settings(weight_sums_df, gold_labels, usage.classes, score_cols),
        min_docs=lit(list(thresholds)),
        vocabulary=to_array_column(totals.vocabulary for totals in model_totals),
        n_counts=to_array_column(totals.n_counts for totals in model_totals),
    )
    return with_accuracy(report_df)


def token_filter_comparison(
    corpus: DataFrame,
    docs: DataFrame,
    gold_labels: DataFrame,
    classes: Sequence[str],
    stop_list: StopList,
) -> DataFrame:
    """Compare accuracy for every on/off combination of the stop word and number filters.

    The baseline has both filters on. ``n_gained`` and ``n_lost`` count the documents that become,
    or stop being, correctly classified relative to it.
    """
    classes, raw_tokenizer = normalize_classes(classes), Tokenizer(drop_numbers=False)
    settings = list(product((True, False), repeat=2))
    predicates = [
        f"NOT ({drop_stop} AND is_stop_word OR {drop_numbers} AND is_number)"
        for drop_stop, drop_numbers in settings
    ]

    def with_filter_flags(df: DataFrame) -> DataFrame:
        return stop_list.flag(df).withColumn("is_number", expr(is_number_sql("token")))

    tally = count_words(corpus, classes, raw_tokenizer)
    model_totals = _compute_filtered_totals(
        with_filter_flags(tally.words), tally.counts, predicates
    )

    weight_exprs = [
        f"if({predicate}, {w}, 0)"
        for predicate in predicates
        for w in array_elements("weights", len(classes))
    ]
    weight_table = tally.weights(log_counts(tally.counts))
    weight_sums_df = (
        with_filter_flags(
            lookup(raw_tokenizer.occurrences(docs), weight_table, ["token"])
        )
        .groupBy("doc_id")
        .agg(
            to_array_column(map_elementwise("count_if({keep})", keep=predicates)).alias(
                "lengths"
            ),
            sum_elementwise(weight_exprs).alias("evidence"),
        )
    )
    score_cols = [
        _score_setting(
            totals._replace(class_docs=tally.documents), block, f"lengths[{block}]"
        )
        for block, totals in enumerate(model_totals)
    ]
    return _explode_settings(
        _evaluate_settings(
            weight_sums_df, gold_labels, classes, score_cols, against_first=True
        ),
        drops_stop_words=lit([drop_stop for drop_stop, _ in settings]),
        drops_numbers=lit([drop_numbers for _, drop_numbers in settings]),
        vocabulary=to_array_column(totals.vocabulary for totals in model_totals),
    )


def _build_filtered_count_exprs(
    count_exprs: Sequence[str], predicates: Sequence[str]
) -> list[str]:
    """Build one block per predicate: the filtered class counts plus a class-independent count."""
    return [
        f"if({predicate}, {n}, 0)"
        for predicate in predicates
        for n in (*count_exprs, 1)
    ]


def _read_totals_per_setting(tally: Tally, n_classes: int) -> list[_ModelTotals]:
    """Extract per-setting totals from a tally of :func:`_build_filtered_count_exprs` blocks."""
    stats = (tally.documents, tally.occurrences, tally.distinct)
    stat_blocks = (split_into_blocks(stat, n_classes + 1) for stat in stats)
    return [
        _ModelTotals(
            docs[:n_classes],
            tokens[:n_classes],
            docs[n_classes],
            sum(words[:n_classes]),
            words[n_classes],
        )
        for docs, tokens, words in zip(*stat_blocks)
    ]


def _compute_filtered_totals(
    words_df: DataFrame, count_exprs: Sequence[str], predicates: Sequence[str]
) -> list[_ModelTotals]:
    filtered_exprs = _build_filtered_count_exprs(count_exprs, predicates)
    tally = Tally.summarize(
        words_df.withColumn("counts", to_array_column(filtered_exprs)),
        len(filtered_exprs),
    )
    return _read_totals_per_setting(tally, len(count_exprs))


def _score_setting(totals: _ModelTotals, block: int, length_expr: str) -> Column:
    """Return multinomial scores, or null if the vocabulary is empty or a document has no tokens."""
    scores = linear_scores(
        log_priors(totals.class_docs), totals.token_costs, length_expr, block
    )
    return when(expr(f"{length_expr} > 0 AND {totals.vocabulary} > 0"), scores)


def _evaluate_settings(
    weight_sums_df: DataFrame,
    gold_labels: DataFrame,
    classes: Sequence[str],
    score_cols: Sequence[Column],
    against_first: bool = False,
) -> DataFrame:
    """Return one row of count arrays indexed by setting. Documents with null scores are skipped."""
    scores_by_name = {
        f"scores_{block}": scores for block, scores in enumerate(score_cols)
    }
    predictions = array(*[best_class(classes, name) for name in scores_by_name])[
        "label"
    ]
    is_correct = transform(
        predictions, lambda label: array_contains(gold_entries("gold"), label)
    )
    graded_df = (
        with_gold_labels(weight_sums_df, gold_labels)
        .withColumns(scores_by_name)
        .select(is_correct.alias("grades"))
    )

    agg_templates = {"n_correct": "count_if({grade})", "n_total": "count({grade})"}
    if against_first:
        agg_templates["n_gained"] = "count_if({grade} AND grades[0] IS NOT TRUE)"
        agg_templates["n_lost"] = "count_if(grades[0] AND {grade} IS NOT TRUE)"
    grade_exprs = array_elements("grades", len(score_cols))
    return graded_df.agg(
        *[
            to_array_column(map_elementwise(template, grade=grade_exprs)).alias(name)
            for name, template in agg_templates.items()
        ]
    )


def _explode_settings(metrics_df: DataFrame, **setting_cols: Column) -> DataFrame:
    """Explode the count arrays into one row per setting, with ``setting_cols`` first."""
    arrays_df = metrics_df.withColumns(setting_cols).select(
        *setting_cols, *metrics_df.columns
    )
    return arrays_df.select(inline(arrays_zip(*arrays_df.columns)))
