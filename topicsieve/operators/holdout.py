"""Holdout evaluation: k-fold, leave-one-group-out and leave-one-out cross-validation.

Counts are additive, so the model trained without a group equals the full model minus that group's
counts. Holding out any number of folds, sources or single documents therefore takes one training
pass and one scoring pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    count_if,
    expr,
    lit,
    pmod,
)

from topicsieve.functions.labels import (
    class_count_increments,
    count_class_mentions,
    class_indicators,
    has_any_class,
    training_entries,
)
from topicsieve.functions.scores import naive_bayes_scores
from topicsieve.functions.vectors import (
    Term,
    array_sql,
    split_into_blocks,
    map_elementwise,
    array_elements,
    sum_elementwise,
    total,
    to_array_column,
)
from topicsieve.operators.families import ModelFamily, class_total_aggregates
from topicsieve.operators.grading import with_accuracy
from topicsieve.operators.lookup import lookup, materialize_with_size, estimate_size
from topicsieve.operators.model import (
    normalize_classes,
    count_words,
    select_training_documents,
)
from topicsieve.operators.scoring import select_best_class, log_counts, sum_weights
from topicsieve.operators.tally import Tally, sum_token_counts
from topicsieve.operators.tokenizer import Tokenizer, occurrences
from topicsieve.sources.folders import materialize
from topicsieve.sources.tables import create_local_dataframe


def cross_validate(
    corpus: DataFrame, classes: Sequence[str], tokenizer: Tokenizer, n_folds: int = 5
) -> DataFrame:
    """Compute the accuracy on each fold of a model trained on the other folds.

    A document's fold is ``doc_id`` modulo ``n_folds``. Each word has one row with a block of class
    counts per fold, so the token lookup table has no more rows than the vocabulary.
    """
    classes = normalize_classes(classes)
    width, folds = len(classes), range(n_folds)
    fold = pmod("doc_id", lit(n_folds)).cast("int")
    examples = _tokenize_examples(corpus, classes, tokenizer).withColumn("fold", fold)
    rows = occurrences(select_training_documents(examples, classes), document_row=True)
    increments = [
        f"if(fold = {fold_id}, {increment}, 0)"
        for fold_id in folds
        for increment in class_count_increments(width)
    ]
    fold_counts = Tally.of(rows, increments)

    def sum_other_folds(values: Sequence[Term]) -> list[list[str]]:
        totals = list(map(total, zip(*split_into_blocks(values, width))))
        return [
            map_elementwise("{all} - {own}", all=totals, own=block)
            for block in split_into_blocks(values, width)
        ]

    def select_by_fold(per_fold: Sequence[Sequence[Term]]) -> Column:
        return to_array_column(map(array_sql, per_fold))[col("fold")]

    train_counts = sum_other_folds(fold_counts.counts)
    vocabulary_sizes = fold_counts.words.selectExpr(
        *(f"count_if({total(block)} > 0)" for block in train_counts)
    ).first()
    table = fold_counts.weights(
        log_counts([count for block in train_counts for count in block])
    )
    model_columns = {
        "evidence": F.slice("evidence", col("fold") * width + 1, width),
        "class_docs": select_by_fold(sum_other_folds(fold_counts.documents)),
        "class_tokens": select_by_fold(sum_other_folds(fold_counts.occurrences)),
        "vocabulary": to_array_column(vocabulary_sizes)[col("fold")],
    }
    scored = sum_weights(examples, occurrences, table).withColumns(model_columns)
    predictions = select_best_class(
        scored.withColumn("scores", naive_bayes_scores()), classes
    )
    schema = "fold INT, vocabulary BIGINT"
    fold_vocabulary_sizes = create_local_dataframe(
        corpus.sparkSession, list(enumerate(vocabulary_sizes)), schema
    )
    return _with_group_accuracy(fold_vocabulary_sizes, predictions, "fold")


def leave_group_out(
    corpus: DataFrame, group_column: str, classes: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Compute leave-one-group-out accuracy for each value of the non-null ``group_column``."""
    classes = normalize_classes(classes)
    examples = _tokenize_examples(corpus, classes, tokenizer, group_column)
    family = _train_holdout_models(examples, group_column, classes, tokenizer)
    return _with_group_accuracy(
        family.totals.frame[group_column, "vocabulary"],
        family.predict(examples),
        group_column,
    )


def leave_one_out(
    corpus: DataFrame, classes: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Predict each training document from all the others and flag whether its labels agree."""
    classes = normalize_classes(classes)
    width = len(classes)
    examples = _tokenize_examples(corpus, classes, tokenizer)
    corpus_counts = count_words(examples, classes, tokenizer)
    examples = examples.withColumn("mentions", count_class_mentions("labels", classes))
    indicators = class_indicators(width)
    train_counts = map_elementwise(
        "{n} - tf * {member}", n=corpus_counts.counts, member=indicators
    )
    held_out_tokens = map_elementwise("n_tokens * {member}", member=indicators)
    scored = (
        lookup(tokenizer.bags(examples), corpus_counts.sized(), ["token"])
        .groupBy("doc_id", "labels")
        .agg(
            F.sum("tf").alias("n_tokens"),
            expr(
                f"{corpus_counts.vocabulary} - count_if({total(train_counts)} = 0) AS vocabulary"
            ),
            sum_elementwise(map_elementwise("tf * ln({n} + 1)", n=train_counts)).alias(
                "evidence"
            ),
        )
        .where(col("vocabulary") > 0)
        .withColumn("mentions", count_class_mentions("labels", classes))
        .withColumn(
            "class_docs",
            _without(corpus_counts.documents, array_elements("mentions", width)),
        )
        .withColumn(
            "class_tokens", _without(corpus_counts.occurrences, held_out_tokens)
        )
        .select("doc_id", "labels", naive_bayes_scores().alias("scores"))
    )
    return (
        select_best_class(scored, classes)
        .withColumn("agrees", _prediction_matches_labels())
        .drop("labels")
    )


def _tokenize_examples(
    corpus: DataFrame, classes: Sequence[str], tokenizer: Tokenizer, *columns: str
) -> DataFrame:
    """Tokenize and materialize the documents with a class, for reuse in training and scoring."""
    examples = corpus.where(has_any_class("labels", classes))
    return materialize(
        tokenizer.tokenize(examples.select("doc_id", "text", "labels", *columns))
    )


def _train_holdout_models(
    corpus: DataFrame, group_column: str, classes: tuple[str, ...], tokenizer: Tokenizer
) -> ModelFamily:
    """Train one model per group on all the other groups.

    A group's model only needs rows for words that occur both in that group and in another.
    """
    width = len(classes)
    rows = tokenizer.occurrences(
        select_training_documents(corpus, classes), document_row=True
    )
    group_counts = materialize(
        sum_token_counts(rows, class_count_increments(width), [group_column])
    )
    counts = array_elements("counts", width)
    corpus_counts = Tally.of(group_counts, counts)
    joined_counts = materialize(
        lookup(group_counts, corpus_counts.weights(counts), ["token"]).select(
            group_column,
            "token",
            "counts",
            _without(array_elements("weights", width), counts).alias("others"),
        )
    )
    in_other_groups = array_max("others") > 0
    totals = materialize_with_size(
        joined_counts.groupBy(group_column)
        .agg(
            *class_total_aggregates(width),
            count_if(~in_other_groups).alias("own_words"),
        )
        .select(
            group_column,
            _without(
                corpus_counts.documents, array_elements("class_docs", width)
            ).alias("class_docs"),
            _without(
                corpus_counts.occurrences, array_elements("class_tokens", width)
            ).alias("class_tokens"),
            (corpus_counts.vocabulary - col("own_words")).alias("vocabulary"),
        )
    )
    train_counts = estimate_size(
        joined_counts.where(in_other_groups).selectExpr(
            group_column, "token", "others AS counts"
        )
    )
    return ModelFamily(classes, tokenizer, group_column, train_counts, totals)


def _with_group_accuracy(
    groups: DataFrame, predictions: DataFrame, group_column: str
) -> DataFrame:
    counts = (
        predictions.withColumn("agrees", _prediction_matches_labels())
        .groupBy(group_column)
        .agg(count_if("agrees").alias("n_correct"), F.count("agrees").alias("n_total"))
    )
    return with_accuracy(
        groups.join(counts, group_column, "left").fillna(0, ["n_correct", "n_total"])
    )


def _without(totals: Sequence[Term], held_out: Sequence[Term]) -> Column:
    return to_array_column(
        map_elementwise("{everything} - {part}", everything=totals, part=held_out)
    )


def _prediction_matches_labels() -> Column:
    """Return whether the document's labels contain its prediction; null if there is none."""
    return array_contains(training_entries("labels"), col("prediction"))
