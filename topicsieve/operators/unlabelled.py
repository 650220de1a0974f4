"""Semi-supervised training and class distribution estimation on unlabelled documents.

All three methods are iterative. Documents are tokenized once and each iteration's output is
materialized, so query plans stay short and losing an executor recomputes at most one step.
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get, when

from topicsieve.functions.labels import class_count_increments, count_class_mentions
from topicsieve.functions.scores import (
    best_class,
    probabilities,
    rank_classes,
    round_score,
)
from topicsieve.functions.vectors import (
    dot,
    map_elementwise,
    array_elements,
    to_array_column,
)
from topicsieve.operators.model import Model
from topicsieve.operators.scoring import score
from topicsieve.operators.tokenizer import occurrences
from topicsieve.sources.folders import cached_by_document, materialize
from topicsieve.sources.tables import create_local_dataframe


def refine_by_expectation_maximisation(
    model: Model, docs: DataFrame, iterations: int = 5
) -> Model:
    """Refine a model with semi-supervised Naive Bayes (Nigam et al., 2000).

    Each iteration soft-labels every unlabelled document with its current class probabilities
    and adds those fractional counts to the original model, not to the previous iteration's.
    """
    refined_model = model
    class_probs = array_elements("shares", len(model.classes))
    with cached_by_document(_tokenize_docs(model, docs)) as cached_docs:
        for _ in range(iterations):
            scored = score(refined_model, cached_docs).select(
                "doc_id", probabilities().alias("shares")
            )
            # Both sides are already co-partitioned, so a sort-merge join needs no shuffle.
            token_rows = occurrences(
                cached_docs.join(scored.hint("merge"), "doc_id"), document_row=True
            )
            refined_model = replace(
                model, tally=model.tally.plus(token_rows, class_probs)
            )
    return refined_model


def self_train(
    model: Model, docs: DataFrame, min_margin: float = 5.0, max_iterations: int = 5
) -> DataFrame:
    """Pseudo-label confident predictions, retrain on them, and repeat on the remaining documents.

    Returns:
        One row per document with at least one token: ``doc_id``, the pseudo-label ``label`` and
        the iteration ``round_no`` that assigned it. Both are null if no label was assigned.
    """
    if max_iterations < 1:
        raise ValueError("self-training needs at least one iteration")
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    is_confident = runner_up.isNull() | (
        round_score(best["log_score"] - runner_up["log_score"]) >= min_margin
    )
    pseudo_label = when(is_confident, best["label"]).alias("label")
    label_counts = count_class_mentions("label", model.classes).alias("mentions")

    with cached_by_document(_tokenize_docs(model, docs)) as cached_docs:
        remaining_docs, labelled_batches = cached_docs, []
        for iteration in range(1, max_iterations + 1):
            predictions = materialize(
                score(model, remaining_docs)
                .withColumn("ranking", rank_classes(model.classes))
                .select(
                    "doc_id",
                    pseudo_label,
                    when(is_confident, iteration).alias("round_no"),
                )
            )
            labelled, unlabelled = predictions.where(
                "label IS NOT NULL"
            ), predictions.where("label IS NULL")
            labelled_batches.append(labelled)
            if iteration == max_iterations or labelled.isEmpty():
                break
            examples = cached_docs.join(
                labelled.select("doc_id", label_counts), "doc_id"
            )
            token_rows = occurrences(examples, document_row=True)
            model = replace(
                model,
                tally=model.tally.plus(
                    token_rows, class_count_increments(len(model.classes))
                ),
            )
            remaining_docs = cached_docs.join(unlabelled, "doc_id", "left_semi")
    return reduce(DataFrame.unionByName, labelled_batches, unlabelled)


def estimate_class_shares(
    model: Model, docs: DataFrame, tolerance: float = 1e-8, max_iterations: int = 100
) -> DataFrame:
    """Estimate the class distribution of unlabelled data under prior shift (Saerens et al., 2002).

    Only the priors change between iterations, so the text is scored once and each iteration is a
    single aggregation over a few values per document.
    """
    trained_slots = model.trained_slots
    log_priors = [model.log_priors[slot] for slot in trained_slots]
    labels = [model.classes[slot] for slot in trained_slots]
    n_classes = len(trained_slots)
    log_likelihoods = map_elementwise(
        "scores[int({slot})] - {prior}", slot=trained_slots, prior=log_priors
    )
    scored = materialize(
        score(model, docs.select("doc_id", "text"))
        .withColumn("likelihoods", to_array_column(log_likelihoods))
        .select(
            best_class(model.classes)["label"].alias("prediction"),
            probabilities("likelihoods").alias("fit"),
        )
    )
    schema = "label STRING, training_share DOUBLE, predicted_share DOUBLE, estimated_share DOUBLE"
    predicted_shares = scored.agg(
        *[avg((col("prediction") == c).cast("int")) for c in labels]
    ).first()
    if predicted_shares[0] is None:
        return create_local_dataframe(docs.sparkSession, [], schema)

    likelihoods = array_elements("fit", n_classes)
    priors = array_elements("shares", n_classes)
    mean_posteriors = to_array_column(
        map_elementwise(
            "avg({a} * {b} / {all})",
            a=likelihoods,
            b=priors,
            all=dot(likelihoods, priors),
        )
    )
    shares = training_shares = list(map(math.exp, log_priors))
    for _ in range(max_iterations):
        previous_shares = shares
        shares = (
            scored.withColumn("shares", to_array_column(previous_shares))
            .agg(mean_posteriors)
            .first()[0]
        )
        if max(abs(a - b) for a, b in zip(shares, previous_shares)) <= tolerance:
            break
    return create_local_dataframe(
        docs.sparkSession,
        list(zip(labels, training_shares, predicted_shares, shares)),
        schema,
    )


def _tokenize_docs(model: Model, docs: DataFrame) -> DataFrame:
    return model.tokenizer.tokenize(docs).select("doc_id", "tokens")
