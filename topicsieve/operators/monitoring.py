"""Monitor a model on new stories: low-confidence predictions, unseen words and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from topicsieve.functions.labels import class_index
from topicsieve.functions.scores import best_class, round_score
from topicsieve.functions.vectors import (
    array_elements,
    sum_elementwise,
    to_array_column,
)
from topicsieve.operators.lookup import lookup, materialize_with_size
from topicsieve.operators.model import Model
from topicsieve.operators.ranking import top_k_per_group
from topicsieve.operators.scoring import (
    build_weight_table,
    margins,
    multinomial_scores,
    predict,
)
from topicsieve.operators.tokenizer import occurrences
from topicsieve.sources.folders import materialize


def select_least_confident(model: Model, docs: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` documents per predicted class with the smallest margin over the runner-up."""
    margins_df = margins(model, docs.select("doc_id", "text")).withColumn(
        "margin", round_score("margin")
    )
    ranked_df = top_k_per_group(
        margins_df, ["prediction"], [asc("margin"), asc("doc_id")], k, "doc_id"
    )
    return ranked_df.select("prediction", "place", "doc_id", "runner_up", "margin")


def unseen_word_rates(model: Model, docs: DataFrame) -> DataFrame:
    """Compute the out-of-vocabulary rate for each non-null ``source``.

    ``n_flipped`` counts the documents whose prediction would change if unseen words were ignored.
    """
    n_classes = len(model.classes)
    tokens_df = model.tokenizer.occurrences(
        docs.select("doc_id", "source", "text"), document_row=True
    )

    # Aggregate each document's known words into one row, and keep one row per distinct unseen word.
    unseen_token = when(isnull("weights"), col("token")).alias("unseen")
    partial_sums_df = materialize(
        lookup(tokens_df, build_weight_table(model), ["token"])
        .groupBy("doc_id", "source", unseen_token)
        .agg(
            count("token").alias("n_tokens"),
            count("weights").alias("n_known"),
            sum_elementwise(array_elements("weights", n_classes)).alias("evidence"),
        )
    )
    label_with_unseen, label_without_unseen = (
        best_class(model.classes, name)["label"] for name in ("charged", "ignored")
    )
    source_stats_df = (
        partial_sums_df.groupBy("doc_id", "source")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            sum_elementwise(array_elements("evidence", n_classes)).alias("evidence"),
        )
        .withColumns(
            {
                "charged": multinomial_scores(model),
                "ignored": multinomial_scores(model, "n_known"),
            }
        )
        .groupBy("source")
        .agg(
            count("*").alias("n_stories"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(col("n_tokens") - col("n_known")).alias("n_unseen"),
            count_if(label_with_unseen != label_without_unseen).alias("n_flipped"),
        )
    )
    unseen_counts_df = partial_sums_df.groupBy("source").agg(
        count_distinct("unseen").alias("n_unseen_words")
    )
    return source_stats_df.join(unseen_counts_df, "source").select(
        "source",
        "n_stories",
        "n_tokens",
        "n_unseen",
        "n_unseen_words",
        try_divide("n_unseen", "n_tokens").alias("unseen_share"),
        "n_flipped",
    )


def word_drift(model: Model, docs: DataFrame, period_col: str) -> DataFrame:
    """Compute word distribution drift per ``period_col`` and predicted class.

    Drift is the Jensen-Shannon divergence from the class's training distribution. A training word
    absent from the period contributes half of its training probability, so together such words
    contribute half of the probability mass not covered by the period's words. Only the words that
    occur in the period therefore need to be looked up.
    """
    group_cols = [period_col, "prediction"]
    docs = materialize(
        model.tokenizer.tokenize(docs.select("doc_id", period_col, "text"))
    )
    predictions_df = predict(model, docs.drop(period_col)).select(
        "doc_id", "prediction"
    )
    token_counts_df = materialize(
        occurrences(docs.join(predictions_df, "doc_id"), document_row=True)
        .groupBy(*group_cols, "token")
        .agg(count("*").alias("n"))
    )
    is_word = isnotnull("token")
    group_totals = materialize_with_size(
        token_counts_df.groupBy(*group_cols).agg(
            F.sum(when(~is_word, col("n"))).alias("n_stories"),
            F.sum(when(is_word, col("n"))).alias("n_tokens"),
        )
    )
    class_idx = class_index("prediction", model.classes)
    words_df = lookup(
        lookup(token_counts_df.where(is_word), group_totals, group_cols),
        model.tally.sized(),
        ["token"],
    )
    class_tokens = get(to_array_column(model.tally.occurrences), class_idx)
    probabilities_df = words_df.withColumns(
        {
            "p": col("n") / col("n_tokens"),
            "q": try_divide(zeroifnull(get("counts", class_idx)), class_tokens),
        }
    )
    p, q = col("p"), col("q")
    divergence_term = p * log2(2 * p / (p + q)) + q * zeroifnull(log2(2 * q / (p + q)))
    divergence = F.abs((F.sum(divergence_term) + 1 - F.sum(q)) / 2)
    return probabilities_df.groupBy(*group_totals.frame.columns).agg(
        when(divergence > 1, 1.0).otherwise(divergence).alias("divergence")
    )
