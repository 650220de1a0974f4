"""Model explanations: the most informative tokens for each class and each prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnotnull,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from topicsieve.functions.scores import round_score
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    sum_elementwise,
    total,
    to_array_column,
)
from topicsieve.operators.lookup import lookup
from topicsieve.operators.model import Model
from topicsieve.operators.ranking import top_k_per_group
from topicsieve.operators.scoring import (
    build_weight_table,
    multinomial_scores,
    with_top_two_classes,
)


def token_evidence(model: Model, docs: DataFrame) -> DataFrame:
    """Return each document's distinct tokens with ``tf``, ``seen`` and per-class ``n_CLASS`` counts."""
    class_counts = zip(model.classes, model.tally.counts)
    return lookup(model.tokenizer.bags(docs), model.tally.sized(), ["token"]).select(
        "doc_id",
        "token",
        "tf",
        isnotnull("counts").alias("seen"),
        *[
            zeroifnull(expr(count)).alias(f"n_{label.lower()}")
            for label, count in class_counts
        ],
    )


def top_words(model: Model, k: int = 50) -> DataFrame:
    """Return each class's top ``k`` tokens by log-likelihood ratio against the other classes."""
    token_stats = model.tally
    log_ratios = map_elementwise(
        "ln(({n} + 1) / ({own} + {v})) - ln(({everywhere} - {n} + 1) / ({whole} - {own} + {v}))",
        n=token_stats.counts,
        everywhere=total(token_stats.counts),
        own=token_stats.occurrences,
        whole=sum(token_stats.occurrences),
        v=token_stats.vocabulary,
    )
    scored_tokens = (
        token_stats.words.select(
            "token", model.per_trained_class(n=token_stats.counts, log_ratio=log_ratios)
        )
        .where(col("n") > 0)
        .withColumn("log_ratio", round_score("log_ratio"))
    )
    top_tokens = top_k_per_group(
        scored_tokens, ["label"], [desc("log_ratio"), asc("token")], k, "token"
    )
    return top_tokens.select("label", "place", "token", "n", "log_ratio")


def explain_predictions(model: Model, docs: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` tokens that most favour each document's prediction over the runner-up.

    The top two classes are known only after scoring, so the token weights are collected in the same
    aggregation as the sums. The collected list is bounded by the document's length.
    """
    weights = map_elementwise(
        "coalesce({weight}, 0)", weight=array_elements("weights", len(model.classes))
    )
    token_struct = struct("token", "tf", to_array_column(weights).alias("weights"))
    scored_docs = (
        lookup(model.tokenizer.bags(docs), build_weight_table(model), ["token"])
        .groupBy("doc_id")
        .agg(
            F.sum("tf").alias("n_tokens"),
            sum_elementwise(map_elementwise("tf * {weight}", weight=weights)).alias(
                "evidence"
            ),
            collect_list(token_struct).alias("words"),
        )
        .withColumn("scores", multinomial_scores(model))
    )
    log_denominators = to_array_column(model.log_denominators())

    def score_token(entry: Column) -> Column:
        best_log_prob, second_log_prob = (
            get(entry["weights"], index_col) - get(log_denominators, index_col)
            for index_col in ("best.slot", "second.slot")
        )
        negated_contribution = round_score(
            entry["tf"] * (second_log_prob - best_log_prob)
        ).alias("against")
        return struct(
            negated_contribution, entry["token"].alias("token"), entry["tf"].alias("tf")
        )

    top_tokens = F.slice(sort_array(transform("words", score_token)), 1, k)
    return (
        with_top_two_classes(scored_docs, model)
        .select(
            "doc_id",
            "best",
            "second",
            posexplode_outer(top_tokens).alias("position", "word"),
        )
        .select(
            "doc_id",
            (col("position") + 1).alias("place"),
            col("best.label").alias("prediction"),
            col("second.label").alias("runner_up"),
            "word.token",
            "word.tf",
            (0.0 - col("word.against")).alias("contribution"),
        )
    )
