"""Score documents by summing per-word weight vectors, the basis of every classifier here.

For the multinomial model,

    score(d, c) = ln prior(c) + sum of ln(n(w, c) + 1) over d's tokens - |d| * ln(T(c) + V)

so one lookup per token covers all classes, and an unseen word needs no row: it adds nothing to
the sum but still counts in ``|d|``. Sums are aggregated map-side, so if the model can be broadcast,
only one row per document is shuffled. For a larger model, the most frequent words are broadcast
and only the distinct rare words of each document are shuffled. In both cases the text is read and
tokenized once.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    posexplode_outer,
)

from topicsieve.functions.scores import (
    best_class,
    linear_scores,
    probabilities,
    rank_classes,
    round_score,
)
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    sum_elementwise,
)
from topicsieve.operators.lookup import (
    filter_by_keys,
    select_hot_rows,
    lookup,
    materialize_with_size,
)
from topicsieve.operators.model import Model
from topicsieve.operators.tally import WeightTable
from topicsieve.operators.tokenizer import get_metadata_columns, occurrences
from topicsieve.sources.folders import materialize

# Scoring adds these columns, so input documents must not already contain them.
RESERVED_COLUMNS = frozenset(
    "token weights is_hot tail_scale row_index join_salt n_tokens n_known evidence".split()
    + "scores best prediction log_score".split()
)

TokenExpander = Callable[[DataFrame], DataFrame]


def sum_weights(
    docs: DataFrame,
    explode_tokens: TokenExpander,
    weight_table: WeightTable,
    scale: str = "1",
) -> DataFrame:
    """Sum the weight vectors of each document's tokens.

    Args:
        explode_tokens: Function that explodes documents into token rows.
        weight_table: Lookup table. Every column except ``weights`` is part of the join key.
        scale: SQL expression by which each token row's weights are multiplied.

    Returns:
        One row per document that produces any rows, with its metadata columns, ``n_tokens`` (token
        count), ``n_known`` (tokens found in the table) and the summed vector ``evidence``.
    """
    if conflicting_cols := sorted(RESERVED_COLUMNS.intersection(docs.columns)):
        raise ValueError(
            f"rename or drop the documents' columns {conflicting_cols} before scoring"
        )
    join_keys = [name for name in weight_table.frame.columns if name != "weights"]
    metadata_cols = get_metadata_columns(docs)
    weights = array_elements("weights", weight_table.width)
    aggregates = [
        count("token").alias("n_tokens"),
        count("weights").alias("n_known"),
        sum_elementwise(
            map_elementwise("{scale} * {weight}", scale=scale, weight=weights)
        ).alias("evidence"),
    ]
    if weight_table.fits_broadcast:
        return (
            explode_tokens(docs)
            .join(weight_table.hinted, join_keys, "left")
            .groupBy(*metadata_cols)
            .agg(*aggregates)
        )

    # Aggregate each document's hot words into one row with a null token, and keep one row per
    # remaining word. Only those need the second lookup, which also limits skew from frequent
    # unseen words.
    partial_sums_df = (
        explode_tokens(docs)
        .join(select_hot_rows(weight_table), join_keys, "left")
        .groupBy(*metadata_cols, expr("if(is_hot, NULL, token) AS token"))
        .agg(*aggregates, expr(f"sum({scale}) AS tail_scale"))
    )
    hot_evidence = array_elements("evidence", weight_table.width)
    evidence = map_elementwise(
        "{hot} + coalesce(tail_scale * {weight}, 0)", hot=hot_evidence, weight=weights
    )
    return (
        lookup(partial_sums_df, replace(weight_table, with_heat=None), join_keys)
        .groupBy(*metadata_cols)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            expr("sum(if(weights IS NULL, n_known, n_tokens)) AS n_known"),
            sum_elementwise(evidence).alias("evidence"),
        )
    )


def log_counts(counts: Sequence[str]) -> list[str]:
    """Return ``ln(n + 1)`` for each count, which is a word's weight in the multinomial model."""
    return map_elementwise("ln({n} + 1)", n=counts)


def build_weight_table(model: Model) -> WeightTable:
    """Build a lookup table with the :func:`log_counts` of every word."""
    return model.tally.weights(log_counts(model.tally.counts))


def multinomial_scores(model: Model, length_col: str = "n_tokens") -> Column:
    """Compute class scores from summed :func:`build_weight_table` weights and document length."""
    return linear_scores(model.log_priors, model.log_denominators(), length_col)


def score(model: Model, docs: DataFrame, count_unseen: bool = True) -> DataFrame:
    """Return each document that has tokens, with ``n_tokens``, ``n_known`` and class ``scores``.

    An unseen word is treated as having a count of zero in every class, which favours classes with
    fewer training tokens. With ``count_unseen=False``, unseen words are ignored.
    """
    summed_df = sum_weights(
        docs, model.tokenizer.occurrences, build_weight_table(model)
    )
    scores = multinomial_scores(model, "n_tokens" if count_unseen else "n_known")
    return summed_df.withColumn("scores", scores).drop("evidence")


def select_best_class(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace ``scores`` with the highest-scoring class as ``prediction`` and its ``log_score``."""
    other_cols = [name for name in scored_df.columns if name != "scores"]
    prediction_cols = [expr("best.label AS prediction"), "best.log_score"]
    return scored_df.withColumn("best", best_class(classes)).select(
        *other_cols, *prediction_cols
    )


def predict(model: Model, docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return each document's metadata columns with ``n_tokens``, ``prediction`` and ``log_score``.

    Documents without tokens are dropped, or classified by the priors alone if ``keep_empty`` is set.
    """
    return _predict(model, docs, build_weight_table(model), keep_empty)


def predict_batch(model: Model, docs: DataFrame) -> DataFrame:
    """Run :func:`predict` with ``keep_empty`` on one micro-batch and materialize the result.

    A model that is too large to broadcast is first filtered to the batch's tokens, so each batch
    scans the model without shuffling it.
    """
    docs = materialize(model.tokenizer.tokenize(docs))
    weight_table = build_weight_table(model)
    if not weight_table.fits_broadcast:
        batch_tokens = materialize_with_size(
            occurrences(docs.select("tokens")).distinct()
        )
        batch_weights = materialize_with_size(
            filter_by_keys(weight_table.with_heat, batch_tokens, ["token"])
        )
        weight_table = WeightTable.of(
            batch_weights.frame, batch_weights.n_bytes, weight_table.width
        )
    return materialize(_predict(model, docs, weight_table, keep_empty=True))


def class_scores(model: Model, docs: DataFrame) -> DataFrame:
    """Return ``log_score``, ``probability`` and rank (``place``) per document and trained class."""
    return (
        score(model, docs)
        .withColumns(
            {"probabilities": probabilities(), "ranking": rank_classes(model.classes)}
        )
        .select(
            "doc_id",
            "probabilities",
            posexplode_outer("ranking").alias("position", "entry"),
        )
        .where(isnotnull("entry"))
        .select(
            "doc_id",
            "entry.label",
            "entry.log_score",
            round_score(get("probabilities", "entry.slot")).alias("probability"),
            (col("position") + 1).alias("place"),
        )
    )


def with_top_two_classes(scored_df: DataFrame, model: Model) -> DataFrame:
    """Add the ``best`` and ``second`` structs. Return no rows if only one class is trained."""
    return (
        scored_df.where(lit(len(model.trained_slots) > 1))
        .withColumn("ranking", rank_classes(model.classes))
        .withColumns({"best": get("ranking", 0), "second": get("ranking", 1)})
        .drop("ranking")
    )


def margins(model: Model, docs: DataFrame) -> DataFrame:
    """Return each document's ``prediction``, ``runner_up`` and the ``margin`` between their scores."""
    return with_top_two_classes(score(model, docs), model).select(
        *get_metadata_columns(docs),
        col("best.label").alias("prediction"),
        col("second.label").alias("runner_up"),
        F.abs(col("best.log_score") - col("second.log_score")).alias("margin"),
    )


def _predict(
    model: Model, docs: DataFrame, weight_table: WeightTable, keep_empty: bool
) -> DataFrame:
    explode_tokens = partial(model.tokenizer.occurrences, document_row=keep_empty)
    scored_df = sum_weights(docs, explode_tokens, weight_table).withColumn(
        "scores", multinomial_scores(model)
    )
    return select_best_class(scored_df.drop("n_known", "evidence"), model.classes)
