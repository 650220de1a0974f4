"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

The dimensions are correlated, so weighting each independently misses all of the targets. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), finds one factor per value such that the
sampling probabilities meet every target in expectation. A document's probability is the product of
its factors, capped at 1. Spark aggregates token counts per *cell*, a combination of values. Up to
``MAX_CELLS`` cells are raked in memory on the driver. Larger inputs stay in Spark with their targets
and factors and are raked with joins and aggregations. Both implementations fit the same mix.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from topicsieve.llm.frames import prepare_join_side, map_text_chunks, store, uniform
from topicsieve.llm.topics import TopicModel, fit_topics
from topicsieve.llm.words import Words
from topicsieve.sources.folders import scratch_path, short_lived_data, write_table
from topicsieve.sources.tables import create_local_dataframe

# Catch-all key in a weight mapping. Covers all unlisted values, including null.
OTHERS = "*"

MAX_CELLS = 1_000_000
MAX_SWEEPS = 2000
TOLERANCE = 1e-7

# Per-value weights for one dimension: a mapping, or a DataFrame of ``value`` and ``weight``.
Weights = Mapping[str, float] | DataFrame
Targets = Mapping[str, Weights]

_log = logging.getLogger(__name__)


def profile_documents(
    docs: DataFrame, topic_model: TopicModel | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``lang``, plus the ``topic`` and ``n_tokens`` of each text.

    Tokens are runs of letters and digits. If ``topic_model`` is not given, one is fitted on
    ``docs``. Topics are named ``topic-0``, ``topic-1`` and so on, and ties go to the first topic.
    Texts are never truncated. Null texts and texts without tokens get the topic ``none``. Returns
    one row per input row, including duplicates and rows with nulls, so empty input produces empty
    output. Other columns are ignored, and the result is materialized.
    """
    model = fit_topics(docs) if topic_model is None else topic_model
    topic_names = np.array(
        [f"topic-{topic_id}" for topic_id in range(model.directions.shape[1])]
    )

    def profile_chunk(chunk: pa.RecordBatch) -> dict:
        word_hashes = Words.alphanumeric(chunk["text"]).hashes()
        topics = np.where(
            word_hashes.sizes > 0, topic_names[model.assign(word_hashes)], "none"
        )
        passthrough_cols = {name: chunk[name] for name in ("doc_id", "source", "lang")}
        return {
            **passthrough_cols,
            "topic": topics.tolist(),
            "n_tokens": word_hashes.sizes,
        }

    input_df = docs.selectExpr(
        "bigint(doc_id)", "string(source)", "string(lang)", "text"
    )
    schema = "doc_id BIGINT, source STRING, lang STRING, topic STRING, n_tokens BIGINT"
    return store(map_text_chunks(input_df, profile_chunk, schema))


def compute_tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str],
    exponent: float = 0.7,
    max_boost: float = 1.5,
) -> dict[str, DataFrame]:
    """Compute flatter targets by raising each value's total ``n_tokens`` to a power below 1.

    Every ``value`` with tokens gets its own ``weight``, including rare values and null. Weights are
    capped at ``max_boost`` times the value's original share, because the rarest value would
    otherwise limit the sample size. The excess is redistributed among the other values.
    """
    values = array(*(col(dimension).cast("string") for dimension in dimensions))
    exploded_df = docs.select(
        posexplode(values).alias("no", "value"), _token_count().alias("n")
    )
    token_counts_df = store(
        exploded_df.where("n > 0").groupBy("no", "value").agg(F.sum("n").alias("n"))
    )
    weight = _tempered_share(token_counts_df, exponent, max_boost).alias("weight")
    return {
        dimension: token_counts_df.where(col("no") == dim).select("value", weight)
        for dim, dimension in enumerate(dimensions)
    }


def compute_balanced_targets(
    profiles: DataFrame, exponent: float = 0.7, max_topic_boost: float = 1.25
) -> dict[str, DataFrame]:
    """Compute tempered ``source`` and ``lang`` targets, plus compatible ``topic`` targets.

    Source and language targets come from :func:`compute_tempered_targets`. Languages share few
    words, so a learned topic is often specific to one language, and tempering the two independently
    would produce conflicting targets. Each language's weight is instead split among its own topics,
    with tempering and a boost capped at approximately ``max_topic_boost``.
    """

    def normalize_by_language(weight: Column) -> Column:
        return weight / F.sum(weight).over(Window.partitionBy("lang"))

    targets = compute_tempered_targets(profiles, ["source", "lang"], exponent)
    max_share = max_topic_boost * normalize_by_language(col("n"))
    topic_weights_df = (
        profiles.where(_token_count() > 0)
        .groupBy("lang", "topic")
        .agg(F.sum(_token_count()).alias("n"))
        .withColumn(
            "share", least(normalize_by_language(F.pow("n", exponent)), max_share)
        )
        .withColumn("share", normalize_by_language(col("share")))
        .join(targets["lang"], expr("string(lang) <=> value"))
        .groupBy("topic")
        .agg(F.sum(col("share") * col("weight")))
    )
    return targets | {"topic": topic_weights_df.toDF("value", "weight")}


def mix(
    docs: DataFrame, targets: Targets, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag drawn by ``doc_id``.

    All rows and columns are preserved, except that existing columns with those two names are
    overwritten. A null or negative ``n_tokens`` is treated as 0, and such documents are never
    sampled. Rows with the same id, including null, share the same random draw. The result is
    independent of partitioning and task retries, and empty input produces empty output.

    Args:
        docs: Documents with ``doc_id``, ``n_tokens`` and one column for each key of ``targets``.
        targets: Relative weights of the values in each column. Unlisted values have zero weight,
            unless a mapping assigns them a combined weight under ``OTHERS``. Values without tokens
            are ignored.
        token_share: Fraction of all tokens to keep, reduced if the scarcest value cannot fill its
            quota. If the targets still cannot all be met, a warning reports the deviation.
    """
    if not targets:
        raise ValueError("targets must name at least one column")
    levels = [
        _dimension_level(dimension, weights) for dimension, weights in targets.items()
    ]
    keyed_df = docs.select(
        struct("*").alias("row"),
        array(*levels).alias("cell"),
        _token_count().alias("n_tokens"),
    )
    cells = (
        keyed_df.groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .where("n_tokens > 0")
    )
    cells = store(cells)
    rake_fn = _rake_in_memory if cells.count() <= MAX_CELLS else _rake_in_spark
    probabilities_df = rake_fn(
        _join_target_weights(cells, targets), len(targets), token_share
    )
    probability = coalesce(when(col("n_tokens") > 0, col("chance")), lit(0.0))
    is_sampled = uniform("row.doc_id", lit(f"mix {seed}")) < probability
    output_row = (
        col("row")
        .withField("probability", probability)
        .withField("sampled", is_sampled)
    )
    return keyed_df.join(prepare_join_side(probabilities_df), "cell", "left").select(
        inline(array(output_row))
    )


def rake(
    cells: pd.DataFrame,
    tokens: np.ndarray,
    targets: Mapping[str, Mapping],
    token_share: float,
) -> np.ndarray:
    """Fit each cell's sampling probability from its levels and token count."""
    weights = np.array(
        [
            cells[key].map(dim_weights).to_numpy(float)
            for key, dim_weights in targets.items()
        ]
    )
    is_eligible = (weights > 0).all(axis=0) & (tokens > 0)
    probabilities = np.zeros(len(cells))
    token_budget = token_share * tokens.sum()
    tokens = tokens[is_eligible]
    if token_budget <= 0 or not is_eligible.any():
        return probabilities

    marginals = []
    for key, dim_weights in zip(targets, weights[:, is_eligible]):
        codes, levels = pd.factorize(cells[key][is_eligible])
        target_shares = np.zeros(len(levels))
        target_shares[codes] = dim_weights
        target_shares /= target_shares.sum()
        token_budget = min(
            token_budget, (np.bincount(codes, tokens) / target_shares).min()
        )
        marginals.append((codes, target_shares))

    log_probs = np.full(len(tokens), np.log(token_budget / tokens.sum()))
    for iteration in range(MAX_SWEEPS):
        prev_log_probs, error = log_probs, 0.0
        for codes, target_shares in marginals:
            expected_tokens = np.bincount(
                codes, tokens * np.exp(np.minimum(log_probs, 0))
            )
            steps = np.log(token_budget * target_shares / expected_tokens)
            log_probs = log_probs + steps[codes]
            error = max(error, np.abs(steps).max())
        increase = np.minimum(log_probs, 0) - prev_log_probs
        decrease = (prev_log_probs - log_probs) * np.exp(np.minimum(prev_log_probs, 0))
        if _should_stop_raking(iteration, error, np.maximum(increase, decrease).max()):
            break
    probabilities[is_eligible] = np.exp(np.minimum(log_probs, 0))
    return probabilities


def _tempered_share(
    token_counts_df: DataFrame, exponent: float, max_boost: float
) -> Column:
    """Return the capped, tempered share for ``n`` tokens, scaled to sum to 1 per dimension ``no``."""

    def sum_by_dimension(*columns: Column) -> np.ndarray:
        rows = token_counts_df.groupBy("no").agg(*map(F.sum, columns)).collect()
        return (
            np.array([row[1:] for row in sorted(rows)], float)
            .reshape(-1, len(columns))
            .T
        )

    tempered_count = F.pow("n", exponent)
    token_totals, tempered_totals = sum_by_dimension(col("n"), tempered_count)
    if not len(token_totals):
        return lit(0.0)
    max_share = max_boost * col("n") / float(token_totals[0])
    scales = 1 / tempered_totals
    while True:
        share = get(lit(scales.tolist()), "no") * tempered_count
        weight = least(share, max_share)
        weight_totals, uncapped_totals = sum_by_dimension(
            weight, when(share < max_share, tempered_count).otherwise(0.0)
        )
        needs_rescaling = (weight_totals < 1 - TOLERANCE) & (uncapped_totals > 0)
        if not needs_rescaling.any():
            return weight
        scales[needs_rescaling] += (
            1 - weight_totals[needs_rescaling]
        ) / uncapped_totals[needs_rescaling]


def _join_target_weights(cells: DataFrame, targets: Targets) -> DataFrame:
    """Add ``level_<i>`` and ``weight_<i>`` per dimension. Levels without a weight get null."""
    for dim, dim_weights in enumerate(targets.values()):
        if not isinstance(dim_weights, DataFrame):
            rows = [(value, float(weight)) for value, weight in dim_weights.items()]
            dim_weights = create_local_dataframe(
                cells.sparkSession, rows, "value STRING, weight DOUBLE"
            )
        weights = (
            dim_weights.where("weight > 0")
            .groupBy(col("value").cast("string").alias("value"))
            .agg(F.sum("weight").cast("double").alias(f"weight_{dim}"))
        )
        cells = _join_on_dimension(
            cells.withColumn(f"level_{dim}", col("cell")[dim]), dim, weights
        )
    return cells


def _join_on_dimension(cells: DataFrame, dim: int, table: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per ``value`` of dimension ``dim`` (null-safe)."""
    return cells.join(table, expr(f"level_{dim} <=> value"), "left").drop("value")


def _rake_in_memory(
    cells: DataFrame, n_dimensions: int, token_share: float
) -> DataFrame:
    """Rake on the driver and return each ``cell`` with its ``chance``. The input must be small."""
    keys = [f"level_{dim}" for dim in range(n_dimensions)]
    table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    if not len(table):
        return cells.select("cell", lit(0.0).alias("chance"))
    codes = pd.DataFrame({key: pd.factorize(table[key].to_pandas())[0] for key in keys})
    targets = {
        key: dict(zip(codes[key], table[f"weight_{dim}"].to_numpy()))
        for dim, key in enumerate(keys)
    }
    probabilities = rake(
        codes, table["n_tokens"].to_numpy().astype(float), targets, token_share
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "chance": probabilities})
    )


def _rake_in_spark(
    cells: DataFrame, n_dimensions: int, token_share: float
) -> DataFrame:
    """Rake in Spark and return each eligible ``cell`` with its ``chance``. Collects only scalars."""
    spark = cells.sparkSession
    dimensions = range(n_dimensions)
    token_budget = token_share * cells.agg(F.sum("n_tokens")).first()[0]
    log_prob = sum(col(f"factor_{dim}") for dim in dimensions)
    prev_log_prob = log_prob - sum(col(f"step_{dim}") for dim in dimensions)
    error = array_max(array(*(F.abs(f"step_{dim}") for dim in dimensions)))
    net_change = greatest(
        least(log_prob, lit(0.0)) - prev_log_prob,
        (prev_log_prob - log_prob) * _sampling_probability(prev_log_prob),
    )

    def join_factors(factors: Sequence[DataFrame]) -> DataFrame:
        joined_df = eligible_df
        for dim, factor_df in enumerate(factors):
            joined_df = _join_on_dimension(
                joined_df, dim, factor_df.toDF("value", f"factor_{dim}", f"step_{dim}")
            )
        return joined_df

    with short_lived_data(spark):
        eligible_df = store(
            cells.dropna(subset=[f"weight_{dim}" for dim in dimensions])
        )
        if token_budget <= 0 or eligible_df.isEmpty():
            return cells.select("cell", lit(0.0).alias("chance"))

        marginals, weight_totals = [], []
        for dim in dimensions:
            marginal_aggs = F.sum("n_tokens").alias("n"), F.max(f"weight_{dim}").alias(
                "weight"
            )
            marginals.append(
                store(
                    eligible_df.groupBy(col(f"level_{dim}").alias("value")).agg(
                        *marginal_aggs
                    )
                )
            )
            summary_df = marginals[dim].selectExpr(
                "sum(weight)", "min(n / weight)", "sum(n)"
            )
            total_weight, min_tokens_per_weight, eligible_tokens = summary_df.first()
            token_budget = min(token_budget, min_tokens_per_weight * total_weight)
            weight_totals.append(total_weight)

        initial_log_factor = (
            float(np.log(token_budget / eligible_tokens)) / n_dimensions
        )
        factors = [
            marginal.select("value", lit(initial_log_factor), lit(0.0))
            for marginal in marginals
        ]
        for iteration in range(MAX_SWEEPS):
            for dim in dimensions:
                target_tokens = F.max(f"weight_{dim}") * (
                    token_budget / weight_totals[dim]
                )
                step = log(
                    target_tokens
                    / F.sum(col("n_tokens") * _sampling_probability(log_prob))
                )
                update_aggs = (F.max(f"factor_{dim}") + step).alias(
                    "factor"
                ), step.alias("step")
                factors[dim] = store(
                    join_factors(factors).groupBy(f"level_{dim}").agg(*update_aggs)
                )
            if _should_stop_raking(
                iteration,
                *join_factors(factors).agg(F.max(error), F.max(net_change)).first(),
            ):
                break
        probabilities_df = join_factors(factors).select(
            "cell", _sampling_probability(log_prob).alias("chance")
        )
        return write_table(probabilities_df, scratch_path(spark, "mix"))


def _should_stop_raking(iteration: int, error: float, max_net_change: float) -> bool:
    """Return whether to stop after this iteration, warning if raking stops with unmet targets.

    ``error`` is the iteration's largest correction in log space, so small values are fitted as
    precisely as large ones. ``max_net_change`` is the largest net change in any cell, discounting
    growth beyond a probability of 1 and decay near 0. Corrections that cancel each other out
    produce no net change, which indicates conflicting targets.
    """
    if error < TOLERANCE:
        return True
    if max_net_change >= TOLERANCE * error and iteration + 1 < MAX_SWEEPS:
        return False
    _log.warning(
        "the mixing targets conflict; a share is off by a factor of %.4f", np.exp(error)
    )
    return True


def _sampling_probability(log_prob: Column) -> Column:
    return exp(least(log_prob, lit(0.0)))


def _token_count() -> Column:
    return greatest(col("n_tokens").cast("bigint"), lit(0))


def _dimension_level(dimension: str, weights: Weights) -> Column:
    value = col(dimension).cast("string")
    if isinstance(weights, DataFrame):
        return value
    return when(value.isin(list(weights)), value).otherwise(OTHERS)
