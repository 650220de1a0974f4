"""Approximate statistics from fixed-size sketches, which avoid shuffling the vocabulary.

Each task builds a sketch of its own rows. Sketches are merged in two stages, first within a bucket
of partitions and then across buckets, so no single task has to merge one from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from topicsieve.functions.labels import extract_classes, has_any_class
from topicsieve.functions.vectors import to_array_column
from topicsieve.operators.model import Model, normalize_classes
from topicsieve.operators.scoring import margins
from topicsieve.operators.tokenizer import Tokenizer, occurrences

NUM_MERGE_BUCKETS = 256

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4000


def estimate_vocabulary_sizes(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count documents and tokens and estimate distinct tokens, per ``source`` and overall.

    Each HyperLogLog register is a separate row. This keeps the aggregation buffer fixed-width, so
    Spark can use code generation and hash aggregation regardless of the number of sources.
    """
    token_hash = when(isnotnull("token"), xxhash64("token")).alias("hashed")
    rank = expr("bit_count(hashed ^ (hashed - 1))")
    registers_df = (
        tokenizer.occurrences(docs, document_row=True)
        .select("source", token_hash)
        .groupBy(
            "source", shiftrightunsigned("hashed", 64 - REGISTER_BITS).alias("register")
        )
        .agg(count("*").alias("n"), F.max(rank).alias("rank"))
        .withColumn("grouped_by", explode(lit(["source", "all"])))
    )
    # Emit the overall row even if the corpus is empty.
    overall_df = docs.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grouped_by")
    )
    source = (
        when(col("grouped_by") == "all", "*").otherwise(col("source")).alias("source")
    )
    return (
        registers_df.unionByName(overall_df, allowMissingColumns=True)
        .groupBy("grouped_by", source, "register")
        .agg(F.sum("n").alias("n"), F.max("rank").alias("rank"))
        .groupBy("grouped_by", "source")
        .agg(
            expr("sum(n) FILTER (WHERE register IS NULL) AS n_docs"),
            expr("sum(n) FILTER (WHERE register IS NOT NULL) AS n_tokens"),
            _estimate_cardinality().alias("vocabulary_estimate"),
        )
        .fillna(0)
    )


def find_frequent_words(
    corpus: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    min_share: float = 0.002,
) -> DataFrame:
    """Find every word with at least ``min_share`` of a class's tokens, and none below half of that.

    The frequent-items sketch tracks ``20 / min_share`` words, which keeps its error below a quarter
    of ``min_share`` regardless of row order. A threshold of ``0.75 * min_share`` meets both bounds.
    """
    classes = normalize_classes(classes)
    max_tracked = math.ceil(20 / min_share)
    max_reported = math.ceil(2 / min_share)
    doc_classes = extract_classes("labels", classes)
    tokenized_df = tokenizer.tokenize(corpus.where(has_any_class("labels", classes)))
    return (
        occurrences(
            tokenized_df.select(
                "tokens", _merge_bucket_id(), explode_outer(doc_classes).alias("label")
            )
        )
        .groupBy("label", "lane")
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
        )
        .groupBy("label")
        .agg(
            F.sum("n_tokens").alias("class_tokens"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr(
            "label",
            f"inline(approx_top_k_estimate(sketch, {max_reported}))",
            "class_tokens",
        )
        .toDF("label", "token", "n_estimate", "class_tokens")
        .where(col("n_estimate") >= col("class_tokens") * (0.75 * min_share))
    )


def margin_quantiles(
    model: Model, docs: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of the margin over the runner-up for each predicted class."""
    ranks = to_array_column(pct / 100 for pct in percentiles)
    return (
        margins(model, docs.select("doc_id", "text"))
        .groupBy("prediction", _merge_bucket_id())
        .agg(
            count("*").alias("n_stories"),
            kll_sketch_agg_double("margin", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("prediction")
        .agg(
            F.sum("n_stories").alias("n_stories"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("margin", kll_sketch_get_quantile_double("sketch", ranks))
        .withColumn("pct", lit(list(percentiles)))
        .select("prediction", "n_stories", inline(arrays_zip("pct", "margin")))
        .select("prediction", "pct", "n_stories", "margin")
    )


def _estimate_cardinality() -> Column:
    """Compute the HyperLogLog estimate (Flajolet et al., 2007) from the non-empty register rows.

    Uses linear counting when at least 5% of the registers are empty, where it is more accurate.
    """
    n_registers = float(2**REGISTER_BITS)
    n_empty = n_registers - count("rank")
    raw_estimate = 0.7213 * n_registers**2 / (n_empty + F.sum(F.pow(0.5, "rank")))
    estimate = when(
        n_empty >= n_registers / 20, n_registers * log(n_registers / n_empty)
    ).otherwise(raw_estimate)
    return F.round(estimate).cast("bigint")


def _merge_bucket_id() -> Column:
    return (spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")
