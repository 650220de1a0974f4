"""Classification over large class sets and the topic hierarchy.

With hundreds of codes, a rare word occurs in only a few, so a dense vector over all codes would be
mostly zeros. Counts are therefore stored sparsely, only for the codes in which a word occurs.
Documents are counted and scored in batches (bundles), and only each bundle's distinct words are
aggregated or joined. The codes themselves stay in a DataFrame.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from topicsieve.functions.labels import gold_entries, training_entries
from topicsieve.functions.scores import DECIMALS
from topicsieve.operators.bundles import EVERY_BUNDLE, map_bundles
from topicsieve.operators.code_scores import BundleScorer, count_by_code
from topicsieve.operators.grading import with_accuracy
from topicsieve.operators.lookup import SizedFrame, lookup, materialize_with_size
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.folders import materialize

TOP_CHOICE = "top"


@dataclass(frozen=True, eq=False)
class CodeModels:
    """One multinomial model per group of candidate codes, keyed by ``choice``.

    Attributes:
        words: Each ``token`` with its sparse ``counts``, as ``(code_no, n)`` pairs.
        constants: The log prior and per-token cost of each trained ``code`` whose group has a
            non-empty vocabulary.
    """

    words: DataFrame
    constants: DataFrame
    tokenizer: Tokenizer

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        code_groups: DataFrame,
        tokenizer: Tokenizer,
    ) -> "CodeModels":
        """Train a model per group. ``code_groups`` maps each ``code`` to a non-null ``choice``.

        A document contributes to the groups of the codes it is labeled with. Only a code's prior
        and vocabulary depend on its group, not its counts, so all groups are trained in one pass.
        """
        codes = materialize_with_size(
            code_groups.withColumn("code_no", monotonically_increasing_id())
        )
        counts_df = materialize(_count_words(docs, labels, codes, tokenizer))
        return cls(
            counts_df.where("token IS NOT NULL"),
            _compute_code_constants(counts_df, codes),
            tokenizer,
        )

    def choose(
        self, docs: DataFrame, select_codes: Callable[[BundleScorer], pa.Table]
    ) -> DataFrame:
        """Score the documents and apply ``select_codes`` to each bundle.

        Returns ``doc_id``, ``place``, ``code`` and ``log_score``. Documents without tokens produce
        no rows. Rows with the same ``doc_id`` are scored together.
        """

        def score_bundle(bags: pa.RecordBatch, matched_rows: pa.Table) -> pa.Table:
            return select_codes(BundleScorer(bags, matched_rows, DECIMALS))

        tokens = flatten(collect_list("tokens")).alias("tokens")
        tokenized_df = (
            self.tokenizer.tokenize(docs.select("doc_id", "text").repartition("doc_id"))
            .groupBy("doc_id")
            .agg(tokens, F.max(size("tokens")).alias("n_tokens"))
            .where("n_tokens > 0")
        )
        all_bundles_key = lit(EVERY_BUNDLE).alias("token")
        constants_df = self.constants.select(
            all_bundles_key, struct("*").alias("constants")
        )
        lookup_df = self.words.unionByName(constants_df, allowMissingColumns=True)
        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, place INT, code STRING, log_score DOUBLE"
        return map_bundles(tokenized_df, lookup_df, score_bundle, schema)


def suggest_codes(
    train_docs: DataFrame,
    train_labels: DataFrame,
    docs: DataFrame,
    codes: DataFrame,
    tokenizer: Tokenizer,
    k: int = 3,
) -> DataFrame:
    """Train one flat model over all codes and return the top ``k`` for each document."""
    group_key = lit(TOP_CHOICE).alias("choice")
    models = CodeModels.train(
        train_docs, train_labels, codes.select("code", group_key), tokenizer
    )
    return models.choose(docs, lambda scorer: scorer.best(TOP_CHOICE, k))


def predict_path(
    train_docs: DataFrame,
    train_labels: DataFrame,
    docs: DataFrame,
    topic_codes: DataFrame,
    tokenizer: Tokenizer,
) -> DataFrame:
    """Predict each document's path down the topic tree, using one model per sibling group.

    Documents are joined to the word counts once, regardless of tree depth. At each level, a
    document is scored only against the children of its previously predicted code. Each code has
    one parent, so a path cannot visit a code twice.
    """

    def build_group_key(parent_col: str) -> Column:
        return coalesce(concat(lit("under "), parent_col), lit(TOP_CHOICE))

    group_key = build_group_key("parent_code").alias("choice")
    child_group_key = build_group_key("code").alias("below")
    code_groups = topic_codes.select("code", group_key, child_group_key)
    models = CodeModels.train(train_docs, train_labels, code_groups, tokenizer)
    paths_df = models.choose(docs, lambda scorer: scorer.walk(TOP_CHOICE))
    return paths_df.withColumnRenamed("place", "depth")


def compute_lineages(topic_codes: DataFrame) -> SizedFrame:
    """Return each ``code`` with its ``lineage``: itself and all its ancestors in ``topic_codes``.

    Computes the transitive closure by repeated self-joins, doubling the depth covered each time.
    The sets are finite, so the loop converges even with cycles or missing parents.
    """
    parents_df = topic_codes.selectExpr("code AS parent_code", "code AS parent")
    lineages = materialize_with_size(
        topic_codes.join(parents_df, "parent_code", "left").select(
            "code",
            array_distinct(array_compact(array("code", "parent"))).alias("lineage"),
        )
    )
    while True:
        edges_df = lineages.frame.selectExpr(
            "code AS start", "explode(lineage) AS code"
        )
        next_lineages = materialize_with_size(
            lookup(edges_df, lineages, ["code"])
            .selectExpr("start AS code", "explode(lineage) AS reached")
            .groupBy("code")
            .agg(collect_set("reached").alias("lineage"))
        )
        if next_lineages.n_bytes == lineages.n_bytes:
            return lineages
        lineages = next_lineages


def path_accuracy(
    paths: DataFrame, gold_labels: DataFrame, topic_codes: DataFrame
) -> DataFrame:
    """Compute accuracy per depth, counting a gold code or any of its ancestors as correct.

    Gold labels that list only the most specific code therefore also apply to the levels above it.
    Predicted paths always reach a leaf, but annotators may stop earlier. Predictions below the
    deepest gold code cannot be evaluated, so they count as ``n_too_shallow`` and are excluded
    from the accuracy.
    """
    gold_codes_df = gold_labels.select(
        "doc_id", explode(gold_entries("labels")).alias("code")
    )
    expected_df = (
        lookup(gold_codes_df, compute_lineages(topic_codes), ["code"])
        .groupBy("doc_id")
        .agg(
            flatten(collect_list("lineage")).alias("due"),
            zeroifnull(F.max(array_size("lineage"))).alias("gold_depth"),
        )
    )
    return with_accuracy(
        paths.join(expected_df, "doc_id")
        .groupBy("depth")
        .agg(
            expr("count_if(depth > gold_depth) AS n_too_shallow"),
            expr("count_if(array_contains(due, code)) AS n_correct"),
            expr("count_if(depth <= gold_depth) AS n_total"),
        )
    )


def rollup_counts(
    corpus: DataFrame, topic_codes: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count each code's directly labeled documents, and the documents and tokens in its subtree.

    Documents with the same set of codes are pre-aggregated before the join with the hierarchy.
    """
    codes = sort_array(array_distinct(training_entries("labels"))).alias("codes")
    code_sets_df = (
        tokenizer.tokenize(corpus)
        .groupBy(codes)
        .agg(count("*").alias("n_docs"), F.sum(size("tokens")).alias("n_tokens"))
    )
    totals_df = (
        lookup(
            code_sets_df.withColumn("code", explode("codes")),
            compute_lineages(topic_codes),
            ["code"],
        )
        .withColumn("reached", explode("lineage"))
        .groupBy("codes", "n_docs", "n_tokens", "reached")
        .agg(bool_or(col("code") == col("reached")).alias("is_named"))
        .groupBy(col("reached").alias("code"))
        .agg(
            F.sum(when(col("is_named"), col("n_docs"))).alias("n_named"),
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    return topic_codes.select("code").join(totals_df, "code", "left").fillna(0)


def _count_words(
    docs: DataFrame, labels: DataFrame, codes: SizedFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return each word's per-code ``counts``. The null-token row holds each code's label count."""
    label_codes_df = labels.select(
        "doc_id", explode(training_entries("labels")).alias("code")
    )
    doc_codes_df = (
        lookup(label_codes_df, codes, ["code"])
        .where(isnotnull("code_no"))
        .groupBy("doc_id")
        .agg(collect_list("code_no").alias("code_nos"))
    )
    train_df = tokenizer.tokenize(
        docs.select("doc_id", "text").join(doc_codes_df, "doc_id")
    )
    # Shuffle the per-bundle sums directly, so each task aggregates only its partition of the words.
    return (
        train_df.select("tokens", "code_nos")
        .mapInArrow(
            count_by_code, "token STRING, code_nos ARRAY<BIGINT>, counts ARRAY<BIGINT>"
        )
        .repartition("token")
        .select("token", inline(arrays_zip("code_nos", "counts")).alias("code_no", "n"))
        .groupBy("token", "code_no")
        .agg(F.sum("n").alias("n"))
        .groupBy("token")
        .agg(collect_list(struct("code_no", "n")).alias("counts"))
    )


def _compute_code_constants(counts_df: DataFrame, codes: SizedFrame) -> DataFrame:
    """Compute each trained code's ``log_prior`` within its group and its ``cost`` per token."""
    exploded_df = counts_df.select("token", inline("counts"))
    vocab_sizes_df = (
        lookup(exploded_df.where("token IS NOT NULL"), codes, ["code_no"])
        .groupBy("choice")
        .agg(count_distinct("token").alias("vocabulary"))
    )
    smoothed_doc_count = col("n_docs") + 1
    prior = smoothed_doc_count / F.sum(smoothed_doc_count).over(
        Window.partitionBy("choice")
    )
    return (
        exploded_df.groupBy("code_no")
        .agg(
            expr("sum(if(token IS NULL, n, 0)) AS n_docs"),
            expr("sum(if(token IS NULL, 0, n)) AS n_tokens"),
        )
        .join(codes.frame, "code_no")
        .join(vocab_sizes_df, "choice")
        .select(
            *codes.frame.columns,
            log(prior).alias("log_prior"),
            expr("ln(n_tokens + vocabulary) AS cost"),
        )
    )
