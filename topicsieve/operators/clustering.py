"""Unsupervised document clustering with spherical k-means (Dhillon and Modha, 2001)."""

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from topicsieve.functions.labels import class_array, class_index
from topicsieve.operators.centroids import (
    CLUSTER_KEY,
    Centroids,
    assigned,
    moved,
    aggregate_clusters,
)
from topicsieve.operators.convergence import run_until_converged
from topicsieve.operators.lookup import lookup, materialize_with_size
from topicsieve.operators.model import Model
from topicsieve.operators.ranking import top_k_per_group
from topicsieve.operators.scoring import predict
from topicsieve.operators.tokenizer import occurrences
from topicsieve.session import PASS_SETTINGS, using_settings
from topicsieve.sources.folders import (
    LARGE_ROWS,
    materialize,
    materialize_as_table,
    rolling_tables,
    task_reader,
)

HASH_WIDTH = 2**20
MAX_CENTROID_CELLS = 2**25
MIN_DOCS_PER_FEATURE = 2


def cluster(
    docs: DataFrame,
    n_clusters: int,
    n_groups: int = 1,
    n_features: int = HASH_WIDTH,
    max_iterations: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``group_no`` and ``cluster_no`` for each non-empty tokenized document.

    Each document is represented by its IDF-weighted set of tokens, hashed into ``n_features``
    buckets to bound the centroid size. Each ``group_no`` in ``range(n_groups)`` is clustered
    independently, in batches of as many groups as fit within ``MAX_CENTROID_CELLS``.

    Every iteration assigns all documents: first one half of the corpus to the centroids of the
    other half, then vice versa. A document is therefore never compared with a centroid that it
    contributed to, which is what traps standard k-means in local optima on sparse text. The final
    centroids are computed from both halves. An iteration shuffles only per-task partial sums and
    distributes the centroids through shared storage. The half and initial cluster are derived from
    a hash of the document's tokens, so identical documents always end up in the same cluster.
    """
    groups_per_batch = MAX_CENTROID_CELLS // (n_clusters * n_features)
    if groups_per_batch == 0:
        raise ValueError(
            f"{n_clusters} centroids of {n_features} features cannot be broadcast"
        )
    vectors = materialize_as_table(_build_hashed_vectors(docs, n_clusters, n_features))
    batch_results = []
    for first_group in range(0, n_groups, groups_per_batch):
        groups = range(first_group, min(first_group + groups_per_batch, n_groups))
        batch_vectors = vectors.where(
            f"group_no BETWEEN {first_group} AND {groups[-1]} AND size(features) > 0"
        )
        batch_results.append(
            _cluster_groups(batch_vectors, groups, n_clusters, max_iterations)
        )
    return reduce(DataFrame.union, batch_results)


def discover_subtopics(
    model: Model,
    stories: DataFrame,
    themes_per_class: int = 8,
    n_words: int = 10,
    n_features: int = HASH_WIDTH,
) -> DataFrame:
    """Cluster the stories predicted for each class into themes, as candidate topic codes.

    Returns:
        One row per theme: ``prediction``, ``theme_no`` (1 is the class's largest), ``n_stories``,
        ``class_share``, ``example_story_id`` and ``typical_words``. The typical words occur in
        several of the theme's stories and best distinguish it from the rest of its class. The
        column is an empty string if the stories have no word in common.
    """
    docs = materialize(model.tokenizer.tokenize(stories.select("doc_id", "text")))
    group_no = class_index("prediction", model.classes).alias("group_no")
    grouped_docs = _shuffle_join(docs, predict(model, docs).select("doc_id", group_no))
    assignments = materialize(
        cluster(grouped_docs, themes_per_class, len(model.classes), n_features)
    )

    theme_key = ["group_no", "cluster_no"]
    class_window = Window.partitionBy("group_no")
    themes = materialize_with_size(
        assignments.groupBy(*theme_key)
        .agg(count("*").alias("n_stories"), F.min("doc_id").alias("example_story_id"))
        .withColumn("class_stories", F.sum("n_stories").over(class_window))
    )
    token_sets = docs.withColumn("tokens", array_distinct("tokens"))
    doc_freqs = (
        occurrences(_shuffle_join(token_sets, assignments))
        .groupBy(*theme_key, "token")
        .agg(count("*").alias("holding"))
        .withColumn(
            "class_holding",
            F.sum("holding").over(Window.partitionBy("group_no", "token")),
        )
        .where(col("holding") > 1)
    )
    rate = col("holding") / col("n_stories")
    distinctiveness = rate * log(rate * col("class_stories") / col("class_holding"))
    scored_tokens = lookup(doc_freqs, themes, theme_key).withColumn(
        "distinctiveness", distinctiveness
    )
    order = [desc("distinctiveness"), desc("holding"), asc("token")]
    ranked_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    size_rank_window = class_window.orderBy(desc("n_stories"), "cluster_no")
    typical_words = (
        top_k_per_group(scored_tokens, theme_key, order, n_words, "token")
        .groupBy(*theme_key)
        .agg(array_join(ranked_tokens, " ").alias("typical_words"))
    )
    return (
        themes.frame.join(typical_words, theme_key, "left")
        .fillna({"typical_words": ""})
        .select(
            get(class_array(model.classes), "group_no").alias("prediction"),
            row_number().over(size_rank_window).alias("theme_no"),
            "n_stories",
            (col("n_stories") / col("class_stories")).alias("class_share"),
            "example_story_id",
            "typical_words",
        )
    )


def _shuffle_join(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Force a shuffle hash join: both sides have a row per document and are too large to broadcast.

    Without the hint, Spark estimates their size from compressed files, which is many times too low.
    """
    return docs.join(assignments.hint("shuffle_hash"), "doc_id")


def _build_hashed_vectors(
    docs: DataFrame, n_clusters: int, n_features: int
) -> DataFrame:
    """Hash tokens into a disjoint feature range per group, so that centroids never mix groups."""
    if "group_no" not in docs.columns:
        docs = docs.withColumn("group_no", lit(0))
    feature_index = f"pmod(xxhash64(token), {n_features}) + group_no * {n_features}L"
    features = expr(
        f"sort_array(array_distinct(transform(tokens, token -> {feature_index})))"
    )
    doc_hash = xxhash64("features")
    return docs.select("doc_id", "group_no", features.alias("features")).withColumns(
        {
            "half": pmod(doc_hash, lit(2)),
            "cluster_no": pmod(shiftright(doc_hash, 1), lit(n_clusters)).cast("int"),
        }
    )


def _cluster_groups(
    vectors: DataFrame, groups: range, n_clusters: int, max_iterations: int
) -> DataFrame:
    """Run k-means on a batch of groups, collecting only feature counts and similarity sums."""
    spark, features = vectors.sparkSession, materialize_as_table(
        _select_shared_features(vectors)
    )
    feature_counts = dict(features.groupBy("group_no").count().collect())
    offsets = [0, *accumulate(feature_counts.get(group_no, 0) for group_no in groups)]
    columns = dict(zip(groups, map(slice, offsets, offsets[1:])))
    centroids = Centroids(
        n_clusters, task_reader(features, ["feature", "rarity"]), columns
    )
    # Limit the number of tasks, since each one loads all centroids and shuffles sums for all of them.
    vectors = vectors.coalesce(spark.sparkContext.defaultParallelism)
    half_sums, similarity = None, 0.0

    def update_centroids(sums: DataFrame) -> DataFrame:
        nonlocal centroids
        table = write_table(moved(sums, centroids), **LARGE_ROWS)
        centroids = centroids._replace(
            read=task_reader(table, [*CLUSTER_KEY, "centroid"])
        )
        return table

    def update_from_half(half: int) -> DataFrame:
        half_vectors = vectors.where(col("half") == half).select(
            "features", "cluster_no"
        )
        return update_centroids(aggregate_clusters(half_vectors, centroids))

    def run_iteration() -> float:
        nonlocal half_sums, similarity
        half_sums = update_from_half(0).union(update_from_half(1))
        prev_similarity, similarity = similarity, sum(
            value for (value,) in half_sums[["similarity"]].collect()
        )
        return 1 - prev_similarity / similarity if similarity > 0 else 0.0

    with rolling_tables(spark, keep=2) as write_table, using_settings(
        spark, PASS_SETTINGS
    ):
        update_from_half(1)
        run_until_converged("k-means", run_iteration, max_iterations)
        if half_sums is not None:
            update_centroids(half_sums)
        assignments = vectors.select("doc_id", "group_no", "features", "cluster_no")
        assignments = assignments.mapInArrow(
            lambda batches: assigned(batches, centroids), assignments.schema
        )
        return materialize_as_table(assignments.drop("features"))


def _select_shared_features(vectors: DataFrame) -> DataFrame:
    """Return the features found in several but not all of a group's documents, with ``rarity``."""
    group_sizes = materialize_with_size(
        vectors.groupBy("group_no").agg(count("*").alias("n_docs"))
    )
    doc_freqs = (
        vectors.select("group_no", explode("features").alias("feature"))
        .groupBy("group_no", "feature")
        .agg(count("*").alias("holding"))
        .where(col("holding") >= MIN_DOCS_PER_FEATURE)
    )
    return (
        lookup(doc_freqs, group_sizes, ["group_no"])
        .where("holding < n_docs")
        .selectExpr("group_no", "feature", "(n_docs + 1) / (holding + 1) AS rarity")
        .sortWithinPartitions("feature")
    )
