"""Find similarity links within families of sets that are delta-encoded against a common centre.

A *profile* is a row of ``family``, ``set_id``, ``n_docs``, ``slack``, ``delta`` and ``is_member``.
Two profiles in a family are linked if the sum of their slacks is non-negative after adding back,
for each, the cost of the shingles that their deltas share. Connected components need only a small
subset of these links, and are found in three passes, each limited to what is still unresolved:

1. Profiles linked to the family's *hub*, the profile with the most slack, join its component.
2. Profiles are sorted into buckets by the MinHash of their deltas, and neighbours are compared.
3. Profiles still outside the family's largest component are compared with all others, after
   deduplicating identical profiles within each component.

Comparisons run in tiles of bounded size, and a tile emits at most one row per profile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from topicsieve.llm.components import connected_components
from topicsieve.llm.frames import list_array_to_runs, store, tiled
from topicsieve.llm.signatures import JaccardThreshold
from topicsieve.llm.words import Runs, sizes_to_offsets, sizes_to_run_ids
from topicsieve.operators.lookup import lookup, estimate_size

TILE_SETS = 1024
TILE_SHINGLES = 2**18
LISTS_PER_PROFILE = 2

# Within a tile, a shingle's posting list is expanded into explicit pairs if it yields at most this
# many. Longer lists become columns in a matrix multiplication.
SHORT_LIST_PAIRS = 128
COLUMNS_PER_PRODUCT = 2048

_EDGES = "node BIGINT, root BIGINT"


def filter_linkable_profiles(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep profiles that could have a link, and set ``hub`` on those linked to their family's hub."""
    family_stats = profiles.groupBy("family").agg(
        expr("max((slack, set_id)).set_id AS hub"),
        F.max("slack").alias("best_slack"),
        F.max(_max_slack(threshold)).alias("best_reach"),
    )
    return store(
        lookup(profiles, estimate_size(store(family_stats)), ["family"])
        .where(_max_slack(threshold) + col("best_reach") >= 0)
        .where(2 * _max_slack(threshold) - col("slack") + col("best_slack") >= 0)
        .select(
            *profiles.columns, expr("if(slack + best_slack >= 0, hub, NULL) AS hub")
        )
    )


def find_linked_components(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute :func:`connected_components` for the output of :func:`filter_linkable_profiles`."""
    hub_edges = profiles.where("hub IS NOT NULL").select("set_id", "hub")
    unresolved_families = estimate_size(
        store(profiles.where("hub IS NULL").groupBy("family").count())
    )
    if not unresolved_families.n_bytes:
        return connected_components(hub_edges)
    candidates = lookup(profiles, unresolved_families, ["family"]).where(
        "count IS NOT NULL"
    )
    candidates = candidates.selectExpr("family", "set_id AS node", "slack", "delta")
    components = connected_components(
        hub_edges.union(_find_neighbour_edges(candidates, threshold))
    )
    labelled = candidates.join(components, "node", "left").withColumn(
        "node", coalesce("component", "node")
    )
    merge_edges = store(
        _find_remaining_edges(store(labelled.drop("component").distinct()), threshold)
    )
    return (
        components
        if merge_edges.isEmpty()
        else connected_components(components.union(merge_edges))
    )


def link_counts(profiles: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Count the linked documents in other sets for each ``set_id``, as ``n_linked``.

    Identical profiles have the same links, so they are grouped into one equivalence class. Members
    with non-negative slack form a clique, as does each outlier (negative-slack) class whose maximum
    slack is non-negative, so links within these cliques need no comparison. Outlier and non-member
    classes are compared with all member classes.
    """

    def count_tile_links(left: pa.Table, right: pa.Table) -> pa.Table:
        left_pdf, right_pdf = (
            side.drop_columns("delta").to_pandas() for side in (left, right)
        )
        linked = _compute_link_matrix(left, right, threshold)
        # Pairs of outlier members are compared twice, so each counts the link only on the left side.
        compared_once = ~left_pdf["is_member"].to_numpy()[:, None] | (
            right_pdf["slack"].to_numpy() >= 0
        )
        n_linked = np.append(
            linked @ right_pdf["n_docs"], left_pdf["n_docs"] @ (linked & compared_once)
        )
        columns = {
            "node": np.append(left_pdf["node"], right_pdf["node"]),
            "n_linked": n_linked,
        }
        return pa.table(columns).filter(n_linked > 0)

    class_columns = ["family", "slack", "delta", "is_member"]
    clique_id = when(col("slack") >= 0, xxhash64("family")).otherwise(col("node"))
    keyed_profiles = profiles.withColumn("node", xxhash64(*class_columns)).withColumn(
        "clique", when(col("is_member") & (_max_slack(threshold) >= 0), clique_id)
    )
    classes = store(
        keyed_profiles.groupBy("node", "clique", *class_columns).agg(
            F.sum("n_docs").alias("n_docs")
        )
    )
    clique_members = classes.where("clique IS NOT NULL").select(
        "node", "clique", "n_docs"
    )
    clique_sizes = estimate_size(
        store(clique_members.groupBy("clique").agg(F.sum("n_docs").alias("n_linked")))
    )
    left = classes.where("NOT is_member OR slack < 0")
    right = classes.where("is_member")
    class_counts = store(
        _compare_in_tiles(
            left, right, threshold, count_tile_links, "node BIGINT, n_linked BIGINT"
        )
        .union(
            lookup(clique_members, clique_sizes, ["clique"]).select("node", "n_linked")
        )
        .groupBy("node")
        .agg(F.sum("n_linked").alias("n_linked"))
    )
    self_counts = keyed_profiles.selectExpr(
        "set_id", "node", "if(clique IS NULL, 0, n_docs) AS n_own"
    )
    profile_counts = lookup(self_counts, estimate_size(class_counts), ["node"])
    return profile_counts.groupBy("set_id").agg(
        expr("sum(n_linked - n_own) AS n_linked")
    )


def _max_slack(threshold: JaccardThreshold) -> Column:
    """Return a profile's maximum slack, attained when another profile shares its entire delta."""
    return col("slack") + threshold.cost_of_difference * size("delta").cast("bigint")


def _find_neighbour_edges(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Bucket profiles by the MinHash of their deltas under a few seeds, and link them within tiles.

    Linked profiles have largely overlapping deltas, so most of them share a bucket. Large buckets
    are ordered differently for each seed, which connects their tiles.
    """

    def find_batch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_SETS):
                tile = pa.table(batch.slice(start, TILE_SETS))
                yield from _find_spanning_edges(tile, tile, threshold).to_batches()

    minhash = expr(
        "array_min(transform(delta, shingle -> xxhash64(shingle, order_no)))"
    )
    bucketed = profiles.withColumn(
        "order_no", explode(sequence(lit(1), lit(LISTS_PER_PROFILE)))
    )
    bucketed = bucketed.withColumns(
        {"list": minhash, "place": xxhash64("node", "order_no")}
    )
    return bucketed.orderBy("order_no", "family", "list", "place").mapInArrow(
        find_batch_edges, _EDGES
    )


def _find_remaining_edges(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return spanning edges for all links between components, which are identified by ``node``."""
    largest_components = (
        profiles.groupBy("family", "node")
        .agg(count("*").alias("n"))
        .groupBy("family")
        .agg(expr("max((n, node)).node AS largest"))
    )
    outside_largest = lookup(
        profiles, estimate_size(store(largest_components)), ["family"]
    ).where("node <> largest")

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_spanning_edges(left, right, threshold)

    return _compare_in_tiles(
        outside_largest, profiles, threshold, find_tile_edges, _EDGES
    )


def _compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    threshold: JaccardThreshold,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to tiles that pair each left row once with each right row in its family.

    Pairs in which both rows have a negative maximum slack, such as pages that only share a
    template, are skipped.
    """
    is_viable = _max_slack(threshold) >= 0
    row_hash = xxhash64("node", "slack", "delta")
    all_rows_key = xxhash64("family", lit(0))
    viable_rows_key = xxhash64("family", lit(1))
    right_join_keys = array_compact(
        array(all_rows_key, when(is_viable, viable_rows_key))
    )
    left = left.withColumn(
        "meeting", when(is_viable, all_rows_key).otherwise(viable_rows_key)
    )
    right = right.withColumn("meeting", explode(right_join_keys))
    load = greatest(size("delta") / TILE_SHINGLES, lit(1 / TILE_SETS))
    left, right = tiled(
        left.withColumn("name", row_hash),
        right.withColumn("name", row_hash),
        "meeting",
        "name",
        load,
    )
    # Both sides derive from the same table; re-alias the columns to avoid self-join ambiguity.
    right = right.toDF(*right.columns)
    tile_keys = ["meeting", "tile_row", "tile_column"]
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(step, schema)
    )


def _compute_link_matrix(
    left: pa.Table, right: pa.Table, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a boolean matrix of links between rows of the same family and a different ``node``."""

    def apply_pairwise(operation: np.ufunc, column: str) -> np.ndarray:
        return operation.outer(left[column].to_numpy(), right[column].to_numpy())

    overlaps = _count_intersections(
        list_array_to_runs(left["delta"]), list_array_to_runs(right["delta"])
    )
    slack = (
        apply_pairwise(np.add, "slack") + 2 * threshold.cost_of_difference * overlaps
    )
    return (
        (slack >= 0)
        & apply_pairwise(np.equal, "family")
        & apply_pairwise(np.not_equal, "node")
    )


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: JaccardThreshold
) -> pa.Table:
    """Map each non-root ``node`` to its ``root``, the minimum node connected to it in the tile."""
    linked = _compute_link_matrix(left, right, threshold)
    nodes, node_idx = np.unique(
        np.append(left["node"], right["node"]), return_inverse=True
    )
    roots = np.arange(len(nodes), dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        row_roots = roots[node_idx]
        min_right_roots = np.where(linked, row_roots[len(left) :], len(nodes)).min(
            1, initial=len(nodes)
        )
        min_left_roots = np.where(linked.T, row_roots[: len(left)], len(nodes)).min(
            1, initial=len(nodes)
        )
        np.minimum.at(roots, row_roots, np.append(min_right_roots, min_left_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def _count_intersections(left: Runs, right: Runs) -> np.ndarray:
    """Compute the intersection size of every left and right set, using an inverted index."""
    codes, values = pd.factorize(np.append(left.values, right.values))
    (left_codes, right_codes), shape = np.split(codes, [len(left.values)]), (
        len(left.sizes),
        len(right.sizes),
    )
    left_rows = sizes_to_run_ids(left.sizes)
    right_rows = sizes_to_run_ids(right.sizes)
    n_left, n_right = (
        np.bincount(side, minlength=len(values)) for side in (left_codes, right_codes)
    )
    is_long = n_left * n_right > SHORT_LIST_PAIRS

    postings = Runs(
        right_rows[np.argsort(right_codes)], sizes_to_offsets(n_right)
    ).take(left_codes[~is_long[left_codes]])
    flat_idx = (
        np.repeat(left_rows[~is_long[left_codes]], postings.sizes) * shape[1]
        + postings.values
    )
    overlaps = np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)

    frequent_codes = np.flatnonzero(is_long)
    for start in range(0, len(frequent_codes), COLUMNS_PER_PRODUCT):
        columns = pd.Index(frequent_codes[start : start + COLUMNS_PER_PRODUCT])
        matrices = []
        for side, rows, n_rows in zip(
            (left_codes, right_codes), (left_rows, right_rows), shape
        ):
            column_idx = columns.get_indexer(side)
            matrices.append(np.zeros((n_rows, len(columns)), np.float32))
            matrices[-1][rows[column_idx >= 0], column_idx[column_idx >= 0]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
