"""Exact Jaccard self-join on word shingles, and the resulting near-duplicate clusters.

``shingles`` deduplicates identical sets and ``signatures`` builds an inverted index over the rest,
keying light sets by subsets and heavy sets by single shingles. Generating all pairs in each posting
list would be quadratic for a large cluster of near duplicates, so the join runs in two steps:

1. Sets that share their longest posting lists are grouped into a *family*. Its centre is the set of
   shingles found in most members, and need not match any document. Each set is then represented by
   its ``delta``, the small symmetric difference from that centre.
2. The posting lists are scanned with one entry per family. For each candidate pair of families, the
   members of the smaller one *probe* the larger. ``deltas`` then finds the links in each family.

The choice of families and centres affects only performance, never the resulting links.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    size,
    sort_array,
    struct,
)

from topicsieve.llm import deltas
from topicsieve.llm.frames import prepare_join_side, deduplicate_by_id, store, tiled
from topicsieve.llm.shingles import build_shingle_sets
from topicsieve.llm.signatures import (
    JaccardThreshold,
    choose_size_boundary,
    n_unshared,
    generate_signatures,
)
from topicsieve.operators.lookup import SizedFrame, lookup, salted_join, estimate_size

_PROFILE_COLUMNS = ["family", "set_id", "n_docs", "slack", "delta"]


def jaccard_join(
    docs: DataFrame,
    min_similarity_pct: int = 80,
    shingle_words: int = 5,
    count_links: bool = True,
    boundary: int | None = None,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) by the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle yields a single shingle. A null or blank text has no shingles and is never linked. Texts
    are not truncated, and the threshold is inclusive. Rows with a null ``doc_id`` are dropped. Rows
    are deduplicated by ``doc_id``, keeping the text with the smallest hash. Other columns are
    ignored, and empty input returns an empty result.

    Args:
        count_links: Whether to add ``n_links``. Exact counts require comparing each distinct
            outlier in a family with all other members, which the components alone do not need.
        boundary: Maximum size of a light set. Defaults to a cost-based choice.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        connected component) and ``n_links`` (the number of other documents it is linked to).
    """
    threshold = JaccardThreshold(min_similarity_pct)
    shingle_sets = build_shingle_sets(docs, shingle_words, threshold.pct)
    if boundary is None:
        boundary = choose_size_boundary(shingle_sets.cores, threshold)
    assignments = prepare_join_side(
        _assign_families(shingle_sets.cores, threshold, boundary)
    )
    assigned_sets = shingle_sets.cores.join(assignments, "set_id", "left")
    assigned_sets = assigned_sets.withColumn("family", coalesce("family", "set_id"))
    family_sizes = estimate_size(
        store(assigned_sets.groupBy("family").agg(count("*").alias("n_members")))
    )
    centres = store(_compute_family_centres(assigned_sets, family_sizes))
    members = store(_add_centre_deltas(assigned_sets, centres, threshold))
    probes = _get_probe_members(
        _find_candidate_family_pairs(members, threshold, boundary),
        members,
        family_sizes,
    )
    profiles = members.select(*_PROFILE_COLUMNS, lit(True).alias("is_member")).union(
        store(
            _add_centre_deltas(probes, centres, threshold).select(
                *_PROFILE_COLUMNS, lit(False)
            )
        )
    )
    profiles = deltas.filter_linkable_profiles(profiles, threshold)

    set_results = deltas.find_linked_components(profiles, threshold).toDF(
        "set_id", "component"
    )
    columns = ["doc_id", "n_shingles", "coalesce(component, set_id) AS component_id"]
    if count_links:
        set_results = store(
            deltas.link_counts(profiles, threshold).join(set_results, "set_id", "left")
        )
        columns.append("coalesce(n_linked, 0) + n_docs - 1 AS n_links")
    return lookup(
        shingle_sets.documents, estimate_size(set_results), ["set_id"]
    ).selectExpr(*columns)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per connected component: the smallest ``doc_id``, with all its columns.

    See :func:`jaccard_join` for ``options`` and edge cases. Among rows with the same id, the
    retained row is one whose text was used in the comparison.
    """
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, count_links=False, **options)
    duplicate_ids = prepare_join_side(
        components.where("doc_id <> component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _assign_families(
    cores: DataFrame, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Map each ``set_id`` to a ``family``: the leader covering the most entries in its lists.

    Each posting list has one leader per size class, the set with the fewest rarer shingles. Lists
    in which a set still has slack take priority. The remaining lists may come from a shared
    template, which would merge all the distinct clusters built on that template into one family.
    """
    has_slack = threshold.slack(col("n_shingles"), col("n_skipped")) >= 0
    size_class = floor(log("n_shingles") / math.log(1.5)).alias("size_class")
    postings = generate_signatures(cores, "set_id", threshold, boundary).select(
        "signature", size_class, "set_id", "n_skipped", has_slack.alias("has_slack")
    )
    # Signatures outnumber documents, so broadcasting the leaders would use too much memory.
    leaders = store(
        postings.groupBy("signature", "size_class")
        .agg(
            expr("min((n_skipped, set_id)).set_id AS family"),
            count("*").alias("n_listed"),
        )
        .where("n_listed > 1")
    )
    return (
        salted_join(postings, leaders, ["signature", "size_class"], "set_id")
        .where("family IS NOT NULL")
        .groupBy("set_id", "family")
        .agg(expr("array(sum(if(has_slack, n_listed, 0)), sum(n_listed)) AS n_led"))
        .groupBy("set_id")
        .agg(F.max(struct("n_led", "family"))["family"].alias("family"))
    )


def _compute_family_centres(members: DataFrame, family_sizes: SizedFrame) -> DataFrame:
    """Compute each ``family``'s ``centre``: the shingles found in over half of its members.

    The majority rule keeps a centre smaller than twice the mean member size.
    """
    member_shingles = members.select("family", explode("core").alias("shingle"))
    return (
        lookup(
            member_shingles.groupBy("family", "shingle").count(),
            family_sizes,
            ["family"],
        )
        .where("2 * count > n_members")
        .groupBy("family")
        .agg(sort_array(collect_list("shingle")).alias("centre"))
    )


def _add_centre_deltas(
    sets: DataFrame, centres: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add ``delta`` (symmetric difference from the family centre) and the remaining ``slack``."""
    delta = concat(array_except("core", "centre"), array_except("centre", "core"))
    return (
        salted_join(sets, centres, ["family"], "set_id")
        .withColumn("delta", coalesce(delta, "core"))
        .withColumn(
            "slack", threshold.slack(col("n_shingles"), n_unshared() + size("delta"))
        )
        .drop("centre")
    )


def _find_candidate_family_pairs(
    members: DataFrame, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Find pairs of families that share a signature and pass the size and positional filters.

    A pair's slacks must sum to at least 0, so only postings with non-negative slack probe the
    index. Pages that only share a template have negative slack, so even a posting list with
    millions of them generates no pairs.
    """
    postings = store(
        generate_signatures(members, "family", threshold, boundary)
        .groupBy("signature", "family")
        .agg(
            F.max(threshold.slack(col("n_shingles"), col("n_skipped"))).alias("slack"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.max("scans").alias("scans"),
        )
    )
    left, right = tiled(
        postings.where("slack >= 0"),
        postings,
        "signature",
        "family",
        lit(1 / deltas.TILE_SETS),
    )
    return (
        left.alias("a")
        .join(right.alias("b"), ["signature", "tile_row", "tile_column"])
        .where("a.family < b.family OR (a.family > b.family AND b.slack < 0)")
        .where("(a.scans OR b.scans) AND a.slack + b.slack >= 0")
        .where(f"100 * a.largest >= {threshold.pct} * b.smallest")
        .where(f"100 * b.largest >= {threshold.pct} * a.smallest")
        .selectExpr(
            "least(a.family, b.family) AS one", "greatest(a.family, b.family) AS other"
        )
        .distinct()
    )


def _get_probe_members(
    pairs: DataFrame, members: DataFrame, family_sizes: SizedFrame
) -> DataFrame:
    """Return the members of each pair's smaller family, keyed by the larger ``family``."""
    for side in ("one", "other"):
        pairs = pairs.join(family_sizes.hinted.toDF(side, f"n_{side}"), side)
    probe_targets = pairs.selectExpr(
        "if(n_one < n_other, one, other) AS home",
        "if(n_one < n_other, other, one) AS family",
    )
    probes = members.selectExpr(
        "family AS home", "set_id", "n_shingles", "n_docs", "core"
    )
    return lookup(probes, estimate_size(store(probe_targets)), ["home"]).where(
        "family IS NOT NULL"
    )
