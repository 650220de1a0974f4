"""Normalize malformed or incomplete label lines against the topic hierarchy.

Training and grading parse label lines literally. A padded or lower-case class, a semicolon
delimiter, or a subtopic code without its parent class therefore causes a document to be dropped
from training or graded incorrectly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    transform,
    upper,
    when,
)

from topicsieve.functions.labels import class_array
from topicsieve.functions.text import WHITE_SPACE
from topicsieve.operators.lookup import SizedFrame, lookup


def normalize_label_lines(
    labels: DataFrame,
    lineages: SizedFrame,
    classes: Sequence[str],
    original_entries: Column,
) -> DataFrame:
    """Rewrite each line (``doc_id``, ``labels``) as its known codes and all their ancestors.

    Lines are split on commas or semicolons, and entries are upper-cased and trimmed. An entry is
    known if it is a class or a code in the hierarchy. A null line is treated as empty.

    Args:
        lineages: The topic hierarchy, from :func:`~topicsieve.operators.topics.compute_lineages`.
        original_entries: The entries that training or grading parses from the unnormalized line.

    Returns:
        ``doc_id``, the normalized ``labels`` in ascending order, ``n_added`` (the number of
        ancestor codes added), the distinct ``unknown`` entries, and ``gained_class`` (whether the
        line now has a class that was missing from ``original_entries``).
    """
    split_entries = split(upper(coalesce("labels", lit(""))), "[,;]")
    trimmed = transform(split_entries, lambda entry: btrim(entry, lit(WHITE_SPACE)))
    entries = labels.select(
        "doc_id",
        array_except(class_array(classes), original_entries).alias("lacking"),
        explode_outer(array_remove(array_distinct(trimmed), "")).alias("code"),
    )
    resolved_codes = coalesce(
        "lineage", when(col("code").isin(*classes), array("code"))
    )
    return (
        lookup(entries, lineages, ["code"])
        .groupBy("doc_id", "lacking")
        .agg(
            sort_array(array_distinct(flatten(collect_list(resolved_codes)))).alias(
                "codes"
            ),
            count(resolved_codes).alias("n_known"),
            sort_array(collect_list(when(resolved_codes.isNull(), col("code")))).alias(
                "unknown"
            ),
        )
        .select(
            "doc_id",
            array_join("codes", ",").alias("labels"),
            expr("int(size(codes) - n_known) AS n_added"),
            "unknown",
            arrays_overlap("codes", "lacking").alias("gained_class"),
        )
    )
