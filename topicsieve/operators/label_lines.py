"""Label line analysis: class parsing, data quality checks and code co-occurrence."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    count,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    trim,
    upper,
    when,
)

from topicsieve.functions.labels import (
    gold_entries,
    extract_classes,
    has_any_class,
    training_entries,
)
from topicsieve.operators.lookup import SizedFrame, lookup, materialize_with_size
from topicsieve.operators.model import normalize_classes
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.folders import materialize
from topicsieve.sources.tables import create_local_dataframe

ISSUE_TYPES = (
    "no_label_row",
    "no_tokens",
    "no_document",
    "no_class",
    "repeated_class",
    "class_in_other_case",
    "class_with_spaces",
)


def parse_labels(labels: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Parse each line with a class into ``classes`` as written, ``n_classes`` and ``n_dropped``."""
    classes, entries = normalize_classes(classes), training_entries("labels")
    return (
        labels.where(has_any_class("labels", classes))
        .withColumn("kept", F.filter(entries, lambda entry: entry.isin(*classes)))
        .select(
            "doc_id",
            array_join("kept", ",").alias("classes"),
            size(array_distinct("kept")).alias("n_classes"),
            (size(entries) - size("kept")).alias("n_dropped"),
        )
    )


def extract_single_class(classes: Sequence[str]) -> Column:
    """Return the class in ``labels`` if there is exactly one, otherwise null."""
    matched_classes = extract_classes("labels", normalize_classes(classes))
    return when(size(matched_classes) == 1, matched_classes[0])


def find_data_issues(
    corpora: Mapping[str, tuple[DataFrame, DataFrame]],
    classes: Sequence[str],
    tokenizer: Tokenizer,
) -> DataFrame:
    """Return ``corpus``, ``doc_id`` and ``finding`` for each row that a run would drop or misread.

    ``corpora`` maps each corpus name to its documents and label lines.
    """
    classes = normalize_classes(classes)
    reports = [
        _find_corpus_issues(docs, labels, classes, tokenizer).select(
            lit(name).alias("corpus"), "*"
        )
        for name, (docs, labels) in corpora.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def count_data_issues(report: DataFrame, corpora: Sequence[str]) -> DataFrame:
    """Count the affected rows per corpus and issue type, including zero counts."""
    all_combinations = create_local_dataframe(
        report.sparkSession,
        list(product(corpora, ISSUE_TYPES)),
        "corpus STRING, finding STRING",
    )
    issue_counts = report.groupBy("corpus", "finding").agg(count("*").alias("n_rows"))
    return all_combinations.join(issue_counts, ["corpus", "finding"], "left").fillna(0)


def code_cooccurrence(labels: DataFrame) -> DataFrame:
    """Compute counts, Jaccard index and lift for each pair of codes that share a line.

    Lines are first aggregated by code set, so a frequent combination is exploded into pairs once
    rather than once per document. No self-join on documents is needed.
    """
    codes = sort_array(array_remove(array_distinct(training_entries("labels")), ""))
    code_sets = materialize(
        labels.groupBy(codes.alias("codes")).agg(count("*").alias("n_lines"))
    ).where(size("codes") > 0)
    n_lines = code_sets.agg(F.sum("n_lines")).first()[0] or 0
    exploded = code_sets.select("*", posexplode("codes").alias("position", "code_a"))
    code_a_counts = materialize_with_size(
        exploded.groupBy("code_a").agg(F.sum("n_lines").alias("n_a"))
    )

    later_codes = F.slice("codes", col("position") + 2, size("codes"))
    pairs = (
        exploded.select("code_a", explode(later_codes).alias("code_b"), "n_lines")
        .groupBy("code_a", "code_b")
        .agg(F.sum("n_lines").alias("n_both"))
    )
    code_b_counts = SizedFrame(
        code_a_counts.frame.toDF("code_b", "n_b"), code_a_counts.n_bytes
    )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return lookup(
        lookup(pairs, code_a_counts, ["code_a"]), code_b_counts, ["code_b"]
    ).select(
        "code_a",
        "code_b",
        n_both,
        n_a,
        n_b,
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * float(n_lines) / (n_a.cast("double") * n_b)).alias("lift"),
    )


def _find_corpus_issues(
    docs: DataFrame, labels: DataFrame, classes: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    def is_class(entry: Column) -> Column:
        return entry.isin(*classes)

    matched_classes = F.filter(training_entries("labels"), is_class)
    has_line = isnotnull("has_line")
    checks = {
        "no_label_row": ~has_line,
        "no_tokens": col("n_tokens") == 0,
        "no_document": isnull("n_tokens"),
        "no_class": has_line & (size(matched_classes) == 0),
        "repeated_class": size(matched_classes) > size(array_distinct(matched_classes)),
        "class_in_other_case": exists(
            gold_entries("labels"),
            lambda entry: ~is_class(entry) & is_class(upper(entry)),
        ),
        "class_with_spaces": exists(
            training_entries("labels"),
            lambda entry: ~is_class(entry) & is_class(trim(entry)),
        ),
    }
    issues = array(
        *[when(checks[issue_type], issue_type) for issue_type in ISSUE_TYPES]
    )
    return (
        tokenizer.tokenize(docs)
        .select("doc_id", size("tokens").alias("n_tokens"))
        .join(labels.withColumn("has_line", lit(True)), "doc_id", "full")
        .select("doc_id", explode(issues).alias("finding"))
        .where(isnotnull("finding"))
    )
