"""Jobs that clean and validate the inputs before a model is trained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, size

from topicsieve.functions.labels import NEWS_CLASSES, gold_entries, training_entries
from topicsieve.operators import label_lines, sketches, word_usage
from topicsieve.operators.mending import normalize_label_lines
from topicsieve.operators.tokenizer import numbered_occurrences
from topicsieve.operators.topics import compute_lineages
from topicsieve.plans.inputs import InputTables
from topicsieve.sources.folders import (
    materialize,
    require_path_absent,
    scratch_path,
    write_table,
)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training document's tokens in order, excluding stop words and numbers."""
    inputs = InputTables(spark, data_dir)
    return numbered_occurrences(inputs.tokenizer.tokenize(inputs.docs("train_docs")))


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus each stop word removes, including those that never match."""
    inputs = InputTables(spark, data_dir)
    return word_usage.stop_word_hits(
        inputs.docs("train_docs"), inputs.tokenizer.stop_list
    )


def stop_word_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find frequent words that barely discriminate between classes; write them as a stop list."""
    candidates = word_usage.stop_word_candidates(
        InputTables(spark, data_dir).word_usage
    )
    candidates.select("token").write.text(
        output or scratch_path(spark, "stop-word-candidates")
    )
    return candidates


def parse_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the classes from each training label line, dropping lines that have none."""
    return label_lines.parse_labels(
        InputTables(spark, data_dir).table("train_labels"), NEWS_CLASSES
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic code co-occurrence, to help choose classes with little overlap."""
    return label_lines.code_cooccurrence(
        InputTables(spark, data_dir).table("train_labels")
    )


def audit_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows that a run would silently drop or misparse, and write a row-level report."""
    inputs = InputTables(spark, data_dir)
    corpora = {
        name: (inputs.docs(f"{name}_docs"), inputs.table(f"{name}_labels"))
        for name in ("train", "test")
    }
    issues = label_lines.find_data_issues(corpora, NEWS_CLASSES, inputs.tokenizer)
    report = write_table(issues, output or scratch_path(spark, "audit"))
    return label_lines.count_data_issues(report, list(corpora))


def mend_label_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write copies of the training and gold labels, normalized against the topic hierarchy.

    Writes ``train_labels.parquet`` and ``test_labels.parquet`` to ``output`` as drop-in
    replacements for the originals, plus ``quarantine.parquet``, which lists each unknown ``entry``
    with its ``corpus`` and ``doc_id``.
    """
    inputs = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "mended-labels")
    require_path_absent(spark, output)
    lineages = compute_lineages(inputs.table("topic_codes"))
    label_dfs = []
    quarantine_dfs = []
    for name, parse_entries in (("train", training_entries), ("test", gold_entries)):
        labels = inputs.table(f"{name}_labels")
        corpus = lit(name).alias("corpus")
        normalized = materialize(
            normalize_label_lines(
                labels, lineages, NEWS_CLASSES, parse_entries("labels")
            )
        )
        n_unknown = size("unknown").alias("n_unknown")
        output_df = normalized.select(
            corpus, "doc_id", "labels", "n_added", n_unknown, "gained_class"
        )
        label_dfs.append(write_table(output_df, f"{output}/{name}_labels.parquet"))
        quarantine_dfs.append(
            normalized.select(corpus, "doc_id", explode("unknown").alias("entry"))
        )
    write_table(DataFrame.union(*quarantine_dfs), f"{output}/quarantine.parquet")
    return DataFrame.union(*label_dfs)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per source and for the whole corpus, to help size a model."""
    inputs = InputTables(spark, data_dir)
    docs = inputs.docs("train_docs", "source").fillna({"source": ""})
    return sketches.estimate_vocabulary_sizes(docs, inputs.tokenizer)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in each class without keeping a count for every word."""
    inputs = InputTables(spark, data_dir)
    return sketches.find_frequent_words(inputs.corpus(), NEWS_CLASSES, inputs.tokenizer)
