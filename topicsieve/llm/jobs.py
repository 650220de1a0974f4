"""The operators applied to whole tables, with their default settings.

Each job reads the Parquet tables that it needs from one folder:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality``, ``toxic``, for some of the documents
- ``pages``: ``page_id``, ``url``, ``html``
- ``benchmark``: ``item_id``, ``text``

A job leaves only its result in the shared folder; its working tables are removed.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
    when,
)

from topicsieve.llm.decontamination import to_completion_tasks, find_leaks
from topicsieve.llm.frames import materialize_result, store
from topicsieve.llm.jaccard import jaccard_join
from topicsieve.llm.language_id import identify_languages
from topicsieve.llm.licenses import scan_licenses
from topicsieve.llm.line_dedup import remove_boilerplate
from topicsieve.llm.mixing import compute_balanced_targets, mix, profile_documents
from topicsieve.llm.pages import (
    BOILERPLATE_ELEMENTS,
    HIDDEN_ELEMENTS,
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from topicsieve.llm.quality_classifier import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from topicsieve.llm.quality_rules import apply_quality_rules
from topicsieve.llm.resampling import resample
from topicsieve.llm.substring_dedup import remove_repeated_passages
from topicsieve.llm.token_alignment import align_tokens, describe_alignments
from topicsieve.llm.toxicity import score_toxicity, train_toxicity_model
from topicsieve.llm.trigrams import train_language_model
from topicsieve.llm.vocabularies import VocabularyPair
from topicsieve.llm.warc import describe_payloads, read_warc, write_warc
from topicsieve.sources.folders import scratch_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
RESAMPLING_SEED = 7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables above, with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _job(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(build)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        return materialize_result(
            spark, build.__name__, lambda: build(spark, *arguments, **options)
        )

    return run


@_job
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates."""
    return jaccard_join(read(spark, data_dir, "documents"), count_links=False)


@_job
def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text or notice in the documents, with its coverage and span."""
    return scan_licenses(read(spark, data_dir, "documents"))


@_job
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, and whether it passes the rules of its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = apply_quality_rules(read(spark, data_dir, "documents"))
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_signals")


@_job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item and the overlap."""
    items = to_completion_tasks(read(spark, data_dir, "benchmark"))
    return find_leaks(read(spark, data_dir, "documents"), items)


@_job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic. The labels of a held-out quarter are not learned from."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(score_toxicity(model, docs), TOXICITY_THRESHOLD)


@_job
def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's visible text without the lines that its site repeats, and how many went."""
    pages = read(spark, data_dir, "pages").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    cleaned = remove_boilerplate(store(pages.withColumn("n_lines", _count_lines())))
    n_dropped = (col("n_lines") - _count_lines()).alias("n_dropped")
    return cleaned.select("page_id", "host", "n_lines", n_dropped, "text")


@_job
def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each page, by a text model that is trained on the documents."""
    model = train_language_model(read(spark, data_dir, "documents"))
    pages = read(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"),
        extract_visible_text("html", HIDDEN_ELEMENTS + BOILERPLATE_ELEMENTS).alias(
            "text"
        ),
        extract_declared_language("html").alias("declared"),
        extract_host("url").alias("host"),
    )
    return identify_languages(model, pages).withColumnRenamed("doc_id", "page_id")


@_job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents make up half the tokens in a flatter mix of sources, languages and topics."""
    profiles = profile_documents(read(spark, data_dir, "documents"))
    return mix(profiles, compute_balanced_targets(profiles))


@_job
def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read those back and describe every record."""
    folder = folder or scratch_path(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), folder)
    return describe_payloads(read_warc(spark, folder))


@_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good. The labels of a held-out quarter are not learned from."""
    statistics = compute_document_statistics(read(spark, data_dir, "documents"))
    model = train_quality_model(
        statistics, _load_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(score_quality(model, statistics), QUALITY_THRESHOLD)


@_job
def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens under two vocabularies line up, and how usual those links are."""
    vocabularies = VocabularyPair(*VOCABULARY_FILES)
    return describe_alignments(
        align_tokens(read(spark, data_dir, "documents"), vocabularies)
    )


@_job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words repeat an earlier passage, and a digest of the others."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    single_spaced = trim(regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


@_job
def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark, and its rank if it is in the quarter drawn."""
    docs, target = (read(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, seed=RESAMPLING_SEED)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", col(name).alias("label"))


def _with_prediction(scored: DataFrame, cut_off: float) -> DataFrame:
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= cut_off).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )


def _count_lines() -> Column:
    n_breaks = octet_length("text") - octet_length(replace("text", lit("\n")))
    return when(col("text") != "", n_breaks + 1).otherwise(0).cast("bigint")
