"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the retained documents with all their columns, regardless of column names. Texts are never
truncated, and empty input produces empty output. Stages that filter documents key on ``doc_id``:
rows with a null ID are dropped, and rows that share an ID are kept or dropped together until the
third stage deduplicates them.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    length,
    struct,
)

from topicsieve.llm.decontamination import to_completion_tasks, find_leaks
from topicsieve.llm.frames import materialize_result, prepare_join_side, tune_text_scans
from topicsieve.llm.jaccard import drop_near_duplicates
from topicsieve.llm.jobs import read
from topicsieve.llm.language_id import identify_languages
from topicsieve.llm.line_dedup import remove_boilerplate
from topicsieve.llm.mixing import compute_balanced_targets, mix, profile_documents
from topicsieve.llm.trigrams import LanguageModel, train_language_model

# A source spans many sites, so one site's boilerplate appears in only a small fraction of its
# documents. The document threshold allows for a few documents sharing a line by chance.
SOURCE_LINE_RATIO = 0.001
SOURCE_MIN_DOCUMENTS_THRESHOLD = 4

_log = logging.getLogger(__name__)


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents whose language is confidently identified, and set ``lang`` to that language.

    If ``model`` is not given, one is trained on the input documents. ``lang`` is also used as the
    declared language and ``source`` as the host; either may be null. Texts without letters are
    rejected. If no document has a language label to train on, a warning is logged and the remaining
    documents pass through unchanged. Only rejections and corrections are joined back to the texts.
    When called outside :func:`run`, this stage also tunes the session's scan settings for all five
    stages.
    """
    tune_text_scans(spark)
    model = train_language_model(docs) if model is None else model
    if model.n_languages == 1:
        _log.warning(
            "no language is known, so none is checked; tag some documents or give a model"
        )
        return docs.where(isnotnull("doc_id") & col("text").rlike(r"\p{L}"))
    pages_df = docs.selectExpr("doc_id", "text", "lang AS declared", "source AS host")
    predictions_df = identify_languages(model, pages_df)
    changes_df = (
        predictions_df.where("NOT (accepted AND language <=> declared)")
        .groupBy("doc_id")
        .agg(F.min("accepted").alias("accepted"), F.min("language").alias("language"))
    )
    nested_df = docs.where("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("doc")
    )
    corrected_doc = col("doc").withField("lang", coalesce("language", "doc.lang"))
    accepted_df = nested_df.join(prepare_join_side(changes_df), "doc_id", "left").where(
        "accepted IS NOT FALSE"
    )
    return accepted_df.select(inline(array(corrected_doc)))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated within a source, and update ``n_chars``.

    A line is removed if it appears in more than ``SOURCE_LINE_RATIO`` of a source's documents,
    after discounting ``SOURCE_MIN_DOCUMENTS_THRESHOLD`` documents. Exact and near duplicates,
    including duplicate rows, count once, so a reprinted article reaches the next stage intact.
    Documents left with null or blank text are dropped. Documents with a null source keep all their
    lines.
    """
    cleaned_df = remove_boilerplate(
        docs,
        "source",
        SOURCE_LINE_RATIO,
        SOURCE_MIN_DOCUMENTS_THRESHOLD,
        count_copies_once=True,
    )
    cleaned_df = cleaned_df.where(col("text").rlike(r"\S"))
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept.

    Texts that share only a few words with a short item are also kept, since such an overlap can
    occur by chance.
    """
    leaks_df = find_leaks(docs, to_completion_tasks(read(spark, sf_dir, "benchmark")))
    return _without(docs, leaks_df.where("conclusive"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens into a more balanced mix. Documents without tokens are never sampled.

    The topics of the mix are learned from all documents that reach this stage.
    """
    profiles_df = profile_documents(docs)
    return _without(
        docs,
        mix(profiles_df, compute_balanced_targets(profiles_df)).where("NOT sampled"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", sample_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Intermediate tables are cleaned up, and the session configuration is left unchanged.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids = prepare_join_side(excluded_df.select("doc_id").distinct())
    return docs.where("doc_id IS NOT NULL").join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
