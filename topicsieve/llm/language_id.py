"""Language identification that combines a page's text with evidence from its markup and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from the Naive Bayes model in ``trigrams``. The other two factors are
estimated from the input pages by aggregating their text-only predictions (votes) per group, so the
declared language is weighted by its observed reliability. Priors are smoothed hierarchically: host
towards registered domain, domain towards top-level domain (TLD), and TLD towards the whole corpus.
Each level uses a leave-one-out estimate so that a page's own text is not counted twice.

Votes are stored as one row per candidate language, and most texts have a single candidate. Storage
per page and per host therefore does not grow with the number of languages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from topicsieve.llm.frames import store
from topicsieve.llm.pages import extract_domain, extract_primary_language, extract_tld
from topicsieve.llm.trigrams import (
    UNDETERMINED,
    LanguageModel,
    with_language_candidates,
)
from topicsieve.operators.lookup import lookup, estimate_size

# Smoothing pseudo-count: the weight, in pages, that each prior level gives to its parent level.
PRIOR_PAGES = 5.0

# Initial weights of the declared language and the country-code TLD, before any observed votes.
DECLARED_LANGUAGE_WEIGHT = 0.9
SUFFIX_LANGUAGE_WEIGHT = 0.7

# Selected country-code TLDs, grouped by their main language.
SUFFIXES_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Levels at which votes are aggregated. "claimed" is the declared language, if the model knows it.
PRIOR_LEVELS = ("corpus", "suffix", "domain", "host", "claimed")


def identify_languages(
    model: LanguageModel, pages: DataFrame, min_confidence: float = 0.8
) -> DataFrame:
    """Identify the language of each page (``doc_id``, ``text``, ``declared``, ``host``).

    Every input row produces one output row, including duplicates and null ids, and empty input
    returns an empty result. Texts are not truncated. A text that is null, empty or has no letters
    is ``und``. A null ``declared`` or ``host`` contributes no evidence, and a declared language
    unknown to the model counts as evidence for ``und``. Ties resolve to ``und`` first, then
    alphabetically. Other columns are ignored. Priors cannot restore a language that was pruned
    based on the text (see ``trigrams.MAX_DEFICIT``).

    Returns:
        ``doc_id``, ``language``, its probability as ``confidence``, the text-only prediction
        ``text_language``, ``declared``, and ``accepted``, which is true if the language is known
        and its confidence is at least ``min_confidence``.
    """
    inputs = pages.selectExpr(
        "bigint(doc_id)", "string(host)", "string(declared)", "text"
    )
    scored = with_language_candidates(model, inputs).withColumn(
        "page_no", monotonically_increasing_id()
    )
    scored = store(scored)
    candidates = _explode_candidates_by_level(model, scored)
    group_totals = store(
        candidates.groupBy("group", "language")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("pages", expr("sum(votes) OVER (PARTITION BY group)"))
    )
    ambiguous = lookup(
        candidates.where("is_contested"),
        estimate_size(group_totals),
        ["group", "language"],
    )
    predictions = (
        _compute_posteriors(model, ambiguous)
        .groupBy("page_no")
        .agg(
            F.min(_rank(log("odds"), col("language")))["language"].alias("fused"),
            (F.max("odds") / F.sum("odds")).alias("share"),
        )
    )

    sort_keys = transform(
        "candidates", lambda candidate: _rank(candidate.text_score, candidate.language)
    )
    text_language = coalesce(array_min(sort_keys)["language"], lit(UNDETERMINED))
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return (
        scored.join(predictions, "page_no", "left")
        .select(
            "doc_id",
            coalesce("fused", text_language).alias("language"),
            F.round(coalesce("share", size("candidates")), 6).alias("confidence"),
            text_language.alias("text_language"),
            "declared",
        )
        .withColumn("accepted", is_accepted)
    )


def _explode_candidates_by_level(model: LanguageModel, scored: DataFrame) -> DataFrame:
    """Explode to one row per page, candidate language and ``level`` with a non-null ``group``."""
    known_languages = estimate_size(
        model.table.selectExpr("language AS tag", "language AS known")
    )
    level_columns = {
        "corpus": lit(""),
        "suffix": extract_tld("host"),
        "domain": extract_domain("host"),
        "claimed": when(isnotnull("tag"), coalesce("known", lit(UNDETERMINED))),
    }
    group_keys = array(
        *(when(isnotnull(level), xxhash64(lit(level), level)) for level in PRIOR_LEVELS)
    )
    return (
        lookup(
            scored.withColumn("tag", extract_primary_language("declared")),
            known_languages,
            ["tag"],
        )
        .withColumns(level_columns)
        .withColumns({"groups": group_keys, "is_contested": size("candidates") > 1})
        .select(
            "page_no",
            "suffix",
            "claimed",
            "groups",
            "is_contested",
            inline("candidates"),
        )
        .select("*", posexplode("groups").alias("level", "group"))
        .where("group IS NOT NULL")
        .drop("groups")
    )


def _compute_posteriors(model: LanguageModel, candidates: DataFrame) -> DataFrame:
    """Compute the unnormalized posterior (``odds``) per ``page_no`` and ``language``.

    ``candidates`` must already be joined with the vote totals of their groups.
    """

    def count_at_level(level: str, count_expr: str) -> Column:
        return expr(
            f"max(if(level = {PRIOR_LEVELS.index(level)}, greatest({count_expr}, 0), 0))"
        )

    def update_prior(prior: Column, level: str) -> Column:
        votes = col(f"{level}_votes")
        n_pages = col(f"{level}_pages")
        return (votes + PRIOR_PAGES * prior) / (n_pages + PRIOR_PAGES)

    def interpolate_prior(language: Column, weight: float) -> Column:
        interpolated = (1 - weight) * corpus_prior + weight * (
            language == col("language")
        ).cast("double")
        return coalesce(interpolated, corpus_prior)

    corpus_prior = update_prior(lit(1 / model.n_languages), "corpus")
    prior = interpolate_prior(_language_from_suffix(model), SUFFIX_LANGUAGE_WEIGHT)
    for level in ("suffix", "domain", "host"):
        prior = update_prior(prior, level)
    declared_prior = update_prior(
        interpolate_prior(col("claimed"), DECLARED_LANGUAGE_WEIGHT), "claimed"
    )
    return (
        candidates.groupBy("page_no", "language", "vote", "suffix", "claimed")
        .agg(
            *(
                count_at_level(level, "votes - vote").alias(f"{level}_votes")
                for level in PRIOR_LEVELS
            ),
            *(
                count_at_level(level, "pages - 1").alias(f"{level}_pages")
                for level in PRIOR_LEVELS
            ),
        )
        .withColumn("odds", col("vote") * prior * declared_prior / corpus_prior)
    )


def _language_from_suffix(model: LanguageModel) -> Column:
    """Map a TLD ``suffix`` to its language: ``und`` if not in the model, null if unmapped."""
    mapped_languages = model.table.where(
        col("language").isin(*SUFFIXES_BY_LANGUAGE)
    ).select("language")
    known_languages = {row.language for row in mapped_languages.collect()}
    cases = [
        when(
            col("suffix").isin(suffixes.split()),
            language if language in known_languages else UNDETERMINED,
        )
        for language, suffixes in SUFFIXES_BY_LANGUAGE.items()
    ]
    return coalesce(*cases)


def _rank(score: Column, language: Column) -> Column:
    """Build a sort key: highest score first, with ties going to ``und``, then alphabetically."""
    return struct(
        -F.round(score, 9), language != UNDETERMINED, language.alias("language")
    )
