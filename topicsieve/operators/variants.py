"""Variants of the multinomial Naive Bayes classifier that differ only in their word weights."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, lower, upper, when

from topicsieve.functions.labels import class_indicators
from topicsieve.functions.scores import linear_scores, round_score
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    sql,
    sum_elementwise,
    total,
    to_array_column,
)
from topicsieve.operators.lookup import lookup, materialize_with_size
from topicsieve.operators.model import (
    Model,
    normalize_classes,
    explode_per_class,
    require_vocabulary,
    select_training_documents,
)
from topicsieve.operators.scoring import TokenExpander, select_best_class, sum_weights
from topicsieve.operators.tally import Tally, WeightTable
from topicsieve.operators.tokenizer import Tokenizer, occurrences
from topicsieve.operators.word_usage import WordUsage


def apply_word_weights(model: Model, word_weights: DataFrame) -> Model:
    """Multiply the counts of the given words by their per-class weights.

    ``word_weights`` has ``word``, ``label`` and ``weight``; matching is case-insensitive. Only
    finite, positive weights apply, and duplicates for a word and class resolve to the maximum.
    """
    weight, label = col("weight"), upper("label")
    factors = materialize_with_size(
        word_weights.where((weight > 0) & (weight < math.inf))
        .groupBy(lower("word").alias("token"))
        .agg(
            array(*[F.max(when(label == c, weight)) for c in model.classes]).alias(
                "factors"
            )
        )
    )
    tally, n_classes = model.tally, len(model.classes)
    weighted_counts = map_elementwise(
        "{n} * coalesce({factor}, 1)",
        n=tally.counts,
        factor=array_elements("factors", n_classes),
    )
    words = lookup(tally.words, factors, ["token"]).select(
        "token", to_array_column(weighted_counts).alias("counts")
    )
    return replace(
        model, tally=Tally.summarize(words, n_classes).with_documents(tally.documents)
    )


def predict_complement(model: Model, docs: DataFrame) -> DataFrame:
    """Predict with Complement Naive Bayes (Rennie et al., 2003).

    Selects the class whose complement has the lowest likelihood. Priors are not used, and
    out-of-vocabulary words are ignored.
    """
    tally = model.tally
    weights = map_elementwise(
        "ln(({whole} - {own} + {v}) / ({everywhere} - {n} + 1))",
        n=tally.counts,
        everywhere=total(tally.counts),
        own=tally.occurrences,
        whole=sum(tally.occurrences),
        v=tally.vocabulary,
    )
    weight_table = tally.weights(weights)
    intercepts = [None if prior is None else 0.0 for prior in model.log_priors]
    return _predict(
        docs, model.tokenizer.occurrences, weight_table, intercepts, model.classes
    )


def predict_bernoulli(usage: WordUsage, docs: DataFrame) -> DataFrame:
    """Predict with Bernoulli Naive Bayes, treating each vocabulary word as a binary feature.

    Scores start from a baseline with every word absent, and each word in the document replaces its
    absence term with its presence term. Cost thus scales with document size, not vocabulary size.
    """
    tally = require_vocabulary(usage.tally)
    tokenizer = usage.tokenizer
    presence_probs = map_elementwise(
        "({n} + 1) / ({size} + 2)", n=usage.class_docs_holding, size=usage.class_sizes
    )
    baseline_scores = tally.words.agg(
        sum_elementwise(map_elementwise("log1p(-{p})", p=presence_probs))
    ).first()[0]
    intercepts = [
        None if prior is None else prior + baseline
        for prior, baseline in zip(usage.log_priors, baseline_scores)
    ]
    weight_table = tally.weights(
        map_elementwise("ln({p}) - log1p(-{p})", p=presence_probs)
    )

    def explode_distinct_tokens(df: DataFrame) -> DataFrame:
        tokenized = tokenizer.tokenize(df)
        return occurrences(tokenized.withColumn("tokens", array_distinct("tokens")))

    return _predict(
        docs, explode_distinct_tokens, weight_table, intercepts, usage.classes
    )


def predict_tfidf(
    corpus: DataFrame,
    docs: DataFrame,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    min_doc_freq: int = 5,
) -> DataFrame:
    """Predict with multinomial Naive Bayes on ``ln(1 + tf) * idf`` values instead of raw counts.

    Words in fewer than ``min_doc_freq`` training documents are ignored. A word's idf is constant
    across documents, so it is applied after aggregation and the corpus is scanned only once.
    """
    sublinear_tf = "ln(1 + tf)"
    usage = WordUsage.of(corpus, classes, tokenizer, amount=sublinear_tf)
    frequent_words = require_vocabulary(usage.tally).words.where(
        f"{usage.docs_holding} >= {min_doc_freq:d}"
    )
    idf = expr(f"ln({sql(usage.n_docs + 1)} / ({usage.docs_holding} + 1))")
    tfidf = to_array_column(map_elementwise("idf * {n}", n=usage.counts))
    tfidf_tally = Tally.summarize(
        frequent_words.withColumn("idf", idf).withColumn("counts", tfidf),
        len(usage.classes),
    )
    denominators = [
        class_total + tfidf_tally.vocabulary for class_total in tfidf_tally.occurrences
    ]
    weight_table = tfidf_tally.weights(
        map_elementwise(
            "idf * ln(({n} + 1) / {below})", n=tfidf_tally.counts, below=denominators
        )
    )
    return _predict(
        docs,
        tokenizer.bags,
        weight_table,
        usage.log_priors,
        usage.classes,
        scale=sublinear_tf,
    )


def predict_multi_label(
    corpus: DataFrame, docs: DataFrame, classes: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Return one-vs-rest predictions: ``doc_id``, ``label``, ``log_odds`` and ``assigned``.

    A class's negative counts are the overall counts minus its own, so one extra slot for the
    overall counts is enough for all the binary models.
    """
    classes = normalize_classes(classes)
    n_classes = len(classes)
    token_rows = tokenizer.occurrences(
        select_training_documents(corpus, classes), document_row=True
    )
    tally = require_vocabulary(Tally.of(token_rows, [*class_indicators(n_classes), 1]))

    *class_counts, overall_count = tally.counts
    *class_docs, n_docs = tally.documents
    *class_tokens, n_tokens = tally.occurrences
    vocab_size = tally.vocabulary
    weight_table = tally.weights(
        map_elementwise(
            "ln(({n} + 1) / ({overall} - {n} + 1))",
            n=class_counts,
            overall=overall_count,
        )
    )
    log_odds = linear_scores(
        [math.log((n + 1) / (n_docs - n + 1)) for n in class_docs],
        [
            math.log((n + vocab_size) / (n_tokens - n + vocab_size))
            for n in class_tokens
        ],
    )
    trained_slots = [slot for slot, n in enumerate(class_docs) if n]
    return (
        sum_weights(docs, tokenizer.occurrences, weight_table)
        .withColumn("scores", log_odds)
        .select(
            "doc_id",
            explode_per_class(
                classes, trained_slots, log_odds=array_elements("scores", n_classes)
            ),
        )
        .withColumn("log_odds", round_score("log_odds"))
        .withColumn("assigned", col("log_odds") > 0)
    )


def _predict(
    docs: DataFrame,
    expand_tokens: TokenExpander,
    weight_table: WeightTable,
    intercepts: Sequence[float | None],
    classes: Sequence[str],
    scale: str = "1",
) -> DataFrame:
    scores = linear_scores(intercepts).alias("scores")
    return select_best_class(
        sum_weights(docs, expand_tokens, weight_table, scale).select("doc_id", scores),
        classes,
    )
