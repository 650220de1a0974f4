"""Column expressions that turn summed word weights into class scores, rankings and probabilities.

Scores are arrays of natural logarithms with one element per class. A class that the model was not
trained on has a null score and is never predicted. Scores are rounded before comparison so that
floating-point summation order cannot change a prediction; ties go to the last label in code point
order.

These expressions run once per document and use higher-order functions. This keeps model constants
out of the generated code for token processing, so that code can be reused across models.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, expr, sort_array

from topicsieve.functions.text import string_array_sql
from topicsieve.functions.vectors import array_sql

DECIMALS = 6


def round_score(value: Column | str) -> Column:
    """Round a value to the precision used for comparing scores."""
    return F.round(value, DECIMALS)


def linear_scores(
    intercepts: Sequence[float | None],
    token_costs: Sequence[float] | None = None,
    doc_length: str = "n_tokens",
    block: int = 0,
) -> Column:
    """Compute ``intercept + evidence - doc_length * token_cost`` for each class.

    The score is null for classes with no intercept. If ``evidence`` concatenates the vectors of
    several model configurations, ``block`` selects which one to use.
    """
    score_sql = f"offset + evidence[{block * len(intercepts)} + slot]"
    if token_costs is not None:
        score_sql += f" - {doc_length} * {array_sql(token_costs)}[slot]"
    return expr(f"transform({array_sql(intercepts)}, (offset, slot) -> {score_sql})")


def naive_bayes_scores() -> Column:
    """Compute Laplace-smoothed multinomial Naive Bayes scores from per-row model totals.

    Each row must have the model's ``class_docs``, ``class_tokens`` and ``vocabulary``, and the
    document's ``n_tokens`` and ``evidence`` (the sum of ``ln(count + 1)`` over its token
    occurrences). All scores are null if the vocabulary is empty.
    """
    return expr(
        """transform(class_docs, (n_docs, slot) -> CASE WHEN n_docs > 0 AND vocabulary > 0 THEN
            ln((n_docs + 1) / aggregate(class_docs, 0D, (so_far, n) -> so_far + n + least(n, 1)))
            + evidence[slot] - n_tokens * ln(class_tokens[slot] + vocabulary) END)"""
    )


def rank_classes(classes: Sequence[str], scores: str = "scores") -> Column:
    """Return structs with ``label``, ``slot`` and ``log_score``, sorted by descending score.

    Classes without a score are null elements.
    """
    return sort_array(_class_candidates(classes, scores), asc=False)


def best_class(classes: Sequence[str], scores: str = "scores") -> Column:
    """Return the top struct of :func:`rank_classes` without sorting the array."""
    return array_max(_class_candidates(classes, scores))


def probabilities(scores: str = "scores") -> Column:
    """Convert log scores to probabilities using softmax.

    Only score differences are exponentiated, which avoids underflow on long documents.
    """
    denominator_sql = f"aggregate({scores}, 0D, (odds, rival) -> odds + coalesce(exp(rival - own), 0))"
    return expr(
        f"transform({scores}, own -> if(own IS NULL, 0D, 1 / {denominator_sql}))"
    )


def _class_candidates(classes: Sequence[str], scores: str) -> Column:
    return expr(
        f"""transform({scores}, (score, slot) -> CASE WHEN score IS NOT NULL THEN named_struct(
            'rounded_score', round(score, {DECIMALS}), 'label', {string_array_sql(classes)}[slot],
            'slot', slot, 'log_score', score) END)"""
    )
