"""Column expressions for label lines: comma-separated topic codes assigned by editors.

Training labels are upper-cased, while gold labels keep their original case. Neither is trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, arrays_overlap, expr

from topicsieve.functions.text import string_sql, string_array_sql
from topicsieve.functions.vectors import (
    map_elementwise,
    array_elements,
    to_array_column,
)

# The top-level news topics: corporate, economics, government and markets.
NEWS_CLASSES = ("CCAT", "ECAT", "GCAT", "MCAT")

_TRAINING_LABELS_SQL = "split(upper(coalesce({}, '')), ',')"


def class_array(classes: Sequence[str]) -> Column:
    """Return the class names as an array column, in class index order."""
    return expr(string_array_sql(classes))


def class_index(label: str, classes: Sequence[str]) -> Column:
    """Return the zero-based index of the ``label`` column's value in ``classes``."""
    return expr(f"int(array_position({string_array_sql(classes)}, {label}) - 1)")


def gold_entries(labels: str) -> Column:
    """Split a label line on commas without normalizing it. Null is treated as an empty string."""
    return expr(f"split(coalesce({labels}, ''), ',')")


def training_entries(labels: str) -> Column:
    """Upper-case a label line and split it on commas. Null is treated as an empty string."""
    return expr(_TRAINING_LABELS_SQL.format(labels))


def has_any_class(labels: str, classes: Sequence[str]) -> Column:
    """Check whether a training label line contains any of ``classes``."""
    return arrays_overlap(training_entries(labels), class_array(classes))


def extract_classes(labels: str, classes: Sequence[str]) -> Column:
    """Return the distinct classes in a training label line."""
    return array_intersect(class_array(classes), training_entries(labels))


def count_class_mentions(labels: str, classes: Sequence[str]) -> Column:
    """Count the occurrences of each class in a training label line."""
    return to_array_column(
        map_elementwise(
            "size({entries}) - size(array_remove({entries}, {label}))",
            entries=_TRAINING_LABELS_SQL.format(labels),
            label=list(map(string_sql, classes)),
        )
    )


def class_indicators(n_classes: int, mentions: str = "mentions") -> list[str]:
    """Return one SQL expression per class: 1 if the class is mentioned, otherwise 0."""
    return map_elementwise(
        "least({count}, 1)", count=array_elements(mentions, n_classes)
    )


def class_count_increments(
    n_classes: int, mentions: str = "mentions", amount: str = "1"
) -> list[str]:
    """Return SQL expressions for a row's contribution to each class count.

    A token row adds ``amount`` to each mentioned class. A document row (null ``token``) adds its
    mention counts.
    """
    return map_elementwise(
        "if(token IS NULL, {count}, {amount} * {member})",
        count=array_elements(mentions, n_classes),
        member=class_indicators(n_classes, mentions),
        amount=amount,
    )


def net_class_count_increments(n_classes: int) -> list[str]:
    """Return :func:`class_count_increments` for the ``given`` column minus that for ``taken``."""
    added, removed = (
        class_count_increments(n_classes, mentions) for mentions in ("given", "taken")
    )
    return map_elementwise("{given} - {taken}", given=added, taken=removed)
