"""Test the jobs against hand-computed results on small synthetic tables.

The model trained on ``TABLES`` has a three-word vocabulary with these priors and likelihoods:

            prior   a     b     c     unseen
    CCAT    3/5     4/8   2/8   2/8   1/8
    GCAT    2/5     1/6   2/6   3/6   1/6

The test documents score (CCAT vs. GCAT) 3/10 vs. 1/15, 3/80 vs. 1/10 and 3/160 vs. 1/45, so the
third is misclassified. After adding the labelled story, the CCAT likelihoods are 4/11, 3/11, 2/11
and 2/11 for the new word q, and the GCAT denominator becomes 7.
"""

from datetime import datetime
from math import log, log2
from pathlib import Path

import pytest
from tests.made_up import write_tables
from topicsieve.plans.catalog import JOBS
from topicsieve.sources.tables import read_table

C, G = "CCAT", "GCAT"
MONDAY = datetime(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)

TABLES = {
    "stop_words": [("the",)],
    "train_docs": [
        (0, "x", "a a b the"),
        (11, "x", "a c 7"),
        (32, None, "b c c"),
        (33, "y", "z"),
    ],
    "train_labels": [(0, "CCAT,C1"), (11, "ccat,C2,"), (32, G), (33, "C1")],
    "test_docs": [(1, "x", "a"), (2, "x", "c c"), (3, None, "b q")],
    "test_labels": [(1, C), (2, G), (3, "CCAT,C2")],
    "topic_codes": [(C, None, None), (G, None, None), ("C1", C, None), ("C2", C, None)],
    "word_weights": [("B", "ccat", 5.0)],
    "story_feed": [(0, "x", None, MONDAY, "b q")] * 2
    + [(5, None, None, TUESDAY, "q a")],
    "label_feed": [(1, 0, MONDAY, MONDAY, C)],
}

TWO_OF_THREE = (2, 3, 2 / 3)
ALL_THREE = (3, 3, 1.0)
NONE_GRADED = (0, 0, None)
BASELINE_PREDICTIONS = [(1, C, log(3 / 10)), (2, G, log(1 / 10)), (3, G, log(1 / 45))]
CCAT_ODDS = {1: 9 / 2, 2: 3 / 8, 3: 27 / 32}
PRECISION_RECALL = [
    (C, 1, 0, 1, 1.0, 0.5, 2 / 3),
    (G, 1, 1, 0, 0.5, 1.0, 2 / 3),
    ("ECAT", 0, 0, 0, 0.0, 0.0, 0.0),
    ("MCAT", 0, 0, 0, 0.0, 0.0, 0.0),
    ("MICRO", 2, 1, 1, 2 / 3, 2 / 3, 2 / 3),
    ("MACRO", 2, 1, 1, 3 / 8, 3 / 8, 1 / 3),
]

# Fields: rank, token, old and new CCAT counts, GCAT count, old and new CCAT odds.
EXPECTED_WORD_SHIFTS = [
    (1, "q", 0, 1, 0, 3 / 4, 14 / 11),
    (2, "b", 1, 2, 1, 3 / 4, 21 / 22),
    (1, "a", 3, 3, 0, 3, 28 / 11),
    (2, "c", 1, 1, 2, 1 / 2, 14 / 33),
]


def moved(
    label: str,
    rank: int,
    token: str,
    old_count: int,
    new_count: int,
    old_odds: float,
    new_odds: float,
):
    direction = "up" if new_odds > old_odds else "down"
    return (
        label,
        direction,
        rank,
        token,
        old_count,
        new_count,
        log(old_odds),
        log(new_odds),
        log(new_odds / old_odds),
    )


def make_tables_with_training_rows(
    rows: list[tuple], **extra_tables: list[tuple]
) -> dict:
    """Build the training tables from ``(source, text, labels)`` rows and add ``extra_tables``."""
    docs = [(doc_id, source, text) for doc_id, (source, text, _) in enumerate(rows)]
    return {
        "train_docs": docs,
        "train_labels": [*enumerate(row[2] for row in rows)],
        **extra_tables,
    }


@pytest.mark.parametrize(
    ("size", "expected"), [("sf0.001", (38, 40)), ("sf0.01", (194, 200))]
)
def test_language_prediction_matches_known_accuracy(spark, news_dir, size, expected):
    data_dir = str(Path(news_dir).with_name(size))
    predictions_df = JOBS["predict_document_language"](spark, data_dir)[
        "doc_id", "prediction"
    ]
    joined_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert (
        joined_df.selectExpr("count_if(prediction = upper(lang))", "count(*)").first()
        == expected
    )
