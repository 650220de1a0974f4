"""Synthetic text generators and DataFrame helpers for tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicsieve.sources.tables import create_local_dataframe

SYLLABLES = {
    "en": "th ing er wh ou ed ly ea st sh".split(),
    "de": "sch ein ung keit ä ü pf tz ge ver".split(),
    "fr": "eau é è oi que aux ç ier elle ê".split(),
}


def words(n: int, seed: int = 0, lang: str = "en") -> list[str]:
    """Generate ``n`` random words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)
    ]


def generate_text(n: int, seed: int = 0, lang: str = "en") -> str:
    """Generate a text of ``n`` space-separated words."""
    return " ".join(words(n, seed, lang))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_dataframe(
        spark, list(rows), "doc_id BIGINT, text STRING"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns({name: lit("clash") for name in [*names.split(), "odd.name"]})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
