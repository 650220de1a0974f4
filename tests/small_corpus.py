"""A synthetic test corpus, small enough to verify results by hand."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topicsieve import Model, Tokenizer, train
from topicsieve.sources.tables import create_local_dataframe

STOP_WORDS = ["The", "as", "and", "&amp;", "bond "]

TRAIN_ROWS = [
    ("Stocks rally as bond yields fall 2.5", "MCAT,M11"),
    ("The firm posts profit profit", "C15,CCAT"),
    ("Firm stocks rally", "ccat,MCAT"),
    ("Inflation and bond deficit", "ECAT,ECAT"),
    ("Minister &amp; wins vote", "GCAT, ECAT"),
    ("orphan text", "C15,E21"),
    ("the 1996", "GCAT"),
    ("profit, falls", "CCAT"),
]

TEST_ROWS = [
    ("stocks rally", "MCAT"),
    ("Profit profit firm", "C15,CCAT"),
    ("bond deficit unseen", "ecat"),
    ("the 42", "GCAT"),
    ("vote", "GCAT,ECAT"),
    ("zzz", "C15"),
    ("firm zzz zzz zzz zzz", "CCAT"),
]

# Predicted classes for the test documents that have at least one token.
EXPECTED_PREDICTIONS = ["MCAT", "CCAT", "ECAT", "GCAT", "GCAT", "GCAT"]


def write(path: Path, rows) -> str:
    """Write a text file with one line per row."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{row}\n" for row in rows))
    return str(path)


def parts(directory: Path) -> list[list[str]]:
    """Read the lines of each part file, ordered by file name."""
    return [path.read_text().splitlines() for path in sorted(directory.glob("part-*"))]


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of texts and label lines with sequential ids starting at 0."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_dataframe(
        spark, rows_with_ids, "doc_id BIGINT, text STRING, labels STRING"
    )


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id BIGINT, text STRING"
    )


def make_tokenizer(
    spark: SparkSession, words: list[str | None] = STOP_WORDS, **options
) -> Tokenizer:
    """Create a tokenizer with the given stop words."""
    return Tokenizer.ignoring(
        create_local_dataframe(spark, [(w,) for w in words], "word STRING"), **options
    )


def train_small_model(
    spark: SparkSession, rows: list[tuple] = TRAIN_ROWS, **options
) -> Model:
    """Train a model on labelled texts, using ``STOP_WORDS`` by default."""
    return train(
        make_corpus_df(spark, rows), tokenizer=make_tokenizer(spark, **options)
    )
