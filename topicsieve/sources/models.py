"""Model persistence.

A model directory is a :class:`~topicsieve.sources.store.Store`. The word counts and stop words are
Parquet tables; the classes, class statistics and token options are stored in the manifest. Each
update creates a new version, and earlier versions can still be loaded.
"""

from collections.abc import Mapping, Sequence
from json import JSONDecodeError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import map_filter, map_from_arrays
from pyspark.sql.types import StructType

from topicsieve.functions.labels import class_array
from topicsieve.functions.text import string_sql
from topicsieve.functions.vectors import map_elementwise, to_array_column
from topicsieve.operators.lookup import SizedFrame
from topicsieve.operators.model import Model, normalize_classes
from topicsieve.operators.tally import Tally
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.folders import materialize, require_path_absent
from topicsieve.sources.store import Store, Table

STOP_WORDS = Table("stop_words", "word STRING", ("word",), append_only=True)


class ModelFolderError(ValueError):
    """Raised when a model directory is missing, partially written or corrupt."""


def word_counts_table(store: Store) -> Table:
    """Return the definition of the table that maps each token to its non-zero counts by class."""
    return _word_counts_table(store.properties["token_options"])


def save_model(
    model: Model,
    path: str,
    also: Mapping[Table, DataFrame] | None = None,
    resume: bool = False,
) -> None:
    """Save a model to a new directory, along with any additional tables in ``also``.

    With ``resume``, the directory may already exist if an earlier save failed before committing.

    Raises:
        FileExistsError: If ``path`` already exists.
        ValueError: If the counts are fractional, as they are after expectation-maximisation.
    """
    tally = model.tally
    spark = model.tally.words.sparkSession
    if not resume or Store(spark, path).version > 0:
        require_path_absent(spark, path)
    if not all(isinstance(n, int) for n in (*tally.documents, *tally.occurrences)):
        raise ValueError("only a model with whole counts can be saved")
    word_counts = tally.words.select(
        "token", counts_by_class(model.classes).alias("counts")
    )
    tables = {_word_counts_table(model.tokenizer.options): word_counts, **(also or {})}
    statistics = class_statistics(tally.documents, tally.occurrences, tally.vocabulary)
    _commit_initial_version(
        Store(spark, path), model.classes, model.tokenizer, tables, statistics
    )


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a committed model exists at ``path``."""
    return "classes" in Store(spark, path).properties


def open_or_create(
    spark: SparkSession, path: str, classes: Sequence[str], tokenizer: Tokenizer
) -> Store:
    """Open the model at ``path``, or create an empty one if none has been committed there."""
    classes = normalize_classes(classes)
    store = Store(spark, path)
    if store.version == 0:
        zeros = [0] * len(classes)
        _commit_initial_version(
            store, classes, tokenizer, {}, class_statistics(zeros, zeros, 0)
        )
        return store
    store = open_model(spark, path)
    if list(classes) != store.properties["classes"]:
        raise ModelFolderError(f"the model at {path} has other classes")
    if not tokenizer.agrees_with(stored_tokenizer(store)):
        raise ModelFolderError(
            f"the model at {path} has another stop list or token options"
        )
    return store


def open_model(spark: SparkSession, path: str, version: int | None = None) -> Store:
    """Open the store that contains a saved model."""
    try:
        store = Store(spark, path)
    except (JSONDecodeError, Py4JJavaError) as error:
        raise ModelFolderError(f"the manifest at {path} cannot be read") from error
    if "classes" not in store.properties:
        raise ModelFolderError(f"{path} holds no finished model")
    if version is None:
        return store
    if not 1 <= version <= store.version:
        raise ModelFolderError(
            f"{path} has versions 1 to {store.version}, not {version}"
        )
    return Store(spark, path, version)


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Model:
    """Load the given version of a saved model, defaulting to the latest.

    Validates that the tables have the expected schemas and that their positive counts sum to the
    saved statistics. This also detects a missing part file or a negative count.

    Raises:
        ModelFolderError: If validation fails or the model was never committed.
    """
    store = open_model(spark, path, version)
    metadata = store.properties
    for table in (word_counts_table(store), STOP_WORDS):
        _check_schema(store, table)
    tokenizer = stored_tokenizer(store)
    if min(metadata["class_docs"]) < 0:
        raise ModelFolderError(f"a class at {path} has a negative number of documents")
    counts = stored_counts(store)
    if len(store.folders(word_counts_table(store))) > 1:
        counts = materialize(counts)
    tally = Tally.summarize(counts, len(metadata["classes"]))
    if (tally.occurrences, tally.vocabulary) != (
        metadata["class_tokens"],
        metadata["vocabulary"],
    ):
        raise ModelFolderError(
            f"the word counts at {path} do not add up to the class statistics"
        )
    return Model(
        tuple(metadata["classes"]),
        tokenizer,
        tally.with_documents(metadata["class_docs"]),
    )


def stored_tokenizer(store: Store) -> Tokenizer:
    """Load the tokenizer that a saved model was trained with."""
    n_stop_words = store.properties["n_stop_words"]
    stop_words = store.read(STOP_WORDS) if n_stop_words else None
    tokenizer = Tokenizer.ignoring(stop_words, **store.properties["token_options"])
    if n_stop_words and tokenizer.stop_list.count() != n_stop_words:
        raise ModelFolderError(f"the stop list at {store.root} is incomplete")
    return tokenizer


def stored_counts(store: Store, tokens: SizedFrame | None = None) -> DataFrame:
    """Read a saved model's ``token`` and ``counts`` vector, optionally filtered to ``tokens``."""
    labels = list(map(string_sql, store.properties["classes"]))
    counts = to_array_column(
        map_elementwise("greatest(counts[{label}], 0)", label=labels)
    ).alias("counts")
    return store.read(word_counts_table(store), tokens).select("token", counts)


def counts_by_class(classes: Sequence[str]) -> Column:
    """Convert the ``counts`` vector to its storage format: a class-to-count map without zeros."""
    return map_filter(
        map_from_arrays(class_array(classes), "counts"), lambda _, n: n != 0
    )


def class_statistics(
    class_docs: Sequence[int], class_tokens: Sequence[int], vocabulary: int
) -> dict:
    """Return ``N(c)``, ``T(c)`` and ``V`` as manifest properties."""
    return {
        "class_docs": list(class_docs),
        "class_tokens": list(class_tokens),
        "vocabulary": vocabulary,
    }


def _commit_initial_version(
    store: Store,
    classes: Sequence[str],
    tokenizer: Tokenizer,
    tables: Mapping[Table, DataFrame],
    statistics: dict,
) -> None:
    stop_list = tokenizer.stop_list
    store.commit(
        {**tables, STOP_WORDS: stop_list.words} if stop_list else tables,
        classes=list(classes),
        token_options=tokenizer.options,
        n_stop_words=stop_list.count() if stop_list else 0,
        **statistics,
    )


def _word_counts_table(token_options: dict) -> Table:
    token_type = "BIGINT" if token_options["buckets"] else "STRING"
    return Table(
        "word_counts", f"token {token_type}, counts MAP<STRING, BIGINT>", ("token",)
    )


def _check_schema(store: Store, table: Table) -> None:
    paths = store.folders(table)
    if not paths:
        return
    try:
        actual = (
            store.spark.read.option("mergeSchema", len(paths) > 1)
            .parquet(*paths)
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ModelFolderError(
            f"{table.name} at {store.root} cannot be read"
        ) from error
    expected = StructType.fromDDL(table.stored_schema).simpleString()
    actual = StructType(
        [field for field in actual if field.name != "segment"]
    ).simpleString()
    if actual != expected:
        raise ModelFolderError(
            f"{table.name} at {store.root} has {actual} instead of {expected}"
        )
