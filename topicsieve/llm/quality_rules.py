"""Quality rules whose thresholds come from the corpus itself, per language and source.

What is a normal word length or share of symbols depends on the language and on the kind of source,
so fixed cut-offs suit only one of them. Here each signal is summarized per group in a mergeable
quantile sketch (DDSketch; Masson, Rim and Lee, 2019), and a document fails if it lies far outside
its group's quartiles. Unlike cutting at a percentile, that removes next to nothing from a clean
group. Only built-in functions are used, and verdicts do not depend on the partitioning.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    when,
)

from topicsieve.llm.frames import prepare_join_side, store
from topicsieve.llm.pages import trimmed

MIN_WORDS = 50
MAX_REPEAT_PCT = 50

# A quantile is the upper end of its bucket: at most 1% too high, and never below the least value.
BUCKET_RATIO = 1.01
MIN_SKETCH_VALUE = 1e-6

# A sketch is handed down to a narrower group as this many evenly spaced quantiles, which include
# both quartiles.
PRIOR_QUANTILES = 30

ASCII_WHITESPACE = "\t\n\v\f\r"
SYMBOL_PATTERN = r"[#*$%&|<>]+"


class Signal(NamedTuple):
    """A ratio that is suspect when it is far too high, or with ``two_sided`` far too low as well.

    ``least_spread`` stands in for a smaller distance between the quartiles. Without it, a group in
    which most documents have no symbol at all would reject those that have a single one.
    """

    formula: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.4, two_sided=True),
    "symbols": Signal("n_symbols / n_words", 0.03),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words / n_words", 0.1),
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source``, with the counts that the rules use and ``base_failed``.

    Words lie between ASCII white space. ``n_lines`` counts the lines that have a word, and
    ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words that lie in
    any three-word window that occurs more than once.
    """
    keys = ["doc_id", "lang", "source"]
    text = coalesce("text", lit(""))
    spaced = reduce(
        lambda so_far, space: replace(so_far, lit(space), lit(" ")),
        ASCII_WHITESPACE,
        text,
    )
    split = docs.select(
        *keys,
        array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "").alias("lines"),
        _count_matching_chars(text, SYMBOL_PATTERN).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeated_words"),
        "n_lines": size("lines"),
    }
    failed = (
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PCT} * n_words"
    )
    return (
        _with_repeated_words(split)
        .select(
            *keys, *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", expr(failed))
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """The sketch of each ``lang``, ``source`` and ``signal``: its ``n`` documents per ``bucket``.

    Buckets grow geometrically, so a sketch has at most a few thousand rows. Sketches merge by
    adding their counts, which gives the same result in any order.
    """
    formulas = array(*(expr(signal.formula) for signal in SIGNALS.values()))
    values = explode(map_from_arrays(lit(list(SIGNALS)), formulas)).alias(
        "signal", "value"
    )
    bucket = ceil(log(BUCKET_RATIO, greatest("value", lit(MIN_SKETCH_VALUE))))
    return (
        measured.select("lang", "source", values)
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def compute_adaptive_thresholds(
    measured: DataFrame, fence: float = 3.0, prior_docs: int = 30
) -> DataFrame:
    """For each ``lang`` and ``source``, every signal's bounds as ``min_NAME`` and ``max_NAME``.

    A bound lies ``fence`` times the distance between the quartiles beyond the nearer one. Only
    documents that pass the base rules count. A group's sketch is blended with ``prior_docs``
    documents' worth of its language's, and that with as much of the corpus's. So bounds move
    gradually from the language's to a group's own as it grows. The wider levels merge the groups'
    sketches and read no document again.
    """
    groups = store(
        sketch_signals(measured.where("NOT base_failed").withColumns(_group_keys()))
    )
    blended = None
    for level in ([], ["lang"], ["lang", "source"]):
        keys = [*level, "signal"]
        parts = groups.select(*keys, "bucket", (col("n") * PRIOR_QUANTILES).alias("n"))
        if blended is not None:
            prior = prepare_join_side(_sketches_to_prior(blended, prior_docs))
            inherited = (
                groups.select(*keys).distinct().join(prior, [*level[:-1], "signal"])
            )
            parts = parts.union(inherited.select(*parts.columns))
        sketch = Window.partitionBy(*keys)
        blended = (
            parts.groupBy(*keys, "bucket")
            .agg(F.sum("n").alias("n"))
            .withColumn("n_all", F.sum("n").over(sketch))
            .withColumn("n_so_far", F.sum("n").over(sketch.orderBy("bucket")))
        )
    fences = [bound for name in SIGNALS for bound in _iqr_bounds(name, fence)]
    return blended.groupBy("lang", "source").agg(*fences)


def apply_quality_rules(docs: DataFrame, **options) -> DataFrame:
    """Judge each document (``doc_id``, ``text``, ``lang``, ``source``) against its own group.

    Every row is answered, repeated ones and those with a null id too, and no rows give no rows. A
    null text has no words and fails the base rules. Texts of any length count in full. A null
    language or source is the group of the empty string. A value exactly on a bound passes. Other
    columns are ignored. ``options`` are those of :func:`adaptive_thresholds`.

    Returns:
        The columns of :func:`measure_texts`, ``kept``, and the names of the ``failed_signals``,
        separated by commas.
    """
    measured = store(compute_text_metrics(docs).withColumns(_group_keys()))
    thresholds = prepare_join_side(compute_adaptive_thresholds(measured, **options))
    failures = [
        when(expr(f"{signal.formula} NOT BETWEEN min_{name} AND max_{name}"), lit(name))
        for name, signal in SIGNALS.items()
    ]
    failed = when(col("base_failed"), "base").otherwise(concat_ws(",", *failures))
    return measured.join(thresholds, ["lang", "source"], "left").select(
        *measured.columns, (failed == "").alias("kept"), failed.alias("failed_signals")
    )


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``repeated_words``: the places of the ``words`` that lie in a repeated window.

    Sorting brings equal windows side by side, so a long text costs n log n and no shuffle. They are
    first sorted as integers, a hash in the upper half and the place in the lower, which is several
    times faster. Only those whose hash recurs are then sorted and compared by their words.
    """

    def beside_equal(values: str, key: str) -> str:
        neighbours = (f"get({values}, i - 1)", f"get({values}, i + 1)")
        own, before, after = map(key.format, ("own", *neighbours))
        return f"filter({values}, (own, i) -> {own} = {before} OR {own} = {after})"

    window = "words[{0}], words[{0} + 1], words[{0} + 2]"
    place = "int(own & 2147483647)"
    steps = {
        "hashed": "sort_array(transform(slice(words, 3, size(words)), (word, i) -> "
        f"shiftleft(xxhash64({window.format('i')}), 32) | i))",
        "suspects": f"sort_array(transform({beside_equal('hashed', 'shiftright({}, 32)')}, own -> "
        f"named_struct('key', concat_ws(' ', {window.format(place)}), 'place', {place})))",
        "repeated_words": f"array_distinct(flatten(transform({beside_equal('suspects', '{}.key')}, "
        "own -> array(own.place, own.place + 1, own.place + 2))))",
    }
    for name, formula in steps.items():
        docs = docs.withColumn(name, expr(formula))
    return docs


def _sketches_to_prior(sketches: DataFrame, prior_docs: int) -> DataFrame:
    """Thin each sketch to its ``PRIOR_POINTS`` quantiles, of ``prior_docs`` each."""

    def points_within(n: str) -> str:
        return f"(2 * {PRIOR_QUANTILES} * ({n}) + n_all) DIV (2 * n_all)"

    n_points = expr(f"{points_within('n_so_far')} - {points_within('n_so_far - n')}")
    return (
        sketches.withColumn("n", n_points * prior_docs)
        .where("n > 0")
        .drop("n_all", "n_so_far")
    )


def _iqr_bounds(name: str, fence: float) -> tuple[Column, Column]:
    """One signal's bounds, as aggregates over the buckets of a group."""

    def quantile(rank: float) -> Column:
        reaches = (col("signal") == name) & (col("n_so_far") >= rank * col("n_all"))
        return F.pow(BUCKET_RATIO, F.min(when(reaches, col("bucket"))))

    signal = SIGNALS[name]
    lower = quantile(0.25) / BUCKET_RATIO
    upper = quantile(0.75)
    reach = fence * greatest(upper - lower, lit(signal.least_spread))
    least = lower - reach if signal.two_sided else lit(0.0)
    return least.alias(f"min_{name}"), (upper + reach).alias(f"max_{name}")


def _group_keys() -> dict[str, Column]:
    return {
        key: coalesce(col(key).cast("string"), lit("")) for key in ("lang", "source")
    }


def _count_matching_chars(text: Column, characters: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(characters), 0), ""))
