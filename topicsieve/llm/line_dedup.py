"""Removing boilerplate: the lines that a site repeats on too large a share of its pages.

Only built-in functions are used. Lines are counted as 64-bit hashes, combined inside each task and
shuffled by host and line together, so neither a large host nor a common line makes a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from topicsieve.llm.frames import prepare_join_side, store
from topicsieve.llm.pages import trimmed
from topicsieve.operators.lookup import salted_join

# Pages are counted in these parts, so that fractions of pages add up exactly in any order.
PAGE_WEIGHT = 720_720

SHINGLE_WORDS = 5
SKETCH_SIZE = 32


def remove_boilerplate(
    pages: DataFrame,
    host: str = "host",
    max_ratio: float = 0.05,
    spare_pages: int = 2,
    count_copies_once: bool = False,
) -> DataFrame:
    """Drop from each ``text`` the lines found on more than ``max_ratio`` of its host's pages.

    Every row comes back with all its columns, whatever their names; only ``text`` changes, to the
    empty string if no line is left. Lines end at line feeds and are compared without surrounding
    white space. A line counts once per page, and a repeated row is a copy of a page. Blank lines,
    lines exactly at the ratio, null texts and pages with a null host stay as they are. Texts of any
    length are read in full, and no rows give no rows.

    Args:
        host: The column that names the site.
        spare_pages: Smooths the ratio: it is taken off a line's pages before dividing. Without it
            every line of a small site would exceed the ratio.
        count_copies_once: Whether pages that share over two thirds of their text count as one
            together. A reprinted article then keeps its lines, for deduplication to choose one copy
            of it, while a menu around different articles still goes.
    """
    site = when(isnotnull(host), xxhash64(host)).alias("site")
    rows = pages.select(struct("*").alias("page"), site, "text")
    lines = array_remove(transform(split("text", "\n"), trimmed), "")
    hashes = array_distinct(transform(lines, lambda line: xxhash64(line)))
    listed = rows.where("site IS NOT NULL").select(
        "site", "text", hashes.alias("hashes")
    )
    if count_copies_once:
        listed = _add_duplicate_weights(listed)
    else:
        listed = listed.withColumn("weight", lit(PAGE_WEIGHT))
    boilerplate = prepare_join_side(
        _find_boilerplate_lines(listed, max_ratio, spare_pages)
    )
    kept = F.filter(
        split("page.text", "\n"),
        lambda line: ~_is_boilerplate_line(xxhash64(trimmed(line))),
    )
    text = when(isnull("lines"), col("page.text")).otherwise(array_join(kept, "\n"))
    cleaned = rows.join(boilerplate, "site", "left")
    return cleaned.select(inline(array(col("page").withField("text", text))))


def _add_duplicate_weights(pages: DataFrame) -> DataFrame:
    """Give each page a ``weight``: one ``PAGE``, divided among its site's copies of it.

    A page's least shingle hashes are a sample of its text that its copies draw too. It has as many
    copies as there are pages behind each of the commoner two thirds of that sample. That takes two
    grouped counts, and no page is compared with another.
    """
    shingle = ", ".join(f"get(words, i + {step})" for step in range(SHINGLE_WORDS))
    starts = f"slice(words, 1, greatest(size(words) - {SHINGLE_WORDS - 1}, 1))"
    shingles = f"transform({starts}, (word, i) -> xxhash64(site, {shingle}))"
    words = array_remove(split(replace("text", lit("\n"), lit(" ")), " "), "")
    sketched = store(
        pages.withColumn("words", words).selectExpr(
            "monotonically_increasing_id() AS page_no",
            "site",
            "hashes",
            f"array_distinct(slice(sort_array({shingles}), 1, {SKETCH_SIZE})) AS sketch",
        )
    )
    entries = sketched.select("page_no", explode("sketch").alias("shingle"))
    holders = store(
        entries.groupBy("shingle").agg(count("*").alias("n")).where("n > 1")
    )
    copied = (
        salted_join(entries, holders.hint("merge"), ["shingle"], "page_no")
        .groupBy("page_no")
        .agg(expr("sort_array(collect_list(coalesce(n, 1))) AS counts"))
        .selectExpr("page_no", "counts[int(size(counts) DIV 3)] AS n_copies")
        .where("n_copies > 1")
    )
    weight = expr(f"{PAGE_WEIGHT} DIV coalesce(n_copies, 1)")
    return sketched.join(prepare_join_side(copied), "page_no", "left").withColumn(
        "weight", weight
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, spare_pages: int
) -> DataFrame:
    """Per ``site``, the sorted hashes of its boilerplate ``lines``, with ``steps`` to search them.

    A site has fewer such lines than its average page has lines, divided by ``max_ratio``. So the
    list does not grow with the number of pages.
    """
    totals = store(pages.groupBy("site").agg(F.sum("weight").alias("site_weight")))
    steps = "transform(sequence(int(log2(size(lines))) + 1, 0), power -> shiftleft(1, power))"
    return (
        pages.select("site", "weight", explode_outer("hashes").alias("line"))
        .where("line IS NOT NULL")
        .groupBy("site", "line")
        .agg((F.sum("weight") - spare_pages * PAGE_WEIGHT).alias("surplus"))
        .where("surplus > 0")
        .join(totals, "site")
        .where(col("surplus") / col("site_weight") > max_ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("line")).alias("lines"))
        .withColumn("steps", expr(steps))
    )


def _is_boilerplate_line(line: Column) -> Column:
    """Binary search in ``lines``, which keeps a long page of a site with long lists cheap."""

    def search(wanted: Column) -> Column:
        def advance(at: Column, step: Column) -> Column:
            return when(get("lines", at + step) <= wanted, at + step).otherwise(at)

        return aggregate(
            "steps", lit(0), advance, lambda at: get("lines", at) == wanted
        )

    # Passing the hash through an array has it computed once instead of at every step.
    return exists(array(line), search)
