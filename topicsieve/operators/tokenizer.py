"""Tokenize documents and explode their tokens into rows.

A document DataFrame has a unique ``doc_id`` and either ``text`` or, once tokenized, ``tokens``.
Other columns are passed through. No step shuffles, unless the stop list is very large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    zip_with,
)

from topicsieve.functions.text import is_number_sql, is_in_sql, split_tokens_sql
from topicsieve.operators.lookup import SizedFrame, lookup, materialize_with_size

MAX_INLINE_STOP_WORDS = 20_000
MAX_INLINE_WORD_BYTES = 256


@dataclass(frozen=True, eq=False)
class StopList:
    """Stop words: lowercased, not trimmed, and matched against whole tokens.

    A typical list is inlined as a hash set in the tokenizing expression (``inline``).
    A list that exceeds either limit above is kept as a table and joined (``table``).
    """

    words: DataFrame
    inline: tuple[str, ...] = ()
    table: SizedFrame | None = None

    @classmethod
    def of(cls, stop_words: DataFrame) -> "StopList":
        """Build the list from a ``word`` column. Nulls and duplicates are ignored."""
        words_df = stop_words.where("word IS NOT NULL").selectExpr(
            "lower(word) AS word"
        )
        inlinable_df = words_df.selectExpr(
            f"if(octet_length(word) <= {MAX_INLINE_WORD_BYTES}, word, NULL)"
        )
        head = [row[0] for row in inlinable_df.take(MAX_INLINE_STOP_WORDS + 1)]
        words_df = words_df.distinct()
        if len(head) <= MAX_INLINE_STOP_WORDS and None not in head:
            return cls(words_df, inline=tuple(sorted(set(head))))
        return cls(
            words_df,
            table=materialize_with_size(
                words_df.selectExpr("word AS token", "true AS is_stop_word")
            ),
        )

    def count(self) -> int:
        """Return the number of distinct stop words."""
        return len(self.inline) if self.table is None else self.table.frame.count()

    def flag(self, df: DataFrame) -> DataFrame:
        """Add an ``is_stop_word`` column to a DataFrame with a ``token`` column."""
        if self.table is None:
            return df.withColumn("is_stop_word", expr(is_in_sql("token", self.inline)))
        joined_df = lookup(df, self.table, ["token"])
        return joined_df.withColumn("is_stop_word", isnotnull("is_stop_word"))


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """Splits text into tokens. A model stores its tokenizer to keep training and scoring consistent.

    Text is lowercased and split on Unicode whitespace; punctuation stays attached.

    Attributes:
        stop_list: Words to drop, if any.
        drop_numbers: Whether to drop tokens that parse as a floating-point number.
        word_pairs: Whether to also emit bigrams of adjacent tokens.
        buckets: If set, each token is replaced by its hash bucket index.
    """

    stop_list: StopList | None = None
    drop_numbers: bool = True
    word_pairs: bool = False
    buckets: int | None = None

    @classmethod
    def ignoring(cls, stop_words: DataFrame | None, **options) -> "Tokenizer":
        """Create a tokenizer that drops the stop words in a ``word`` column, if one is given."""
        return cls(None if stop_words is None else StopList.of(stop_words), **options)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``tokens`` in text order. Tokenized input is returned unchanged."""
        if "text" not in docs.columns and "tokens" in docs.columns:
            return docs
        tokens_expr = f"filter({split_tokens_sql('text')}, piece -> {self._keeps('piece')}) AS tokens"
        docs = docs.select(*get_metadata_columns(docs), expr(tokens_expr))
        if self._joins_stop_list:
            docs = _remove_stop_words_by_join(docs, self.stop_list)
        if self.word_pairs:
            docs = docs.withColumn("tokens", concat("tokens", _build_bigrams("tokens")))
        if self.buckets:
            buckets_expr = (
                f"transform(tokens, token -> pmod(xxhash64(token), {self.buckets:d}))"
            )
            docs = docs.withColumn("tokens", expr(buckets_expr))
        return docs

    def occurrences(self, docs: DataFrame, document_row: bool = False) -> DataFrame:
        """Tokenize, then apply :func:`occurrences`.

        Plain unigrams are filtered after the explode, because a row filter uses code generation
        and is faster than filtering inside an array.
        """
        if (
            "text" not in docs.columns
            or self._joins_stop_list
            or self.word_pairs
            or self.buckets
        ):
            return occurrences(self.tokenize(docs), document_row)
        raw_tokens_df = docs.withColumn("tokens", expr(split_tokens_sql("text")))
        return occurrences(raw_tokens_df, document_row).where(
            f"token IS NULL OR {self._keeps('token')}"
        )

    def bags(self, docs: DataFrame) -> DataFrame:
        """Tokenize, then apply :func:`bags`."""
        return bags(self.tokenize(docs))

    @property
    def options(self) -> dict:
        """The settings other than the stop list."""
        return {
            name: value for name, value in vars(self).items() if name != "stop_list"
        }

    def agrees_with(self, other: "Tokenizer") -> bool:
        """Return whether the options and stop words match. A missing stop list counts as empty."""
        if self.options != other.options:
            return False
        left, right = self.stop_list, other.stop_list
        if left is None or right is None:
            return all(
                stop_list is None or stop_list.count() == 0
                for stop_list in (left, right)
            )
        if left.table is None and right.table is None:
            return left.inline == right.inline
        return (
            left.words.union(right.words)
            .groupBy("word")
            .count()
            .where("count = 1")
            .isEmpty()
        )

    @property
    def _joins_stop_list(self) -> bool:
        return self.stop_list is not None and self.stop_list.table is not None

    def _keeps(self, token_expr: str) -> str:
        drop_predicate = is_in_sql(
            token_expr, ("", *(self.stop_list.inline if self.stop_list else ()))
        )
        if self.drop_numbers:
            drop_predicate += f" OR {is_number_sql(token_expr)}"
        return f"NOT ({drop_predicate})"


# The functions below use outer generators and filter afterwards. For an inner generator, Spark
# infers a non-empty filter and pushes it below the projection, which tokenizes every text again.


def occurrences(docs: DataFrame, document_row: bool = False) -> DataFrame:
    """Return one row per token occurrence, with the document's metadata columns and ``token``.

    With ``document_row``, each document also emits one row with a null token, so that a single
    pass can count both words and documents.
    """
    tokens_expr = "array_append(tokens, NULL)" if document_row else "tokens"
    exploded_df = docs.select(
        *get_metadata_columns(docs), expr(f"explode_outer({tokens_expr}) AS token")
    )
    return exploded_df if document_row else exploded_df.where("token IS NOT NULL")


def numbered_occurrences(docs: DataFrame) -> DataFrame:
    """Like :func:`occurrences`, with each token's zero-based position as ``token_no``."""
    indexed_tokens = posexplode_outer("tokens").alias("token_no", "token")
    return docs.select(*get_metadata_columns(docs), indexed_tokens).where(
        isnotnull("token")
    )


def bags(docs: DataFrame, document_row: bool = False) -> DataFrame:
    """Return one row per document and distinct ``token``, with its term frequency ``tf``.

    Each document's sorted tokens are run-length encoded, which avoids shuffling the corpus by
    document and token. The row added by ``document_row`` has a null token and the document's
    length as its ``tf``.
    """
    metadata_cols = get_metadata_columns(docs)
    run_ends = expr(
        "filter(sequence(0, size(tokens)), i -> i > 0 AND NOT tokens[i - 1] <=> get(tokens, i))"
    )
    bag = expr(
        "transform(run_ends, (run_end, i) -> named_struct("
        "'token', tokens[run_end - 1], 'tf', bigint(run_end - coalesce(get(run_ends, i - 1), 0))))"
    )
    if document_row:
        document_entry = expr(
            "array(named_struct('token', NULL, 'tf', bigint(size(tokens))))"
        )
        bag = concat(bag, document_entry)
    term_freqs_df = (
        docs.select(*metadata_cols, sort_array("tokens").alias("tokens"))
        .withColumn("run_ends", run_ends)
        .select(*metadata_cols, bag.alias("bag"))
        .select(*metadata_cols, inline_outer("bag"))
    )
    return term_freqs_df if document_row else term_freqs_df.where(isnotnull("token"))


def get_metadata_columns(docs: DataFrame) -> list[str]:
    """Return the names of all columns except ``text`` and ``tokens``."""
    return [name for name in docs.columns if name not in ("text", "tokens")]


def _build_bigrams(tokens: str) -> Column:
    """Join adjacent tokens with a space, which cannot occur within a single token."""
    n_pairs = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, n_pairs)
    right_tokens = F.slice(tokens, 2, n_pairs)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat(left, lit(" "), right)
    )


def _remove_stop_words_by_join(docs: DataFrame, stop_list: StopList) -> DataFrame:
    ordered_tokens = sort_array(collect_list(struct("token_no", "token")))
    filtered_df = (
        stop_list.flag(numbered_occurrences(docs.select("doc_id", "tokens")))
        .where(~col("is_stop_word"))
        .groupBy("doc_id")
        .agg(ordered_tokens["token"].alias("tokens"))
    )
    joined_df = docs.drop("tokens").join(filtered_df, "doc_id", "left")
    return joined_df.withColumn("tokens", coalesce("tokens", array()))
