"""SQL expressions for tokenizing text.

These are SQL fragments rather than ``Column`` objects because a stop word list has hundreds of
literals: parsing one ``IN`` list takes a single JVM call, while ``Column.isin`` takes one per word.
"""

import re
from collections.abc import Iterable

# Unicode whitespace, excluding the ASCII space.
OTHER_WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# The same characters plus the ASCII space, as a literal string.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a lowercase floating-point literal written with any Unicode decimal digits.
NUMBER_PATTERN = (
    r"^[+-]?((\p{Nd}++(\.\p{Nd}*+)?|\.\p{Nd}++)(e[+-]?\p{Nd}++)?|inf|infinity|nan)$"
)

_SAFE_LITERAL_PATTERN = re.compile(r"[\w&;., -]*")


def string_sql(value: str) -> str:
    """Return a SQL string literal that is unaffected by escape and variable-substitution settings."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals."""
    return f"array({', '.join(map(string_sql, values))})"


def split_tokens_sql(text: str) -> str:
    """Return SQL that lowercases text and splits it on whitespace, keeping empty tokens.

    Null is treated as an empty string. Normalizing rare whitespace characters and splitting on the
    ASCII space is about three times as fast as splitting on a regex. The leading character class
    rejects printable ASCII early.
    """
    whitespace_pattern = f"r'[[^ -~]&&[{OTHER_WHITE_SPACE}]]'"
    return f"split(regexp_replace(lower(coalesce({text}, '')), {whitespace_pattern}, ' '), ' ')"


def is_number_sql(token: str) -> str:
    """Return a SQL predicate for numeric tokens. Tokens starting with a-z skip the regex."""
    return (
        f"if({token} >= 'a' AND {token} < '{{', "
        f"{token} IN ('inf', 'infinity', 'nan'), {token} RLIKE r'{NUMBER_PATTERN}')"
    )


def is_in_sql(token: str, words: Iterable[str]) -> str:
    """Return a SQL predicate for membership in ``words``. Spark converts the list to a hash set."""
    literals = ", ".join(map(string_sql, words))
    return f"({token} IN ({literals}))" if literals else "false"
