"""Column expressions that extract a web page's visible text, host and declared language.

These use lenient regular expressions rather than a parser, and all run in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Elements whose content is not rendered.
HIDDEN_ELEMENTS = ("script", "style", "template")

# Elements that surround a page's main content.
BOILERPLATE_ELEMENTS = ("nav", "aside", "footer")

# Elements that do not introduce a line break.
INLINE_ELEMENTS = (
    "a abbr b cite code em font i mark q s small span strong sub sup time u".split()
)

# The most common HTML entities. The ampersand comes last to prevent double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

# Matches the last label of a host, or the last two for country-code suffixes such as ``co.uk``.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*+)"


def extract_visible_text(
    html: Column | str, hidden_elements: Sequence[str] = HIDDEN_ELEMENTS
) -> Column:
    """Extract page text as one trimmed line per block, excluding comments and ``hidden_elements``."""
    strip_pattern = (
        rf"(?is)<(?:!--.*?(?:-->|\z)|({'|'.join(hidden_elements)})(?=[\s>]).*?(?:</\1\s*+>|\z)"
        rf"|/?(?:{'|'.join(INLINE_ELEMENTS)})(?:\s[^<>]*+)?>)"
    )
    text = regexp_replace(
        regexp_replace(html, strip_pattern, ""), r"<[a-zA-Z/!?][^<>]*+>", "\n"
    )
    lines = transform(split(text, "\n"), lambda line: trimmed(_unescape_entities(line)))
    return array_join(array_remove(lines, ""), "\n")


def trimmed(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from a line."""
    return btrim(line, lit(" \t\r\f\v"))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of the ``html`` element, or null if it is missing."""
    pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z_-]++)"""
    return _null_if_empty(regexp_extract(html, pattern, 1))


def extract_primary_language(language_tag: Column | str) -> Column:
    """Extract the lowercase primary subtag (``pt`` for ``pt-BR``), or null if there is none."""
    return _null_if_empty(regexp_extract(lower(language_tag), r"^\s*+([a-z]++)", 1))


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or leading ``www.``; null if absent."""
    pattern = r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:\s]++)"
    return _null_if_empty(btrim(regexp_extract(lower(url), pattern, 1), lit(".")))


def extract_domain(host: Column | str) -> Column:
    """The registered name of a host, ``example.co.uk`` for ``a.example.co.uk``; else the host."""
    return coalesce(
        _null_if_empty(
            regexp_extract(host, rf"(?:^|\.)([^.]++\.{_PUBLIC_SUFFIX_PATTERN})$", 1)
        ),
        host,
    )


def extract_tld(host: Column | str) -> Column:
    """Extract the top-level domain, or an empty string for IP addresses and hosts without a dot."""
    return regexp_extract(host, r"\.([a-z][a-z0-9-]*+)$", 1)


def _unescape_entities(line: Column) -> Column:
    decoded = line
    for entity, character in HTML_ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(line.contains("&"), decoded).otherwise(line)


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
