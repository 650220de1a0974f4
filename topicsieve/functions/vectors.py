"""Short numeric vectors stored in array columns, typically with one element per class.

Per-token arithmetic is unrolled element by element, which keeps it inside whole-stage code
generation and lets sums use hash aggregation with map-side combining. The elements are written as
SQL terms and parsed together, because building a wide vector from ``Column`` objects takes
thousands of JVM calls.

    >>> map_elementwise("ln({n} + {alpha})", n=array_elements("counts", 2), alpha=0.5)
    ['ln((counts[0]) + 0.5D)', 'ln((counts[1]) + 0.5D)']
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A SQL expression or a number. ``None`` represents a null double.
Term = str | int | float | None


def array_elements(name: str, width: int) -> list[str]:
    """Return SQL expressions for the first ``width`` elements of an array column."""
    return [f"{name}[{index}]" for index in range(width)]


def map_elementwise(formula: str, **arguments: Term | Sequence[Term]) -> list[str]:
    """Format ``formula`` once per element, zipping sequence arguments and repeating scalars."""
    vectors = {
        name: terms for name, terms in arguments.items() if not isinstance(terms, Term)
    }
    bindings = (
        arguments | dict(zip(vectors, terms))
        for terms in zip(*vectors.values(), strict=True)
    )
    return [
        formula.format(**{name: sql(term) for name, term in args.items()})
        for args in bindings
    ]


def total(terms: Iterable[Term]) -> str:
    """Return SQL for the row-wise sum of the terms."""
    return f"({' + '.join(map(sql, terms))})"


def dot(left: Sequence[Term], right: Sequence[Term]) -> str:
    """Return SQL for the row-wise dot product of two vectors."""
    return total(map_elementwise("{a} * {b}", a=left, b=right))


def array_sql(terms: Iterable[Term]) -> str:
    """Return SQL for an array of the terms."""
    return f"array({', '.join(map(sql, terms))})"


def to_array_column(terms: Iterable[Term]) -> Column:
    """Build an array column from the terms."""
    return expr(array_sql(terms))


def sum_elementwise(terms: Sequence[Term]) -> Column:
    """Return an aggregate that sums the terms element-wise; nulls and empty groups give 0."""
    return to_array_column(map_elementwise("coalesce(sum({term}), 0)", term=terms))


def split_into_blocks(values: Sequence, size: int) -> list[Sequence]:
    """Split a concatenated vector into blocks of ``size`` elements, one per parameter setting."""
    return [values[start : start + size] for start in range(0, len(values), size)]


def sql(term: Term) -> str:
    """Render a term as SQL that is safe to embed in an expression. Numbers are typed as 64-bit."""
    if term is None:
        return "double(NULL)"
    if isinstance(term, str):
        return f"({term})"
    literal = f"{term}L" if isinstance(term, int) else f"{float(term)!r}D"
    return f"({literal})" if literal.startswith("-") else literal
