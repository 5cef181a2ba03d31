"""Column expressions over text: integer parsing, name normal forms and labelled entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including the ideographic space U+3000.
WHITESPACE_SPLIT = r"(?U)\s+"


def int_from_text(col: Column | str) -> Column:
    """Read a count sent as text: trimmed, an optional sign and digits only, else NULL.

    ``' 3 '`` gives 3; ``''``, ``'-'`` and ``'3.0'`` give NULL. Uses ``try_cast`` so a value
    too large for a long is NULL instead of an error under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), digits.try_cast("bigint"))


def name_tokens(col: Column | str) -> Column:
    """Tokens of a name split on Unicode white space, empty tokens dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, WHITESPACE_SPLIT), lambda t: t != F.lit(""))


def token_sort_key(col: Column | str) -> Column:
    """Normal form of a name: tokens sorted by code point and joined with one space."""
    return F.array_join(F.array_sort(name_tokens(col)), " ")


def labelled_entry(name: Column | str, value: Column | str) -> Column:
    """``name(value)``; NULL when either part is NULL (``concat`` semantics)."""
    n = F.col(name) if isinstance(name, str) else name
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(n, F.lit("("), v, F.lit(")"))


def second_token(col: Column | str) -> Column:
    """Second white-space token of a text (the district of a Korean street address)."""
    return F.try_element_at(name_tokens(col), F.lit(2))
