"""Column expressions that clean and compare upload values.

Every function here returns a Spark ``Column`` built from built-in
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as outer white space when a value is trimmed: the
# same set that Python's ``str.strip()`` removes, derived from the Unicode
# database rather than listed by hand.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Publication types and venue types that a clean value may take.
PUBLICATION_TYPES = ("journal-article", "book-chapter", "proceedings-paper")
VENUE_TYPES = ("journal", "book", "proceedings")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim outer white space; an empty result becomes null. Case is kept."""
    return F.nullif(F.btrim(col_of(c), F.lit(WHITESPACE)), F.lit(""))


def clean_year(c: Column | str) -> Column:
    """A clean text of only decimal digits gives that integer, else null."""
    v = clean(c)
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("int"))


def clean_choice(c: Column | str, allowed: tuple[str, ...]) -> Column:
    """Lower-cased clean value if it is one of ``allowed``, else null."""
    v = F.lower(clean(c))
    return F.when(v.isin(*allowed), v)


def contains_ignoring_case(c: Column | str, text: str) -> Column:
    """Literal, Unicode-aware case-insensitive substring test.

    ``%`` and ``_`` carry no special meaning; the empty text matches every
    non-null value.
    """
    return F.lower(col_of(c)).contains(F.lower(F.lit(text)))


def first_by_precedence(value: Column | str, *precedence: Column | str) -> Column:
    """Aggregate: the non-null ``value`` with the smallest precedence.

    Ties on the precedence go to the smallest value (binary, that is code
    point, order). Nulls never win, so a null never replaces a value.
    """
    v = col_of(value)
    keys = [col_of(p) for p in precedence]
    return F.min(F.when(v.isNotNull(), F.struct(*keys, v.alias("v")))).getField("v")


def sorted_distinct(c: Column | str) -> Column:
    """Aggregate: the sorted distinct non-null values; an empty array if none."""
    return F.array_sort(F.collect_set(col_of(c)))


def empty_if_null(c: Column | str) -> Column:
    """Replace a null array by an empty array of strings."""
    return F.coalesce(col_of(c), F.array().cast("array<string>"))
