"""Null-safe helpers for ``array<string>`` fields.

Descriptive fields are always arrays of strings.  A missing field, a null
list and an empty list are treated alike, so these helpers coalesce before
combining and turn an empty result back into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_list() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def items(c: Column | str) -> Column:
    """The list, or an empty list when null."""
    return F.coalesce(col_(c), empty_list())


def null_if_empty(c: Column | str) -> Column:
    """Null when the list is null or has no items; the list is computed once."""
    return F.get(F.filter(F.array(col_(c)), lambda x: F.size(x) > 0), 0)


def concat_lists(*cols: Column | str) -> Column:
    """Items of all lists in order; nulls count as empty; empty gives null."""
    return null_if_empty(F.concat(*[items(c) for c in cols]))


def first_item(c: Column | str) -> Column:
    """First item of a list, null when the list is null or empty."""
    return F.get(col_(c), 0)


def is_blank(c: Column | str) -> Column:
    """True when a string is null or only white space."""
    c = col_(c)
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s+", "") == "")


def list_blank(c: Column | str) -> Column:
    """True when a list is null, empty, or every item is blank."""
    c = col_(c)
    return c.isNull() | F.forall(c, lambda x: is_blank(x))


def drop_null_and_empty(c: Column | str) -> Column:
    """Remove null items and empty strings, keep order and repeats."""
    return F.filter(col_(c), lambda x: x.isNotNull() & (x != ""))


def map_items(c: Column | str, fn) -> Column:
    """Apply ``fn`` to each non-null item; null items and null lists stay."""
    return F.transform(col_(c), lambda x: F.when(x.isNotNull(), fn(x)))
