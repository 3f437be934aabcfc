"""Column expressions over whole texts, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used.

    Without this, an array used inside a lambda is computed anew for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def indices(count: Column) -> Column:
    """0 .. count - 1, empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def windows(items: Column, width: int) -> Column:
    """Hashes of every ``width`` consecutive items."""
    return F.transform(indices(F.size(items) - (width - 1)),
                       lambda i: F.xxhash64(*[F.get(items, i + n) for n in range(width)]))
