"""Column expressions that the text jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F


def let(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with ``value`` computed once, also if ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)
