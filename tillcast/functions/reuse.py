"""Helpers that make Spark evaluate an expensive expression only once.

The optimizer inlines a column's expression into every pushed-down filter, and into the
body of any lambda that references the column. That is harmless for cheap expressions, but multiplies
the cost of parsers, array aggregations and model fits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline, posexplode_outer, transform


def evaluate_once(expr: Column | str) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it."""
    return explode(F.array(expr))


def expand_struct_once(struct: Column) -> Column:
    """Expand the fields of ``struct`` into columns, evaluating it only once."""
    return inline(F.array(struct))


def posexplode_once(array: Column | str) -> Column:
    """Explode an array into one (position, element) row per element. The array must be non-empty.

    With plain ``posexplode``, the optimizer infers a non-empty filter that evaluates the array again.
    """
    return posexplode_outer(array)


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once regardless of how often ``body`` references it."""
    return transform(F.array(expr), lambda x: body(x))[0]
