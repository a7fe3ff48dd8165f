"""Calendar arithmetic on dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date, trunc

from tillcast.timeline import MONTHS_PER_YEAR


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_from_parts(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the given year and month."""
    return make_date(year, month, lit(1))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices gives the number of months between them."""
    return F.year(date_col) * MONTHS_PER_YEAR + F.month(date_col)


def month_code(date_col: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer, such as 202112."""
    return F.year(date_col) * 100 + F.month(date_col)
