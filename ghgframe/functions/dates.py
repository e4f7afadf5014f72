"""Date expressions: the first day of a year or month and English month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_to_date(year: Column | str) -> Column:
    """1 January of the year; null when the year is null or outside 1 to 9999."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_name(month_number: Column | str) -> Column:
    """Full English month name ('January') of a month number 1 to 12."""
    m = F.col(month_number) if isinstance(month_number, str) else month_number
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")
