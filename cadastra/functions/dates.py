"""Date parsing and formatting for ``yyyyMMdd`` registry dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import fixed_digits


def compact_date(c: Column | str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` text as a date.

    Anything else, including ``0``, ``2019011``, padded text and impossible
    days such as ``20230230``, gives NULL; the session's ANSI mode is never
    relied upon.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(fixed_digits(col, 8), F.try_to_date(col, "yyyyMMdd"))


def month_label(c: Column | str) -> Column:
    """A date as its ``yyyy-MM`` month."""
    return F.date_format(c, "yyyy-MM")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(later, earlier)
