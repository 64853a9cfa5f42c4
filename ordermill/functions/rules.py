"""Business rules of the detail layer as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_AMOUNT = 10.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meets_min_amount(amount: str | Column = "amount", minimum: float = MIN_AMOUNT) -> Column:
    """True when the amount is at least ``minimum``.

    Exactly the minimum passes; NULL yields NULL, which a filter drops; NaN
    compares above every number in Spark, so a NaN amount passes.
    """
    return _col(amount) >= F.lit(minimum)


def is_nan(c: str | Column) -> Column:
    """NaN test that is false, not NULL, for a NULL value."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def calendar_date(c: str | Column) -> Column:
    """Calendar date of a wall-clock ``TIMESTAMP_NTZ`` (no zone involved)."""
    return F.to_date(_col(c))


def with_create_date(df: DataFrame, source: str = "create_time",
                     name: str = "create_date") -> DataFrame:
    """Add the calendar date of creation and keep every other column."""
    return df.withColumn(name, calendar_date(source))


def normalized_text(c: str | Column) -> Column:
    """Text with surrounding spaces removed and letters lower-cased.

    Used to group spellings such as ``'paid      '`` and ``'PAID'`` together.
    """
    return F.lower(F.trim(_col(c)))
