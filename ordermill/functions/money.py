"""Money as whole cents.

A double amount is judged on its shortest decimal text (``1.005`` stays
``1.005``, not ``1.00499999...``).  Cents round that exact decimal half away
from zero; whole cents means the text has at most two digits after the point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.rules import is_nan

# Shortest text of a double: sign, integer digits, optional fraction, optional exponent.
_NUMBER = r"^-?([0-9]+)(\.([0-9]*))?([eE]([-+]?[0-9]+))?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: str | Column) -> Column:
    col = _col(c)
    usable = col.isNotNull() & ~is_nan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(usable, col.cast("string"))


def amount_cents(c: str | Column = "amount") -> Column:
    """Amount times 100, rounded half away from zero; NULL for NULL or NaN.

    The text is read as ``DECIMAL(38,20)``, exact for every double of at least
    0.001 (a shortest text has at most 17 significant digits); smaller ones
    round to 0 cents either way.  Rounding to two places happens on that
    exact decimal before the scale by 100.
    """
    exact = _text(c).try_cast("decimal(38,20)")
    return (F.round(exact, 2) * 100).cast("bigint")


def has_whole_cents(c: str | Column = "amount") -> Column:
    """True when the amount's shortest text has at most two digits after the point.

    Digits are counted on the text itself (fraction without trailing zeros,
    minus the exponent), so no decimal type limits them.
    """
    text = _text(c)
    fraction = F.regexp_replace(F.regexp_extract(text, _NUMBER, 3), "0+$", "")
    exponent = F.coalesce(F.regexp_extract(text, _NUMBER, 5).try_cast("int"), F.lit(0))
    return F.when(text.isNotNull(), (F.length(fraction) - exponent) <= 2)


def cents_to_amount(cents: str | Column) -> Column:
    """Integer cents as a two-decimal amount (double)."""
    return F.round(_col(cents) / 100, 2).cast("double")
