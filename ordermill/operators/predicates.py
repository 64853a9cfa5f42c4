"""Row filters written as Python functions of the whole record.

Spark cannot look inside a Python predicate, so this is the slow path: use a
column expression whenever one can say the same thing.  The predicate runs as
a pandas UDF on Arrow batches of the row struct, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def filter_by_record(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows for which ``predicate`` is true.

    ``predicate`` receives a batch of records as a pandas DataFrame (one column
    per field) and returns a boolean Series; a missing or false answer drops
    the row.  Exceptions are not caught: a predicate must decide every record.
    """
    @pandas_udf("boolean")
    def holds(records: pd.DataFrame) -> pd.Series:
        return predicate(records).fillna(False).astype(bool)

    return df.filter(holds(F.struct(*[F.col(c) for c in df.columns])))


def amount_at_least(minimum: float = 10.0) -> Callable[[pd.DataFrame], pd.Series]:
    """Record predicate: amount is a number of at least ``minimum`` (NULL and NaN fail)."""
    def check(records: pd.DataFrame) -> pd.Series:
        amount = pd.to_numeric(records["amount"], errors="coerce")
        return amount.notna() & (amount >= minimum)
    return check
