"""Results that later steps read again, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it held, not the
    steps before.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
