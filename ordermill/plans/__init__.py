"""End-to-end jobs over a folder of order tables.

Every public ``name(spark, root)`` function reads the tables it needs from
``root`` (``root/<table>.parquet``), runs its plan and returns a DataFrame.
Jobs that load data write their sinks below a fresh run folder inside the
session's shared checkpoint folder.  SQL constants beside a job state what it
returns, in DuckDB's dialect over the same tables.
"""
