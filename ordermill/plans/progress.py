"""The run log of bookmarked loads, kept as a small append-only Parquet table.

Each state change of a run (``pending`` when its key range is fixed,
``committed`` or ``failed`` at the end) is appended as one row.  A run's
current state is its last recorded one.  Earlier history, such as a log kept
by another system, can be given as ``history`` and is read with the log.
Only bounds and counts ever reach the driver: the position and the next run
id are single values.  One writer per log at a time: run ids are the highest
recorded id plus one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import RUN_LOG_SCHEMA

_STATE_RANK = {"pending": 0, "running": 0, "failed": 1, "committed": 2}


class RunLog:
    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark, self.path, self.history = spark, path, history

    def _own(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def runs(self) -> DataFrame:
        """One row per run in its latest state, history included."""
        own = self._own()
        if own is None:
            if self.history is None:
                return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
            return self.history.select(*RUN_LOG_SCHEMA.fieldNames())
        rank = F.coalesce(*[F.when(F.col("state") == s, F.lit(r)) for s, r in _STATE_RANK.items()],
                          F.lit(0))
        fields = [c for c in RUN_LOG_SCHEMA.fieldNames() if c != "run_id"]
        latest = (own.groupBy("run_id").agg(F.max_by(F.struct(*fields), rank).alias("_r"))
                  .select("run_id", *[F.col(f"_r.{c}").alias(c) for c in fields]))
        if self.history is not None:
            latest = self.history.select(*RUN_LOG_SCHEMA.fieldNames()).unionByName(latest)
        return latest

    def position(self, job: str):
        """The job's committed position (a driver-side value), or None."""
        return self._read(job)[0]

    def _read(self, job: str):
        """The job's committed position and the next free run id, in one pass over the log."""
        counted = (F.col("job") == job) & (F.col("state") == "committed") & F.col("hi_key").isNotNull()
        row = self.runs().agg(F.max_by(F.when(counted, F.col("hi_key")), F.when(counted, F.col("run_id"))),
                              F.max("run_id")).first()
        self._next = 1 if row[1] is None else row[1] + 1
        return row[0], self._next

    def _next_id(self) -> int:
        return getattr(self, "_next", None) or self._read("")[1]

    def _append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def begin(self, job: str, source: str, sink: str, lo, hi, now: dt.datetime | None = None) -> int:
        run_id = self._next_id()
        self._next = None
        self._append([(run_id, job, source, sink, "pending", lo, hi, None, None,
                       now or dt.datetime.now(), None)])
        self._started = getattr(self, "_started", {})
        self._started[run_id] = (job, source, sink, lo, hi, now or dt.datetime.now())
        return run_id

    def finish(self, run_id: int, state: str, rows_read=None, rows_written=None,
               now: dt.datetime | None = None) -> None:
        job, source, sink, lo, hi, started = self._started[run_id]
        self._append([(run_id, job, source, sink, state, lo, hi, rows_read,
                       rows_written if state == "committed" else None, started,
                       now or dt.datetime.now())])
