"""Reports over the run log of bookmarked loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import seconds_between
from ordermill.operators import runlog
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.sources.tables import read_table


def committed_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Each load job's committed position, when it was committed, and committed runs."""
    return runlog.committed_positions(read_table(spark, root, "load_runs"))


COMMITTED_BOOKMARKS_SQL = """
SELECT j.job, p.hi_key AS position, p.finished_at AS committed_at, j.committed_runs
FROM (SELECT job, count(*) FILTER (WHERE state = 'committed') AS committed_runs FROM load_runs GROUP BY job) j
LEFT JOIN (SELECT job, hi_key, finished_at,
                  row_number() OVER (PARTITION BY job ORDER BY run_id DESC) AS rn
           FROM load_runs WHERE state = 'committed' AND hi_key IS NOT NULL) p
  ON p.job = j.job AND p.rn = 1
"""


def pending_load_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Key ranges read by failed or unfinished runs beyond their job's position."""
    return runlog.pending_ranges(read_table(spark, root, "load_runs"))


PENDING_LOAD_RANGES_SQL = with_plain_amounts(f"""
SELECT r.run_id, r.job, r.state, r.lo_key, r.hi_key
FROM load_runs r LEFT JOIN ({COMMITTED_BOOKMARKS_SQL}) b ON b.job = r.job
WHERE r.state IN ('failed', 'running', 'pending') AND r.hi_key IS NOT NULL
  AND (b.position IS NULL OR r.hi_key > b.position)
""")


def load_run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per job: runs, commits, failures, unfinished runs and rows moved by commits."""
    return runlog.run_health(read_table(spark, root, "load_runs"))


LOAD_RUN_HEALTH_SQL = """
SELECT job, count(*) AS runs,
       count(*) FILTER (WHERE state = 'committed') AS committed,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state IN ('running', 'pending')) AS unfinished,
       CAST(coalesce(sum(rows_read) FILTER (WHERE state = 'committed'), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(rows_written) FILTER (WHERE state = 'committed'), 0) AS BIGINT) AS rows_written,
       max(finished_at) FILTER (WHERE state = 'committed') AS last_finished_at
FROM load_runs GROUP BY job
"""


def chunk_load_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per id chunk: attempts, the newest one's state, and the committed run that wrote the chunk."""
    committed = F.when(F.col("state") == "committed", F.col("chunk_run_id"))
    writer = F.max_by(F.struct("run_id", "finished_at", "rows_written"), committed)
    return (read_table(spark, root, "chunk_runs").groupBy("chunk_lo", "chunk_hi")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max_by("state", "chunk_run_id").alias("last_state"), writer.alias("w"))
            .select("chunk_lo", "chunk_hi", "attempts", "last_state", F.col("w.run_id").alias("written_by"),
                    F.col("w.finished_at").alias("written_at"), F.col("w.rows_written").alias("rows_written")))


CHUNK_LOAD_PROGRESS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chunk_lo, chunk_hi ORDER BY chunk_run_id DESC) AS newest,
         row_number() OVER (PARTITION BY chunk_lo, chunk_hi, state ORDER BY chunk_run_id DESC) AS newest_in_state
  FROM chunk_runs)
SELECT chunk_lo, chunk_hi, count(*) AS attempts, max(state) FILTER (WHERE newest = 1) AS last_state,
       max(run_id) FILTER (WHERE state = 'committed' AND newest_in_state = 1) AS written_by,
       max(finished_at) FILTER (WHERE state = 'committed' AND newest_in_state = 1) AS written_at,
       max(rows_written) FILTER (WHERE state = 'committed' AND newest_in_state = 1) AS rows_written
FROM ranked GROUP BY chunk_lo, chunk_hi
"""


def load_run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per second of each finished committed run, to size load windows."""
    runs = read_table(spark, root, "load_runs")
    done = runs.filter((F.col("state") == "committed") & F.col("finished_at").isNotNull())
    seconds = seconds_between("finished_at", "started_at")
    return done.select("run_id", "job", "rows_read", "rows_written", seconds.alias("seconds"),
                       F.when(seconds > 0, F.col("rows_read") / seconds).alias("rows_per_second"))


LOAD_RUN_THROUGHPUT_SQL = """
SELECT run_id, job, rows_read, rows_written,
       CAST(trunc(epoch(finished_at) - epoch(started_at)) AS BIGINT) AS seconds,
       CASE WHEN trunc(epoch(finished_at) - epoch(started_at)) > 0
            THEN rows_read / trunc(epoch(finished_at) - epoch(started_at)) END AS rows_per_second
FROM load_runs WHERE state = 'committed' AND finished_at IS NOT NULL
"""
