"""Positions and health of bookmarked loads, read from their run log.

A run log has one row per run: job, state (committed, failed, running or
pending), the key range it read (``lo_key`` exclusive to ``hi_key``
inclusive) and its counts.  Only committed runs move a job's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMITTED = "committed"
UNFINISHED = ("running", "pending")


def committed_positions(runs: DataFrame) -> DataFrame:
    """Per job: position, when it was committed, and how many runs committed.

    The position is the ``hi_key`` of the committed run with the highest
    ``run_id`` among committed runs that read something; NULL when none did.
    """
    counted = (F.col("state") == COMMITTED) & F.col("hi_key").isNotNull()
    return (runs.groupBy("job")
            .agg(F.max_by(F.when(counted, F.struct("hi_key", "finished_at")),
                          F.when(counted, F.col("run_id"))).alias("_last"),
                 F.count_if(F.col("state") == COMMITTED).alias("committed_runs"))
            .select("job", F.col("_last.hi_key").alias("position"),
                    F.col("_last.finished_at").alias("committed_at"), "committed_runs"))


def pending_ranges(runs: DataFrame) -> DataFrame:
    """Runs not committed that read keys beyond their job's position."""
    positions = committed_positions(runs).select("job", "position")
    open_runs = runs.filter(F.col("state").isin("failed", *UNFINISHED) & F.col("hi_key").isNotNull())
    return (open_runs.join(positions, "job", "left")
            .filter(F.col("position").isNull() | (F.col("hi_key") > F.col("position")))
            .select("run_id", "job", "state", "lo_key", "hi_key"))


def run_health(runs: DataFrame) -> DataFrame:
    """Per job: attempts, commits, failures, unfinished runs and rows moved."""
    committed = F.col("state") == COMMITTED
    return (runs.groupBy("job")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(committed).alias("committed"),
                 F.count_if(F.col("state") == "failed").alias("failed"),
                 F.count_if(F.col("state").isin(*UNFINISHED)).alias("unfinished"),
                 F.coalesce(F.sum(F.when(committed, F.col("rows_read"))), F.lit(0))
                 .cast("bigint").alias("rows_read"),
                 F.coalesce(F.sum(F.when(committed, F.col("rows_written"))), F.lit(0))
                 .cast("bigint").alias("rows_written"),
                 F.max(F.when(committed, F.col("finished_at"))).alias("last_finished_at")))
