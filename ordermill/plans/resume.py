"""Resuming a backfill at the first id range that no committed run covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.intervals import open_ranges, with_range
from ordermill.operators.summary import to_detail
from ordermill.plans.loads import CHUNK_STEP
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.session import new_run_folder
from ordermill.sources.tables import LayeredTable, read_table, table_path


def fill_open_ranges(source: DataFrame, target: LayeredTable, log: LayeredTable, folder: str) -> DataFrame:
    """Append the passing source rows of all open id ranges whose order the target lacks, then log the ranges as committed.

    Ids are open from 0 to the source's highest if no committed row of the log
    has them in ``[chunk_lo, chunk_hi)``; the highest id loaded so far doesn't
    matter, so what a failed run left out in the middle is loaded too.  Returns
    ``range_lo``, ``range_hi``, ``source_rows`` and ``appended_rows`` of each open
    range.  A run that fails before its log entry is simply repeated.
    """
    spark, runs = source.sparkSession, log.read()
    started = spark.range(1).select(F.localtimestamp()).first()[0]
    top = source.agg(F.max("order_id")).first()[0]
    committed = runs.filter("state = 'committed'").select(F.col("chunk_lo").alias("lo"), F.col("chunk_hi").alias("hi"))
    end = 0 if top is None else max(top + 1, 0)
    open_ranges(committed, 0, end).write.parquet(f"{folder}/open")
    ranges = spark.read.schema("range_lo long, range_hi long").parquet(f"{folder}/open")

    found = with_range(source, ranges, "order_id", CHUNK_STEP)
    held, missing = target.read(), to_detail(found)
    if held is not None:
        missing = missing.join(held.select("order_id").distinct(), "order_id", "left_anti")
    appended = target.append(missing.select(*source.columns, "create_date"))
    counts = (found.select("range_lo", F.lit(1).alias("read"), F.lit(0).alias("written"))
              .union(with_range(appended.select("order_id"), ranges, "order_id", CHUNK_STEP).select("range_lo", F.lit(0), F.lit(1)))
              .groupBy("range_lo").agg(F.sum("read").alias("source_rows"), F.sum("written").alias("appended_rows")))
    (ranges.join(counts, "range_lo", "left").fillna(0, ["source_rows", "appended_rows"])
     .select("range_lo", "range_hi", "source_rows", "appended_rows").write.parquet(f"{folder}/report"))
    report = spark.read.schema("range_lo long, range_hi long, source_rows long, appended_rows long").parquet(f"{folder}/report")

    last_attempt, last_run = runs.agg(F.coalesce(F.max("chunk_run_id"), F.lit(0)), F.coalesce(F.max("run_id"), F.lit(0))).first()
    entries = report.select(
        (F.monotonically_increasing_id() + last_attempt + 1).alias("chunk_run_id"), F.lit(last_run + 1).alias("run_id"),
        F.col("range_lo").alias("chunk_lo"), F.col("range_hi").alias("chunk_hi"), F.lit("committed").alias("state"),
        F.col("source_rows").alias("rows_read"), F.col("appended_rows").alias("rows_written"),
        F.lit(started).alias("started_at"), F.localtimestamp().alias("finished_at"))
    log.append(entries.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in runs.schema]))
    return report


def contiguous_resume_load(spark: SparkSession, root: str) -> DataFrame:
    """Resume the backfill of the detail table where its run log leaves ids open; what each open range received."""
    run = new_run_folder(spark, "contiguous-resume")
    target = LayeredTable(spark, [table_path(root, "detail_target")], f"{run}/detail_appends")
    log = LayeredTable(spark, [table_path(root, "chunk_runs")], f"{run}/chunk_runs")
    return fill_open_ranges(read_table(spark, root, "orders_ex"), target, log, run)


CONTIGUOUS_RESUME_LOAD_SQL = with_plain_amounts("""
WITH top AS (SELECT max(order_id) + 1 AS hi FROM orders_ex),
covered AS (
  SELECT greatest(chunk_lo, 0) AS lo, least(chunk_hi, hi) AS hi FROM chunk_runs, top
  WHERE state = 'committed' AND greatest(chunk_lo, 0) < least(chunk_hi, hi)
  UNION ALL SELECT 0, 0 FROM top WHERE hi IS NOT NULL UNION ALL SELECT hi, hi FROM top WHERE hi IS NOT NULL),
swept AS (SELECT lo, max(hi) OVER (ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM covered),
ranges AS (SELECT reached AS range_lo, lo AS range_hi FROM swept WHERE reached < lo)
SELECT range_lo, range_hi, count(o.order_id) AS source_rows,
       count(CASE WHEN o.amount >= 10 AND o.order_id NOT IN (SELECT order_id FROM detail_target) THEN 1 END) AS appended_rows
FROM ranges LEFT JOIN orders_ex o ON o.order_id >= range_lo AND o.order_id < range_hi GROUP BY range_lo, range_hi
""")
