"""Repair of an interrupted id-chunk backfill, from its run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import meets_min_amount
from ordermill.operators.summary import to_detail
from ordermill.plans.loads import CHUNK_STEP
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.plans.warehouse import point_table_to, publish_version, warehouse_table
from ordermill.session import new_run_folder
from ordermill.sources.tables import LayeredTable, read_table, table_path


def _cell(order_id, step: int):
    return F.floor(F.col(order_id) / step)


def committed_cells(runs: DataFrame, step: int) -> DataFrame:
    """Committed id ranges of the log, one row for each block of ``step`` ids that they touch.

    The block is an equality that rows can be joined on, so that no row is
    compared with every range.
    """
    return (runs.filter(F.col("state") == "committed").select("chunk_lo", "chunk_hi").distinct()
            .select("chunk_lo", "chunk_hi", F.explode(F.sequence(_cell("chunk_lo", step), F.floor((F.col("chunk_hi") - 1) / step))).alias("cell")))


def settled(df: DataFrame, committed: DataFrame, step: int, how: str = "left_semi") -> DataFrame:
    """Rows whose order id lies in a committed range; with ``how="left_anti"`` the others."""
    rows = df.withColumn("cell", _cell("order_id", step))
    inside = (rows["cell"] == committed["cell"]) & (rows["order_id"] >= committed["chunk_lo"]) & (rows["order_id"] < committed["chunk_hi"])
    return rows.join(committed, inside, how).drop("cell")


def repair_backfill(spark: SparkSession, source: DataFrame, table: str, log: LayeredTable, root: str) -> DataFrame:
    """Reload all ids that no committed chunk covers, and drop what failed attempts left of them.

    Catalog table ``table`` switches to the repaired version at once.  Then the
    reloaded ids are logged, as committed chunks as wide as the log's widest, so
    a second run finds nothing to do.  A run that fails before that is simply
    repeated.
    """
    runs = log.read()
    step, last_attempt, last_run = runs.agg(F.max(F.col("chunk_hi") - F.col("chunk_lo")), F.max("chunk_run_id"), F.max("run_id")).first()
    step = step or CHUNK_STEP
    committed = committed_cells(runs, step)
    started = spark.range(1).select(F.localtimestamp()).first()[0]
    missing = settled(source, committed, step, "left_anti")
    held = spark.table(table)
    repaired = settled(held, committed, step).unionByName(to_detail(missing).select(*held.columns))
    publish_version(spark, repaired, table, root)

    chunks = missing.groupBy(_cell("order_id", step).alias("cell")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(meets_min_amount()).alias("rows_written"))
    first = chunks.agg(F.min("cell")).first()[0]
    if first is not None:
        entries = chunks.select(
            (F.col("cell") - F.lit(first) + F.lit((last_attempt or 0) + 1)).alias("chunk_run_id"), F.lit((last_run or 0) + 1).alias("run_id"),
            (F.col("cell") * step).alias("chunk_lo"), ((F.col("cell") + 1) * step).alias("chunk_hi"), F.lit("committed").alias("state"),
            "rows_read", "rows_written", F.lit(started).cast("timestamp_ntz").alias("started_at"), F.localtimestamp().alias("finished_at"))
        log.append(entries.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in runs.schema]))
    return spark.table(table)


def chunk_backfill_repair(spark: SparkSession, root: str) -> DataFrame:
    """Finish the id-chunk backfill of the detail table that its run log shows as interrupted."""
    run = new_run_folder(spark, "chunk-repair")
    table = warehouse_table(spark, "order_dwd")
    point_table_to(spark, table, table_path(root, "detail_target"))
    log = LayeredTable(spark, [table_path(root, "chunk_runs")], f"{run}/chunk_runs")
    return repair_backfill(spark, read_table(spark, root, "orders_ex"), table, log, f"{run}/order_dwd")


CHUNK_BACKFILL_REPAIR_SQL = with_plain_amounts("""
WITH committed AS (SELECT chunk_lo, chunk_hi FROM chunk_runs WHERE state = 'committed')
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time, sub_id, create_date
FROM detail_target d WHERE EXISTS (SELECT 1 FROM committed WHERE d.order_id >= chunk_lo AND d.order_id < chunk_hi)
UNION ALL
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time, sub_id, CAST(create_time AS DATE)
FROM orders_ex o WHERE amount >= 10 AND NOT EXISTS (SELECT 1 FROM committed WHERE o.order_id >= chunk_lo AND o.order_id < chunk_hi)
""")
