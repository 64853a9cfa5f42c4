"""Loads that continue from a stored position on several keys.

A position is the greatest key tuple read so far, such as (update_time,
order_id), for sources whose ids do not follow time.  A run first records the
range it will read, then writes its rows, then marks the range as done.  A run
that finds an unfinished range repeats exactly that range and adds only the rows
that the sink still lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ordermill.operators.extract import after_composite_position, up_to_composite_position
from ordermill.operators.summary import to_detail
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink, Sink
from ordermill.sources.tables import read_table


SCAN_START = (dt.datetime(2022, 6, 15, 12), 0)


class PositionLog:
    """Ranges of a load, as a small append-only table: run number, done, and the key tuples ``lo`` and ``hi``."""

    def __init__(self, spark: SparkSession, path: str, keys: StructType):
        self.spark, self.path, self.keys = spark, path, keys
        self.schema = StructType([StructField("run", IntegerType()), StructField("done", BooleanType()),
                                  StructField("lo", keys), StructField("hi", keys)])

    def last(self) -> Row | None:
        """The newest run in its latest state."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path).orderBy(F.desc("run"), F.desc("done")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def add(self, run: int, done: bool, lo: tuple | None, hi: tuple | None) -> None:
        row = (run, done, lo and tuple(lo), hi and tuple(hi))
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(self.path)


def load_from_position(source: DataFrame, sink: Sink, log: PositionLog,
                       shaped: Callable[[DataFrame, int, tuple], DataFrame], start: tuple | None = None) -> Row:
    """Load the rows past the stored position (``start`` if there is none) and store the new one.

    ``shaped(rows, run, hi)`` gives the rows to write, with the run's number in
    column load_run.  Returns the run's entry in the log.  A run that finds nothing to
    read writes nothing and keeps the position.
    """
    keys, last = log.keys.fieldNames(), log.last()
    if last is not None and not last.done:
        run, lo, hi = last.run, last.lo, last.hi
    else:
        run, lo = (1, start) if last is None else (last.run + 1, last.hi)
        new = source if lo is None else after_composite_position(source, keys, list(lo))
        hi = new.agg(F.max(F.struct(*keys))).first()[0]
        if hi is None:
            log.add(run, True, lo, lo)
            return log.last()
        log.add(run, False, lo, hi)

    def in_range(rows: DataFrame) -> DataFrame:
        rows = rows if lo is None else after_composite_position(rows, keys, list(lo))
        return up_to_composite_position(rows, keys, list(hi))

    rows = shaped(in_range(source), run, hi)
    if last is not None and not last.done:
        sink.append_missing(rows, F.col("load_run") == run)
    else:
        sink.append(rows)
    log.add(run, True, lo, hi)
    return log.last()


def _detail_of_run(rows: DataFrame, run: int, hi: tuple) -> DataFrame:
    time, order_id = hi
    return (to_detail(rows).withColumn("load_run", F.lit(run))
            .withColumn("position_time", F.lit(str(time)).cast("timestamp_ntz"))
            .withColumn("position_id", F.lit(order_id).cast("bigint")))


def load_changed_orders(source: DataFrame, sink: Sink, log: PositionLog) -> Row:
    """One run of the detail load by (update_time, order_id): new orders and later changes of loaded ones."""
    return load_from_position(source, sink, log, _detail_of_run)


def multi_key_bookmark_scan(spark: SparkSession, root: str) -> DataFrame:
    """Load the orders past (create_time, order_id) = (2022-06-15 12:00:00, 0), each with the new position."""
    folder = new_run_folder(spark, "orders-by-time")
    orders = read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)
    sink = ParquetSink(f"{folder}/rows")
    log = PositionLog(spark, f"{folder}/positions", orders.select("create_time", "order_id").schema)
    time, order_id = load_from_position(orders, sink, log, lambda rows, run, hi: rows.withColumn("load_run", F.lit(run)), SCAN_START).hi
    loaded = sink.read(spark)
    return (orders.limit(0) if loaded is None else loaded).select(
        *ORDER_COLUMNS, F.lit(str(time)).cast("timestamp_ntz").alias("new_create_time"), F.lit(order_id).cast("bigint").alias("new_order_id"))


MULTI_KEY_BOOKMARK_SCAN_SQL = with_plain_amounts("""
WITH r AS (SELECT * FROM shop_orders
           WHERE create_time > TIMESTAMP '2022-06-15 12:00:00'
              OR (create_time = TIMESTAMP '2022-06-15 12:00:00' AND order_id > 0))
SELECT r.*, m.create_time AS new_create_time, m.order_id AS new_order_id
FROM r, (SELECT create_time, order_id FROM r ORDER BY create_time DESC, order_id DESC LIMIT 1) m
""")


def multi_key_bookmark_load(spark: SparkSession, root: str) -> DataFrame:
    """Three runs by (update_time, order_id): up to June 2022, then everything newer, then nothing new."""
    folder = new_run_folder(spark, "changed-orders")
    orders = read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)
    keys = orders.select("update_time", "order_id").schema
    sink, log = ParquetSink(f"{folder}/detail"), PositionLog(spark, f"{folder}/positions", keys)
    early = orders.filter(F.col("update_time") < F.lit("2022-06-01 00:00:00").cast("timestamp_ntz"))
    for seen in (early, orders, orders):
        load_changed_orders(seen, sink, log)
    loaded = sink.read(spark)
    return _detail_of_run(orders.limit(0), 0, (None, None)) if loaded is None else loaded


MULTI_KEY_BOOKMARK_LOAD_SQL = with_plain_amounts("""
WITH numbered AS (
  SELECT *, CASE WHEN update_time < TIMESTAMP '2022-06-01' OR NOT EXISTS (
                        SELECT 1 FROM shop_orders WHERE update_time < TIMESTAMP '2022-06-01')
                 THEN 0 ELSE 1 END AS later FROM shop_orders),
runs AS (
  SELECT later, max({'t': update_time, 'i': order_id}) AS position FROM numbered GROUP BY later)
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time,
       CAST(create_time AS DATE) AS create_date,
       CASE WHEN update_time < TIMESTAMP '2022-06-01' THEN 1 ELSE 2 END AS load_run,
       position.t AS position_time, position.i AS position_id
FROM numbered JOIN runs USING (later) WHERE amount >= 10
""")
