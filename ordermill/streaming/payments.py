"""Time from order to payment, matched while order changes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.clock import seconds_between
from ordermill.session import new_run_folder
from ordermill.sources.tables import table_path
from ordermill.sources.topic import read_table_stream

ORDER = ["user_mail", "creator_id"]
#: How long after the order a payment counts.
IN_TIME = "INTERVAL '10' MINUTE"


def payment_events(changes: DataFrame) -> DataFrame:
    """The moments at which orders were placed or paid, which is all that a match needs of the changes."""
    return changes.filter(F.col("status").isin("unpaid", "paid")).select(*ORDER, "status", "update_time")


def land_events(changes: DataFrame, folder: str):
    """Start a stream that lands the events of ``changes`` in ``folder``, each once, also after a restart."""
    return (payment_events(changes).writeStream.format("parquet").option("path", f"{folder}/events")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def match_payments(events: DataFrame) -> DataFrame:
    """Per order: when it was first unpaid, its first payment within ten minutes, and the seconds between.

    The match runs over everything landed, not over a stream's state: a join of
    two streams forgets events behind its watermark, and changes can come weeks
    late.  Events are reduced to one row per order and moment first.
    """
    unpaid = events.filter("status = 'unpaid'").groupBy(*ORDER).agg(F.min("update_time").alias("unpaid_at"))
    paid = events.filter("status = 'paid'").select(*ORDER, F.col("update_time").alias("paid_at")).distinct()
    in_time = (F.col("paid_at") >= F.col("unpaid_at")) & (F.col("paid_at") <= F.col("unpaid_at") + F.expr(IN_TIME))
    first = unpaid.join(paid, ORDER).filter(in_time).groupBy(*ORDER).agg(F.min("paid_at").alias("paid_at"))
    return (unpaid.join(first, ORDER, "left")
            .select(*ORDER, "unpaid_at", "paid_at", seconds_between("paid_at", "unpaid_at").alias("seconds_to_payment")))


def stream_time_to_payment(spark: SparkSession, root: str) -> DataFrame:
    """Every unpaid order of the change stream with its payment, if that came within ten minutes."""
    run, path = new_run_folder(spark, "payments"), table_path(root, "order_changes")
    changes = read_table_stream(spark, path, spark.read.parquet(path).schema)
    query = land_events(changes, run)
    query.awaitTermination()
    return match_payments(spark.read.schema(payment_events(changes).schema).parquet(f"{run}/events"))


STREAM_TIME_TO_PAYMENT_SQL = """
WITH unpaid AS (SELECT user_mail, creator_id, min(update_time) AS unpaid_at FROM order_changes WHERE status = 'unpaid' GROUP BY ALL)
SELECT u.user_mail, u.creator_id, unpaid_at, min(p.update_time) AS paid_at,
       CAST(floor(epoch(min(p.update_time) - unpaid_at)) AS BIGINT) AS seconds_to_payment
FROM unpaid u LEFT JOIN order_changes p ON p.status = 'paid' AND p.user_mail = u.user_mail AND p.creator_id IS NOT DISTINCT FROM u.creator_id
  AND p.update_time >= unpaid_at AND p.update_time <= unpaid_at + INTERVAL 10 MINUTE
GROUP BY u.user_mail, u.creator_id, unpaid_at
"""
