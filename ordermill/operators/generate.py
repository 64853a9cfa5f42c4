"""Repeatable order tables of any size over the order feed's value domains.

Every value is drawn from ``md5('<seed>:<field>:<id>')``, so a row depends
only on its id and the seed, never on partitioning, and DuckDB can reproduce
the same table with the same hash.  Rows are generated on the executors from
``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import ntz
from ordermill.functions.clock import backdate_create_time
from ordermill.functions.money import cents_to_amount

# Order statuses of the feed, in the feed's order.
STATUSES = ["unpaid", "paid", "cancel", "shipping", "finished"]
BUYERS = 4
CITIES = 25


def draw(seed: int, field: str, id_col: str = "id") -> Column:
    """A uniform integer in ``[0, 2**32)`` from the first 8 hex digits of an md5."""
    h = F.md5(F.concat(F.lit(f"{seed}:{field}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def generate_orders(spark: SparkSession, n: int, seed: int = 0,
                    start: dt.datetime = dt.datetime(2022, 3, 12), increment_id: str = "",
                    first_id: int = 1, num_partitions: int | None = None) -> DataFrame:
    """``n`` orders with ids from ``first_id``, one per second from ``start``.

    ``update_time`` is ``start`` plus the row's second; unpaid orders are
    created when updated, others 1 to 10 minutes earlier.  Amounts run from
    10.00 to 1000.00 in cents.  ``increment_id``, when given, names an extra
    column of update-time epoch milliseconds.
    """
    ids = spark.range(first_id, first_id + n, numPartitions=num_partitions)
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (draw(seed, "status") % 5 + 1).cast("int"))
    update = F.timestamp_add("SECOND", F.col("id") - first_id, ntz(start))
    back = (draw(seed, "age") % 10 + 1).cast("int")
    df = ids.select(
        F.col("id").alias("order_id"),
        F.concat(F.lit("user"), (draw(seed, "mail") % BUYERS).cast("string"), F.lit("@example.com"))
        .alias("user_mail"),
        status.alias("status"),
        (draw(seed, "goods") % 10 + 1).cast("int").alias("good_count"),
        F.concat(F.lit("city_"), (draw(seed, "city") % CITIES).cast("string")).alias("city"),
        cents_to_amount(draw(seed, "cents") % 99001 + 1000).alias("amount"),
        update.alias("update_time"),
        back.alias("_age"))
    create = backdate_create_time("status", "update_time", "_age")
    df = df.withColumn("create_time", create).select(
        "order_id", "user_mail", "status", "good_count", "city", "amount", "create_time", "update_time")
    if increment_id:
        from ordermill.functions import epoch_millis
        df = df.withColumn(increment_id, epoch_millis("update_time"))
    return df


def generate_orders_sql(n: int, seed: int = 0, start: str = "2022-03-12 00:00:00", first_id: int = 1) -> str:
    """The same table in DuckDB SQL, for checking."""
    def d(field):
        return f"CAST(('0x' || substr(md5('{seed}:{field}:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)"
    statuses = ", ".join(f"'{s}'" for s in STATUSES)
    return f"""
    SELECT order_id, user_mail, status, good_count, city, amount,
           CASE WHEN status = 'unpaid' THEN update_time ELSE update_time - to_minutes(age) END AS create_time,
           update_time
    FROM (SELECT id AS order_id,
                 'user' || CAST({d('mail')} % {BUYERS} AS VARCHAR) || '@example.com' AS user_mail,
                 [{statuses}][{d('status')} % 5 + 1] AS status,
                 CAST({d('goods')} % 10 + 1 AS INTEGER) AS good_count,
                 'city_' || CAST({d('city')} % {CITIES} AS VARCHAR) AS city,
                 CAST(({d('cents')} % 99001 + 1000) / 100 AS DOUBLE) AS amount,
                 CAST({d('age')} % 10 + 1 AS INTEGER) AS age,
                 TIMESTAMP '{start}' + to_seconds(id - {first_id}) AS update_time
          FROM range({first_id}, {first_id + n}) t(id))
    """
