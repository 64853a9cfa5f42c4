"""Erasing a buyer from every order table, on the buyer's request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.messages import materialized, with_json_object
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table, table_path

ORDER_TABLES = ("shop_orders", "orders_ex", "detail_target", "order_changes")
MESSAGE_TABLE = "order_messages"
BUYER = "ops0@mail0.test"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def is_buyer(text: Column, mail: str) -> Column:
    """Whether ``text`` is the address, whatever its letter case and the white space around it; false for NULL."""
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
    return F.coalesce(F.lower(bare) == F.lower(F.lit(mail.strip())), F.lit(False))


def messages_of_buyer(messages: DataFrame, mail: str) -> DataFrame:
    """``messages`` with ``_erase``: the order is the buyer's, or the value is damaged and holds the address anywhere."""
    def bytes_of(value: Column) -> Column:
        return F.translate(F.decode(value, "ISO-8859-1"), _CAPITALS, _SMALL)

    v = F.col("_v")
    is_text = F.schema_of_variant(F.try_variant_get(v, "$.user_mail", "variant")) == "STRING"
    address = F.when(is_text, F.try_variant_get(v, "$.user_mail", "string"))
    held = F.coalesce(F.contains(bytes_of(F.col("value")), bytes_of(F.encode(F.lit(mail.strip()), "UTF-8"))), F.lit(False))
    return materialized(with_json_object(messages).withColumn("_erase", F.when(F.col("_obj"), is_buyer(address, mail)).otherwise(held))
                        .select(*messages.columns, "_erase"))


def erase_buyer(spark: SparkSession, folder: str, target: str, mail: str) -> DataFrame:
    """Write every order table of ``folder`` to ``target`` without the buyer's rows; per table, rows before and rows erased.

    All other rows and all columns stay as they are, so ``target`` can take the
    place of ``folder``.  The old tables still hold the buyer's data: their owner
    removes them once all readers have moved.  Each table is read once.
    """
    counts = []
    for name in (*ORDER_TABLES, MESSAGE_TABLE):
        table = read_table(spark, folder, name)
        marked = messages_of_buyer(table, mail) if name == MESSAGE_TABLE else table.withColumn("_erase", is_buyer(F.col("user_mail"), mail))
        seen = Observation(f"erase-{name}")
        (marked.observe(seen, F.count(F.lit(1)).alias("rows_before"), F.count_if("_erase").alias("rows_erased"))
         .filter(~F.col("_erase")).drop("_erase").write.parquet(table_path(target, name)))
        counts.append((name, seen.get["rows_before"], seen.get["rows_erased"]))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long")


def buyer_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite all order tables and captured messages without one buyer, and report what was removed."""
    return erase_buyer(spark, root, new_run_folder(spark, "erasure"), BUYER)


_IS_BUYER_SQL = f"coalesce(lower(regexp_replace({{}}, '^\\s+|\\s+$', '', 'g')) = '{BUYER}', false)"
BUYER_DATA_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {_IS_BUYER_SQL.format('user_mail')}) AS rows_erased FROM {name}\n"
    for name in ORDER_TABLES) + f"""UNION ALL
SELECT 'order_messages', count(*), count(*) FILTER (WHERE CASE
         WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.user_mail') = 'VARCHAR' AND {_IS_BUYER_SQL.format("json_extract_string(j, '$.user_mail')")}
         ELSE contains(lower(CAST(value AS VARCHAR)), '{BUYER}') END)
FROM (SELECT value, CASE WHEN coalesce(json_valid(value_text), false) THEN value_text END AS j
      FROM (SELECT value, try(decode(value)) AS value_text FROM order_messages))
"""
