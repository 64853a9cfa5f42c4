"""JDBC reads and writes on embedded Derby, the order generator, and the JDBC stream sink."""

import uuid

from pyspark.sql import functions as F

from ordermill.operators.generate import generate_orders, generate_orders_sql
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import new_run_folder
from ordermill.sources.sinks import JdbcSink
from ordermill.sources.topic import read_topic_stream
from ordermill.sources.tables import read_table
from ordermill.streaming.jobs import consume_orders
from tests.oracle import assert_same, duck


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def _seeded(spark, root):
    url = _derby()
    sink = JdbcSink(url=url, table='"order"', text_columns={"amount": "double"})
    src = read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)
    sink.append(src)
    return url, src


def test_generated_orders_match_sql_and_ignore_partitioning(spark, tmp_path):
    a = generate_orders(spark, 2000, seed=7, num_partitions=3)
    b = generate_orders(spark, 2000, seed=7, num_partitions=11)
    assert a.exceptAll(b).count() == 0
    con = duck(str(tmp_path))
    assert_same(a, con, generate_orders_sql(2000, seed=7))


def test_stream_to_jdbc_restart_no_duplicates(spark, root):
    run = new_run_folder(spark, "t-jdbc-stream")
    msgs = spark.read.parquet(f"{root}/order_messages.parquet")
    sink = JdbcSink(url=_derby(), table="order_ex", text_columns={"amount": "double"})
    rejects = JdbcSink(url=sink.url, table="rejected_messages")
    topic = f"{run}/topic"
    for i in range(2):
        msgs.filter(F.pmod("offset", F.lit(2)) == i).coalesce(1).write.mode("append").parquet(topic)
        q = consume_orders(read_topic_stream(spark, capture_folder=topic, max_files_per_trigger=1), sink, rejects, f"{run}/ck")
        q.awaitTermination()
    got = sink.read(spark)
    assert got.select("order_id").distinct().count() == got.count()
    from ordermill.operators.messages import complete_orders
    assert got.count() == complete_orders(msgs).count()
    assert rejects.read(spark).count() == msgs.count() - got.count()
