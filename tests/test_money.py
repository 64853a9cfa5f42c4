"""Cents of tricky amounts against a plain Python computation."""

import decimal
import math

from pyspark.sql import functions as F

from ordermill.functions import amount_cents, has_whole_cents

VALUES = [1.005, -1.005, 10.0, 9.995, 0.1 + 0.2, 1e-05, 1e7, 123456.785, -0.0, 2.675, 10.004999, 999.999,
          float("nan"), None]


def _expected(v):
    if v is None or math.isnan(v):
        return None, None
    d = decimal.Decimal(repr(v)) * 100
    cents = int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    return cents, d == d.to_integral_value()


def test_cents_match_python(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "amount double")
    got = df.select("amount", amount_cents("amount").alias("c"), has_whole_cents("amount").alias("w")).collect()
    for row, v in zip(got, VALUES):
        assert (row["c"], row["w"]) == _expected(v), v


def test_cents_of_the_tables(spark, root):
    df = spark.read.parquet(f"{root}/shop_orders.parquet").select("amount")
    got = df.select("amount", amount_cents("amount").alias("c"), has_whole_cents("amount").alias("w"))
    for row in got.filter(F.col("amount").isNotNull()).collect():
        assert (row["c"], row["w"]) == _expected(row["amount"]), row["amount"]
