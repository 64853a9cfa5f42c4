"""Weighted samples, buyer sketches and clustered files, against the exact numbers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators.summary import to_detail
from ordermill.operators.versions import latest_version
from ordermill.plans import clustered, samples
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table


def sampled(spark, rows, k):
    frame = spark.createDataFrame(rows, "day string, order_id long, amount double")
    return samples.weighted_sample(samples.highest(samples.priorities(frame), "day", k), "day", k)


def test_sample_of_orders(spark, root):
    drawn = samples.weighted_order_sample(spark, root, 5).collect()
    orders = (latest_version(read_table(spark, root, "shop_orders")).filter("amount >= 10 and amount < double('infinity')")
              .withColumn("create_date", F.to_date("create_time")))
    exact = {r.create_date: (r.n, r.total) for r in orders.groupBy("create_date").agg(F.count("*").alias("n"), F.sum("amount").alias("total")).collect()}
    days = {}
    for r in drawn:
        assert r.stands_for >= r.amount
        days.setdefault(r.create_date, []).append(r)
    assert days.keys() == exact.keys()
    for day, (n, total) in exact.items():
        assert len(days[day]) == len({r.order_id for r in days[day]}) == min(n, 5)
        if n <= 5:
            assert sum(r.stands_for for r in days[day]) == pytest.approx(total)
    again = samples.weighted_order_sample(spark, root, 5).collect()
    assert sorted(drawn) == sorted(again) if all(None not in r for r in drawn) else set(drawn) == set(again)


def test_estimates_are_close_and_unbiased(spark):
    rows = [(f"d{day:03}", day * 10_000 + i, 10.0 + (i * 37) % 990) for day in range(200) for i in range(400)]
    total = sum(r[2] for r in rows) / 200
    sums = [r.s for r in sampled(spark, rows, 100).groupBy("day").agg(F.sum("stands_for").alias("s")).collect()]
    assert sum(abs(s - total) <= 0.2 * total for s in sums) >= 190 and max(abs(s - total) for s in sums) < total / 2
    assert abs(sum(sums) / 200 - total) < 0.02 * total


def test_samples_of_pieces_merge(spark):
    rows = [("a", i, 10.0 + i % 7) for i in range(500)]
    frame = samples.priorities(spark.createDataFrame(rows, "day string, order_id long, amount double"))
    whole = samples.highest(frame, "day", 20)
    pieces = [samples.highest(frame.filter(F.col("order_id") % 2 == i), "day", 20).drop("place") for i in (0, 1)]
    assert sorted(samples.highest(pieces[0].union(pieces[1]), "day", 20).collect()) == sorted(whole.collect())


def exact_reach(rows):
    months = {}
    for city, day, mail in rows:
        months.setdefault((city, day.replace(day=1)), set()).update([mail] if mail is not None else [])
    back = lambda m: (m - dt.timedelta(days=1)).replace(day=1)
    return {(c, m): (len(b), len(b & months.get((c, back(m)), set())), len(b | months.get((c, back(m)), set()))) for (c, m), b in months.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_reach_is_within_its_error(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = exact_reach(read_table(spark, root, "detail_target").select("city", "create_date", "user_mail").collect())
    found = samples.stored_buyer_reach(spark, root).collect()
    assert sorted(((r.city, r.month) for r in found), key=str) == sorted(want, key=str)
    close = 0
    for r in found:
        buyers, returning, either = want[r.city, r.month]
        off, back = abs(r.buyers - buyers), abs(r.returning - returning)
        assert off <= max(2, 0.15 * buyers) and back <= max(2, 0.15 * either)
        close += off <= 0.05 * buyers and back <= 0.05 * either
    assert close >= 0.95 * len(found)


def opened(files, lo, hi, values):
    return sum(sum(f[lo] is not None and f[lo] <= v <= f[hi] for f in files) for v in values) / len(values) / len(files)


def test_clustered_files_match_the_source(spark, root):
    files = clustered.clustered_detail_files(spark, root).groupBy("create_date").agg(F.sum("rows").alias("n")).collect()
    source = to_detail(read_table(spark, root, "shop_orders")).groupBy("create_date").count().collect()
    assert {r.create_date: r.n for r in files} == {r.create_date: r["count"] for r in source}


def test_lookups_open_few_files(spark, monkeypatch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    monkeypatch.setattr(clustered, "LARGE_DAY", 1000)
    orders = read_table(spark, root, "shop_orders").filter("create_time >= '2022-05-01' and create_time < '2022-05-05'")
    path = f"{new_run_folder(spark, 't-clustered')}/shop_orders.parquet"
    orders.write.parquet(path)
    files = clustered.clustered_detail_files(spark, path.rsplit("/", 1)[0]).collect()
    detail = to_detail(orders)
    for day in {f.create_date for f in files}:
        mine, rows = [f for f in files if f.create_date == day], detail.filter(F.col("create_date") == day).select("city", "order_id").collect()
        assert len(rows) >= 1000 and len(mine) > 16
        assert opened(mine, "city_lo", "city_hi", {r.city for r in rows} - {None}) < 1 / 3
        assert opened(mine, "id_lo", "id_hi", {r.order_id for r in rows}) < 1 / 3


def test_clustered_rows_stay_the_same(spark, root):
    path = f"{new_run_folder(spark, 't-rows')}/rows"
    detail = to_detail(read_table(spark, root, "shop_orders"))
    clustered.write_clustered(detail, path)
    back = spark.read.parquet(path).select(*detail.columns)
    assert back.exceptAll(detail).isEmpty() and detail.exceptAll(back).isEmpty()
