"""The summary kept by signed changes, against a recomputation after every batch."""

import datetime as dt
import math
from collections import defaultdict

from ordermill.plans.changefeed import SummaryFeed, summary_change_feed
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table

COLUMNS = ["batch_id", "user_mail", "creator_id", "status", "good_count", "city", "amount", "create_time", "update_time"]
SCHEMA = ("batch_id long, user_mail string, creator_id long, status string, good_count int, city string, amount double,"
          " create_time timestamp_ntz, update_time timestamp_ntz")
DAY = dt.datetime(2022, 5, 1)


def _low(v):
    """Sorts NULL first and NaN last."""
    return (0, 0) if v is None else (2, 0) if v != v else (1, v)


def recomputed(rows):
    """Per batch, the groups in which it changed an order, summed up anew from all current rows."""
    current, out = {}, {}
    rank = lambda r: tuple(map(_low, (r.update_time, r.batch_id, r.status, r.city, r.good_count, r.amount, r.create_time)))
    group = lambda r: (r.status, r.city, r.create_time.date()) if r and r.amount is not None and not r.amount < 10 else None
    same = lambda a, b: tuple(map(_low, a)) == tuple(map(_low, b))
    batches = defaultdict(list)
    for r in rows:
        batches[r.batch_id].append(r)
    members = defaultdict(dict)
    for batch in sorted(batches):
        touched, before = set(), {}
        for r in batches[batch]:
            key = (r.user_mail, r.creator_id)
            before.setdefault(key, current.get(key))
            if key not in current or rank(r) > rank(current[key]):
                current[key] = r
        for key, old in before.items():
            now = current[key]
            if group(old) != group(now) or group(now) and not same((old.good_count, old.amount), (now.good_count, now.amount)):
                touched |= {group(old), group(now)} - {None}
            if group(old):
                members[group(old)].pop(key)
            if group(now):
                members[group(now)][key] = now
        for g in touched:
            held = list(members[g].values())
            goods = [r.good_count for r in held if r.good_count is not None]
            out[batch, *g] = (len(held), sum(goods) if goods else None, math.fsum(r.amount for r in held) if held else None)
    return out


def agree(found, want):
    got = {(r.batch_id, r.status, r.city, r.create_date): (r.order_count, r.good_count, r.amount) for r in found}
    assert len(got) == len(found) and got.keys() == want.keys()
    for key, (n, goods, amount) in want.items():
        assert got[key][:2] == (n, goods), key
        assert amount == got[key][2] or math.isclose(amount, got[key][2], rel_tol=1e-12) or amount != amount and got[key][2] != got[key][2], key


def test_feed_equals_recomputation(spark, root):
    agree(summary_change_feed(spark, root).collect(), recomputed(read_table(spark, root, "order_changes").collect()))


def changes(spark, rows):
    """(batch, order, status, goods, city, amount, minute of the change)"""
    return spark.createDataFrame([(b, "a@b.test", o, s, g, c, a, DAY, DAY + dt.timedelta(minutes=m)) for b, o, s, g, c, a, m in rows], SCHEMA)


def test_batches_one_by_one_and_twice(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1, "unpaid", 2, "Ulm", 20.0, 0), (1, 2, "unpaid", None, "Ulm", nan, 0), (1, 3, "unpaid", 1, None, 9.99, 0),
            (2, 1, "paid", 2, "Ulm", 20.0, 5), (2, 3, "unpaid", 1, None, inf, 1), (2, 2, "unpaid", None, "Ulm", nan, 0),
            (4, 2, "unpaid", None, "Ulm", 0.1 + 10, 2), (4, 3, "unpaid", 1, None, 1e30, 2), (4, 1, "unpaid", 9, "late", 50.0, 1),
            (5, 2, "cancel", None, "Ulm", 5.0, 3), (5, 3, "unpaid", 1, None, 12.0, 3)]
    want = recomputed(changes(spark, rows).collect())
    assert want[4, "unpaid", "Ulm", DAY.date()] == (1, None, 10.1) and want[5, "unpaid", "Ulm", DAY.date()] == (0, None, None)
    feed = SummaryFeed(spark, new_run_folder(spark, "t-feed"))
    for upto in (1, 2, 2, 5, 5):
        feed.apply(changes(spark, [r for r in rows if r[0] <= upto]))
        agree(feed.published().collect(), {k: v for k, v in want.items() if k[0] <= upto})
    assert sorted(map(tuple, feed.summary().collect()), key=str) == [("paid", "Ulm", DAY.date(), 1, 2, 20.0), ("unpaid", None, DAY.date(), 1, 1, 12.0)]


def test_failure_before_the_position_is_written(spark, monkeypatch):
    rows = [(1, 1, "unpaid", 2, "Ulm", 20.0, 0), (2, 1, "paid", 2, "Ulm", 20.0, 5)]
    feed = SummaryFeed(spark, new_run_folder(spark, "t-feed-fail"))
    with monkeypatch.context() as m:
        m.setattr(feed.orders, "append", lambda df: 1 / 0)
        try:
            feed.apply(changes(spark, rows))
        except ZeroDivisionError:
            pass
    feed.apply(changes(spark, rows))
    agree(feed.published().collect(), recomputed(changes(spark, rows).collect()))


def test_no_changes(spark):
    feed = SummaryFeed(spark, new_run_folder(spark, "t-feed-empty"))
    feed.apply(changes(spark, []))
    assert feed.published().collect() == [] and feed.summary().collect() == []
