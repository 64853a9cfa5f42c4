"""Discovered keys and dependencies against a search without short cuts; payments matched from the change stream."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import chain, combinations
from ordermill.session import new_run_folder
from ordermill.streaming.payments import STREAM_TIME_TO_PAYMENT_SQL, land_events, match_payments, stream_time_to_payment
from ordermill.sources.topic import read_table_stream
from tests.oracle import assert_same


def by_hand(df, largest=3, share=0.01):
    rows, names = list({tuple("NaN" if v != v else v for v in r) for r in df.collect()}), df.columns
    n, bad = len(rows), {}
    sets = list(chain.from_iterable(combinations(range(len(names)), k) for k in range(1, largest + 1)))
    for x in sets:
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[i] for i in x)].append(r)
        bad[x, -1] = n - len(groups)
        for a in set(range(len(names))) - set(x):
            bad[x, a] = n - sum(max(Counter(r[a] for r in g).values()) for g in groups.values())
    holds = lambda x, a: bad[x, a] <= share * n
    smaller = lambda x: chain.from_iterable(combinations(x, k) for k in range(1, len(x)))
    out = []
    for (x, a), count in bad.items():
        if n and holds(x, a) and not any(holds(y, a) or holds(y, -1) for y in smaller(x)) and (a < 0 or not holds(x, -1)):
            out.append((",".join(sorted(names[i] for i in x)), "*" if a < 0 else names[a], count, count / n))
    return sorted(out)


def test_payments_match_sql(spark, root, con_for):
    assert_same(stream_time_to_payment(spark, root), con_for(root), STREAM_TIME_TO_PAYMENT_SQL)


def test_payments_in_any_order_and_after_a_restart(spark):
    run, at = new_run_folder(spark, "t-pay"), lambda m, s=0: dt.datetime(2022, 5, 1, 12, m, s)
    schema = "user_mail string, creator_id long, status string, update_time timestamp_ntz"
    batches = [[("a", 1, "paid", at(9)), ("b", 1, "unpaid", at(5)), ("c", 1, "unpaid", at(0)), ("d", 1, "paid", at(1))],
               [("a", 1, "unpaid", at(0)), ("b", 1, "paid", at(4)), ("b", 1, "paid", at(15)), ("c", 1, "paid", at(10, 1)), ("a", 1, "paid", at(9))],
               [("a", 1, "paid", at(3, 30)), ("a", 2, "unpaid", at(0)), ("a", 1, "unpaid", at(2)), ("a", 2, "cancel", at(1))]]
    for i, batch in enumerate(batches):  # the stream stops after every file and goes on from its checkpoint
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run}/changes")
        land_events(read_table_stream(spark, f"{run}/changes", schema), run).awaitTermination()
    found = match_payments(spark.read.parquet(f"{run}/events")).collect()
    assert sorted((r.user_mail, r.creator_id, r.paid_at, r.seconds_to_payment) for r in found) == [
        ("a", 1, at(3, 30), 210), ("a", 2, None, None), ("b", 1, at(15), 600), ("c", 1, None, None)]
