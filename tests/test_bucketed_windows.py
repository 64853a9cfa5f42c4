"""Bucketed sequences, sessions and id gaps against brute force, with tiny buckets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.operators.quality import id_gaps
from ordermill.operators.sequence import order_sequence, sessions

T0 = dt.datetime(2022, 3, 12)
EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 400)), min_size=1, max_size=60)


def _frame(spark, events):
    # Made-up orders for the test: buyer and minute offset; ids follow input order.
    rows = [(i + 1, who, T0 + dt.timedelta(minutes=m)) for i, (who, m) in enumerate(events)]
    return spark.createDataFrame(rows, "order_id bigint, user_mail string, create_time timestamp_ntz")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=EVENTS, bucket=st.sampled_from([60, 300, 3600]))
def test_sequence_matches_brute_force(spark, events, bucket):
    df = _frame(spark, events)
    got = {r["order_id"]: (r["order_seq"], r["seconds_since_prev"])
           for r in order_sequence(df, bucket_seconds=bucket).collect()}
    want = {}
    for who in {w for w, _ in events}:
        mine = sorted((m, i + 1) for i, (w, m) in enumerate(events) if w == who)
        for k, (m, oid) in enumerate(mine):
            want[oid] = (k + 1, None if k == 0 else (m - mine[k - 1][0]) * 60)
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=EVENTS, bucket=st.sampled_from([60, 300, 3600]))
def test_sessions_match_brute_force(spark, events, bucket):
    df = _frame(spark, events).withColumnRenamed("create_time", "update_time")
    got = sorted((r["user_mail"], r["session_start"], r["session_end"], r["orders"])
                 for r in sessions(df, bucket_seconds=bucket).collect())
    want = []
    for who in {w for w, _ in events}:
        times = sorted(m for w, m in events if w == who)
        start = prev = times[0]
        n = 0
        for m in times:
            if m - prev >= 30:
                want.append((who, T0 + dt.timedelta(minutes=start), T0 + dt.timedelta(minutes=prev + 30), n))
                start, n = m, 0
            n += 1
            prev = m
        want.append((who, T0 + dt.timedelta(minutes=start), T0 + dt.timedelta(minutes=prev + 30), n))
    assert got == sorted(want)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ids=st.lists(st.integers(-50, 200), min_size=1, max_size=40), block=st.sampled_from([4, 16, 1 << 20]))
def test_id_gaps_match_brute_force(spark, ids, block):
    df = spark.createDataFrame([(i,) for i in ids], "order_id bigint")
    got = sorted(tuple(r) for r in id_gaps(df, block=block).collect())
    s = sorted(set(ids))
    want = [(a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1]
    assert got == want
