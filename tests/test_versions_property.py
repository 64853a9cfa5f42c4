"""Latest versions against a Python sort, on random rows with ties and NULLs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.operators.versions import latest_version
from ordermill.schemas import ORDER_SCHEMA

T = dt.datetime(2022, 3, 12)
TEXT = st.one_of(st.none(), st.sampled_from(["a", "B", "b", " a", "é", "z"]))
ROW = st.tuples(st.integers(1, 4), TEXT, TEXT, TEXT, st.one_of(st.none(), st.sampled_from([1.0, 2.5, 10.0])),
                st.integers(0, 2))


def _key(row):
    # Latest update_time, then greatest status, city, mail, amount, good_count, create_time; NULL lowest.
    def part(v):
        return (0, "") if v is None else (1, v)
    oid, mail, status, goods, city, amount, created, updated = row
    return (part(updated), part(status), part(city), part(mail), part(amount), part(goods), part(created))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_latest_version_matches_python(spark, rows):
    # Made-up order versions for the test.
    full = [(oid, mail, status, 1, city, amount, T, T + dt.timedelta(hours=h))
            for oid, mail, status, city, amount, h in rows]
    got = {r["order_id"]: tuple(r) for r in latest_version(spark.createDataFrame(full, ORDER_SCHEMA)).collect()}
    want = {}
    for row in full:
        best = want.get(row[0])
        if best is None or _key(row) > _key(best):
            want[row[0]] = row
    assert got == want
