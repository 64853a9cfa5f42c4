"""Resuming a backfill at the id ranges that its log leaves open."""

import datetime as dt
import random

import pytest

from ordermill.operators import intervals
from ordermill.operators.summary import to_detail
from ordermill.plans.resume import CONTIGUOUS_RESUME_LOAD_SQL, contiguous_resume_load
from ordermill.schemas import ORDER_SCHEMA
from tests.oracle import assert_same

NOON = dt.datetime(2022, 5, 1, 12)


def test_resume_matches_sql(spark, root, con_for):
    assert_same(contiguous_resume_load(spark, root), con_for(root), CONTIGUOUS_RESUME_LOAD_SQL)


@pytest.mark.parametrize("sweep", [7, 1 << 24])
def test_open_ranges_match_a_set_of_ids(spark, monkeypatch, sweep):
    monkeypatch.setattr(intervals, "SWEEP", sweep)
    rng = random.Random(sweep)
    for n in (0, 1, 12):
        covered = [(lo, lo + rng.randrange(0, 9)) for lo in rng.choices(range(-5, 100), k=n)]
        left = sorted(set(range(3, 90)) - {i for lo, hi in covered for i in range(lo, hi)})
        want = [(i, next(j for j in range(i, 92) if j not in left)) for i in left if i - 1 not in left]
        got = intervals.open_ranges(spark.createDataFrame(covered, "lo long, hi long"), 3, 90).collect()
        assert sorted(map(tuple, got)) == want


def orders(spark, rows):
    return spark.createDataFrame([(i, None, "paid", 1, "Ulm", amount, NOON, NOON) for i, amount in rows], ORDER_SCHEMA)
