"""Messages loaded from the quarantine after their numbers are repaired."""

import datetime as dt

from ordermill.operators.messages import quarantined
from ordermill.schemas import MESSAGE_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink
from ordermill.streaming.replay import QUARANTINE_REPLAY_SQL, quarantine_replay, replay_quarantine
from tests.oracle import assert_same

# A made-up order.
GOOD = ('{"user_mail": "a@b.test", "status": "paid", "good_count": 3, "city": "X}", "amount": 19.99, '
        '"create_time": "2022-03-12 07:55:00", "update_time": "2022-03-12 08:00:00", "creator_id": 5}')


def test_replay_matches_sql(spark, root, con_for):
    assert_same(quarantine_replay(spark, root), con_for(root), QUARANTINE_REPLAY_SQL)


def test_only_whole_numbers_in_text_are_repaired(spark):
    texts = [GOOD.replace("19.99", '"19.99"') + " \n", GOOD.replace(": 3", ': "4"').replace(": 5", ': "6"'), GOOD.replace("19.99", '"-1e2"'),
             GOOD.replace("19.99", '1, "amount": "7"'), GOOD.replace("19.99", '" 19.99"'), GOOD.replace("19.99", '"019"'), GOOD.replace("19.99", '"7\\n"'),
             GOOD.replace(": 3", ': "3.5"'), GOOD.replace("19.99", '"19.99"').replace('"city"', '"town"'), "heartbeat", GOOD.replace("19.99", '"NaN"')]
    at = dt.datetime(2022, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(None, t.encode(), "shop-orders", 0, i, at, 0) for i, t in enumerate(texts)] + [(None, None, "shop-orders", 1, 0, at, 0)]
    kept = quarantined(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert kept.count() == len(rows)
    run = new_run_folder(spark, "replay-test")
    orders = ParquetSink(f"{run}/orders")
    for turn in range(2):
        left = ParquetSink(f"{run}/left-{turn}")
        replay_quarantine(kept, orders, left)
        got = sorted((r.offset, r.good_count, r.amount, r.creator_id, r.city) for r in orders.read(spark).collect())
        assert got == [(0, 3, 19.99, 5, "X}"), (1, 4, 19.99, 6, "X}"), (2, 3, -100.0, 5, "X}"), (3, 3, 7.0, 5, "X}")]
        same = {(r.partition, r.offset): r.value_text for r in left.read(spark).collect()}
        assert same == {**{(0, i): texts[i] for i in range(4, len(texts))}, (1, 0): None}
