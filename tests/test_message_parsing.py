"""Parsing of order messages, one hand-made message per case."""

import datetime as dt

from ordermill.functions.messages import parse_order_messages
from ordermill.operators.messages import field_inventory
from ordermill.schemas import MESSAGE_SCHEMA

GOOD = ('{"user_mail": "a@b.test", "status": "paid", "good_count": 3, "city": "X", "amount": 19.99, '
        '"create_time": "2022-03-12 07:55:00", "update_time": "2022-03-12 08:00:00", "creator_id": 1647072000000}')


def _msgs(spark, values):
    ts = dt.datetime(2022, 3, 12, 8, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(None, v, "shop-orders", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _reasons(spark, texts):
    values = [None if t is None else (t if isinstance(t, bytes) else t.encode("utf-8")) for t in texts]
    out = parse_order_messages(_msgs(spark, values)).orderBy("offset").collect()
    return [r["reason"] for r in out], out


def test_reasons(spark):
    # Made-up messages for the test, one per case.
    cases = {
        GOOD: None,
        GOOD.replace('"city": "X"', '"city": "\\u897f\\u5b89"'): None,
        GOOD.replace('"city": "X"', '"city": "西安"'): None,
        GOOD.replace(', "creator_id": 1647072000000', ''): None,
        GOOD.replace('1647072000000', 'null'): None,
        GOOD.replace('19.99', '20'): None,
        GOOD[:-1] + ', "coupon_code": "CP1"}': None,
        " \t\r\n" + GOOD + "\n": None,
        None: "null_value",
        b"\xff\xfe{bad": "bad_utf8",
        "heartbeat 1700000000": "not_json",
        GOOD[:40]: "not_json",
        "[1, 2]": "not_json",
        GOOD + " junk": "not_json",
        GOOD + GOOD: "not_json",
        GOOD + "," + GOOD: "not_json",
        GOOD + "}": "not_json",
        GOOD + " junk }": "not_json",
        GOOD + "], [" + GOOD: "not_json",
        "": "not_json",
        GOOD.replace('"good_count": 3', '"good_count": 3000000000'): "incomplete",
        GOOD.replace('08:00:00"', '08:00:00\\n"'): "incomplete",
        GOOD.replace('"city": "X", ', ''): "incomplete",
        GOOD.replace('19.99', '"19.99"'): "incomplete",
        GOOD.replace('19.99', 'null'): "incomplete",
        GOOD.replace('"good_count": 3', '"good_count": 3.5'): "incomplete",
        GOOD.replace('"good_count": 3', '"good_count": "3"'): "incomplete",
        GOOD.replace('"status": "paid"', '"status": 7'): "incomplete",
        GOOD.replace('2022-03-12 07:55:00', '2022-03-12T07:55:00'): "incomplete",
        GOOD.replace('2022-03-12 07:55:00', '2022-02-30 07:55:00'): "incomplete",
        GOOD.replace('1647072000000', '"x"'): "incomplete",
    }
    got, rows = _reasons(spark, list(cases))
    assert got == list(cases.values())
    first = rows[0]
    assert (first["user_mail"], first["good_count"], first["amount"], first["creator_id"]) == \
        ("a@b.test", 3, 19.99, 1647072000000)
    assert first["create_time"] == dt.datetime(2022, 3, 12, 7, 55)
    assert rows[1]["city"] == "西安" and rows[2]["city"] == "西安"
    assert rows[3]["creator_id"] is None and rows[5]["amount"] == 20.0
    assert all(r["user_mail"] is None for r in rows[8:])


def test_field_inventory(spark):
    # Made-up messages for the test.
    texts = ['{"city": 1, "city": "X", "n\\u0061me": null}', ' {"City": [1], "city": "Y", "name": {"city": 2}}\n', '{"big": ' + "9" * 5000 + ', "": true}',
             '{"half": "\\ud800", "\\ud800": 1}', '{"city": NaN}', '{"city": 1} {}', '["city"]', "{}", "", "[" * 100_000]
    out = field_inventory(_msgs(spark, [t.encode() for t in texts] + [None, b'{"\xff": 1}']), ["city"]).collect()
    assert {(r.field, r.json_type): (r.messages, r.declared) for r in out} == {
        ("city", "string"): (2, True), ("City", "array"): (1, False), ("name", "null"): (1, False), ("name", "object"): (1, False),
        ("big", "number"): (1, False), ("", "boolean"): (1, False), ("half", "string"): (1, False), ("?", "number"): (1, False)}
    assert len(out) == 8


def test_last_of_repeated_names_counts(spark):
    # Made-up messages that give a name twice: an extra one, a declared one, and one inside a nested object.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    texts = [GOOD[:-1] + ', "note": 1, "note": "x"}', GOOD[:-1] + ', "city": "Last"}', GOOD[:-1] + ', "more": {"a": 1, "a": 2}}',
             GOOD[:-1] + ', "amount": "19.99"}', GOOD.replace('"amount": 19.99', '"amount": "text", "amount": 20')]
    reasons, rows = _reasons(spark, texts)
    assert reasons == [None, None, None, "incomplete", None]
    assert [r.city for r in rows] == ["X", "Last", "X", None, "X"] and rows[4].amount == 20.0
