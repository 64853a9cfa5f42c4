"""Erasing a buyer.  All addresses are made up."""

from ordermill.plans.erasure import BUYER_DATA_ERASURE_SQL, BUYER, buyer_data_erasure, erase_buyer, messages_of_buyer
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table
from tests.oracle import assert_same


def test_report_matches_sql(spark, root, con_for):
    assert assert_same(buyer_data_erasure(spark, root), con_for(root), BUYER_DATA_ERASURE_SQL) == 5


def test_other_rows_stay_and_a_second_run_erases_nothing(spark, root):
    first, second = new_run_folder(spark, "erased"), new_run_folder(spark, "erased")
    for r in erase_buyer(spark, root, first, BUYER).collect():
        before, after = read_table(spark, root, r.table_name), read_table(spark, first, r.table_name)
        assert after.schema == before.schema and after.count() == r.rows_before - r.rows_erased
        assert after.exceptAll(before).isEmpty()
    assert all(r.rows_erased == 0 for r in erase_buyer(spark, first, second, BUYER).collect())


def test_messages(spark):
    cases = {b'{"user_mail": " Jo@x.test\\n"}': True, b'{"user_mail": "\\u006ao@x.test"}': True, b'{"user_mail": "jo@x.test", "user_mail": "b@x.test"}': False,
             b'{"user_mail": "b@x.test", "user_mail": "jo@x.test"}': True, b'{"user_mail": "ajo@x.test"}': False, b'{"note": "jo@x.test"}': False,
             b'{"user_mail": ["jo@x.test"]}': False, b'{"user_mail": "ajo@X.test", ': True, b'\xff JO@x.test': True, b'["jo@x.test"]': True, b"heartbeat": False, b"": False, None: False}
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "offset long, value binary")
    got = messages_of_buyer(rows, "jo@x.test").orderBy("offset").collect()
    assert [r["_erase"] for r in got] == list(cases.values())
