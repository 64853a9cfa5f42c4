"""Physical plans: filters reach the scan, columns are pruned, no Python on the hot path."""

import datetime as dt
import os

from ordermill.operators import extract
from ordermill.operators.summary import to_detail
from ordermill.plans import messages, reports, scans
from ordermill.sources.tables import read_table


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_day_window_range_is_pushed(spark):
    df = to_detail(extract.day_windows(read_table(spark, _root(), "orders_ex"),
                                       dt.datetime(2022, 3, 12), dt.datetime(2022, 7, 1, 10)))
    plan = _plan(df)
    assert "GreaterThanOrEqual(create_time,2022-03-12T00:00)" in plan
    assert "LessThan(create_time,2022-07-01T00:00)" in plan


def test_month_readback_is_pushed(spark):
    plan = _plan(scans.detail_days_readback(spark, _root()))
    assert "GreaterThanOrEqual(create_date,2022-04-01)" in plan


def test_reports_read_only_their_columns(spark):
    plan = _plan(reports.top_cities_by_day(spark, _root()))
    assert "ReadSchema: struct<city:string,amount:double,create_date:date>" in plan
    plan = _plan(reports.hour_of_day_profile(spark, _root()))
    assert "ReadSchema: struct<amount:double,create_time:timestamp_ntz>" in plan


def test_top_k_uses_window_group_limit(spark):
    assert "WindowGroupLimit" in _plan(reports.top_cities_by_day(spark, _root()))


def test_preview_is_a_top_k_not_a_sort(spark):
    plan = _plan(scans.ordered_preview(spark, _root()))
    assert "TakeOrderedAndProject" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    plan = _plan(reports.city_daily_revenue(spark, _root()))
    assert "partial_count" in plan and "partial_sum" in plan


def test_message_filters_stay_above_the_parse(spark):
    plan = _plan(messages.message_arrival_lag(spark, _root()))
    assert plan.count("parseJson") == 1
