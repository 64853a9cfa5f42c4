"""Report queries against their SQL statements, on small and odd tables."""

import pytest

from ordermill.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.city_daily_revenue, reports.CITY_DAILY_REVENUE_SQL),
    (reports.status_mix_by_day, reports.STATUS_MIX_BY_DAY_SQL),
    (reports.summary_with_rollups, reports.SUMMARY_WITH_ROLLUPS_SQL),
    (reports.top_cities_by_day, reports.TOP_CITIES_BY_DAY_SQL),
    (reports.buyer_daily_activity, reports.BUYER_DAILY_ACTIVITY_SQL),
    (reports.distinct_buyers_by_city_day, reports.DISTINCT_BUYERS_BY_CITY_DAY_SQL),
    (reports.hour_of_day_profile, reports.HOUR_OF_DAY_PROFILE_SQL),
    (reports.order_status_latency, reports.ORDER_STATUS_LATENCY_SQL),
    (reports.cancel_rate_by_city, reports.CANCEL_RATE_BY_CITY_SQL),
    (reports.running_city_revenue, reports.RUNNING_CITY_REVENUE_SQL),
    (reports.amount_band_counts, reports.AMOUNT_BAND_COUNTS_SQL),
    (reports.order_latest_version, reports.ORDER_LATEST_VERSION_SQL),
    (reports.duplicate_order_ids, reports.DUPLICATE_ORDER_IDS_SQL),
    (reports.buyer_order_sequence, reports.BUYER_ORDER_SEQUENCE_SQL),
    (reports.buyer_retention_by_month, reports.BUYER_RETENTION_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, root, con_for, query, sql):
    assert_same(query(spark, root), con_for(root), sql)
