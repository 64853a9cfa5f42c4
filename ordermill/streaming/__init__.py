"""Structured Streaming jobs over the order topic."""

from ordermill.streaming.jobs import (ORDERS_TO_TOPIC_SQL, STREAM_BUYER_SESSIONS_SQL,
                                      STREAM_DAILY_SUMMARY_SQL, STREAM_DETAIL_TO_PARQUET_SQL,
                                      STREAM_HOURLY_ORDER_COUNTS_SQL, STREAM_LATE_ORDER_AUDIT_SQL,
                                      STREAM_ORDER_UPSERT_SQL,
                                      orders_to_topic, stream_buyer_sessions, stream_daily_summary,
                                      stream_detail_to_parquet, stream_hourly_order_counts, stream_late_order_audit,
                                      stream_order_upsert, topic_to_order_table)

__all__ = [
    "orders_to_topic", "topic_to_order_table", "stream_order_upsert", "stream_hourly_order_counts",
    "stream_daily_summary", "stream_detail_to_parquet", "stream_buyer_sessions", "stream_late_order_audit",
    "ORDERS_TO_TOPIC_SQL", "STREAM_ORDER_UPSERT_SQL", "STREAM_HOURLY_ORDER_COUNTS_SQL",
    "STREAM_DAILY_SUMMARY_SQL", "STREAM_DETAIL_TO_PARQUET_SQL", "STREAM_BUYER_SESSIONS_SQL",
    "STREAM_LATE_ORDER_AUDIT_SQL",
]
