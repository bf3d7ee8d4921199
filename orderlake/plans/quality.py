"""Data-quality and clean-layer jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.timeparts import calendar_day
from orderlake.operators import quality
from orderlake.sinks.lake import replace_table
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, ORDER_DESCRIPTORS, read_source

SILVER_MESSAGES = "silver.chat_messages"
SILVER_MESSAGES_QUARANTINE = "silver.chat_messages_quarantine"
SILVER_ORDERS = "silver.delivery_orders"


def silver_chat_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct messages with an order id into the silver table (partitioned by send day);
    messages without one go to the quarantine table. Returns the silver rows, nine columns."""
    messages = read_source(spark, source_dir, CHAT_MESSAGES)
    clean, orphaned = quality.split_orphans(messages)
    replace_table(orphaned, SILVER_MESSAGES_QUARANTINE, enforce_schema=False)
    stored = replace_table(
        clean.withColumn("p_send_date", calendar_day("message_sent_time")), SILVER_MESSAGES, partition_by="p_send_date"
    )
    return stored.select(*messages.columns)


def silver_delivery_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order rows into the silver table; conflicting versions of an order stay."""
    return replace_table(quality.distinct_rows(read_source(spark, source_dir, DELIVERY_ORDERS)), SILVER_ORDERS)


def duplicate_order_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids stored more than once, with row and distinct-version counts."""
    return quality.duplicate_order_ids(read_source(spark, source_dir, DELIVERY_ORDERS))


def city_code_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """City code values that are not clean three-letter upper-case codes, with row counts."""
    return quality.city_code_quality(read_source(spark, source_dir, DELIVERY_ORDERS))


def orphan_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages of unknown or missing orders, grouped by order id."""
    return quality.orphan_messages(read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES))


def messages_before_order_creation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose chat has messages sent before the order was created."""
    return quality.messages_before_order_creation(
        read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES)
    )


def descriptor_duplicate_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptor order ids with more than one row."""
    return quality.descriptor_duplicate_ids(read_source(spark, source_dir, ORDER_DESCRIPTORS))


def descriptor_order_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids missing on either side of orders and descriptors, and months that disagree."""
    return quality.descriptor_order_reconciliation(
        read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, ORDER_DESCRIPTORS)
    )


# Reference SQL for DuckDB over the source tables, one statement per job above.
SILVER_CHAT_MESSAGES_SQL = "SELECT DISTINCT * FROM chat_messages WHERE order_id IS NOT NULL"

SILVER_DELIVERY_ORDERS_SQL = "SELECT DISTINCT * FROM delivery_orders"

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, sum(c) AS row_count, count(*) AS version_count
FROM (SELECT order_id, city_code, creation_time, count(*) AS c FROM delivery_orders
      WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(c) > 1
"""

CITY_CODE_QUALITY_SQL = """
SELECT city_code, count(*) AS row_count FROM delivery_orders
WHERE city_code IS NULL OR NOT regexp_full_match(city_code, '[A-Z]{3}')
GROUP BY 1
"""

ORPHAN_MESSAGES_SQL = """
SELECT order_id, count(*) AS message_count, min(message_sent_time) AS first_message_time,
       max(message_sent_time) AS last_message_time
FROM chat_messages
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM delivery_orders WHERE order_id IS NOT NULL)
GROUP BY 1
"""

MESSAGES_BEFORE_ORDER_CREATION_SQL = """
WITH p AS (SELECT DISTINCT order_id, creation_time FROM delivery_orders
           WHERE order_id IS NOT NULL AND creation_time IS NOT NULL)
SELECT p.order_id, p.creation_time AS order_created_at,
       count(*) FILTER (WHERE m.message_sent_time < p.creation_time) AS messages_before,
       min(m.message_sent_time) AS earliest_message
FROM p JOIN chat_messages m ON m.order_id = p.order_id
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE m.message_sent_time < p.creation_time) > 0
"""

DESCRIPTOR_DUPLICATE_IDS_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT p_creation_month) AS month_count
FROM order_descriptors WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DESCRIPTOR_ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM delivery_orders WHERE order_id IS NOT NULL),
d AS (SELECT DISTINCT order_id FROM order_descriptors WHERE order_id IS NOT NULL),
om AS (SELECT DISTINCT order_id, CAST(date_trunc('month', creation_time) AS DATE) AS month FROM delivery_orders
       WHERE order_id IS NOT NULL AND creation_time IS NOT NULL),
dm AS (SELECT DISTINCT order_id, p_creation_month AS month FROM order_descriptors
       WHERE order_id IS NOT NULL AND p_creation_month IS NOT NULL)
SELECT order_id, 'missing_descriptor' AS issue FROM o WHERE order_id NOT IN (SELECT order_id FROM d)
UNION ALL
SELECT order_id, 'unknown_order' FROM d WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL
SELECT DISTINCT dm.order_id, 'month_mismatch' FROM dm
WHERE dm.order_id IN (SELECT order_id FROM o)
  AND NOT EXISTS (SELECT 1 FROM om WHERE om.order_id = dm.order_id AND om.month = dm.month)
"""
